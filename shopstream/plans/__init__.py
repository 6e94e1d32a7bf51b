"""Whole jobs: each reads its input tables from a data folder and returns a DataFrame.

* ``batch``    -- the feed: parsing, cleaning, the processed table, the six
  reports, their saved folders and top-N views.
* ``producer`` -- transactions and topic messages from order lines.
* ``live``     -- the message topic: decoding, the archive stream, window
  metrics (live and backfill), the real-time dashboard.
* ``insight``  -- retention, baskets, customer profiles, promotions, rejected and
  current transactions, and the compacted archive.
* ``oracles``  -- reference SQL for DuckDB over the same input tables.
"""
