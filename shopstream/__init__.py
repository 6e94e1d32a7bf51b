"""shopstream: e-commerce transaction analytics on Apache Spark, in batch and as a stream.

The package is organised by what each part does:

* ``functions`` -- column expressions (time parsing, bands, money sums, windows).
* ``operators`` -- DataFrame-to-DataFrame steps shared by batch and stream
  (cleaning, features, reports, top-N views, enrichment, message codecs).
* ``sources``   -- readers and writers (JSON Lines feeds, Parquet tables,
  report folders, the stream archive, the message topic).
* ``streaming`` -- Structured Streaming queries (archive, window metrics,
  sinks, trigger policy, stopping).
* ``plans``     -- whole jobs that read tables from a folder and return a
  DataFrame; these are what the command line and schedulers run.
"""

__version__ = "0.1.0"
