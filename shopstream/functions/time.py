"""Time parsing and calendar features.

All calendar functions evaluate in the session time zone. The jobs in
``shopstream.plans`` pin it to UTC (see ``shopstream.session.use_utc``), so an
hour or a date always means the UTC hour or date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 text accepted as a transaction time: a date, optionally followed by
# 'T' or one space, a time with seconds, up to six fraction digits and a zone
# that is either 'Z' or a +HH:MM / -HH:MM offset.
ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}"
    r"([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?)?$"
)

# Text form of a timestamp in messages and feeds: ISO date and time with six
# fraction digits and no zone.
ISO_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(text: Column | str) -> Column:
    """Parse ISO date or date-time text into a TIMESTAMP; anything else is NULL.

    Text without a zone is read in the session time zone (UTC in the jobs);
    a 'Z' or offset suffix is honoured. The shape is checked first because
    Spark's own string-to-timestamp cast also accepts forms such as a bare
    year or a time without a date, which are not transaction times.
    Impossible calendar dates (February 30th, month 00) give NULL, never an
    error, because the parse is a ``try_`` function.
    """
    text = _col(text)
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(text))


def transaction_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone."""
    return F.to_date(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour 0-23 of a timestamp; NULL for NULL."""
    return F.hour(_col(ts))


def day_of_week(ts: Column | str) -> Column:
    """Day of the week, 1 for Sunday to 7 for Saturday; NULL for NULL."""
    return F.dayofweek(_col(ts))


def is_weekend(day: Column | str) -> Column:
    """True for day 1 (Sunday) or 7 (Saturday); an unknown day is not weekend."""
    return F.coalesce(_col(day).isin(1, 7), F.lit(False))


def iso_timestamp_text(ts: Column | str) -> Column:
    """Format a timestamp as ISO text with six fraction digits; NULL stays NULL."""
    return F.date_format(_col(ts), ISO_TIMESTAMP_FORMAT)
