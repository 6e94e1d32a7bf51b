"""The JSON Lines transaction feed: reading it permissively and writing it back.

Lines are parsed with ``from_json`` against the fixed eleven-field schema
rather than with the JSON file reader, so every non-blank line yields exactly
one row: text that is not a JSON object (truncated, HTML, plain text, an array)
becomes an all-NULL row, and a wrongly typed value nulls only its own field.
Blank and whitespace-only lines give no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.schemas import TRANSACTION_FIELDS, TRANSACTION_SCHEMA

_BLANK = r"^\s*$"


def parse_feed_lines(lines: DataFrame, column: str = "line") -> DataFrame:
    """Parse a column of JSON Lines text into the eleven transaction fields.

    The parsed struct is expanded through a generator (``inline``) instead of a
    plain projection. A later filter on the fields (the cleaning rule) cannot
    be pushed below a generator, so each line is parsed once; through a
    projection Catalyst would push the filter down and parse the line again
    for every field the filter reads.
    """
    line = F.col(column)
    return lines.where(line.isNotNull() & ~line.rlike(_BLANK)).select(
        F.inline(F.array(F.from_json(line, TRANSACTION_SCHEMA)))
    ).select(*TRANSACTION_FIELDS)


def parse_feed_lines_with_flags(
    lines: DataFrame, column: str = "line", keep: tuple[str, ...] = ("src_file",)
) -> DataFrame:
    """Every non-NULL line: the ``keep`` columns, ``is_blank`` and the eleven fields.

    Blank lines are kept here (with all fields NULL) so that data-quality
    reports can count them next to the parsed records.
    """
    line = F.col(column)
    blank = line.rlike(_BLANK)
    return lines.where(line.isNotNull()).select(
        *keep,
        blank.alias("is_blank"),
        F.inline(F.array(F.when(~blank, F.from_json(line, TRANSACTION_SCHEMA)))),
    )


def read_transactions(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines files (a file, folder or glob) with the fixed schema, never inferred."""
    return parse_feed_lines(spark.read.text(path), column="value")


def write_transactions_json(df: DataFrame, path: str) -> None:
    """Replace ``path`` with the rows as JSON Lines that ``read_transactions`` reads back.

    NULL fields are left out; NaN amounts are written as the text "NaN", which
    the reader turns back into NaN.
    """
    df.select(*TRANSACTION_FIELDS).write.mode("overwrite").json(path)
