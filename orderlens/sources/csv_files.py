"""Typed CSV files in and out.

``csv_ingest`` reads a CSV folder or file with a header into a typed table
by position, checking the header names against the schema and failing on
any value that does not fit its column.  ``csv_export`` writes a table as a
CSV folder (one part file per task) that ``csv_ingest`` reads back to the
same rows: text keeps its outer spaces, quotes and line breaks, and nulls stay
distinct from empty text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A null is written as an empty unquoted field; empty text is written quoted.
_NULL_MARK = ""
# On read, unquoted empty fields are already null; the null marker is set to a
# lone NUL character, which text never holds, so quoted empty text stays "".
_READ_NULL_MARK = "\u0000"

_COMMON = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": _NULL_MARK,
}


def csv_ingest(spark: SparkSession, schema: T.StructType, path: str) -> DataFrame:
    """Read CSV with a header into ``schema``; fails on bad headers or values."""
    return (
        spark.read.options(**_COMMON)
        .option("header", "true")
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .option("emptyValue", "")
        .option("nullValue", _READ_NULL_MARK)
        .schema(schema)
        .csv(path)
    )


def csv_export(df: DataFrame, path: str, columns: list[str] | None = None) -> int:
    """Overwrite ``path`` with ``df`` as CSV with a header and fixed column order; returns the number of rows written.

    Fields holding a comma, a quote or a line break are quoted with inner
    quotes doubled; outer spaces are written as they are and never trimmed,
    on write or on read.  A null is an empty unquoted field and empty text is
    ``""``, so the two stay apart.
    """
    columns = columns or df.columns
    written = Observation()
    (
        df.select(*columns)
        .observe(written, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .options(**_COMMON)
        .option("header", "true")
        .option("emptyValue", '""')
        .csv(path)
    )
    return written.get["rows"]
