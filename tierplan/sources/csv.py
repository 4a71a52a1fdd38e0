"""CSV text that reads back exactly as it was written.

Fields with commas, quotes or line breaks are quoted with standard doubled quotes, and leading
and trailing spaces are kept. A null is an empty unquoted field; an empty text is ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Rows in one file. A file whose text holds line breaks is read by one task, so files stay small.
ROWS_PER_FILE = 1_000_000

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "maxRecordsPerFile": str(ROWS_PER_FILE),
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
    # The reader puts this in place of an unquoted empty field and then makes it null. As no
    # text consists of it, a quoted empty field stays an empty text.
    "nullValue": "\u0000",
    "emptyValue": "",
}


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether some quoted field at ``path`` may run over several lines.

    A record on one line has an even number of quotes. The lines are looked at in parallel, and
    the search ends at the first odd one.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    return not spark.read.text(path).where(quotes % 2 == 1).isEmpty()


def read_csv(
    spark: SparkSession, path: str, columns: list[str] | None = None, line_breaks: bool | None = None
) -> DataFrame:
    """Read headed CSV files as text columns.

    ``columns`` are the names in file order, taken from the header when not given.
    ``line_breaks`` says whether fields may hold line breaks; when not given, the files are
    searched for them. Without any, Spark splits large files among tasks.
    """
    if line_breaks is None:
        line_breaks = has_line_breaks(spark, path)
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", line_breaks)
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return reader.csv(path)
