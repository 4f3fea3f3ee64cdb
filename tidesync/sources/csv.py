"""CSV in the supplier's format that round-trips exactly.

Default CSV options lose information: NULL and empty text both become an empty
field, leading and trailing blanks are trimmed, values with line breaks split
rows, and timestamps are cut to milliseconds. The options below keep all of
them: NULL is written as ``\\N`` (a text of backslashes and an N gets one more backslash), empty text as ``""``, blanks are kept, quoted
values may span lines, and timestamps carry microseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidesync.functions.names import col

# Marker written for NULL, so that NULL and empty text stay distinct.
NULL_MARKER = "\\N"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}

CSV_READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a folder of CSV files with a header row."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    df = df.withColumns({c: F.when(col(c).rlike(r"\A\\+N\z"), F.concat(F.lit("\\"), col(c))).otherwise(col(c)) for c in texts})
    df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def marker_texts(df: DataFrame) -> DataFrame:
    """Take back what :func:`write_csv` adds to texts that look like the marker for NULL."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.when(col(c).rlike(r"\A\\\\+N\z"), F.substring(col(c), 2, 2**31 - 1)).otherwise(col(c)) for c in texts})


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` with the declared schema;
    malformed lines fail the read."""
    return marker_texts(spark.read.schema(schema).options(**CSV_READ_OPTIONS, mode="FAILFAST").csv(path))
