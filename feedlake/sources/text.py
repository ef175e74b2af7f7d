"""Reading delivered text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of the text files under ``path``: ``file_path`` and ``value``.

    Lines end with LF or CR LF; a carriage return elsewhere is part of its line.  The
    Hadoop line reader skips a UTF-8 byte-order mark at the start of a
    file.  A blank line is a row with value ''.  Text is decoded as UTF-8, so
    lengths count characters.  Large files are split across tasks by byte
    ranges; folder names of the form ``key=value`` become columns.
    """
    df = spark.read.text(path, lineSep="\n")
    value = F.regexp_replace("value", "\\r\\z", "").alias("value")
    return df.select(F.col("_metadata.file_path").alias("file_path"), *(value if c == "value" else c for c in df.columns))
