"""Writers for the Parquet layers and the document export.

Every write runs in the executors; nothing is collected to the driver.  Layer
writes overwrite their folder, so a rerun leaves the same rows once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.session import new_run_folder

_BUCKET = T.StructField("_bucket", T.IntegerType())


def write_layer(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the rows read back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_layer(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def write_documents(
    df: DataFrame,
    path: str,
    mode: str = "append",
    fmt: str = "json",
    options: dict | None = None,
) -> bool:
    """Write one document per row from the executors.

    ``fmt="json"`` writes JSON lines with null fields kept as ``null``; any other
    Spark data source that stores documents (for example a document-store
    connector) takes the same call with its own ``options``.  Empty input writes
    nothing and still succeeds.
    """
    writer = df.write.mode(mode).format(fmt)
    if fmt == "json":
        writer = writer.option("ignoreNullFields", "false")
    writer.options(**(options or {})).save(path)
    return True


def read_documents(spark, path: str, schema: T.StructType) -> DataFrame:
    """JSON-lines documents under ``path`` read with a fixed schema."""
    return spark.read.schema(schema).json(path)


def _stored(spark, path: str, schema: T.StructType) -> DataFrame | None:
    """Keyed documents under ``path`` with their bucket, or None before the first write."""
    try:
        return spark.read.schema(T.StructType([*schema.fields, _BUCKET])).json(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def upsert_documents(df: DataFrame, path: str, keys: tuple[str, ...] = ("delivery_id", "line_no"), buckets: int = 64) -> None:
    """Write documents so that each replaces the stored one with the same ``keys``, if any.

    Documents lie in a fixed number of folders, by a hash of their keys, so the
    number of files doesn't grow with the deliveries.  Only folders that get new
    documents are rewritten.  Merged rows are stored elsewhere before that, and a
    rerun of a stopped write gives the same documents.  Files are compressed.
    """
    spark = df.sparkSession
    rows = df.withColumn(_BUCKET.name, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")).withColumn("_old", F.lit(False))
    old = _stored(spark, path, df.schema)
    if old is not None:
        touched = rows.select(_BUCKET.name).distinct()
        rows = rows.unionByName(old.join(F.broadcast(touched), _BUCKET.name, "left_semi").withColumn("_old", F.lit(True)))
    # Documents move once, to the task of their folder, which also finds those with the same key.
    same_key = Window.partitionBy(_BUCKET.name, *keys).orderBy("_old")
    merged = rows.repartition(buckets, _BUCKET.name).withColumn("_place", F.row_number().over(same_key)).where("_place = 1").drop("_place", "_old")
    if old is not None:
        # A file holds whole folders, so the rows need not be dealt out again.
        merged = write_layer(merged, new_run_folder(spark, "merged-documents"))
    writer = merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "gzip")
    writer.option("ignoreNullFields", "false").partitionBy(_BUCKET.name).json(path)


def read_upserted_documents(spark, path: str, schema: T.StructType) -> DataFrame:
    """All keyed documents under ``path``."""
    stored = _stored(spark, path, schema)
    return spark.createDataFrame([], schema) if stored is None else stored.drop(_BUCKET.name)
