"""Bronze to silver to gold, and the ISO-8601 rewrite of temporal columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlake.layout import DATE_FIELDS
from feedlake.operators.validate import CONTROL_COLUMNS, FeedValidator

# Columns that bronze metadata adds; they never reach silver.
METADATA_COLUMNS = ("_source_file", "_record_hash", "_client_name", "_record_type", "_run_id", "_ingested_at")

_MICROS_PER_DAY = 86_400_000_000


def filter_rejects(bronze: DataFrame) -> DataFrame:
    """Keep rows that were loaded or only reported."""
    return bronze.where(F.col("reaction_type") != "Reject")


def drop_control_columns(df: DataFrame) -> DataFrame:
    """Remove verdict and metadata columns, leaving keys and record fields."""
    return df.drop(*CONTROL_COLUMNS, *METADATA_COLUMNS)


def bronze_to_silver(bronze: DataFrame, validator: FeedValidator, date_fields=DATE_FIELDS) -> DataFrame:
    """Silver: kept rows, record fields only, date fields typed."""
    return validator.cast_dates(drop_control_columns(filter_rejects(bronze)), date_fields)


def silver_to_gold(silver: DataFrame) -> DataFrame:
    """Gold is a one-to-one copy of silver."""
    return silver.select(*silver.columns)


def _utc_iso(ts: Column) -> Column:
    """UTC text of an instant, milliseconds cut, from integer arithmetic on epoch micros."""
    micros = F.unix_micros(ts)
    tod = F.pmod(micros, F.lit(_MICROS_PER_DAY))
    # Whole days divide exactly; the microseconds of far dates would be rounded.
    day = F.date_from_unix_date(((micros - tod) / F.lit(_MICROS_PER_DAY)).cast("int"))
    h = F.floor(tod / 3_600_000_000)
    m = F.floor(F.pmod(tod, F.lit(3_600_000_000)) / 60_000_000)
    s = F.floor(F.pmod(tod, F.lit(60_000_000)) / 1_000_000)
    ms = F.floor(F.pmod(tod, F.lit(1_000_000)) / 1_000)
    return F.format_string("%sT%02d:%02d:%02d.%03dZ", day.cast("string"), h, m, s, ms)


def iso_text(col: Column, dtype: T.DataType) -> Column:
    """ISO-8601 text ending in Z for a date or timestamp column of type ``dtype``."""
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd'T'00:00:00.000'Z'")
    if isinstance(dtype, T.TimestampNTZType):
        return F.date_format(col, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")
    if isinstance(dtype, T.TimestampType):
        return _utc_iso(col)
    raise TypeError(f"not a temporal type: {dtype}")


def format_temporal_iso(df: DataFrame) -> DataFrame:
    """Rewrite every top-level date and timestamp column as ISO-8601 UTC text.

    Dates become midnight; instants are shown in UTC whatever the session time
    zone; wall-clock (NTZ) timestamps are shown as they are.  NULL stays NULL.
    """
    temporal = {
        f.name: iso_text(F.col(f.name), f.dataType)
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DateType, T.TimestampType, T.TimestampNTZType))
    }
    return df.withColumns(temporal) if temporal else df


def gold_to_documents(gold: DataFrame) -> DataFrame:
    """Flat documents: gold rows with temporal fields as ISO-8601 text."""
    return format_temporal_iso(gold)
