"""A load that a configuration file describes, so that a new feed needs no code.

The file is JSON with these entries:

``input_file_path``   text file, folder or pattern
``file_layout_path``  JSON file with the layout that cuts the lines
``output_paths``      folders of ``bronze``, ``silver`` and ``gold``; also of
                      ``documents``, ``audit``, ``metrics`` and ``quarantine``,
                      which lie beside ``bronze`` if they are not named
``date_columns``      fields that become dates; if it is left out, the layout's
                      own ones among ``layout.DATE_FIELDS``

Other entries are not read.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans.medallion import LoadFolders, load_text

LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class LoadConfig:
    """What to load, by which layout, and where to."""

    text: str
    layout: str
    out: LoadFolders
    date_columns: tuple[str, ...] | None = None

    @classmethod
    def parse(cls, text: str) -> "LoadConfig":
        """The configuration in a JSON text; an error names the first entry that is missing or of the wrong kind."""
        entries = json.loads(text)

        def entry(holder, name: str, kind: type, default=None):
            value = holder.get(name, default) if isinstance(holder, dict) else default
            if not isinstance(value, kind):
                raise ValueError(f"configuration: {name} is missing or no {kind.__name__}")
            return value

        paths = entry(entries, "output_paths", dict)
        beside = entry(paths, "bronze", str).rstrip("/").rpartition("/")[0]
        out = {f.name: entry(paths, f.name, str, None if f.name in LAYERS else f"{beside}/{f.name}") for f in fields(LoadFolders)}
        dates = tuple(entry(entries, "date_columns", list)) if "date_columns" in entries else None
        return cls(entry(entries, "input_file_path", str), entry(entries, "file_layout_path", str), LoadFolders(**out), dates)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "LoadConfig":
        """The configuration in a file that Spark can read."""
        return cls.parse(spark.read.text(path, wholetext=True).first().value)


def load_configured(spark: SparkSession, config_path: str, policy: str = "documented") -> DataFrame:
    """Run the load that the file at ``config_path`` describes; returns its gold rows.

    A second run replaces bronze, silver and gold with the same rows.
    """
    config = LoadConfig.read(spark, config_path)
    return load_text(spark, config.text, config.layout, config.date_columns, config.out, policy)
