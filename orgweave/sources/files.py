"""Reading landing data straight from files.

* ``read_landing_folder``: raw JSON array files under a folder, one row per file
  (path, content, modified), the shape every landing-file job takes.  Each file
  is read whole by one task, as a JSON array must be.
* ``read_json_lines``: records as JSON Lines, one object per line, read with the
  entity's explicit schema.  Unlike one big array, a JSON Lines file is split
  across tasks, so large landing batches should prefer it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orgweave.sources.entities import EntitySpec


def read_landing_folder(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """path, content, modified for every file under ``folder`` matching ``pattern``."""
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True, pathGlobFilter=pattern)
    return files.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_modification_time").alias("modified"),
    )


def read_json_lines(spark: SparkSession, path: str, spec: EntitySpec) -> DataFrame:
    """Records of ``spec`` from JSON Lines files, with the file path and line position.

    Lines that do not parse are kept with null fields and the raw text in
    ``_corrupt_record`` so they can be set aside.
    """
    schema = spec.schema().add("_corrupt_record", "string")
    rows = (
        spark.read.schema(schema)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .json(path)
    )
    return rows.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        *spec.field_names,
        "_corrupt_record",
    )
