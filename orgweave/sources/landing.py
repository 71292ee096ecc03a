"""Raw landing files: one JSON array of flat records per file.

A file is checked strictly (as a standard JSON parser would): it must be one
JSON array of objects, nothing before or after it.  Its folder after
``landing/raw/`` names the record shape.  Status, in order of precedence:
``empty`` (no text, only white space, or an empty array), ``malformed`` (not one
JSON array of objects), ``bad_type`` (a field of the shape holds the wrong JSON
type), ``null_key`` (a required key is absent or null), else ``ok``.

Files are rows of a DataFrame (path, content, modified), so checking and
decoding run in parallel across files; the elements of a file are exploded in
the task that holds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orgweave.functions import json as J
from orgweave.sources.entities import ENTITIES, EntitySpec

KIND_PATTERN = r"landing/raw/([^/]+)/"


def _by_kind(kind: Column, build) -> Column:
    expr = None
    for spec in ENTITIES:
        expr = (F.when if expr is None else expr.when)(kind == spec.folder, build(spec))
    return expr


def classified_files(files: DataFrame) -> DataFrame:
    """path, kind, modified, elements (array of JSON text, null unless one JSON array), blank."""
    value = J.single_json_value(F.col("content"), allow_control_chars=False)
    return files.select(
        "path",
        F.regexp_extract("path", KIND_PATTERN, 1).alias("kind"),
        "modified",
        J.array_elements(value).alias("elements"),
        (F.col("content").isNull() | F.col("content").rlike(r"^\s*$")).alias("blank"),
    )


def file_elements(classified: DataFrame) -> DataFrame:
    """path, kind, modified, pos, element, v (VARIANT) for every array element."""
    return classified.where(F.col("elements").isNotNull()).select(
        "path", "kind", "modified", F.posexplode("elements").alias("pos", "element")
    ).withColumn("v", J.parsed(F.col("element")))


def landing_report(files: DataFrame, classified: DataFrame | None = None, elements: DataFrame | None = None) -> DataFrame:
    """path, kind, modified, status, records for every landing file.

    ``classified`` and ``elements`` may be passed in when the caller already
    holds them, so the files are parsed once.
    """
    classified = classified_files(files) if classified is None else classified
    elements = file_elements(classified) if elements is None else elements
    flags = elements.groupBy("path").agg(
        F.bool_or(~J.is_json_object(F.col("element"))).alias("_not_object"),
        F.bool_or(~F.coalesce(_by_kind(F.col("kind"), lambda s: J.record_types_ok(F.col("v"), s)), F.lit(True))).alias("_bad_type"),
        F.bool_or(~F.coalesce(_by_kind(F.col("kind"), lambda s: J.required_present(F.col("v"), s)), F.lit(True))).alias("_null_key"),
    )
    joined = classified.join(flags, "path", "left")
    n = F.size("elements")
    status = (
        F.when(F.col("blank") | (F.col("elements").isNotNull() & (n == 0)), F.lit("empty"))
        .when(F.col("elements").isNull() | F.coalesce(F.col("_not_object"), F.lit(False)), F.lit("malformed"))
        .when(F.coalesce(F.col("_bad_type"), F.lit(False)), F.lit("bad_type"))
        .when(F.coalesce(F.col("_null_key"), F.lit(False)), F.lit("null_key"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "path",
        "kind",
        "modified",
        status.alias("status"),
        F.when(status == "ok", n.cast("bigint")).alias("records"),
    )


def ok_elements(files: DataFrame) -> DataFrame:
    """path, kind, modified, pos, element, v for the elements of ok files."""
    report = landing_report(files).where(F.col("status") == "ok").select("path")
    return file_elements(classified_files(files)).join(report, "path", "left_semi")


def typed_records(elements: DataFrame, spec: EntitySpec) -> DataFrame:
    """path, pos, loaded_at and the spec's fields in their Spark types."""
    rows = elements.where(F.col("kind") == spec.folder)
    return rows.select(
        "path",
        F.col("pos").cast("int").alias("pos"),
        F.col("modified").alias("loaded_at"),
        *[J.typed_field(F.col("v"), f, kind).alias(f) for f, kind in spec.fields],
    )
