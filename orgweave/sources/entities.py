"""Record shapes: one spec per entity, shared by files, messages and upserts.

A spec names the landing folder and feed topic of an entity, the node label its
records update, the key columns, and each field's type.  Adding an entity means
adding a spec; the JSON checks, typed parsing and upserts are generic over it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Spark type of each field kind, and the JSON types a field of that kind accepts
# (as reported by schema_of_variant); VOID is an explicit JSON null.
SPARK_TYPES = {"integer": T.LongType(), "string": T.StringType(), "boolean": T.BooleanType(), "date": T.DateType()}
JSON_TYPES = {
    "integer": ("BIGINT", "INT", "SMALLINT", "TINYINT", "VOID"),
    "string": ("STRING", "VOID"),
    "boolean": ("BOOLEAN", "VOID"),
    "date": ("STRING", "VOID"),
}


@dataclass(frozen=True)
class EntitySpec:
    name: str
    folder: str
    topic: str
    label: str
    keys: tuple[str, ...]
    required: tuple[str, ...]
    fields: tuple[tuple[str, str], ...]

    @property
    def field_names(self) -> list[str]:
        return [f for f, _ in self.fields]

    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f, SPARK_TYPES[kind]) for f, kind in self.fields])


COMPANIES = EntitySpec(
    name="companies",
    folder="companies",
    topic="companies",
    label="Organization",
    keys=("company_id",),
    required=("company_id",),
    fields=(("company_id", "integer"), ("company_name", "string"), ("headcount", "integer")),
)
ACQUISITIONS = EntitySpec(
    name="acquisitions",
    folder="acquisitions",
    topic="acq_companies",
    label="Subsidiary",
    keys=("parent_company_id", "acquired_company_id"),
    required=("parent_company_id", "acquired_company_id"),
    fields=(
        ("parent_company_id", "integer"),
        ("acquired_company_id", "integer"),
        ("merged_into_parent_company", "boolean"),
    ),
)
PERSONS = EntitySpec(
    name="persons",
    folder="persons",
    topic="persons",
    label="Person",
    keys=("person_id",),
    required=("person_id", "company_id"),
    fields=(
        ("company_id", "integer"),
        ("person_id", "integer"),
        ("employment_title", "string"),
        ("start_date", "string"),
        ("end_date", "string"),
    ),
)

ENTITIES = (COMPANIES, ACQUISITIONS, PERSONS)
BY_TOPIC = {e.topic: e for e in ENTITIES}
BY_FOLDER = {e.folder: e for e in ENTITIES}
