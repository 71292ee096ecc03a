"""Typed readers for the landing tables.

Each table is one Parquet dataset named ``<data_dir>/<table>.parquet`` and is
read with an explicit schema, so a column that changes type upstream fails the
read instead of silently changing a plan.  Only the columns a plan uses are
read: Catalyst prunes the rest at the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LANDING = [
    T.StructField("source_file", T.StringType()),
    T.StructField("pos", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
]

COMPANY_FIELDS = [
    T.StructField("company_id", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("headcount", T.LongType()),
]
ACQUISITION_FIELDS = [
    T.StructField("parent_company_id", T.LongType()),
    T.StructField("acquired_company_id", T.LongType()),
    T.StructField("merged_into_parent_company", T.BooleanType()),
]
EMPLOYMENT_FIELDS = [
    T.StructField("company_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("employment_title", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
]

SCHEMAS: dict[str, T.StructType] = {
    "company_records": T.StructType(COMPANY_FIELDS + _LANDING),
    "acquisition_records": T.StructType(ACQUISITION_FIELDS + _LANDING),
    "employment_records": T.StructType(EMPLOYMENT_FIELDS + _LANDING),
    "feed_messages": T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
            T.StructField("value", T.BinaryType()),
        ]
    ),
    "landing_files": T.StructType(
        [
            T.StructField("path", T.StringType()),
            T.StructField("content", T.StringType()),
            T.StructField("modified", T.TimestampType()),
        ]
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landing table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class RecordTables:
    """The three landing record tables of one data folder."""

    companies: DataFrame
    acquisitions: DataFrame
    employments: DataFrame


def load_tables(spark: SparkSession, data_dir: str) -> RecordTables:
    return RecordTables(
        companies=read_table(spark, data_dir, "company_records"),
        acquisitions=read_table(spark, data_dir, "acquisition_records"),
        employments=read_table(spark, data_dir, "employment_records"),
    )
