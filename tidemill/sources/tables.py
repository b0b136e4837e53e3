"""Catalog tables and external relational tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidemill.sources.files import read_csv


def _ddl(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString().upper()}" for f in schema.fields)


def create_table(spark: SparkSession, namespace: str, table: str, schema: StructType, location: str | None = None) -> str:
    """Create the namespace (at ``location`` when given) and an empty Parquet table of ``schema``; returns its name."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")
    name = f"`{namespace}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({_ddl(schema)}) USING parquet")
    return name


def import_csv(spark: SparkSession, path: str, table: str, schema: StructType) -> DataFrame:
    """Bulk-load a CSV file into an existing table, values exactly as written; a field of the wrong type fails."""
    read_csv(spark, path, schema).write.insertInto(table, overwrite=True)
    return spark.table(table)


def table_scan(
    spark: SparkSession,
    url: str,
    table: str,
    column: str | None = None,
    lower: int | None = None,
    upper: int | None = None,
    num_partitions: int | None = None,
    properties: dict | None = None,
) -> DataFrame:
    """Read an external database table, in ``num_partitions`` parallel ranges of ``column`` when given.

    Bounds only shape the ranges: the first range also takes NULLs and values
    below ``lower`` and the last one values above ``upper``, so every row is
    read exactly once whatever the bounds.
    """
    props = dict(properties or {})
    if column is None:
        return spark.read.jdbc(url, table, properties=props)
    return spark.read.jdbc(
        url, table, column=column, lowerBound=lower, upperBound=upper, numPartitions=num_partitions, properties=props
    )
