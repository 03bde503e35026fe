"""Reading source tables by name from a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, *, declared: bool = True) -> DataFrame:
    """Read ``<root>/<name>.parquet``.

    With ``declared`` the package's schema for the table is imposed on the scan,
    so column types are fixed and only declared columns are exposed (Parquet
    column pruning then reads just what the query uses).
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def check_declared_columns(spark: SparkSession, root: str, name: str) -> None:
    """Raise ``ValueError`` if the stored table lacks a declared column.

    A scan with a declared schema reads a missing column as NULL, which would pass for data.
    """
    stored = {column.lower() for column in spark.read.parquet(table_path(root, name)).columns}
    missing = [field.name for field in SCHEMAS[name].fields if field.name.lower() not in stored]
    if missing:
        raise ValueError(f"{name} lacks the declared columns {', '.join(missing)}")


class Tables:
    """Lazy accessor for the tables of one extract folder: ``Tables(spark, root).work_queue``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
