"""Read the input tables of a data folder against their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from formscout.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


class Tables:
    """Lazy accessors for the tables of one data folder: ``Tables(spark, d).responses``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLES:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
