"""Load the application's tables from one folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastegraph.sources.tables import read_table


class Tables:
    """Typed readers for the tables under ``base``; columns are pruned per call."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __call__(self, name: str, *columns: str) -> DataFrame:
        return read_table(self.spark, self.base, name, list(columns) or None)

    def users(self, *columns: str) -> DataFrame:
        return self("users", *columns)

    def memes(self, *columns: str) -> DataFrame:
        return self("memes", *columns)

    def swipes(self, *columns: str) -> DataFrame:
        return self("swipes", *columns)

    def matches(self, *columns: str) -> DataFrame:
        return self("matches", *columns)

    def messages(self, *columns: str) -> DataFrame:
        return self("messages", *columns)
