"""Readers for the landed survey tables, always with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellstat import schemas

HISTORY_TABLES = {
    "income_by_tenure": "hist_income_tenure",
    "median_home_value": "hist_home_value",
    "median_home_value_tract": "hist_home_value_tract",
    "owner_value_distribution": "hist_value_distribution",
    "cost_burden_by_tenure": "hist_tenure_burden",
}


def read_table(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


class SurveyTables:
    """The landed tables of one folder: ``<base>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def facts(self) -> DataFrame:
        return read_table(self.spark, self.path("survey_facts"), schemas.FACTS)

    def labels(self) -> DataFrame:
        return read_table(self.spark, self.path("variable_labels"), schemas.LABELS)

    def states(self) -> DataFrame:
        return read_table(self.spark, self.path("state_codes"), schemas.STATES)

    def raw_extracts(self) -> DataFrame:
        return read_table(self.spark, self.path("raw_extracts"), schemas.RAW_EXTRACTS)

    def history_path(self, indicator: str) -> str | None:
        name = HISTORY_TABLES.get(indicator)
        return self.path(name) if name else None
