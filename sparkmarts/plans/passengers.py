"""Passenger list jobs over ``passenger_manifest``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import passengers as ps
from sparkmarts.session import new_work_dir
from sparkmarts.sinks.files import write_csv, write_lossless_csv
from sparkmarts.sinks.tables import save_named_table
from sparkmarts.sources.tables import read_csv, read_table

MANIFEST = "passenger_manifest"


def _m(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MANIFEST)


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _m(spark, tables_dir)
    return ps.fill_value(df, "Age", ps.exact_median(df, "Age"), flag="age_imputed").select(
        "PassengerId", "Age", "age_imputed")


def impute_median_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _m(spark, tables_dir)
    return ps.fill_value(df, "Age", ps.approx_median(df, "Age"), flag="age_imputed").select(
        "PassengerId", "Age", "age_imputed")


def impute_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _m(spark, tables_dir)
    return ps.fill_value(df, "Embarked", ps.most_frequent(df, "Embarked")).select("PassengerId", "Embarked")


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    df = _m(spark, tables_dir)
    return df.select("PassengerId", ps.encode(F.col("Sex"), ps.SEX_CODES).alias("Sex"),
                     ps.encode(F.col("Embarked"), ps.EMBARKED_CODES).alias("Embarked"))


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ps.drop_columns(_m(spark, tables_dir))


CLEAN_COLUMNS = ["PassengerId", "Survived", "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked"]


def passenger_cleaning_etl(spark: SparkSession, tables_dir: str, table_name: str = "passengers_cleaned") -> DataFrame:
    """Cleaned passengers written as CSV (header, no index) and as a replaced table."""
    cleaned = ps.clean_passengers(_m(spark, tables_dir)).select(*CLEAN_COLUMNS)
    root = new_work_dir(spark, "passengers")
    write_csv(cleaned, f"{root}/csv")
    save_named_table(cleaned, table_name, f"{root}/table")
    return spark.table(table_name)


def passenger_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger list exported to CSV and read back into typed rows."""
    manifest, path = _m(spark, tables_dir), new_work_dir(spark, "passenger-csv")
    write_lossless_csv(manifest, path)
    return read_csv(spark, path, manifest.schema)
