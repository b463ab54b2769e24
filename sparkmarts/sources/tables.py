"""Reading landed tables by name from a folder of Parquet datasets."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Whole table as a batch DataFrame; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table at ``path``, or None when the path does not exist; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def table_schema(spark: SparkSession, tables_dir: str, name: str) -> T.StructType:
    """Declared schema of a landed table, for stream readers that need one up front."""
    return read_table(spark, tables_dir, name).schema


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The table's files as a streaming source with the table's own schema."""
    reader = spark.readStream.schema(table_schema(spark, tables_dir, name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(tables_dir, name)
    if "://" not in path and os.path.isfile(path):
        # A table landed as a single file: watch its folder, admitting only that file.
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, doubled quotes and records that may span lines. Text stays as it is; an empty field is null."""
    rows = (spark.read.schema(schema).option("header", True).option("multiLine", True).option("escape", '"').option("lineSep", "\n")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return rows.select(*[F.nullif(F.col(f.name), F.lit("")).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in schema])


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """JSON Lines (one object per line), splittable across tasks."""
    return spark.read.schema(schema).json(path)


def read_json_array(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A file holding one JSON array of objects (not splittable: one task per file)."""
    return spark.read.schema(schema).option("multiLine", True).json(path)


def read_document_collection(spark: SparkSession, path: str, fmt: str = "json", id_column: str = "_id") -> DataFrame:
    """A whole document collection as a table, without its storage id column."""
    df = spark.read.format(fmt).load(path)
    return df.drop(id_column) if id_column in df.columns else df
