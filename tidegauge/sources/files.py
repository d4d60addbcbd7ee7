"""Path and Parquet helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import re

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegauge.schemas import validate_columns


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def glob_relative_paths(spark: SparkSession, base_dir: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``base_dir``."""
    escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", base_dir)
    fs, glob_path = get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    matches = (status.getPath().toString() for status in fs.globStatus(glob_path) or ())
    return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in matches]


def publish_result(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a named job result as Parquet, overwriting any previous version, and read it back."""
    path = f"{output_dir}/{name}"
    df.write.mode("overwrite").parquet(path)
    return read_parquet(df.sparkSession, path, df.schema, validate=False)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, *, validate: bool = True
) -> DataFrame:
    """Read Parquet with an explicit schema. Partition columns follow the declared ones.

    Spark fills columns missing from the files with nulls. With ``validate``, one file footer is
    checked first, and a missing or mistyped column raises a ``SchemaError`` instead.
    """
    if validate:
        validate_columns(read_parquet_schema(spark, path) or schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def read_parquet_schema(spark: SparkSession, path: str) -> StructType | None:
    """Return the schema from one file footer, or None if the directory has no data files."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return None
        raise
