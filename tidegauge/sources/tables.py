"""Partitioned Parquet tables with support for idempotent writes."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameWriter,
    Observation,
    Row,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidegauge.schemas import (
    DATE,
    STRING,
    USER_DAILY,
    SchemaError,
    conform_to_schema,
    extend,
)
from tidegauge.sources.files import exists, glob_relative_paths

PartitionValue = date | int | str | None

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Table:
    """A Parquet table whose rows are cast to a declared schema on write.

    Partition values in arguments and results refer to the first partition column, usually a date.
    Concurrent writers are not supported.

    With ``rebalance``, multi-partition writes are shuffled first. This coalesces a small partition
    into one file and splits a large one across tasks, whereas a plain repartition would send a
    whole day to one task. Disable it for data that is already grouped by partition.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    rebalance: bool = True

    def create_if_absent(self) -> Table:
        """Create an empty table if it does not exist."""
        self._writer(self._no_rows()).mode("ignore").parquet(self.path)
        return self

    def read(self) -> DataFrame:
        """Read the entire table."""
        return self._read([self.path])

    def existing(
        self, partition_values: Collection[PartitionValue]
    ) -> list[PartitionValue]:
        """Return the given partition values that exist in storage."""
        return [
            value
            for value in partition_values
            if exists(self.spark, self._folder(value))
        ]

    def read_partitions(
        self, partition_values: Collection[PartitionValue]
    ) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        paths = [self._folder(value) for value in self.existing(partition_values)]
        return self._read(paths) if paths else self._no_rows()

    def files(self, partition_values: Collection[PartitionValue]) -> set[str]:
        """List the data files in the given partitions, relative to the table path."""
        glob_suffix = "/*" * (len(self.partition_by) - 1) + "/[^_.]*"
        folders = (
            _partition_folder_name(self.partition_by[0], value)
            for value in partition_values
        )
        return {
            file
            for folder in folders
            for file in glob_relative_paths(self.spark, self.path, folder + glob_suffix)
        }

    def read_files(self, paths: Collection[str]) -> DataFrame:
        """Read the given files or directories, specified relative to the table path."""
        return (
            self._read([f"{self.path}/{path}" for path in paths])
            if paths
            else self._no_rows()
        )

    def append(self, df: DataFrame) -> None:
        """Append rows as new files, leaving existing files unchanged."""
        self._writer(self._arranged(df)).mode("append").parquet(self.path)

    def write_partition(self, df: DataFrame, value: PartitionValue) -> None:
        """Overwrite one partition with ``df``, which may omit the partition column."""
        column, *subpartition_cols = self.partition_by
        partition_df = conform_to_schema(
            df.withColumn(column, F.lit(value)), self.schema
        ).drop(column)
        partition_df.write.partitionBy(*subpartition_cols).mode("overwrite").parquet(
            self._folder(value)
        )

    def overwrite_partitions(self, df: DataFrame) -> list[PartitionValue]:
        """Overwrite the partitions present in ``df`` and return their values.

        Existing files remain until all new ones are written, so ``df`` may read from this table.
        """
        return list(dict.fromkeys(partition[0] for partition in self._overwrite(df)))

    def replace_partitions(
        self, df: DataFrame, partition_values: Collection[PartitionValue]
    ) -> None:
        """Overwrite the given partitions from ``df``, truncating any with no matching rows."""
        column, *subpartition_cols = self.partition_by
        glob_suffix = "".join(f"/{name}=*" for name in subpartition_cols)
        table = self if len(partition_values) > 1 else replace(self, rebalance=False)
        patterns = [
            _partition_folder_name(column, value) + glob_suffix
            for value in partition_values
        ]
        table._replace(df.where(self._is_in(partition_values)), patterns)

    def replace_subpartitions(self, df: DataFrame, value: PartitionValue) -> None:
        """Replace all rows whose second partition column equals ``value`` with ``df``."""
        partition_col, subpartition_col = self.partition_by
        pattern = f"{partition_col}=*/{_partition_folder_name(subpartition_col, value)}"
        self._replace(df.withColumn(subpartition_col, F.lit(value)), [pattern])

    def upsert(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        partition_values: Collection[PartitionValue],
    ) -> None:
        """Upsert ``df``, replacing existing rows that match on ``key_cols``.

        ``partition_values`` must cover all rows in ``df``. Only those partitions are read and
        rewritten.
        """
        unchanged_df = self.read_partitions(partition_values).join(
            df.select(*key_cols), list(key_cols), "left_anti"
        )
        self.replace_partitions(
            unchanged_df.unionByName(conform_to_schema(df, self.schema)),
            partition_values,
        )

    def _replace(self, df: DataFrame, patterns: Sequence[str]) -> None:
        """Write ``df`` and truncate any other partitions that match the glob patterns."""
        written_partitions = self._overwrite(df)
        written_paths = {
            "/".join(map(_partition_folder_name, self.partition_by, values))
            for values in written_partitions
        }
        matched_paths = {
            path
            for pattern in patterns
            for path in glob_relative_paths(self.spark, self.path, pattern)
        }
        for stale_path in matched_paths - written_paths:
            empty_df = self._no_rows().drop(*self.partition_by)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{stale_path}")

    def _overwrite(self, df: DataFrame) -> list[Row]:
        """Run a dynamic partition overwrite and return the written leaf partitions, sorted."""
        observation = Observation()
        written_partitions = F.sort_array(
            F.collect_set(F.struct(*self.partition_by))
        ).alias("written")
        observed_df = self._arranged(df).observe(observation, written_partitions)
        writer = self._writer(observed_df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path)
        return observation.get["written"]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*self.schema.names)

    def _folder(self, value: PartitionValue) -> str:
        return f"{self.path}/{_partition_folder_name(self.partition_by[0], value)}"

    def _is_in(self, partition_values: Collection[PartitionValue]) -> Column:
        column = F.col(self.partition_by[0])
        predicate = column.isin(
            [value for value in partition_values if value is not None]
        )
        return predicate | column.isNull() if None in partition_values else predicate

    def _arranged(self, df: DataFrame) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        return df.hint("rebalance", *self.partition_by) if self.rebalance else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.partitionBy(*self.partition_by)

    def _no_rows(self) -> DataFrame:
        null_exprs = (
            f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        )
        return self.spark.range(0).selectExpr(*null_exprs)


def _partition_folder_name(column: str, value: PartitionValue) -> str:
    if not re.fullmatch(r"[\w.-]+", str(value)):
        raise ValueError(
            f"{value!r} cannot name a partition: use letters, digits and _.- only"
        )
    return f"{column}={NULL_PARTITION if value is None else value}"


def open_event_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table partitioned first by ``event_date``, merging its file schemas."""
    df = spark.read.option("mergeSchema", True).parquet(path)
    path_suffixes = [file.partition("/event_date=")[2] for file in df.inputFiles()]
    if not any(path_suffixes) and not df.isEmpty():
        raise SchemaError(f"{path} is not stored by event_date")
    subpartition_cols = re.findall(r"/(\w+)=", max(path_suffixes))
    partition_types = {"event_date": DATE} | dict.fromkeys(subpartition_cols, STRING)
    return Table(
        spark,
        path,
        extend(df.drop(*partition_types).schema, **partition_types),
        [*partition_types],
    )


def get_or_create_fact_table(spark: SparkSession, path: str) -> Table:
    """Return the date-partitioned per-user fact table, creating it if needed."""
    return Table(spark, path, USER_DAILY, ["event_date"]).create_if_absent()
