r"""Read and write TSV files with a header row.

Fields are unquoted. ``\N`` represents null, and tabs, line breaks and backslashes are escaped.
Each record therefore occupies one line, so Spark can split large files across tasks, and every
string round-trips without loss.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tidegauge.functions.parsing import (
    LAYOUT_ESCAPES,
    NULL_FIELD,
    escape_field,
    unescape_field,
)
from tidegauge.schemas import STRING

# Spark also treats a carriage return as a line separator. NUL is escaped so that it can be used as
# the quote and comment character, which disables both features.
_ESCAPES = LAYOUT_ESCAPES | {"\r": r"\r", "\0": r"\0"}
_TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": "\0",
    "comment": "\0",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_tsv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    overwrite: bool = False,
) -> None:
    """Write ``df`` as TSV, preserving row order within and across files.

    Fails if ``path`` already exists, unless ``overwrite`` is set.
    """
    encoded_cols = (
        (
            F.col(field.name)
            if field.name in partition_by
            else _encode_field(field).alias(field.name)
        )
        for field in df.schema
    )
    writer = df.select(*encoded_cols).write.options(
        **_TSV_OPTIONS, emptyValue="", extension="tsv"
    )
    writer.partitionBy(*partition_by).csv(
        path, mode="overwrite" if overwrite else "errorifexists"
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read TSV files with an explicit schema. Partition columns follow the schema's columns.

    The query fails on a header mismatch or a value that cannot be cast to its declared type.
    """
    string_schema = StructType([StructField(name, STRING) for name in schema.names])
    raw_df = spark.read.options(
        **_TSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
    ).csv(path, string_schema)
    return raw_df.withColumns({field.name: _decode_field(field) for field in schema})


def _encode_field(field: StructField) -> Column:
    if field.dataType == STRING:
        return escape_field(F.col(field.name), _ESCAPES)
    return F.coalesce(F.col(field.name).cast("string"), F.lit(NULL_FIELD))


def _decode_field(field: StructField) -> Column:
    # Spark reads an empty field as null.
    text = F.coalesce(F.col(field.name), F.lit(""))
    if field.dataType == STRING:
        return unescape_field(text, _ESCAPES)
    return F.nullif(text, F.lit(NULL_FIELD)).cast(field.dataType)
