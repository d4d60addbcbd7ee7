"""Join per-document keep/drop decisions back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidegauge.operators.skew import Lookup

ROW_KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def row_key() -> Column:
    """Build ``row``, a null-safe join key that distinguishes texts with the same ``doc_id``."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("row")


def filter_kept_docs(docs: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``row`` is marked ``kept``, deduplicated and with all columns.

    Only dropped or duplicated keys are joined, so the corpus is not shuffled if there are few.
    """
    lookup = Lookup(
        decisions_df.groupBy("row")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("copies"))
        .where("NOT kept OR copies > 1")
        .drop("copies"),
        repeated=F.count_if("kept"),
    )
    join_key = F.struct(docs["doc_id"].cast("long"), F.xxhash64(docs["text"])).cast(
        ROW_KEY_TYPE
    )
    keys_df = lookup.side
    unique_df = docs.join(keys_df, join_key == keys_df["row"], "left_anti")
    if not lookup.stats["repeated"]:
        return unique_df
    duplicates_df = docs.join(
        keys_df, (join_key == keys_df["row"]) & keys_df["kept"], "left_semi"
    )
    return unique_df.union(duplicates_df.dropDuplicates(["doc_id", "text"]))
