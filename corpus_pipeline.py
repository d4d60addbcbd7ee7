"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is checkpointed as Parquet in the shared
scratch directory and read back by the next stage, so losing an executor recomputes at most part of
one stage. Every stage except the last preserves its input columns. See each stage's operator for
how it handles null, blank and duplicate rows, long texts and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.exact import drop_exact_duplicates
from tidegauge.llm.pii import mask_personal_data
from tidegauge.llm.plans import load_documents, packing_layout
from tidegauge.llm.quality import keep_quality
from tidegauge.llm.simhash import drop_near_duplicates
from tidegauge.scratch import Snapshot
from tidegauge.session import setting

# Earlier stages grow the executor heaps to their limit, leaving little memory for Python workers.
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"
_TEXTS_PER_BATCH = 512
_WORD_CACHE_SIZE = 160_000


def _get_arrow_batch_size(spark: SparkSession) -> str:
    """Return the session's Arrow batch size, or a small default if it is not set."""
    return spark.conf.get(_ARROW_BATCH_SIZE_KEY, str(_TEXTS_PER_BATCH))


def _set_arrow_batch_size(spark: SparkSession) -> None:
    """Set the Arrow batch size. Stages evaluate lazily, so it must stay set after they return."""
    spark.conf.set(_ARROW_BATCH_SIZE_KEY, _get_arrow_batch_size(spark))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out non-prose documents. Null and empty texts are dropped as too short."""
    return keep_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group."""
    _set_arrow_batch_size(spark)
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII with placeholder tags and recompute ``n_chars`` if present. No rows are dropped."""
    masked_df = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk with its token ids."""
    _set_arrow_batch_size(spark)
    return packing_layout(docs, cached_words=_WORD_CACHE_SIZE)


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("personal_data", personal_data),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, leaving the session config unchanged."""
    docs = load_documents(spark, sf_dir)
    previous_snapshot = None
    for _, stage in STAGES:
        with setting(spark, _ARROW_BATCH_SIZE_KEY, _get_arrow_batch_size(spark)):
            snapshot = Snapshot(stage(spark, docs, sf_dir))
        if previous_snapshot:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.rows, snapshot
    return docs
