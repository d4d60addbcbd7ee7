"""Predefined corpus reports, each applying one operator to a full table in a data directory.

Reports return counts and digests instead of texts and tokens, so two runs are cheap to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidegauge.llm.bpe import encode_texts
from tidegauge.llm.exact import exact_duplicates
from tidegauge.llm.expressions import WORD_PATTERN, matches
from tidegauge.llm.licenses import scan_licenses
from tidegauge.llm.notices import BASE_TEMPLATES
from tidegauge.llm.packing import pack_documents
from tidegauge.llm.pii import DISCOVERED_KIND, SEEDS, find_personal_data
from tidegauge.llm.quality import BASE_RULES, evaluate_quality, compile_quality_rules
from tidegauge.llm.simhash import find_near_duplicates
from tidegauge.llm.substrings import remove_repeated_passages
from tidegauge.llm.tasks import get_vocabulary_path
from tidegauge.llm.token_files import read_tokens, write_tokens
from tidegauge.llm.urls import UrlRule, filter_urls
from tidegauge.scratch import new_scratch_path
from tidegauge.sources.folder import table_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
END_ID = 1

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)

# Keywords that indicate gambling, adult and pharmaceutical spam.
_SPAM_PATTERN = r"(?i)\b(?:betting|casino|jackpot|pills|poker|porn|viagra|xxx)\b"
_MARKUP_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<[^<>]*+>|&#?\w++;"


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, including any columns besides ``doc_id`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicates(load_documents(spark, data_dir)).select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13
), repeats AS (
    SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)
), covered AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 13)) AS place FROM repeats
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM words ANTI JOIN covered USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(remainder, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages repeated from earlier ones, and hash the rest."""
    remaining_text = F.array_join(matches(F.col("text"), WORD_PATTERN), " ")
    return remove_repeated_passages(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(remaining_text, 256).alias("kept_sha256"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, highest score and base template match positions."""
    base_labels = [template.label for template in BASE_TEMPLATES]
    base_notices = F.filter("notices", lambda notice: notice["label"].isin(base_labels))

    def format_labels(notices: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(notices["label"])), ",")

    return scan_licenses(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_notices).cast("long").alias("n_base"),
        F.array_min(base_notices["start"]).alias("first_word"),
        F.array_max(base_notices["start"]).alias("last_word"),
        format_labels(base_notices).alias("base_labels"),
        format_labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest of the fixed-format spans."""
    base_spans = F.filter("spans", lambda span: span["kind"] != DISCOVERED_KIND)

    def count_spans(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(load_documents(spark, data_dir)).select(
        "doc_id",
        *(count_spans(seed.kind) for seed in SEEDS if seed.is_certain),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL, using pages with spam or low-quality text as bad examples."""
    text = F.col("text")
    is_bad = F.when(
        text.isNotNull(), text.rlike(_SPAM_PATTERN) | ~compile_quality_rules()["kept"]
    )
    labelled_df = (
        spark.read.parquet(table_path(data_dir, "pages"))
        .select(
            "page_id",
            "url",
            F.regexp_replace("html", _MARKUP_PATTERN, "\n").alias("text"),
        )
        .select("page_id", "url", is_bad.alias("is_bad"))
    )
    return filter_urls(labelled_df, URL_RULES)


EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size, doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM texts
"""


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group size and the id to keep, ignoring whitespace."""
    return exact_duplicates(load_documents(spark, data_dir)).drop("row")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, its failed quality rules and whether it is kept."""
    base_measures = F.lit([rule.measure for rule in BASE_RULES])
    return evaluate_quality(load_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base_measures).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back their offsets, lengths and checksums."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    write_tokens(load_documents(spark, data_dir), output_dir, tokenizer_path, END_ID)
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report digests of each document's byte-level BPE tokens and of the decoded bytes."""
    ranks_path = get_vocabulary_path(BYTE_RANKS, tokenizer_dir)
    return encode_texts(
        load_documents(spark, data_dir), ranks_path, round_trip=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report the position of each document chunk in the packed training sequences."""
    return packing_layout(load_documents(spark, data_dir), tokenizer_dir).drop("ids")


def packing_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, **settings: int
) -> DataFrame:
    """Pack ``docs`` into sequences and return each chunk with its token ``ids`` and checksum."""
    tokenizer_path = get_vocabulary_path(WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, END_ID, **settings).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )
