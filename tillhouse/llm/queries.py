"""Queries that run the corpus operators on a data directory's ``documents`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    licenses,
    line_dedup,
    near_dedup,
    packing,
    pii,
    quality_rules,
    sentence_pieces,
    sharding,
    top_k,
)
from tillhouse.llm.chunked import get_tokenizer_path
from tillhouse.llm.license_templates import MARKER_PHRASES
from tillhouse.sources.tables import read_table
from tillhouse.storage import create_scratch_dir

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
NUM_SHARDS = 16
NEAR_DUPLICATE_PERCENT = 85
QUERY_ID_DIVISOR, NEIGHBOURS = 20, 20
BASE_PII_KINDS = ("email", "ip", "card", "phone")
BASE_QUALITY_RULES = ("too_short", "repeated_words")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 2048-token sequences."""
    documents = _read_documents(spark, data_dir)
    return packing.pack_documents(
        documents, get_tokenizer_path(BYTE_BPE_FILE), with_ids=False
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 size-balanced shards and a position (``slot``) in it."""
    store = sharding.SlotMapStore(spark, create_scratch_dir(spark, "slot-maps"))
    return sharding.plan_shards(
        _read_documents(spark, data_dir), store, NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% five-word shingle similarity and flag which to keep."""
    config = near_dedup.SimilarityConfig(NEAR_DUPLICATE_PERCENT)
    return near_dedup.cluster_near_duplicates(_read_documents(spark, data_dir), config)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the four base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return pii.detect_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model_path = get_tokenizer_path(SENTENCE_PIECE_FILE)
    texts = _read_documents(spark, data_dir).select(
        "doc_id", "text", F.md5("text").alias("digest")
    )
    return sentence_pieces.round_trip(texts, model_path).select(
        "doc_id",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        F.md5("text").eqNullSafe(F.col("digest")).alias("round_trips"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, by quantized inner product."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_ID_DIVISOR == 0)
    return top_k.search(top_k.build_index(vectors), queries, NEIGHBOURS)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it and its host pass the rules."""
    return quality_rules.evaluate_documents(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        F.arrays_overlap("failed_rules", F.lit(list(BASE_QUALITY_RULES))).alias(
            "base_failed"
        ),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        *("host", "host_failure_rate", "host_rejected"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line passages across the corpus, keeping the first occurrence."""
    return line_dedup.dedup_lines(_read_documents(spark, data_dir))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and match positions for the three marker phrases."""

    def format_labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(spans["label"])), ",")

    marker_spans = F.filter(
        "spans", lambda span: span["template"] < len(MARKER_PHRASES)
    )
    return licenses.scan_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(marker_spans).cast("bigint").alias("n_base"),
        F.array_min(marker_spans["start"]).alias("first_word"),
        F.array_max(marker_spans["start"]).alias("last_word"),
        format_labels(marker_spans).alias("base_labels"),
        format_labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
