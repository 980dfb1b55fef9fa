"""Five-stage pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)``. All but the last preserve the schema of ``docs``, and
each result is materialized as Parquet before the next stage reads it.

The first stage drops null, empty and short texts. Later stages keep any they receive, and packing
encodes a null or empty text as just the EOS token. Long texts are never truncated. Ties are broken
by smallest id, duplicate rows are dropped as near duplicates, and rows with a null id are never
treated as near duplicates. Other nulls and extra columns of any name pass through, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import line_dedup, near_dedup, packing, pii, quality_rules
from tillhouse.llm.chunked import get_tokenizer_path
from tillhouse.llm.queries import BYTE_BPE_FILE
from tillhouse.sources.tables import read_table
from tillhouse.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected source."""
    return quality_rules.filter_documents_by_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate three-line windows, keeping the first, and drop documents left empty."""
    return line_dedup.remove_repeated_lines(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% shingle similarity and keep the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``."""
    return pii.redact_pii(docs)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each piece of token ids a position in a 2048-token sequence."""
    return packing.pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE))


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
