"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

Documents with identical shingle sets are linked first and reduced to one representative.
Chosen-path trees assign the representatives to candidate groups. Links are then verified against
the full sets, in blocks of bounded size, keeping only enough links to connect each cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm import chosen_path, shingles
from tillhouse.llm.chunked import slice_batches
from tillhouse.llm.expressions import row_key, row_as_struct
from tillhouse.operators.components import connected_components
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage import materialize, materialize_result

# Minimum size counted per text when sizing blocks, which also bounds the documents per block.
MIN_TEXT_BYTES = 1500

# Approximate number of members replicated to every block of a large group to connect the blocks.
NUM_PIVOTS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria for linking documents, and the minimum probability of finding each link.

    ``small_node`` and ``block_bytes`` limit how much a task compares at once without dropping
    any candidates.
    """

    min_percent: int = 80
    shingle_words: int = shingles.SHINGLE_WORDS
    recall: float = 0.99999
    small_node: int = chosen_path.SMALL_NODE_SIZE
    block_bytes: int = 3 * 2**20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Documents are linked if the Jaccard similarity of their shingles is at least ``min_percent``
    percent (inclusive). ``component_id`` is the smallest id in the connected component, and the
    document with that id is kept. There are no false-positive links.

    Text that is null or has no words has no shingles and no links. Long texts are never truncated.
    A row with a null id has no links and no component, and is kept. Rows with the same id count as
    one document with the links of all its texts. Other columns are ignored, and empty input
    returns an empty result.
    """
    return _materialize_clusters(docs, similarity).drop("document")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`cluster_near_duplicates`, with all columns unchanged.

    Rows with the same id and text are deduplicated to a single row.
    """
    duplicates_df = (
        _materialize_clusters(docs, similarity)
        .filter(~F.col("kept"))
        .select("document")
    )
    keyed_df = docs.select(
        row_key().alias("document"), row_as_struct(docs).alias("row")
    )
    # Each near-duplicate adds a tombstone with a null row, which sorts first. This removes both
    # near-duplicates and repeated rows in one shuffle.
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduped_df = top_n_per_group(
        union_all([keyed_df, duplicates_df]), ["document"], [tiebreaker], 1
    )
    return deduped_df.filter(F.col("row").isNotNull()).select("row.*")


def _materialize_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return materialize_result(
        docs.sparkSession, lambda: _find_clusters(docs, similarity)
    )


def _find_clusters(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    doc_id = F.col("doc_id").cast("bigint").alias("doc_id")
    texts_df = docs.select(row_key().alias("document"), doc_id, "text")
    sketches_df = materialize(_compute_sketches(texts_df, similarity.shingle_words))
    eligible_df = sketches_df.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives_df = materialize(
        eligible_df.groupBy("fingerprint", "tokens").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("n_copies")
        )
    )
    exact_roots_df = materialize(
        representatives_df.filter(F.col("n_copies") > 1).select(
            "fingerprint", F.col("doc_id").alias("root")
        )
    )
    exact_links_df = lookup_join(
        eligible_df.select("fingerprint", "doc_id"),
        exact_roots_df,
        "fingerprint",
        "inner",
    )

    groups_df = chosen_path.find_candidate_groups(
        representatives_df,
        similarity.min_percent / 100,
        similarity.recall,
        similarity.small_node,
    )
    members_df = materialize(
        groups_df.join(texts_df.drop("document"), "doc_id").distinct()
    )
    links = _verify_candidates(members_df, similarity).unionByName(
        exact_links_df.drop("fingerprint")
    )
    components_df = connected_components(links).toDF("doc_id", "root")
    clusters_df = lookup_join(
        sketches_df.select("document", "doc_id", "n_shingles"), components_df, "doc_id"
    )
    return clusters_df.select(
        *("document", "doc_id", "n_shingles"),
        F.coalesce("root", "doc_id").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with the size, 128-bit fingerprint and MinHash tokens of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = list(
                shingles.iter_shingle_sets(batch["text"], shingle_words)
            )
            yield (
                batch.drop_columns("text")
                .append_column("n_shingles", pa.array(map(len, shingle_sets)))
                .append_column(
                    "fingerprint", pa.array(map(xxh3_128_digest, shingle_sets))
                )
                .append_column(
                    "tokens", pa.array(map(shingles.minwise_tokens, shingle_sets))
                )
            )

    sketch_schema = "n_shingles bigint, fingerprint binary, tokens array<int>"
    return texts.mapInArrow(
        sketch_batches, f"{texts.drop('text').schema.toDDL()}, {sketch_schema}"
    )


def _verify_candidates(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify the candidate groups and return links from ``doc_id`` to ``root``.

    The links form the same connected components as all matching pairs within the groups.
    """
    group_sizes_df = members_df.groupBy("anchor").agg(
        F.count("*").alias("size"),
        _count_blocks(F.lit(True), similarity).alias("blocks"),
    )
    large_groups_df = materialize(group_sizes_df.filter(F.col("blocks") > 1))
    n_blocks = F.coalesce("blocks", F.lit(1))
    is_pivot = F.coalesce(
        _hash_bucket("pilot", F.col("size")) < NUM_PIVOTS, F.lit(False)
    )
    tiles = F.when(is_pivot, _index_range(n_blocks)).otherwise(
        F.array(_hash_bucket("block", n_blocks))
    )
    tiled_df = lookup_join(members_df, large_groups_df, "anchor").select(
        *members_df.columns, is_pivot.alias("leads"), F.explode(tiles).alias("tile")
    )
    links = materialize(_compare_tiles(tiled_df, similarity, leaders_connected=False))
    if large_groups_df.isEmpty():
        return links.drop("anchor")
    cross_block_df = _build_cross_block_tiles(
        _prune_isolated_members(
            lookup_join(members_df, large_groups_df, "anchor", "left_semi"), similarity
        ),
        lookup_join(links, large_groups_df, "anchor", "left_semi"),
        similarity,
    )
    return links.union(
        _compare_tiles(cross_block_df, similarity, leaders_connected=True)
    ).drop("anchor")


def _prune_isolated_members(
    members_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members that share too few shingles with their group to match any other member.

    This keeps the cost linear for pages that fill the same long template with unique content.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = shingles.iter_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            hashes = pa.array(
                [shingle_set.view("int64") for shingle_set in shingle_sets]
            )
            yield pa.record_batch({"member": batch["member"], "shingles": hashes})

    member_key = F.struct(
        "anchor", "doc_id", F.xxhash64("text").alias("text_hash")
    ).alias("member")
    schema = members_df.select(
        member_key, F.lit(None).cast("array<bigint>").alias("shingles")
    ).schema
    shingles_df = members_df.select(member_key, "text").mapInArrow(
        extract_shingles, schema
    )
    member_columns = ("doc_id", "text_hash", "size")
    isolated_df = (
        shingles_df.select(
            "member.*", F.size("shingles").alias("size"), F.explode("shingles")
        )
        .groupBy("anchor", "col")
        .agg(
            F.count("*").alias("n_owners"),
            *(F.min(name).alias(name) for name in member_columns),
        )
        .filter(F.col("n_owners") == 1)
        .groupBy(F.struct("anchor", "doc_id", "text_hash").alias("member"), "size")
        .count()
        .filter(
            100 * F.col("count")
            > (100 - similarity.min_percent) * F.col("size").cast("bigint")
        )
    )
    return (
        members_df.select("*", member_key)
        .join(isolated_df, "member", "left_anti")
        .drop("member")
    )


def _build_cross_block_tiles(
    members_df: DataFrame, links: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build two-block tiles covering every pair in a group that may still be unconnected.

    Members linked to the group's most common root form its core. They need not be compared with
    each other, so the cost is linear for a group of near-duplicates. Each non-core member is
    compared with every other member.
    """
    root_counts_df = links.groupBy("anchor", "root").count()
    top_roots_df = materialize(
        root_counts_df.groupBy("anchor").agg(
            F.max(F.struct("count", "root")).alias("hub")
        )
    )
    core_links_df = lookup_join(links, top_roots_df, "anchor").filter(
        F.col("root") == F.col("hub.root")
    )
    core_df = core_links_df.select(
        "anchor", F.explode(F.array("doc_id", "root")).alias("doc_id")
    ).distinct()
    flagged_df = members_df.join(
        core_df.withColumn("leads", F.lit(True)), ["anchor", "doc_id"], "left"
    )
    flagged_df = materialize(flagged_df.fillna({"leads": False}))
    in_core = F.col("leads")
    block_counts_df = flagged_df.groupBy("anchor").agg(
        _count_blocks(~in_core, similarity).alias("rest"),
        _count_blocks(in_core, similarity).alias("core"),
    )
    candidates_df = lookup_join(
        flagged_df, materialize(block_counts_df.filter("rest > 0")), "anchor", "inner"
    )

    n_non_core_blocks = F.col("rest")
    n_core_blocks = F.col("core")
    block_id = F.when(in_core, n_non_core_blocks + _hash_bucket("core", n_core_blocks))
    block_id = block_id.otherwise(_hash_bucket("rest", n_non_core_blocks))
    paired_block_ids = _index_range(
        F.when(in_core, n_non_core_blocks).otherwise(n_non_core_blocks + n_core_blocks)
    )
    tiles = F.transform(
        paired_block_ids, lambda other_id: F.sort_array(F.array(block_id, other_id))
    )
    return candidates_df.select(*flagged_df.columns, F.explode(tiles).alias("tile"))


def _compare_tiles(
    dealt: DataFrame, similarity: SimilarityConfig, leaders_connected: bool
) -> DataFrame:
    """Cluster the members of each tile and link each one to the first member of its cluster.

    Members flagged with ``leads`` sort first.
    """

    def cluster_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("leads", "descending"), ("doc_id", "ascending")])
        shingle_sets = list(
            shingles.iter_shingle_sets(
                tile["text"].combine_chunks(), similarity.shingle_words
            )
        )
        n_connected = int(tile["leads"].to_numpy().sum()) if leaders_connected else 0
        ids = tile["doc_id"].to_numpy()
        roots = ids[
            shingles.cluster_similar_sets(
                shingle_sets, similarity.min_percent, n_connected
            )
        ]
        links = pa.table({"anchor": tile["anchor"], "doc_id": ids, "root": roots})
        return links.filter(ids != roots)

    schema = "anchor bigint, doc_id bigint, root bigint"
    return dealt.groupBy("anchor", "tile").applyInArrow(cluster_tile, schema)


def _count_blocks(condition: Column, similarity: SimilarityConfig) -> Column:
    """Return an aggregate counting the blocks needed for the rows matching ``condition``."""
    text_bytes = F.when(
        condition, F.greatest(F.octet_length("text"), F.lit(MIN_TEXT_BYTES))
    )
    return F.ceil(F.sum(text_bytes.otherwise(0)) / similarity.block_bytes)


def _hash_bucket(salt: str, count: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "doc_id"), count)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), count - 1)
