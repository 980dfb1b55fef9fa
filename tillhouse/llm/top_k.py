"""Exact top-k search by integer inner product over an impact-ordered index.

Vectors are hash-partitioned into shards. Within a shard, rows with the same value in a dimension
form a posting segment, and segments are sorted by descending impact, the magnitude of that value.
The search accumulates scores in that order (Anh and Moffat, 2006). It terminates early only once
score bounds have pruned all but a few candidates, which it then rescores exactly.
"""

from dataclasses import dataclass
from math import ceil, inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.operators.frames import union_all
from tillhouse.operators.ranking import top_n_per_group
from tillhouse.storage import materialize

SCALE = 64

# Target number of vector components per index shard and per query block.
SHARD_COMPONENTS = 2**19
BLOCK_COMPONENTS = 2**17

# Number of queries batched into one scan of a shard's segments.
QUERIES_PER_PASS = 256

# Rescoring one component costs about as much as reading this many postings.
RESCORE_COST = 4

_LONG = np.iinfo(np.int64)
_RESULT_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
)


@dataclass(frozen=True)
class ImpactIndex:
    """An impact-ordered index: two materialized tables and the shard count.

    ``vectors`` maps each vector to its ``shard`` and its ``row`` within that shard. ``segments``
    lists the row numbers (``postings``) for each shard, ``dimension`` and signed ``impact``.
    """

    vectors: DataFrame
    segments: DataFrame
    shards: int


def quantize(embeddings: DataFrame, scale: int = SCALE) -> DataFrame:
    """Quantize ``embedding`` with ``floor(scale * x)``, returning ``vec_id`` and ``vector``.

    Rows are dropped if the id or embedding is null, or if any component is null or non-finite.
    Values and scores are clamped to the 64-bit range. Other columns are ignored.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < inf)
    valid_df = embeddings.where(F.col("vec_id").isNotNull() & is_finite)
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def build_index(
    vectors: DataFrame, shard_components: int = SHARD_COMPONENTS
) -> ImpactIndex:
    """Index the output of :func:`quantize`. Duplicate vectors or ids do not skew the shards."""
    sharded_df, num_shards = _assign_buckets(vectors, "shard", shard_components)
    shard_window = Window.partitionBy("shard").orderBy("vec_id")
    numbered_df = materialize(
        sharded_df.withColumn("row", F.row_number().over(shard_window) - 1)
    )
    segments_df = (
        numbered_df.select(
            "shard", "row", F.posexplode("vector").alias("dimension", "impact")
        )
        .where(F.col("impact") != 0)
        .groupBy("shard", "dimension", "impact")
        .agg(F.sort_array(F.collect_list("row")).alias("postings"))
    )
    return ImpactIndex(numbered_df, materialize(segments_df), num_shards)


def search(
    index: ImpactIndex,
    queries: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Rows with the query's own id are excluded, and ties go to the smaller id. Shorter vectors,
    including empty ones, are zero-padded. Duplicate index rows are separate candidates. Identical
    queries are deduplicated, and different queries with the same id share one ranking. The result
    is empty if the index is empty or there are no queries.

    Each task processes one shard and one query block at a time, which bounds its memory use.
    """
    queries_df, num_blocks = _assign_buckets(
        queries.select("vec_id", "vector").distinct(), "block", block_components
    )

    def replicate_to_tiles(
        df: DataFrame, bucket_col: str, num_buckets: int
    ) -> GroupedData:
        bucket_ids = F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
        return df.withColumn(bucket_col, bucket_ids).groupBy("shard", "block")

    def search_tile(shard_table: pa.Table, query_block: pa.Table) -> pa.Table:
        if not len(shard_table):
            return _RESULT_SCHEMA.empty_table()
        shard, results = Shard.read(shard_table), []
        for start in range(0, len(query_block), QUERIES_PER_PASS):
            batch = query_block.slice(start, QUERIES_PER_PASS)
            vectors = _to_matrix(batch["vector"], shard.vectors.shape[1])
            results.append(shard.top_k(batch["vec_id"].to_numpy(), vectors, k))
        return pa.Table.from_batches(results, _RESULT_SCHEMA)

    candidates_df = (
        replicate_to_tiles(
            union_all([index.vectors, index.segments]), "block", num_blocks
        )
        .cogroup(replicate_to_tiles(queries_df, "shard", index.shards))
        .applyInArrow(search_tile, from_arrow_schema(_RESULT_SCHEMA))
    )
    top_k_df = top_n_per_group(
        candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k
    )
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), "vec_id", "score"
    )


@dataclass(frozen=True)
class Shard:
    """An index shard loaded into task memory. Rows are sorted by id, and ``impacts`` are signed."""

    ids: np.ndarray
    vectors: np.ndarray
    dimensions: list[int]
    impacts: list[int]
    postings: list[np.ndarray]

    @classmethod
    def read(cls, shard_table: pa.Table) -> "Shard":
        """Load a shard from its vector and segment rows, sorting segments by descending impact."""
        vectors = shard_table.filter(shard_table["row"].is_valid()).sort_by("row")
        segments = shard_table.filter(shard_table["impact"].is_valid())
        segments = segments.take(np.argsort(-np.abs(segments["impact"].to_numpy())))
        return cls(
            vectors["vec_id"].to_numpy(),
            _to_matrix(vectors["vector"]),
            segments["dimension"].to_pylist(),
            segments["impact"].to_pylist(),
            [rows.astype(np.intp) for rows in segments["postings"].to_numpy()],
        )

    def top_k(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return each query's top ``k`` rows in this shard by rescoring its candidates exactly."""
        ids, scores = [], []
        for query, is_candidate in zip(
            queries, self.possible_members(query_ids, queries, k)[0]
        ):
            rows = np.flatnonzero(is_candidate)
            exact_scores = self.vectors[rows] @ query
            top_indices = np.argsort(-exact_scores, kind="stable")[:k]
            ids.append(self.ids[rows[top_indices]])
            scores.append(
                exact_scores[top_indices].clip(_LONG.min, _LONG.max).astype(np.int64)
            )
        columns = np.repeat(query_ids, list(map(len, ids))), *map(
            np.concatenate, (ids, scores)
        )
        return pa.record_batch(list(columns), ["query_id", "vec_id", "score"])

    def possible_members(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, int]:
        """Return a mask of each query's top-k candidates and the number of unread postings.

        By Cauchy-Schwarz, a row's unread postings change its score by at most their norm times the
        query norm. A row is pruned if its upper bound is below the lower bounds of k other rows.
        Pruning is attempted each time the impact drops below a power of two.
        """
        residual_sq_norms = (self.vectors**2).sum(axis=1)
        query_norms = _compute_norm_upper_bounds((queries**2).sum(axis=1))
        min_score = (
            -4
            * (_compute_norm_upper_bounds(residual_sq_norms).max() + 1)
            * (query_norms.max() + 1)
        )
        score_type = np.min_scalar_type(min_score)
        weights = np.ascontiguousarray(queries.T, score_type)
        scores = np.zeros((len(self.ids), len(queries)), score_type)
        is_not_self = query_ids[:, None] != self.ids
        kth = max(len(self.ids) - k, 0)

        def compute_candidate_mask() -> np.ndarray:
            norms = _compute_norm_upper_bounds(residual_sq_norms).astype(score_type)
            max_error = np.outer(query_norms.astype(score_type), norms)
            partial = scores.T.copy()
            lower_bounds = np.where(
                is_not_self, partial - max_error, np.array(min_score, score_type)
            )
            lower_bounds.partition(kth, axis=1)
            return is_not_self & (partial + max_error >= lower_bounds[:, [kth]])

        num_unread = sum(map(len, self.postings))
        tier = max(self.impacts, key=abs, default=0).bit_length()
        for dimension, impact, rows in zip(
            self.dimensions, self.impacts, self.postings
        ):
            if impact.bit_length() < tier:
                tier = impact.bit_length()
                is_candidate = compute_candidate_mask()
                rescore_cost = (
                    RESCORE_COST
                    * np.count_nonzero(is_candidate)
                    * self.vectors.shape[1]
                )
                if rescore_cost <= num_unread * len(queries):
                    return is_candidate, num_unread
            scores[rows] += impact * weights[dimension]
            residual_sq_norms[rows] -= impact * impact
            num_unread -= len(rows)
        return compute_candidate_mask(), 0


def _assign_buckets(
    vectors: DataFrame, bucket_col: str, bucket_components: int
) -> tuple[DataFrame, int]:
    """Hash rows into buckets of roughly the target size. Return the rows and the bucket count."""
    materialized_df = materialize(
        vectors.withColumn("serial", F.monotonically_increasing_id())
    )
    num_rows, width = materialized_df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_buckets = max(1, ceil(num_rows * (width or 1) / bucket_components))
    bucket_id = F.pmod(F.xxhash64("serial"), F.lit(num_buckets)).cast("int")
    return (
        materialized_df.select(bucket_id.alias(bucket_col), "vec_id", "vector"),
        num_buckets,
    )


def _compute_norm_upper_bounds(sq_norms: np.ndarray) -> np.ndarray:
    """Return an integer upper bound on the square root of each squared norm."""
    return np.array(
        [isqrt(sq_norm) + (sq_norm > 0) for sq_norm in sq_norms.tolist()], object
    )


def _to_matrix(column: pa.ChunkedArray, width: int | None = None) -> np.ndarray:
    """Stack the vectors as matrix rows, zero-padded or truncated to ``width``.

    Falls back to Python integers if inner products could overflow 64 bits.
    """
    vectors = column.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(vectors), max(lengths.max(), width or 0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    may_overflow = (matrix.astype(float) ** 2).sum(axis=1).max() >= 2**62
    return matrix[:, :width].astype(object if may_overflow else np.int64)
