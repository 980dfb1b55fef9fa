"""Tests for shard balance, contiguous positions within shards and minimal movement on rebalance."""

import random
import zlib
from collections import Counter

import pytest

from tests.comparison import assert_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tillhouse.llm.sharding import SlotMapStore, plan_shards, write_shards


@pytest.fixture
def maps(spark, tmp_path) -> SlotMapStore:
    return SlotMapStore(spark, str(tmp_path / "maps"))


def compute_shard_loads(sizes: list[int], assignments: list[int]) -> list[int]:
    totals = Counter()
    for size, shard in zip(sizes, assignments):
        totals[shard] += size
    return [totals[shard] for shard in sorted(totals)]


def test_shards_are_balanced_despite_duplicate_texts(spark, maps, tmp_path):
    rng = random.Random(5)
    texts = [
        *EDGE_CASE_TEXTS,
        *["copy" * 100] * 700,
        *("x" * rng.randint(0, 900) for _ in range(1400)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, None), (20, texts[20])]
    docs_df = with_clashing_columns(documents(spark, rows))
    manifest_df = plan_shards(docs_df, maps, 16)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 1, zlib.crc32(data)) for doc_id, data in encoded]
    assert_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)

    manifest_rows = manifest_df.collect()
    shard_sizes = compute_shard_loads(
        [row.size for row in manifest_rows], [row.shard for row in manifest_rows]
    )
    assert len(shard_sizes) == 16 and max(shard_sizes) <= 1.01 * min(shard_sizes)
    for shard in range(16):
        positions = sorted(row.place for row in manifest_rows if row.shard == shard)
        assert positions == list(range(len(positions)))

    write_shards(docs_df, maps.latest(), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert_rows(written_df, collect_rows(manifest_df.select("doc_id", "shard")))


def test_rebalance_minimizes_data_movement_and_retains_versions(spark, maps, tmp_path):
    rng = random.Random(6)
    slot_sizes = [rng.randint(500, 1500) for _ in range(maps.slots)]
    initial_map = maps.rebalance(slot_sizes, 16)
    assert maps.rebalance(slot_sizes, 16) == initial_map

    scaled_up_map = maps.rebalance(slot_sizes, 17)
    moves = scaled_up_map.moves_since(initial_map)
    assert {new_shard for _, _, new_shard in moves} == {16}
    assert sum(slot_sizes[slot] for slot, _, _ in moves) == pytest.approx(
        sum(slot_sizes) / 17, rel=0.02
    )

    scaled_down_map = maps.rebalance(slot_sizes, 12)
    assert all(
        old_shard >= 12
        for _, old_shard, _ in scaled_down_map.moves_since(scaled_up_map)
    )
    assert max(
        compute_shard_loads(slot_sizes, scaled_down_map.shard_of)
    ) <= 1.011 * min(compute_shard_loads(slot_sizes, scaled_down_map.shard_of))
    reopened_store = SlotMapStore(spark, str(tmp_path / "maps"), slots=8)
    assert (reopened_store.slots, reopened_store.read(0), reopened_store.latest()) == (
        maps.slots,
        initial_map,
        scaled_down_map,
    )
    with pytest.raises(ValueError):
        maps.rebalance(slot_sizes, 0)


def test_oversized_document_gets_dedicated_shard(spark, maps):
    docs_df = documents(spark, enumerate(["x" * 2_000_000, *["short"] * 60]))
    shards = [row.shard for row in sorted(plan_shards(docs_df, maps, 4).collect())]
    assert shards.count(shards[0]) == 1 and len(set(shards)) == 4


def test_empty_input_produces_no_rows_and_balanced_slot_map(spark, maps):
    assert plan_shards(documents(spark, []), maps, 16).collect() == []
    assert set(Counter(maps.latest().shard_of).values()) == {maps.slots // 16}
