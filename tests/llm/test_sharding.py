import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col

from mastmeter.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    make_documents_df,
    with_clashing_columns,
)
from tests.support import assert_rows, make_df, rows


def test_shards_are_contiguous_and_balanced_within_one_row(spark):
    rng = random.Random(1)
    docs = [
        (doc_id, "é" * int(rng.paretovariate(2) * 20))
        for doc_id in rng.sample(range(10**12), 3000)
    ]
    actual = sorted(rows(assign_shards(make_documents_df(spark, docs), 7)))
    counts, sizes = Counter(), Counter()
    for _, text, shard, slot in actual:
        assert slot == counts[shard] and shard >= max(counts, default=0)
        counts[shard] += 1
        sizes[shard] += len(text.encode()) + 1
    max_row_size = max(len(text.encode()) + 1 for _, text in docs)
    assert sorted(sizes) == list(range(7))
    assert all(abs(size - sizes.total() / 7) <= max_row_size for size in sizes.values())


def test_assigns_shard_by_row_midpoint(spark):
    weighted_df = make_df(
        spark,
        "doc_id long, weight long",
        [(1, 3), (2, None), (3, 2), (4, -5), (5, 2**60), (6, 1)],
    )
    sharded_df = assign_shards(weighted_df, 4, col("weight")).drop("weight")
    assert_rows(
        sharded_df, [(1, 0, 0), (2, 0, 1), (3, 0, 2), (4, 0, 3), (5, 2, 0), (6, 3, 0)]
    )


def test_assigns_unique_slots_to_edge_case_rows_and_preserves_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark, [(None, None), (1, ""), (1, ""), (1, None), (2, "abc")]
        )
    )
    sharded_df = assign_shards(docs_df, 4)
    assert sorted(sharded_df.columns) == sorted(
        ["doc_id", "text", *CONFLICTING_COLUMN_NAMES]
    )
    assert_rows(
        sharded_df.select("doc_id", "shard", "slot"),
        [(None, 0, 0), (1, 0, 1), (1, 1, 0), (1, 1, 1), (2, 3, 0)],
    )
    assert_rows(sharded_df.select("size", "row").distinct(), [("size", "row")])


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()


def test_written_shards_are_sorted_by_doc_id(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(doc_id, "x" * 1_000_000) for doc_id in reversed(range(12))]
    )
    write_shards(docs_df, str(tmp_path / "shards"), 3)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        stored_ids = [
            doc_id
            for path in files
            for doc_id in pq.read_table(path)["doc_id"].to_pylist()
        ]
        assert stored_ids == list(range(4 * shard, 4 * shard + 4))
