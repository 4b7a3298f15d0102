from collections import Counter
from pathlib import Path

import pytest
import xxhash

from plenaria.llm import queries
from plenaria.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_documents_df,
    make_document_rows,
    make_edge_case_rows,
    load_sample_rows,
)
from tests.support import (
    LARGE_SCALE_CONF,
    assert_same_rows,
    get_data_dir,
    settings,
    collect_sorted,
)


def compute_expected_shards(
    sizes: dict[int, int], max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    if len(sizes) < 2 or sum(sizes.values()) <= max_bytes:
        return dict.fromkeys(sizes, f"b{prefix}")
    buckets = {"0": {}, "1": {}}
    for doc_id, size in sizes.items():
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), seed=42
        )
        buckets[f"{digest:064b}"[len(prefix)]][doc_id] = size
    left, right = (
        compute_expected_shards(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return left | right


def test_splits_only_oversized_buckets_recursively(spark):
    sizes = {doc_id: 900 if doc_id % 4 == 0 else doc_id % 7 for doc_id in range(600)}
    docs_df = make_documents_df(
        spark, make_document_rows("x" * size for size in sizes.values())
    )
    expected = compute_expected_shards(sizes, 1000)
    assert max(map(len, expected.values())) > 1 + 12
    with settings(spark, LARGE_SCALE_CONF):
        assert (
            dict(collect_sorted(assign_shards(docs_df, 1000), "doc_id", "shard"))
            == expected
        )


def test_hot_key_is_split_and_only_single_row_shards_exceed_limit(spark):
    rows = (
        make_edge_case_rows()
        + [(5, "é" * 150, "ka", "web")] * 40
        + make_document_rows(["y" * 200] * 30)
    )
    docs_df = make_documents_df(spark, rows).withColumnRenamed("lang", "shard")
    with settings(spark, LARGE_SCALE_CONF):
        sharded_rows = assign_shards(docs_df, 1000).collect()
    assert_same_rows(
        (row[:-1] for row in sharded_rows), docs_df.drop("shard").collect()
    )
    n_rows = Counter(row.shard for row in sharded_rows)
    n_bytes = Counter()
    for row in sharded_rows:
        n_bytes[row.shard] += len((row.text or "").encode())
    assert all(n_bytes[shard] <= 1000 or n_rows[shard] == 1 for shard in n_rows)
    assert len({row.shard for row in sharded_rows if row.doc_id == 5}) == 14


def test_writes_one_file_per_shard(spark, tmp_path):
    docs_df = make_documents_df(spark, make_document_rows(["z" * 100] * 60))
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 1000)
    assert_same_rows(written_df.collect(), assign_shards(docs_df, 1000).collect())
    files_per_shard = Counter(
        file.parent.name for file in Path(tmp_path).rglob("*.parquet")
    )
    assert len(files_per_shard) >= 6 and set(files_per_shard.values()) == {1}


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).count()
        == 0
    )


def test_rejects_non_positive_size_limit(spark):
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, []), 0)


def test_shard_query_returns_every_document(spark):
    actual = collect_sorted(
        queries.build_document_shards(spark, get_data_dir("sf0.001")),
        "doc_id",
        "n_bytes",
    )
    assert actual == sorted(
        (row[0], len(row[1].encode())) for row in load_sample_rows()
    )
