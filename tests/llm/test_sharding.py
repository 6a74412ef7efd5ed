"""Test shard assignments against a sequential prefix sum."""

import random
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from chromaloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text
from tests.support import rows, session_settings


@pytest.mark.parametrize("partitions", [1, 13])
def test_shards_are_contiguous_and_balanced_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(9)
    texts = EDGE_CASE_TEXTS[:7] + [
        random_text(rng, rng.randrange(80)) for _ in range(400)
    ]
    records = sorted(zip(rng.sample(range(-(2**62), 2**62 - 1), len(texts)), texts))
    with session_settings(spark, partitions=partitions):
        manifest = rows(assign_shards(documents(spark, records), 7))

    contents = [(text or "").encode() for _, text in records]
    total_bytes = sum(len(content) + 8 for content in contents)
    offset = 0
    shard_counts = Counter()
    expected = []
    for (doc_id, _), content in zip(records, contents):
        size = len(content) + 8
        shard = (2 * offset + size) * 7 // (2 * total_bytes)
        expected.append((doc_id, size, zlib.crc32(content), shard, shard_counts[shard]))
        offset, shard_counts[shard] = offset + size, shard_counts[shard] + 1
    assert manifest == expected
    max_size = max(row[1] for row in manifest)
    assert all(
        abs(sum(row[1] for row in manifest if row[3] == n) - total_bytes / 7)
        <= max_size
        for n in range(7)
    )


def test_written_shards_match_manifest_with_duplicates_and_oversized_document(
    spark, tmp_path
):
    records = [
        (None, "no id"),
        *[(1, "x" * 50)] * 3,
        (2, "y" * 900),
        (3, None),
        *((i, "z" * 40) for i in range(4, 9)),
    ]
    manifest_df = write_shards(documents(spark, records), f"{tmp_path}/out", 12)
    assignments = rows(manifest_df, "shard", "slot", "doc_id")
    assert [row[2] for row in assignments] == [doc_id for doc_id, _ in records]
    assert assignments[:5] == [(0, 0, None), (0, 1, 1), (0, 2, 1), (0, 3, 1), (5, 0, 2)]
    for shard in range(12):
        part_files = sorted(tmp_path.glob(f"out/shard={shard}/part-*"))
        written_ids = [
            doc_id
            for path in part_files
            for doc_id in pq.ParquetFile(path).read()["doc_id"].to_pylist()
        ]
        assert written_ids == [
            doc_id
            for assigned_shard, _, doc_id in assignments
            if assigned_shard == shard
        ]


def test_empty_input_yields_empty_manifest(spark, tmp_path):
    assert rows(write_shards(documents(spark, []), f"{tmp_path}/out", 3)) == []
