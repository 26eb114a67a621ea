"""Shards of nearly equal bytes with gapless places."""

import random
import zlib
from collections import defaultdict

import pytest

from tallyflow.llm.sharding import balanced_shards


def _rows(spark, rows, shards):
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, shard int")
    return balanced_shards(docs, shards).collect()


@pytest.mark.parametrize("shards", [1, 7, 40])
def test_sizes_are_near_equal_with_a_group_of_a_third_of_all_rows(spark, shards):
    rng = random.Random(3)
    rows = [(k, "the same text" if k % 3 == 0 else "é" * rng.randint(0, 60)) for k in range(6000)]
    found = _rows(spark, rows, shards)
    texts = dict(rows)
    places, sizes = defaultdict(list), defaultdict(int)
    for row in found:
        data = texts[row["doc_id"]].encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 16, zlib.crc32(data))
        places[row["shard"]].append(row["slot"])
        sizes[row["shard"]] += row["size"]
    assert sorted(row["doc_id"] for row in found) == list(range(6000))
    assert sorted(places) == list(range(shards))
    assert all(sorted(slots) == list(range(len(slots))) for slots in places.values())
    assert max(sizes.values()) <= 1.03 * sum(sizes.values()) / shards


def test_odd_rows_all_get_a_place(spark):
    rows = [(None, None), (1, None), (1, None), (2, ""), (3, "x" * 100_000), (None, "y")]
    found = _rows(spark, rows, 3)
    assert len(found) == len(rows)
    assert len({(row["shard"], row["slot"]) for row in found}) == len(rows)


def test_empty_table(spark):
    assert _rows(spark, [], 4) == []
