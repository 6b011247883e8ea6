"""Offset ranges against plain sets of offsets."""

from __future__ import annotations

import random

import pytest

from tablelog.operators import ranges


def plain(ids: set[tuple[int, int]]) -> set[tuple[int, int, int]]:
    out = set()
    for partition, offset in ids:
        if (partition, offset - 1) not in ids:
            end = offset
            while (partition, end + 1) in ids:
                end += 1
            out.add((partition, offset, end))
    return out


@pytest.fixture()
def blocks(monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK", 16)


def test_ranges_split_merge_and_filter(spark, blocks):
    rng = random.Random(2)
    batches = [[(rng.randrange(2), rng.randrange(150)) for _ in range(90)] for _ in range(4)]
    batches.append([(0, offset) for offset in range(1000, 1100)])
    seen, held = set(), spark.createDataFrame([], "partition int, first_offset bigint, last_offset bigint")
    for batch in batches:
        records = spark.createDataFrame([(p, o, f"v{o}") for p, o in batch], "partition int, offset bigint, value string")
        fresh = ranges.outside_ranges(records, held)
        assert sorted(map(tuple, fresh.collect())) == sorted((p, o, f"v{o}") for p, o in set(batch) - seen)
        seen |= set(batch)
        rows = ranges.merge_ranges(held.union(ranges.offset_ranges(fresh))).collect()
        assert len(rows) == len(plain(seen)) and set(map(tuple, rows)) == plain(seen)
        held = spark.createDataFrame(rows, held.schema)


def test_records_without_an_offset_are_in_no_range(spark):
    records = spark.createDataFrame([(0, None), (None, 3), (0, 5)], "partition int, offset bigint")
    assert [tuple(r) for r in ranges.offset_ranges(records).collect()] == [(0, 5, 5)]
