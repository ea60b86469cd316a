import random
from collections import Counter

import pytest

from casemart.llm import repeated_hashes as module
from casemart.llm.repeated_hashes import find_duplicate_hashes
from tests.comparing import get_query_plan


@pytest.mark.parametrize("slot_size, block_bits", [(1 << 18, 20), (50, 20), (50, 5)])
def test_finds_exactly_the_duplicate_hashes(spark, monkeypatch, slot_size, block_bits):
    monkeypatch.setattr(module, "_BLOCK_BITS", block_bits)
    rng = random.Random(0)
    values = [rng.getrandbits(64) - 2**63 for _ in range(900)]
    values += [
        *values[:40],
        *values[:10],
        *[0, -1, 2**63 - 1, -(2**63), None] * 2,
        *[7] * 2000,
    ]
    rng.shuffle(values)
    df = spark.createDataFrame([(value,) for value in values], "slot long")

    duplicates = find_duplicate_hashes(df, "slot", len(values), slot_size)
    expected = [
        value for value, n in Counter(values).items() if n > 1 and value is not None
    ]
    assert sorted(row.slot for row in duplicates.collect()) == sorted(expected)


def test_packing_limits_shuffle_rows_and_copies_of_hot_keys(spark):
    df = spark.range(0, 50_000, 1, 2).selectExpr(
        "if(id % 50 = 0, xxhash64(id), 7) AS band"
    )
    packs = [row.pack for row in module._pack_hashes_by_slot(df, "band", 4).collect()]
    counts = Counter(value for pack in packs for value in pack)
    assert len(packs) == 2 * 4
    assert counts.pop(7) == 2 * 2
    assert list(counts.values()) == [1] * 1000


def test_empty_input(spark):
    assert find_duplicate_hashes(spark.range(0), "id", 0).isEmpty()


@pytest.mark.parametrize("slot_size, block_bits", [(1 << 18, 20), (40, 7), (2, 4)])
def test_multiple_columns_are_packed_without_exploding_hashes(
    spark, monkeypatch, slot_size, block_bits
):
    monkeypatch.setattr(module, "_BLOCK_BITS", block_bits)
    rng = random.Random(1)
    pool = [rng.getrandbits(64) - 2**63 for _ in range(500)] + [
        0,
        -1,
        2**63 - 1,
        -(2**63),
    ] * 3
    values = [rng.choices(pool, k=3) for _ in range(200)]
    df = spark.createDataFrame(values, "a long, b long, c long").coalesce(2)

    duplicates = find_duplicate_hashes(df, df.columns, 600, slot_size)
    counts = Counter(value for row in values for value in row)
    assert sorted(row.a for row in duplicates.collect()) == sorted(
        v for v in counts if counts[v] > 1
    )
    plan = get_query_plan(module._pack_hashes_by_slot(df, df.columns, 4))
    assert "hashpartitioning(block" in plan and "pmod" not in plan
