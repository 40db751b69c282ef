import random

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from wagecurve.operators import ordered
from wagecurve.operators.lineage import resolve_id_lineage
from wagecurve.schema import SALARY_CHANGES_SCHEMA


@pytest.fixture(scope="module")
def rows():
    """Return rows with two hot keys, several rare keys, extreme sort values and long null runs."""
    rng = random.Random(4)
    positions = [-(2**63), 2**63 - 1, *rng.sample(range(-1000, 1000), 400)]
    keys = ["hot"] * 20 + [None] * 8 + ["a", "b", "c"]
    return [
        (rng.choice(keys), pos, rng.choice([None] * 20 + [pos % 97]))
        for pos in positions
    ]


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame(rows, "key string, at long, value long")


def filter_values_for_key(rows, key, predicate) -> list[int]:
    matches = sorted(
        (pos, value)
        for row_key, pos, value in rows
        if row_key == key and value is not None
    )
    return [value for pos, value in matches if predicate(pos)]


def test_running_sums(table, rows):
    prefixes = [
        (key, pos, filter_values_for_key(rows, key, pos.__ge__)) for key, pos, _ in rows
    ]
    expected = [
        (key, pos, sum(values) if values else None) for key, pos, values in prefixes
    ]
    assert_same_rows(ordered.running_sums(table, ["key"], "at", ["value"]), expected)


def test_rank_values(table, rows):
    expected = [
        (
            key,
            pos,
            value or 0,
            sum(filter_values_for_key(rows, key, pos.__gt__)),
            sum(filter_values_for_key(rows, key, str)),
        )
        for key, pos, value in rows
    ]
    assert_same_rows(
        ordered.rank_values(table.fillna(0), ["key"], "at", "value"), expected
    )


def test_last_before(table, rows):
    expected = [
        (key, pos, [None, *filter_values_for_key(rows, key, pos.__gt__)][-1])
        for key, pos, _ in rows
    ]
    assert_same_rows(
        ordered.last_before(table, ["key"], "at", value=F.col("value")), expected
    )


def test_first_after(table, rows):
    expected = [
        (key, pos, [*filter_values_for_key(rows, key, pos.__lt__), None][0])
        for key, pos, _ in rows
    ]
    assert_same_rows(
        ordered.first_after(table, ["key"], "at", value=F.col("value")), expected
    )


def test_lineage_resolves_long_chain_with_reused_ids(spark):
    hops = 70
    changes = [
        {"seq": seq, "old_id": seq % 3, "new_id": (seq + 1) % 3} for seq in range(hops)
    ]
    changes.append({"seq": hops, "old_id": hops % 3})
    expected = [
        (seq, seq % 3, (seq + 1) % 3, hops % 3, hops - seq, True) for seq in range(hops)
    ]
    assert_same_rows(
        resolve_id_lineage(spark.createDataFrame(changes, SALARY_CHANGES_SCHEMA)),
        expected,
    )
