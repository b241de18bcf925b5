import math
import random

import pytest

from reeltally.operators import joins
from reeltally.operators.pieces import (
    MAX_CHUNKS,
    CHUNK_COLUMN,
    Last,
    Max,
    Min,
    Pieces,
    Sum,
    running,
)
from tests import samples
from tests.support import assert_same_rows, collect_rows

SCHEMA = "key STRING, at TIMESTAMP, seq BIGINT, value DOUBLE"


@pytest.fixture(scope="module")
def skewed():
    """Return skewed rows where about half share a key and about half share a timestamp."""
    rng = random.Random(3)
    return [
        dict(
            key=rng.choice(["hot", str(rng.randrange(30))]),
            at=samples.at(rng.choice([5e-6, rng.randrange(40) * 1e-6])),
            seq=seq * 10**15,
            value=rng.choice([None, None, rng.uniform(-5, 5)]),
        )
        for seq in rng.sample(range(-900, 900), 600)
    ]


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_sequential_reference(
    spark, skewed, tiny_pieces, keys
):
    expected, values_by_key = [], {}
    for row in sorted(skewed, key=lambda row: (row["at"], row["seq"])):
        values = values_by_key.setdefault(row["key"] if keys else None, [])
        previous_value, previous_total = (
            (values[-1], sum(values)) if values else (None, None)
        )
        values += [] if row["value"] is None else [row["value"]]
        min_max = dict(high=max(values, default=None), low=min(values, default=None))
        total = sum(values) if values else None
        expected.append(
            row
            | min_max
            | dict(total=total, before=previous_total, previous=previous_value)
        )
    result_df = running(
        samples.make_df(spark, SCHEMA, skewed),
        keys,
        ["at", "seq"],
        total=Sum("value"),
        before=Sum("value", exclusive=True),
        high=Max("value"),
        low=Min("value"),
        previous=Last("value", exclusive=True),
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_non_finite_sums_propagate_across_chunks(spark, tiny_pieces):
    values = [1.0] * 20 + [math.inf] + [1.0] * 20 + [-math.inf] + [1.0] * 20
    df = samples.make_df(spark, "seq BIGINT, value DOUBLE", list(enumerate(values)))
    expected = [dict(seq=i, total=sum(values[: i + 1])) for i in range(len(values))]
    result_df = running(df, [], ["seq"], total=Sum("value"))
    assert_same_rows(collect_rows(result_df.drop("value")), expected)


def test_hot_key_is_split_across_chunks(spark):
    row_count = 900_000
    df = spark.range(row_count).selectExpr(
        "IF(id % 3 = 0, -1, id % 5000) AS key", "id * id AS seq"
    )
    chunk_plan = Pieces.plan(df, ["key"], ["seq"], count=32)
    chunk_sizes_df = chunk_plan.label(df).groupBy("key", CHUNK_COLUMN).count()
    assert chunk_sizes_df.selectExpr("max(count)").first()[0] < row_count / 10
    assert {boundary["key"] for boundary in chunk_plan.cuts} == {-1}


def test_chunk_count_is_capped_and_plan_runs_at_limit(spark):
    df = spark.range(200_000).selectExpr("7 AS key", "id AS seq")
    chunk_plan = Pieces.plan(df, ["key"], ["seq"], count=10 * MAX_CHUNKS)
    assert len(chunk_plan.cuts) == MAX_CHUNKS - 1
    numbered_df = chunk_plan.running(chunk_plan.label(df), place=Sum("1L"))
    joined_df = chunk_plan.join(
        numbered_df, spark.sql("SELECT 7 AS key, 'seven' AS name")
    )
    assert joined_df.filter("place = seq + 1 AND name = 'seven'").count() == 200_000


def test_uniformly_distributed_keys_are_not_split(spark):
    df = spark.range(400_000).selectExpr("id % 5000 AS key", "id AS seq")
    assert Pieces.plan(df, ["key"], ["seq"]).cuts == ()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_above_broadcast_limit_matches_plain_join(
    spark, skewed, tiny_pieces, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 2)
    df = samples.make_df(spark, SCHEMA, skewed)
    lookup_df = samples.make_df(
        spark, "key STRING, name STRING", [("hot", "a"), ("1", "b"), ("x", "c")]
    )
    result_df = joins.size_aware_join(df, lookup_df, ["key"], ["seq"], how)
    assert_same_rows(
        collect_rows(result_df), collect_rows(df.join(lookup_df, "key", how))
    )


def test_chunk_boundaries_reused_on_subset_give_exact_results(
    spark, skewed, tiny_pieces
):
    df = samples.make_df(spark, SCHEMA, skewed)
    chunk_plan = Pieces.plan(df, ["key"], ["seq"])
    subset_df = df.filter("value > 4")
    expected_df = subset_df.selectExpr(
        "*", "sum(value) OVER (PARTITION BY key ORDER BY seq) AS total"
    )
    result_df = chunk_plan.running(
        chunk_plan.label(subset_df), total=Sum("value")
    ).drop(CHUNK_COLUMN)
    assert_same_rows(collect_rows(result_df), collect_rows(expected_df))
