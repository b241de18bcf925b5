"""Test physical plan properties and run every built-in query against empty tables."""

import re

import pytest

from reeltally.cli import get_builtin_queries
from reeltally.jobs.maintain import merge_ratings, open_totals_view
from reeltally.operators import joins
from reeltally.operators.lookups import lookup_movie_totals
from reeltally.plans import reports, times, totals
from reeltally.sources.folders import Workspace
from reeltally.sources.tables import read_table
from tests import samples


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", get_builtin_queries())
def test_queries_handle_empty_tables_without_leaking_session_state(
    spark, empty_dir, explain, name
):
    original_conf = spark.conf.getAll
    result_df = get_builtin_queries()[name](spark, empty_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", explain(result_df)
    )
    assert result_df.count() == (
        len(times.CANDIDATE_GRACE_SECONDS) if name == "grace_sweep" else 0
    )
    assert not spark.streams.active
    assert spark.conf.getAll == original_conf


def test_totals_read_two_columns_and_shuffle_once(spark, awkward_dir, explain):
    plan = explain(totals.count_sum_average(spark, awkward_dir))
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), IsNotNull(rating)]" in plan
    assert "partial_sum" in plan and plan.count("hashpartitioning") == 1


def test_decoding_runs_once_and_codegen_stays_under_jit_limit(
    spark, awkward_dir, explain
):
    result_df = times.repair_wire_time(spark, awkward_dir).filter("shifted")
    plan = explain(result_df)
    assert plan.count("split(regexp_replace(") == 1 and "Exchange" not in plan
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(result_df, "codegen"))
    assert max(map(int, method_sizes)) < 8000


def test_daily_top_movies_applies_group_limit_before_shuffle(
    spark, awkward_dir, explain
):
    plan = explain(reports.daily_top_movies(spark, awkward_dir), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_lookup_predicate_is_pushed_down_to_every_view_scan(
    spark, awkward_dir, explain, tmp_path
):
    view = open_totals_view(spark, tmp_path)
    ratings_df, movies_df = (
        read_table(spark, awkward_dir, name) for name in ("ratings", "movies")
    )
    for batch_id in range(3):
        merge_ratings(view, batch_id, ratings_df, movies_df)
    pushed_filters = re.findall(
        "PushedFilters: .*", explain(lookup_movie_totals(view.read(), 3))
    )
    assert pushed_filters and all(
        "EqualTo(movie_id,3)" in line for line in pushed_filters
    )


def test_batch_key_filter_applies_only_to_large_tables_with_small_key_sets(
    spark, explain, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 10)
    small_df, large_df = (
        spark.range(size).toDF("movie_id") for size in (100, 10_000_000)
    )
    with Workspace(spark) as workspace:
        few_keys_filter, many_keys_filter = (
            joins.BatchKeyFilter(small_df.limit(size), workspace) for size in (10, 11)
        )
        assert (
            few_keys_filter(small_df) is small_df
            and many_keys_filter(large_df) is large_df
        )
        assert few_keys_filter(
            large_df
        ).count() == 10 and "hashpartitioning" not in explain(few_keys_filter(large_df))
