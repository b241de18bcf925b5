import random
from dataclasses import replace
from functools import reduce

import pytest

from reeltally.models.scores import (
    count_and_sum_fold,
    damped_score,
    ema_with_streaks_fold,
)
from reeltally.operators import fold as fold_module
from reeltally.operators.fold import Fold, fold_by_key
from reeltally.operators.pieces import MIN_ROWS_SETTING
from tests import samples

SCHEMA = "seq BIGINT, movie_id BIGINT, rating DOUBLE"


def _ratings(size: int, hot_share: float) -> list[tuple]:
    rng = random.Random(5)
    movie_ids = (
        0 if rng.random() < hot_share else rng.randrange(1, 90) for _ in range(size)
    )
    return [
        (seq, movie_id, rng.uniform(5, 10)) for seq, movie_id in enumerate(movie_ids)
    ]


def _reference_fold(rows: list[tuple], fold: Fold) -> dict:
    ratings_by_movie = {}
    for _, movie_id, rating in rows:
        ratings_by_movie.setdefault(movie_id, []).append(rating)
    return {
        movie: reduce(fold.step, values, fold.initial)
        for movie, values in ratings_by_movie.items()
    }


def _run_fold(spark, rows, fold, start=None):
    unordered_df = samples.make_df(
        spark, SCHEMA, random.Random(0).sample(rows, len(rows))
    )
    return fold_by_key(unordered_df, "movie_id", ["seq"], "rating", fold, start)


def _collect_states(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


@pytest.fixture
def passes(setting, monkeypatch):
    """Use chunks of a few thousand rows and return a list with one entry per pass over them."""
    calls, original_fn = [], fold_module._run_pieces
    monkeypatch.setattr(
        fold_module, "_run_pieces", lambda *args: calls.append(1) or original_fn(*args)
    )
    setting(MIN_ROWS_SETTING, 1_000)
    return calls


@pytest.mark.parametrize("fold", [damped_score(), ema_with_streaks_fold()])
def test_hot_key_fold_is_bit_exact_in_one_pass(spark, passes, fold):
    rows = _ratings(120_000, hot_share=0.8)
    assert _collect_states(_run_fold(spark, rows, fold)) == _reference_fold(rows, fold)
    assert len(passes) == 1


@pytest.mark.parametrize(
    ("fold", "needed"), [(count_and_sum_fold(), 1), (damped_score(), 2)]
)
def test_long_constant_run_does_not_need_one_pass_per_chunk(
    spark, passes, fold, needed
):
    rows = [(seq, 0, 10.0 if seq else 3.0) for seq in range(160_000)]
    assert _collect_states(_run_fold(spark, rows, fold)) == _reference_fold(rows, fold)
    assert len(passes) == needed


def test_fold_depending_on_full_history_is_exact(spark, tiny_pieces):
    def step(state, rating):
        return ((state[0] * 31 + int(rating * 1000)) % 1_000_003,)

    checksum_fold = Fold("checksum BIGINT", (17,), step, opening_rows=3)
    rows = _ratings(900, hot_share=0.15)
    assert _collect_states(_run_fold(spark, rows, checksum_fold)) == _reference_fold(
        rows, checksum_fold
    )


def test_fold_resumes_from_previous_state(spark, tiny_pieces):
    fold = replace(ema_with_streaks_fold(gain=0.999999), opening_rows=6)
    rows = _ratings(900, hot_share=0.5)
    previous_df = _run_fold(spark, rows[:400], fold)
    updated_df = _run_fold(spark, rows[400:], fold, start=previous_df)
    assert _collect_states(previous_df) | _collect_states(
        updated_df
    ) == _reference_fold(rows, fold)


def test_damped_score_caps_change_per_rating(spark):
    rows = [(1, 7, 5.0), (2, 7, 6.0), (3, 7, 100.0), (4, None, 1.0)]
    assert _collect_states(_run_fold(spark, rows, damped_score())) == {
        7: (pytest.approx(5.35),)
    }
