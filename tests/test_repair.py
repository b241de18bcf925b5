import math

from reeltally.jobs.maintain import open_totals_view
from reeltally.jobs.repair import withdraw_ratings
from reeltally.operators.reconcile import compare_totals
from reeltally.operators.totals import movie_totals
from reeltally.plans.stores import retract_ratings
from reeltally.sources import schemas
from tests import samples
from tests.support import collect_tuples

RATINGS = [
    (0, 1, 0.0),
    (1, 1, 10.0),
    (2, 1, math.nan),
    (3, 1, 1e300),
    (4, 2, -math.inf),
    (5, 3, 7.0),
    (6, 3, None),
    (7, None, 99.0),
]


def test_retracting_out_of_range_ratings_corrects_totals(spark, tmp_path):
    data_dir = samples.write_tables(
        tmp_path, ratings=RATINGS, movies=[(1, "One"), (2, "Two")]
    )
    assert collect_tuples(retract_ratings(spark, data_dir)) == [
        (1, 2, "corrected", 2, 10.0, 5.0, "One"),
        (2, 1, "deleted", None, None, None, None),
        (3, 0, "kept", 1, 7.0, 7.0, None),
    ]


def test_retractions_are_idempotent_and_cumulative(spark, tmp_path):
    ratings_df = samples.make_df(spark, schemas.RATINGS, RATINGS)
    view = open_totals_view(spark, tmp_path)
    view.replace(
        0,
        movie_totals(
            ratings_df, samples.make_df(spark, schemas.CATALOGUE, [(1, "One")])
        ),
    )
    for seqs in ([3, 4], [2, 2, 99], [4, 3]):
        withdraw_ratings(
            view, ratings_df, samples.make_df(spark, "seq BIGINT", [(n,) for n in seqs])
        )
    assert collect_tuples(view.read()) == [
        (1, 2, 10.0, 5.0, "One"),
        (3, 1, 7.0, 7.0, None),
    ]


def test_sums_match_within_tolerance_or_on_same_non_finite_value(spark):
    sums = [
        (1.0, 1.0009),
        (math.nan,) * 2,
        (math.inf,) * 2,
        (math.inf, -math.inf),
        (math.nan, 1.0),
    ]
    stored_df = samples.make_df(
        spark, schemas.TOTALS, [(n, 1, s) for n, (s, _) in enumerate(sums)]
    )
    schema = "movie_id BIGINT, true_count BIGINT, true_sum DOUBLE, pending_count BIGINT"
    reference_df = samples.make_df(
        spark, schema, [(n, 1, s, 0) for n, (_, s) in enumerate(sums)]
    )
    statuses = collect_tuples(
        compare_totals(stored_df, reference_df), "movie_id", "status"
    )
    assert statuses == list(enumerate(["ok", "ok", "ok", "wrong", "wrong"]))
