import itertools
import re

import pyarrow.parquet as pq
import pytest

from reeltally.operators.titles import recover_ids
from reeltally.sources.schemas import CATALOGUE, RATINGS
from tests import samples
from tests.support import assert_same_rows, collect_rows


def _normalize_title(text: str | None) -> str:
    return re.sub(" +", " ", (text or "").lower()).strip(" ")


def _is_one_edit_apart(first: str, second: str) -> bool:
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def _match_titles_brute_force(ratings: list[dict], movies: list[dict]):
    names = [
        (movie["movie_id"], _normalize_title(movie["movie_name"])) for movie in movies
    ]
    for row in ratings:
        if row["movie_id"] is not None or row["rating"] is None:
            continue
        title = _normalize_title(row["movie"])
        candidates = [(movie_id, name) for movie_id, name in names if name and title]
        exact_matches = [movie_id for movie_id, name in candidates if name == title]
        matches = exact_matches or [
            movie_id for movie_id, name in candidates if _is_one_edit_apart(name, title)
        ]
        yield dict(
            seq=row["seq"],
            edit_distance=int(not exact_matches) if matches else None,
            candidate_count=len(matches),
            matched_movie_id=matches[0] if len(matches) == 1 else None,
        )


def _build_dense_tables():
    """Build ratings and movies from all short strings over three code points.

    The small alphabet produces many repeated characters and near-duplicate titles.
    """
    words = [
        "".join(w) for size in range(6) for w in itertools.product("aB🎞", repeat=size)
    ]
    long_name = "ab" * 300
    names = [*words[2::11], *words[2::33], long_name, None, "  ", "ΟΔΟΣ"]
    titles = [
        *words,
        long_name[1:],
        long_name + "cc",
        None,
        " A  b ",
        "οδος",
        *["aaab"] * 200,
    ]
    return (
        [
            dict(seq=i, movie_id=None, rating=1.0, movie=title)
            for i, title in enumerate(titles)
        ],
        [dict(movie_id=i, movie_name=name) for i, name in enumerate(names)],
    )


@pytest.mark.parametrize("source", ["dense", "stored"])
def test_recovered_ids_match_brute_force(spark, test_data, tiny_pieces, source):
    if source == "dense":
        ratings, movies = _build_dense_tables()
    else:
        paths = (
            test_data / "sf0.01" / f"{name}.parquet" for name in ("ratings", "movies")
        )
        ratings, movies = (pq.read_table(path).to_pylist() for path in paths)
    catalogue_df = samples.make_df(spark, CATALOGUE, movies)
    result_df = recover_ids(samples.make_df(spark, RATINGS, ratings), catalogue_df)
    assert_same_rows(
        collect_rows(result_df), _match_titles_brute_force(ratings, movies)
    )
