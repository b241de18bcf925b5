"""Validation and fuzzy matching of producer-supplied titles against the catalogue."""

from pyspark.sql import DataFrame

from reeltally.functions.sql import aggregate
from reeltally.functions.text import tidy_title
from reeltally.operators.joins import salted_join, size_aware_join
from reeltally.sources.folders import store

# Edit types in a signature. Positive values give the position of a substituted code point.
_TITLE_IS_LONGER, _NAME_IS_LONGER = -1, -2


def find_mismatched_titles(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Find titles that differ from the catalogue name, flagging case- or spacing-only changes."""
    with_title = ratings.filter("movie_id IS NOT NULL AND movie IS NOT NULL")
    title_counts = store(
        aggregate(
            with_title, ["movie_id", "movie AS sent_title"], "count(*) AS row_count"
        )
    )
    hashed = title_counts.selectExpr("*", "xxhash64(sent_title) AS title_hash")
    joined = salted_join(hashed, catalogue, ["movie_id"], ["title_hash"], "inner")
    is_normalized_match = f"{tidy_title('sent_title')} = {tidy_title('movie_name')}"
    return joined.filter("sent_title != movie_name").selectExpr(
        "movie_id",
        "sent_title",
        "movie_name",
        "row_count",
        f"IF({is_normalized_match}, 'case_or_spacing', 'other_text') AS mismatch",
    )


def recover_ids(ratings: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Recover missing movie ids by matching titles to catalogue names within edit distance 1.

    Both sides are normalized first. An id is assigned only if the closest match is unique.
    """
    missing_ids = ratings.filter("movie_id IS NULL AND rating IS NOT NULL")
    missing_ids = store(
        missing_ids.selectExpr("seq", f"coalesce({tidy_title('movie')}, '') AS text")
    )
    names = aggregate(
        catalogue.selectExpr("movie_id", f"{tidy_title('movie_name')} AS text").filter(
            "text != ''"
        ),
        ["text"],
        "count(*) AS candidates",
        "min(movie_id) AS movie_id",
    )
    titles = missing_ids.select("text").filter("text != ''").distinct()
    titles = store(titles.join(names, "text", "left"))
    exact_matches = titles.filter("candidates IS NOT NULL").selectExpr(
        "*", "0 AS edit_distance"
    )
    fuzzy_matches = _match_by_edit_distance(
        titles.filter("candidates IS NULL").select("text"), names
    )
    matches = store(
        exact_matches.unionByName(fuzzy_matches.selectExpr("*", "1 AS edit_distance"))
    )
    return salted_join(missing_ids, matches, ["text"], ["seq"], "left").selectExpr(
        "seq",
        "edit_distance",
        "coalesce(candidates, 0) AS candidate_count",
        "IF(candidates = 1, movie_id, NULL) AS matched_movie_id",
    )


def _match_by_edit_distance(titles: DataFrame, names: DataFrame) -> DataFrame:
    """Return the count and lowest id of movies at edit distance 1 from each unmatched title.

    Titles must have no exact match. A title and name one edit apart share exactly one signature.
    Names are aggregated by signature before the join, which avoids pairwise comparison.
    """
    name_signatures = aggregate(
        _build_edit_signatures(
            _filter_candidate_names(names, titles), _NAME_IS_LONGER, _TITLE_IS_LONGER
        ),
        ["edit", "rest"],
        "sum(candidates) AS candidates",
        "min(movie_id) AS movie_id",
    )
    # A title has up to two signatures per character, so use its digest to keep those rows small.
    hashed_titles = titles.selectExpr("text", "unhex(sha2(text, 256)) AS digest")
    title_signatures = _build_edit_signatures(
        hashed_titles, _TITLE_IS_LONGER, _NAME_IS_LONGER
    ).drop("text")
    matches = aggregate(
        title_signatures.join(name_signatures, ["edit", "rest"]),
        ["digest"],
        "sum(candidates) AS candidates",
        "min(movie_id) AS movie_id",
    )
    return hashed_titles.join(matches, "digest").drop("digest")


def _filter_candidate_names(names: DataFrame, titles: DataFrame) -> DataFrame:
    """Keep names that share either half with a title, since one edit leaves one half intact."""
    blocking_keys = """explode(array(
        xxhash64(size, 'head', left(text, size DIV 2)),
        xxhash64(size, 'tail', right(text, size - size DIV 2)))) AS half"""
    candidate_lengths = "explode(sequence(length(text) - 1, length(text) + 1)) AS size"
    title_keys = store(
        titles.selectExpr("text", candidate_lengths)
        .selectExpr(blocking_keys)
        .distinct()
    )
    keyed_names = names.selectExpr("*", "length(text) AS size").selectExpr(
        *names.columns, blocking_keys
    )
    return (
        size_aware_join(keyed_names, title_keys, ["half"], ["movie_id"], "left_semi")
        .drop("half")
        .distinct()
    )


def _build_edit_signatures(
    df: DataFrame, deletion_code: int, insertion_code: int
) -> DataFrame:
    """Build a signature for each single edit: the edit type and a digest of the unchanged text."""
    variants = df.selectExpr(
        "*", "explode(sequence(0, length(text))) AS spot"
    ).selectExpr(
        "*",
        "unhex(sha2(concat(left(text, spot - 1), substr(text, spot + 1)), 256)) AS rest",
    )
    # Deleting any code point in a run of identical ones gives the same text, so emit only one.
    edit_types = f"""CASE WHEN spot = 0 THEN array({insertion_code})
        WHEN substr(text, spot, 1) = substr(text, spot + 1, 1) THEN array(spot)
        ELSE array(spot, {deletion_code}) END"""
    return variants.selectExpr(*df.columns, "rest", f"explode({edit_types}) AS edit")
