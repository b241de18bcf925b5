"""DuckDB reference queries for ``plans.stores``."""

from reeltally.plans.shared_sql import (
    ARRIVAL_ORDER_BY,
    LATEST_CHANGES,
    MOVIE_TOTALS,
    STORE_CHANGES,
    UPSERTED_TOTALS,
    merged_totals_sql,
)

VIEW_LOOKUP = f"""
SELECT * FROM (SELECT DISTINCT request_id, movie_id FROM lookup_requests)
JOIN {MOVIE_TOTALS} USING (movie_id)
"""

MERGE_TOTALS = f"SELECT * FROM {merged_totals_sql('saved_totals')}"

UPSERT_TOTALS = f"SELECT * FROM {UPSERTED_TOTALS}"

LOAD_TOTALS_RECORDS = f"""
SELECT movie_id, rating_count, rating_sum, rating_average, movie_name, appended_at AS updated_at
FROM {LATEST_CHANGES} WHERE NOT deleted
"""

REFRESH_NAMES = """
SELECT saved.movie_id, rating_count, rating_sum, rating_average,
    if(movies.movie_id IS NULL, saved.movie_name, movies.movie_name) AS movie_name,
    CASE WHEN movies.movie_id IS NULL THEN 'unlisted'
        WHEN movies.movie_name IS DISTINCT FROM saved.movie_name THEN 'renamed'
        ELSE 'same' END AS name_status
FROM saved_totals AS saved LEFT JOIN movies ON movies.movie_id = saved.movie_id
"""

VALIDATE_SAVED_TOTALS = """
SELECT movie_id, 'count_not_positive' AS problem FROM saved_totals WHERE rating_count <= 0
UNION ALL
SELECT movie_id, 'sum_not_finite' FROM saved_totals WHERE NOT isfinite(rating_sum)
UNION ALL
SELECT movie_id, 'average_mismatch' FROM saved_totals
WHERE rating_count > 0 AND isfinite(rating_sum)
    AND (NOT isfinite(rating_average) OR abs(rating_average - rating_sum / rating_count) > 1e-9)
UNION ALL
SELECT movie_id, 'unlisted_movie' FROM saved_totals ANTI JOIN movies USING (movie_id)
UNION ALL
SELECT movie_id, 'stale_name' FROM saved_totals JOIN movies USING (movie_id)
WHERE movies.movie_name IS DISTINCT FROM saved_totals.movie_name
"""

CHANGELOG_CONTINUITY = f"""
SELECT movie_id, count(*) AS version_count, count(*) FILTER (rise = 1) AS steady_count,
    count(*) FILTER (rise > 1) AS jump_count, count(*) FILTER (rise <= 0) AS replay_count,
    coalesce(sum(rise - 1) FILTER (rise > 1), 0)::BIGINT AS missing_updates
FROM (
    SELECT movie_id, deleted, changes.rating_count - coalesce(
        lag(changes.rating_count) OVER (PARTITION BY movie_id ORDER BY {ARRIVAL_ORDER_BY}),
        saved_totals.rating_count, 0) AS rise
    FROM {STORE_CHANGES} AS changes LEFT JOIN saved_totals USING (movie_id))
WHERE NOT deleted GROUP BY ALL
"""
