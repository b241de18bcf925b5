"""DuckDB reference queries for ``plans.totals``."""

from reeltally.plans.shared_sql import (
    ACCEPTED_RATINGS,
    ACCEPTED_RECORDS,
    COUNTED_RATINGS,
    FINITE_RATINGS,
    MEASURES,
    MOVIE_TOTALS,
    RUNNING_MEASURES,
)

COUNT_SUM_AVERAGE = f"SELECT * FROM {MOVIE_TOTALS}"

TOPIC_TOTALS = f"""
SELECT movie_id, {MEASURES}, movie_name
FROM {ACCEPTED_RECORDS} LEFT JOIN movies USING (movie_id) GROUP BY ALL
"""

EVENT_TOTALS = """
SELECT user_id, count(*) AS value_count, sum(value) AS value_sum, avg(value) AS value_average,
    c_name AS user_name
FROM events LEFT JOIN customer ON c_custkey = user_id
WHERE user_id IS NOT NULL AND value IS NOT NULL
GROUP BY ALL
"""

UNKNOWN_KEYS = f"""
SELECT movie_id, count(*) AS rating_count, min(seq) AS first_seq, max(seq) AS last_seq
FROM {COUNTED_RATINGS} ANTI JOIN movies USING (movie_id) GROUP BY ALL
"""

RUNNING_TOTALS = f"""
SELECT seq, movie_id, {RUNNING_MEASURES}, movie_name, event_time,
    max(event_time) OVER so_far AS update_time
FROM {ACCEPTED_RATINGS} LEFT JOIN movies USING (movie_id)
WINDOW so_far AS (PARTITION BY movie_id ORDER BY seq)
"""

FOLD_BY_KEY = f"""
SELECT movie_id, count(*) AS rating_count,
    list_reduce(list(rating ORDER BY seq),
        lambda score, given: score + greatest(-0.25, least(0.25, (given - score) / 10))
    ) AS damped_score,
    max(seq) AS last_seq
FROM {FINITE_RATINGS} GROUP BY movie_id
"""

LOOKUP_AS_OF = f"""
SELECT request_id, asked.movie_id, requested_at, count(rating) AS rating_count,
    avg(rating) AS rating_average, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM lookup_requests) AS asked
LEFT JOIN {COUNTED_RATINGS} AS rated ON rated.movie_id = asked.movie_id AND received_at <= requested_at
GROUP BY ALL
"""
