"""DuckDB reference queries for the final results of ``plans.streams``, treating each stream as a table."""

from reeltally.plans.shared_sql import (
    ACCEPTED_RATINGS,
    ACCEPTED_RECORDS,
    ARRIVAL_ORDER_BY,
    COUNTED_RATINGS,
    DECODED_RECORDS,
    FINITE_RATINGS,
    IS_ACCEPTED,
    MEASURES,
    MOVIE_TOTALS,
    RUNNING_MEASURES,
    UPSERTED_TOTALS,
    key_hex,
    merged_totals_sql,
    window_start_sql,
    windowed_updates_sql,
)
from reeltally.plans.totals_sql import TOPIC_TOTALS

RATING_TOTALS_JOB = TOPIC_TOTALS

RATING_UPDATES_JOB = f"""
SELECT partition_id, record_offset, movie_id, {RUNNING_MEASURES}, movie_name,
    max(event_time) OVER so_far AS update_time
FROM {ACCEPTED_RECORDS} LEFT JOIN movies USING (movie_id)
WINDOW so_far AS (PARTITION BY movie_id ORDER BY {ARRIVAL_ORDER_BY})
"""

CLOSED_WINDOWS_JOB = f"""
SELECT movie_id, window_start, window_start + INTERVAL 20 SECONDS AS window_end,
    count(*) AS update_count
FROM {windowed_updates_sql(ACCEPTED_RECORDS, ARRIVAL_ORDER_BY)} WHERE closed AND NOT late GROUP BY ALL
"""

BACKFILL_THEN_STREAM = f"""
WITH handover AS (
    SELECT partition_id, min(record_offset) AS first_streamed FROM rating_records
    WHERE appended_at::DATE = (SELECT max(appended_at)::DATE FROM rating_records) GROUP BY ALL)
SELECT movie_id, {MEASURES}, movie_name,
    count(*) FILTER (record_offset >= first_streamed) AS streamed_count
FROM {ACCEPTED_RECORDS} LEFT JOIN handover USING (partition_id) LEFT JOIN movies USING (movie_id)
GROUP BY ALL
"""

PUBLISH_AND_TOTAL = f"""
WITH read_back AS (
    SELECT *, date_trunc('second', rated_at) - to_hours(hour(rated_at) // 12 * 12) AS sent_at
    FROM ratings)
SELECT movie_id, {MEASURES}, movie_name, max(event_time) AS update_time
FROM (SELECT *, coalesce(sent_at, max(sent_at) OVER (ORDER BY seq)) AS event_time FROM read_back)
LEFT JOIN movies USING (movie_id) WHERE {IS_ACCEPTED} GROUP BY ALL
"""

STREAM_DEDUP_TOTALS = f"""
SELECT movie_id, count(*) FILTER (NOT retry) AS rating_count,
    sum(rating) FILTER (NOT retry) AS rating_sum, avg(rating) FILTER (NOT retry) AS rating_average,
    movie_name, count(*) FILTER (retry) AS retry_count
FROM (
    SELECT *, (rated_at IS NOT NULL AND appended_at - INTERVAL 60 SECONDS
        <= lag(appended_at) OVER (PARTITION BY record_value ORDER BY {ARRIVAL_ORDER_BY})) IS TRUE AS retry
    FROM {DECODED_RECORDS} WHERE well_formed AND movie_id IS NOT NULL AND rating IS NOT NULL)
LEFT JOIN movies USING (movie_id) GROUP BY ALL
"""

VIEW_SCAN = f"SELECT * FROM {MOVIE_TOTALS}"

RESTORE_AND_CONTINUE = (
    f"SELECT * EXCLUDE (added_count) FROM {merged_totals_sql(UPSERTED_TOTALS)}"
)

STREAM_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY rating_count DESC, movie_id) AS place
FROM {MOVIE_TOTALS} QUALIFY place <= 20
"""

STREAM_FOLD_BY_KEY = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY seq) AS n FROM {FINITE_RATINGS})
SELECT movie_id, count(*) AS rating_count,
    list_reduce(list(rating ORDER BY seq), lambda level, given: 0.9 * level + 0.1 * given)
        AS smoothed_rating,
    arg_max(streak, seq) AS current_streak, max(streak) AS longest_streak
FROM (
    SELECT *, n - max(if(rating < 8, n, 0)) OVER (PARTITION BY movie_id ORDER BY seq) AS streak
    FROM numbered)
GROUP BY movie_id
"""

RESUME_AFTER_STOP = f"SELECT *, rating_count AS logged_updates FROM {MOVIE_TOTALS}"

STREAM_PUBLISH_AVERAGES = f"""
SELECT *, {key_hex("movie_id")} AS key_hex, rating_count AS record_count FROM {MOVIE_TOTALS}
"""

STREAM_AVERAGE_ALERTS = f"""
SELECT seq, movie_id, if(round(rating_average, 9) >= 7, 'up', 'down') AS direction,
    rating_count, rating_average
FROM (
    SELECT *, {RUNNING_MEASURES} FROM {FINITE_RATINGS}
    WINDOW so_far AS (PARTITION BY movie_id ORDER BY seq))
QUALIFY rating_count >= 11 AND direction != lag(direction) OVER (PARTITION BY movie_id ORDER BY seq)
"""

STREAM_LOOKUPS = f"""
SELECT request_id, movie_id, {MEASURES}, movie_name
FROM (SELECT DISTINCT * FROM lookup_requests) JOIN {COUNTED_RATINGS} USING (movie_id)
LEFT JOIN movies USING (movie_id) WHERE received_at <= requested_at GROUP BY ALL
"""

STREAM_WINDOW_AVERAGES = f"""
SELECT movie_id, {window_start_sql("event_time")} AS window_start,
    {window_start_sql("event_time")} + INTERVAL 20 SECONDS AS window_end, {MEASURES}
FROM {ACCEPTED_RATINGS} GROUP BY ALL
"""

STREAM_HOPPING_AVERAGES = f"""
SELECT movie_id, window_start, window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS rating_count, avg(rating) AS rating_average
FROM (
    SELECT *, {window_start_sql("received_at", 900)} - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM {FINITE_RATINGS})
WHERE window_end <= (SELECT max(received_at) FROM {FINITE_RATINGS}) GROUP BY ALL
"""

STREAM_RATING_SESSIONS = f"""
WITH marked AS (
    SELECT *, received_at - INTERVAL 10 MINUTES
        > lag(received_at) OVER (PARTITION BY movie_id ORDER BY received_at) AS paused
    FROM {FINITE_RATINGS})
SELECT movie_id, min(received_at) AS first_at, max(received_at) AS last_at,
    count(*) AS rating_count, avg(rating) AS rating_average
FROM (
    SELECT *, count(*) FILTER (paused) OVER (PARTITION BY movie_id ORDER BY received_at) AS wave
    FROM marked)
GROUP BY movie_id, wave
HAVING last_at + INTERVAL 10 MINUTES < (SELECT max(received_at) FROM {FINITE_RATINGS})
"""
