"""DuckDB reference queries for ``plans.audits``."""

from reeltally.plans.shared_sql import (
    ARRIVAL_ORDER_BY,
    COUNTED_RATINGS,
    DECODED_RECORDS,
    IS_ACCEPTED,
    TIMED_RECORDS,
)

INGEST_ACCOUNTING = f"""
SELECT partition_id, appended_at::DATE AS arrival_day,
    CASE WHEN is_empty THEN 'empty' WHEN NOT well_formed THEN 'malformed'
        WHEN event_time IS NULL THEN 'no_time' WHEN epoch_us(event_time) < 0 THEN 'negative_time'
        WHEN movie_id IS NULL THEN 'no_movie_id' WHEN rating IS NULL THEN 'no_rating'
        ELSE 'accepted' END AS outcome,
    count(*) AS record_count
FROM {TIMED_RECORDS} GROUP BY ALL
"""

STRICT_STOP_POINTS = f"""
WITH classified AS (
    SELECT partition_id, record_offset,
        CASE WHEN problem IS NOT NULL THEN 'malformed'
            WHEN {IS_ACCEPTED} AND movie_id NOT IN (SELECT movie_id FROM movies)
                THEN 'unlisted_movie' END AS reason
    FROM {TIMED_RECORDS})
SELECT partition_id, count(*) AS record_count, count(reason) AS fatal_count, stop_at AS stop_offset,
    max(reason) FILTER (record_offset = stop_at) AS stop_reason,
    count(*) FILTER (record_offset >= stop_at) AS blocked_count
FROM (
    SELECT *,
        min(record_offset) FILTER (reason IS NOT NULL) OVER (PARTITION BY partition_id) AS stop_at
    FROM classified)
GROUP BY ALL
"""

PARTITION_HEALTH = """
WITH sizes AS (
    SELECT partition_id, count(*) AS record_count, min(record_offset) AS first_offset,
        max(record_offset) AS last_offset, count(*) FILTER (step > 1) AS gap_count,
        coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
        coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
    FROM (
        SELECT *, record_offset
            - lag(record_offset) OVER (PARTITION BY partition_id ORDER BY record_offset) AS step
        FROM rating_records)
    GROUP BY ALL),
top_keys AS (
    SELECT DISTINCT ON (partition_id) partition_id, hex(record_key) AS top_key_hex, count(*) AS n
    FROM rating_records WHERE record_key IS NOT NULL
    GROUP BY partition_id, record_key ORDER BY n DESC, top_key_hex)
SELECT * EXCLUDE (n), coalesce(n, 0) AS top_key_count
FROM sizes LEFT JOIN top_keys USING (partition_id)
"""

RESENT_RECORDS = f"""
SELECT partition_id, record_offset, movie_id,
    first(partition_id) OVER copies AS first_partition_id,
    first(record_offset) OVER copies AS first_offset,
    (epoch_us(appended_at) - epoch_us(first(appended_at) OVER copies)) // 1000 AS gap_millis
FROM {DECODED_RECORDS}
WHERE well_formed AND movie_id IS NOT NULL AND rating IS NOT NULL AND rated_at IS NOT NULL
WINDOW copies AS (PARTITION BY record_value ORDER BY {ARRIVAL_ORDER_BY})
QUALIFY row_number() OVER copies > 1
"""

TITLE_MISMATCHES = """
SELECT movie_id, movie AS sent_title, movie_name, count(*) AS row_count,
    if(trim(regexp_replace(lower(movie), ' +', ' ', 'g'), ' ')
        = trim(regexp_replace(lower(movie_name), ' +', ' ', 'g'), ' '),
        'case_or_spacing', 'other_text') AS mismatch
FROM ratings JOIN movies USING (movie_id) WHERE movie != movie_name GROUP BY ALL
"""

LOOKUP_MISSES = f"""
WITH rated AS (SELECT movie_id, min(received_at) AS since FROM {COUNTED_RATINGS} GROUP BY ALL)
SELECT requested_at::DATE AS request_day, outcome, count(DISTINCT request_id) AS request_count
FROM (
    SELECT *, CASE WHEN movie_id IS NULL THEN 'no_movie_id'
        WHEN since <= requested_at THEN 'hit' WHEN since > requested_at THEN 'not_rated_yet'
        WHEN movie_id IN (SELECT movie_id FROM movies) THEN 'never_rated'
        ELSE 'unknown_movie' END AS outcome
    FROM lookup_requests LEFT JOIN rated USING (movie_id))
GROUP BY ALL
"""
