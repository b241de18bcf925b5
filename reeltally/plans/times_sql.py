"""DuckDB reference queries for ``plans.times``."""

from reeltally.plans.shared_sql import (
    ACCEPTED_RATINGS,
    COUNTED_RATINGS,
    DECODED_RECORDS,
    TIMED_RECORDS,
    window_start_sql,
    windowed_updates_sql,
)

_UPDATES = windowed_updates_sql(ACCEPTED_RATINGS, "seq")

EVENT_TIME = f"""
SELECT partition_id, record_offset, epoch_us(event_time) // 1000 AS event_millis,
    if(rated_at IS NULL, 'partition', 'payload') AS time_source
FROM {TIMED_RECORDS} WHERE well_formed AND epoch_us(event_time) >= 0
"""

CUSTOM_EVENT_TIME = f"""
SELECT movie_id, {window_start_sql("if(trusted, rated_at, received_at)")} AS window_start,
    count(*) AS rating_count, count(*) FILTER (trusted IS NOT TRUE) AS replaced_count
FROM (
    SELECT *, rated_at BETWEEN received_at - INTERVAL 24 HOURS AND received_at AS trusted
    FROM {COUNTED_RATINGS})
GROUP BY ALL
"""

REPAIR_WIRE_TIME = f"""
SELECT partition_id, record_offset, rated_at,
    contains(doc ->> 'time', ':') AND (doc ->> 'time')[12:13] BETWEEN '01' AND '12'
        AND rated_at + INTERVAL 12 HOURS <= appended_at + INTERVAL 5 MINUTES AS shifted,
    if(shifted, rated_at + INTERVAL 12 HOURS, rated_at) AS repaired_at
FROM {DECODED_RECORDS} WHERE well_formed AND rated_at IS NOT NULL
"""

ARRIVAL_DISORDER = """
SELECT *, row_count / sum(row_count) OVER (PARTITION BY arrival_day) AS day_share
FROM (
    SELECT received_at::DATE AS arrival_day,
        CASE WHEN rated_at IS NULL THEN 'no_time'
            WHEN epoch_us(rated_at) < 0 THEN 'before_1970'
            WHEN highest = rated_at THEN 'in_order'
            WHEN highest < rated_at + INTERVAL 20 SECONDS THEN 'under_20s'
            WHEN highest < rated_at + INTERVAL 1 HOUR THEN 'under_1h'
            WHEN highest < rated_at + INTERVAL 24 HOURS THEN 'under_24h'
            ELSE '24h_or_more' END AS lag_band,
        count(*) AS row_count
    FROM (SELECT *, max(rated_at) OVER (ORDER BY seq) AS highest FROM ratings)
    GROUP BY ALL)
"""

TUMBLING_COUNT = f"""
SELECT movie_id, window_start, window_start + INTERVAL 20 SECONDS AS window_end,
    count(*) FILTER (NOT late) AS update_count, count(*) FILTER (late) AS late_count, closed
FROM {_UPDATES} GROUP BY ALL
"""

LATE_UPDATES = f"""
SELECT seq, movie_id, event_time, update_time, window_start, stream_time FROM {_UPDATES} WHERE late
"""

GRACE_SWEEP = f"""
SELECT grace_seconds, count(*) AS update_count, count(*) FILTER (dropped) AS late_count,
    count(DISTINCT (movie_id, window_start)) FILTER (dropped) AS affected_windows
FROM (
    SELECT *, stream_time >= window_start + to_seconds(20 + grace_seconds) AS dropped
    FROM (SELECT *, unnest([0, 60, 3600, 43200, 86380])::BIGINT AS grace_seconds FROM {_UPDATES}))
GROUP BY ALL
"""

OPEN_WINDOW_LOAD = f"""
WITH lives AS (
    SELECT date_trunc('hour', min(stream_time)) AS born,
        if(closed, date_trunc('hour', window_start + INTERVAL 24 HOURS), NULL) AS ended
    FROM {_UPDATES} WHERE NOT late GROUP BY movie_id, window_start, closed)
SELECT stream_hour,
    (SELECT count(*) FROM lives WHERE born = stream_hour) AS opened_count,
    (SELECT count(*) FROM lives WHERE ended = stream_hour) AS closed_count,
    (SELECT count(*) FROM lives WHERE born <= stream_hour AND (ended <= stream_hour) IS NOT TRUE)
        AS open_count
FROM (SELECT born AS stream_hour FROM lives UNION SELECT ended FROM lives WHERE ended IS NOT NULL)
"""

WINDOW_SHIFT = f"""
SELECT movie_id, window_start,
    coalesce(by_event.n, 0) AS event_count, coalesce(by_update.n, 0) AS update_count
FROM (
    SELECT movie_id, {window_start_sql("event_time")} AS window_start, count(*) AS n
    FROM {ACCEPTED_RATINGS} GROUP BY ALL) AS by_event
FULL JOIN (SELECT movie_id, window_start, count(*) AS n FROM {_UPDATES} GROUP BY ALL) AS by_update
    USING (movie_id, window_start)
WHERE event_count != update_count
"""
