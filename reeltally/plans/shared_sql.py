"""DuckDB subqueries shared by the ``_sql`` modules.

They favour clarity over performance, using full-table windows and joins that wouldn't scale.
"""

COUNTED_RATINGS = (
    "(SELECT * FROM ratings WHERE movie_id IS NOT NULL AND rating IS NOT NULL)"
)
FINITE_RATINGS = f"(SELECT * FROM {COUNTED_RATINGS} WHERE isfinite(rating))"
DATED_RATINGS = f"(SELECT * FROM {FINITE_RATINGS} WHERE epoch_us(rated_at) >= 0)"

MEASURES = (
    "count(*) AS rating_count, sum(rating) AS rating_sum, avg(rating) AS rating_average"
)
RUNNING_MEASURES = """count(*) OVER so_far AS rating_count, sum(rating) OVER so_far AS rating_sum,
    avg(rating) OVER so_far AS rating_average"""
ARRIVAL_ORDER_BY = "appended_at, partition_id, record_offset"

MOVIE_TOTALS = f"""(
    SELECT movie_id, {MEASURES}, movie_name
    FROM {COUNTED_RATINGS} LEFT JOIN movies USING (movie_id) GROUP BY ALL)"""


def window_start_sql(time_expr: str, window_seconds: int = 20) -> str:
    """Return SQL for the epoch-aligned window start of a timestamp from 1970 onwards."""
    return f"make_timestamp(epoch_us({time_expr}) // {window_seconds}000000 * {window_seconds}000000)"


def key_hex(id_expr: str) -> str:
    """Return SQL that hex-encodes an id as an 8-byte record key."""
    return f"lpad(hex({id_expr}), 16, '0')"


# Decode the record value as UTF-8. Non-ASCII bytes outside any UTF-8 sequence are replaced in its hex form.
_VALUE_TEXT = """coalesce(try(decode(record_value)), decode(unhex(array_to_string(list_transform(
    regexp_extract_all(hex(record_value), '(C[2-F]|D.|E.[89AB].|F[0-4][89AB].[89AB].)[89AB].|..'),
    lambda unit: if(length(unit) = 2 AND unit >= '80', 'EFBFBD', unit)), '')), 'replace'))"""


def _parsed_records_sql(table: str) -> str:
    """Return SQL for deduplicated records with ``key_id`` and ``doc`` (null unless a strict JSON object)."""
    return rf"""(
    SELECT *,
        coalesce(trim(body) = 'null', true) AS is_empty,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]')
            THEN body END AS doc,
        CASE WHEN octet_length(record_key) = 8 THEN record_key::BIT::BIGINT END AS key_id
    FROM (SELECT DISTINCT *, {_VALUE_TEXT} AS body FROM {table}))"""


_NUMBER_REGEX = r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?"


def _integer_field_sql(field: str) -> str:
    text_expr = f"(doc ->> '{field}')"
    return f"""CASE WHEN regexp_full_match({text_expr}, '{_NUMBER_REGEX}')
        THEN try_cast(trunc(try_cast({text_expr} AS DECIMAL(38, 12))) AS BIGINT) END"""


def _double_field_sql(field: str) -> str:
    text_expr = f"(doc ->> '{field}')"
    return f"""CASE WHEN regexp_full_match({text_expr}, '{_NUMBER_REGEX}|NaN|-?Infinity')
        THEN try_cast({text_expr} AS DOUBLE) END"""


def _time(field: str) -> str:
    text_expr = f"(doc ->> '{field}')"
    return rf"""CASE
        WHEN regexp_full_match({text_expr}, '-?\d{{1,14}}') THEN epoch_ms(try_cast({text_expr} AS BIGINT))
        WHEN regexp_full_match({text_expr}, '\d\d-\d\d-\d{{4}} \d\d:\d\d:\d\d')
            THEN try_strptime(replace({text_expr}, ' 12:', ' 00:'), '%d-%m-%Y %H:%M:%S') END"""


def _cast_failed_sql(field: str, column: str) -> str:
    return f"((doc ->> '{field}') != '' AND {column} IS NULL)"


def _is_nested_sql(field: str) -> str:
    return f"json_type(doc, '{field}') IN ('OBJECT', 'ARRAY')"


DECODED_RECORDS = f"""(
    SELECT *, NOT is_empty AND problem IS NULL AS well_formed FROM (
        SELECT *, CASE
            WHEN is_empty THEN NULL
            WHEN doc IS NULL THEN 'not_json_object'
            WHEN {_cast_failed_sql("movieId", "movie_id")} THEN 'bad_movie_id'
            WHEN {_cast_failed_sql("rating", "rating")} THEN 'bad_rating'
            WHEN {_is_nested_sql("movie")} THEN 'bad_movie'
            WHEN {_cast_failed_sql("time", "rated_at")} THEN 'bad_time' END AS problem
        FROM (
            SELECT *, {_integer_field_sql("movieId")} AS movie_id, {_double_field_sql("rating")} AS rating,
                doc ->> 'movie' AS movie, {_time("time")} AS rated_at
            FROM {_parsed_records_sql("rating_records")})))"""

TIMED_RECORDS = f"""(
    SELECT *, coalesce(rated_at, max(rated_at) FILTER (well_formed)
        OVER (PARTITION BY partition_id ORDER BY record_offset)) AS event_time
    FROM {DECODED_RECORDS})"""

IS_ACCEPTED = (
    "movie_id IS NOT NULL AND rating IS NOT NULL AND epoch_us(event_time) >= 0"
)
ACCEPTED_RECORDS = (
    f"(SELECT * FROM {TIMED_RECORDS} WHERE well_formed AND {IS_ACCEPTED})"
)

ACCEPTED_RATINGS = f"""(
    SELECT * FROM (
        SELECT *, coalesce(rated_at, max(rated_at) OVER (ORDER BY seq)) AS event_time FROM ratings)
    WHERE {IS_ACCEPTED})"""


def windowed_updates_sql(accepted_sql: str, order_by: str) -> str:
    """Return SQL that adds update time, stream time, window and final stream time to accepted rows."""
    return f"""(
    SELECT *, {window_start_sql("update_time")} AS window_start,
        stream_time >= window_start + INTERVAL 24 HOURS AS late,
        final_time >= window_start + INTERVAL 24 HOURS AS closed
    FROM (
        SELECT *, max(event_time) OVER (PARTITION BY movie_id ORDER BY {order_by}) AS update_time,
            max(event_time) OVER (ORDER BY {order_by}) AS stream_time,
            max(event_time) OVER () AS final_time
        FROM {accepted_sql}))"""


STORE_CHANGES = f"""(
    SELECT {ARRIVAL_ORDER_BY}, key_id AS movie_id, is_empty AS deleted,
        coalesce(n, 0) AS rating_count, coalesce(total, 0) AS rating_sum,
        coalesce(mean, 0) AS rating_average, coalesce(doc ->> 'movieName', '') AS movie_name
    FROM (
        SELECT *, {_integer_field_sql("movieId")} AS id, {_integer_field_sql("count")} AS n,
            {_double_field_sql("sum")} AS total, {_double_field_sql("average")} AS mean
        FROM {_parsed_records_sql("store_records")})
    WHERE key_id IS NOT NULL AND (is_empty OR doc IS NOT NULL) AND (
        {_cast_failed_sql("movieId", "id")} OR {_cast_failed_sql("count", "n")} OR {_cast_failed_sql("sum", "total")}
        OR {_cast_failed_sql("average", "mean")} OR {_is_nested_sql("movieName")}) IS NOT TRUE)"""

LATEST_CHANGES = f"""(
    SELECT * FROM {STORE_CHANGES}
    QUALIFY lead(true) OVER (PARTITION BY movie_id ORDER BY {ARRIVAL_ORDER_BY}) IS NULL)"""

UPSERTED_TOTALS = f"""(
    SELECT *, 'kept' AS outcome FROM saved_totals ANTI JOIN {LATEST_CHANGES} USING (movie_id)
    UNION ALL
    SELECT movie_id, rating_count, rating_sum, rating_average, movie_name,
        if(movie_id IN (SELECT movie_id FROM saved_totals), 'updated', 'inserted')
    FROM {LATEST_CHANGES} WHERE NOT deleted)"""


def merged_totals_sql(stored_totals_sql: str) -> str:
    """Return SQL that merges all ratings into the stored totals."""
    return f"""(
    SELECT movie_id, n AS rating_count, total AS rating_sum,
        if(n > 0, total / n, 0) AS rating_average, name AS movie_name, added_count
    FROM (
        SELECT movie_id, coalesce(added.rating_count, 0) AS added_count,
            coalesce(kept.rating_count, 0) + added_count AS n,
            coalesce(kept.rating_sum, 0) + coalesce(added.rating_sum, 0) AS total,
            if(added_count > 0, added.movie_name, kept.movie_name) AS name
        FROM {stored_totals_sql} AS kept FULL JOIN {MOVIE_TOTALS} AS added USING (movie_id)))"""
