"""DuckDB reference queries for the ``plans.records`` results that don't depend on JSON formatting."""

from reeltally.plans.shared_sql import DECODED_RECORDS, key_hex

DECODE_RATINGS = f"""
SELECT partition_id, record_offset, key_id, movie_id, rating, movie, rated_at
FROM {DECODED_RECORDS} WHERE well_formed
"""

REJECT_MALFORMED = f"""
SELECT partition_id, record_offset, hex(record_key) AS key_hex,
    octet_length(record_value) AS value_bytes, problem AS reason
FROM {DECODED_RECORDS} WHERE problem IS NOT NULL
"""

REKEY_RECORDS = f"""
SELECT partition_id, record_offset, movie_id, hex(record_key) AS old_key_hex,
    {key_hex("movie_id")} AS new_key_hex,
    CASE WHEN record_key IS NULL THEN 'missing' WHEN key_id IS NULL THEN 'unreadable'
        ELSE 'other_movie' END AS problem
FROM {DECODED_RECORDS}
WHERE well_formed AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND key_id IS DISTINCT FROM movie_id
"""
