"""Repairs for common producer serialization errors in rating records."""

from pyspark.sql import DataFrame

from reeltally.operators.records import decode_ratings
from reeltally.operators.selection import counted
from reeltally.sources.schemas import RECORD_COLUMNS

_ISO_TIME_REGEX = r'"time"\s*:\s*"(\d{4}-\d\d-\d\dT[\d:.]+(?:Z|[+-]\d\d:\d\d))"'

# Maps each error type to the SQL that fixes it in ``text``. Repairs never infer missing data, so
# truncated payloads stay rejected: their last number may have lost digits.
_REPAIRS = {
    "wrapped_in_list": r"regexp_extract(text, r'(?s)\A\s*\[(.*)\]\s*\z')",
    "encoded_twice": """IF(startswith(text, '"'), CAST(try_parse_json(text) AS STRING), NULL)""",
    "single_quotes": r"""IF(contains(text, '"'), NULL, replace(text, '\'', '"'))""",
    "bare_non_finite": r"""regexp_replace(text, r'("rating"\s*:\s*)(NaN|-?Infinity)', '$1"$2"')""",
    "decimal_comma": r"""regexp_replace(text, r'("rating"\s*:\s*"-?\d+),(\d\d?")', '$1.$2')""",
    "iso_time": f"""regexp_replace(text, r'{_ISO_TIME_REGEX}', concat('"time":',
        unix_millis(try_cast(regexp_extract(text, r'{_ISO_TIME_REGEX}') AS TIMESTAMP))))""",
}


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Return corrected records where a single ``repair`` yields a rating with a movie id.

    Every repair is attempted and validated by the strict decoder. The repairs are mutually
    exclusive, so at most one succeeds per record.
    """
    stack_args = ", ".join(
        f"'{name}', {repair_sql}" for name, repair_sql in _REPAIRS.items()
    )
    passthrough_cols = [column for column in RECORD_COLUMNS if column != "record_value"]
    candidates = (
        rejects.selectExpr(
            *passthrough_cols, "make_valid_utf8(CAST(record_value AS STRING)) AS text"
        )
        .selectExpr("*", f"stack({len(_REPAIRS)}, {stack_args}) AS (repair, repaired)")
        .filter("repaired NOT IN (text, '')")
        .selectExpr(
            *passthrough_cols, "CAST(repaired AS BINARY) AS record_value", "repair"
        )
    )
    return counted(decode_ratings(candidates)).select(*RECORD_COLUMNS, "repair")
