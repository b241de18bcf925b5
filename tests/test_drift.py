"""Test payload schema drift detection. All records, including malformed ones, are synthetic."""

from reeltally.plans.audits import payload_schema_drift
from tests import samples
from tests.samples import at
from tests.support import collect_tuples

JSON_OBJECTS = [
    b'{"a":{"gone":1},"a":{"b":[1,2.5,"3",[null],{"c":true}]},"a.b":[]}',
    b' {\n"\\u0061" : "1", "A\xff":1e999, "\\ud800":false, "":{} } ',
    b'{"a":{},"movieId":"none"}',
    b"{}",
]
INVALID_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[{}]",
    b"{'a':1}",
    b'{"a":NaN}',
    b'{"a":1} x',
    b'{"a":' * 50_000,
]


def test_counts_each_path_and_type_once_per_valid_json_object(spark, tmp_path):
    records = [
        (0, offset, at(offset), None, value)
        for offset, value in enumerate(JSON_OBJECTS + INVALID_PAYLOADS)
    ]
    drift_df = payload_schema_drift(
        spark, samples.write_tables(tmp_path, rating_records=records)
    )
    offset_by_field = {
        ("$.a.b", "list"): 0,
        ("$.a.b[]", "number"): 0,
        ("$.a.b[]", "string"): 0,
        ("$.a.b[]", "list"): 0,
        ("$.a.b[]", "object"): 0,
        ("$.a.b[][]", "null"): 0,
        ("$.a.b[].c", "boolean"): 0,
        ("$.a", "string"): 1,
        ("$.A�", "number"): 1,
        ("$.�", "boolean"): 1,
        ("$.", "object"): 1,
        ("$.movieId", "string"): 2,
    }
    single_occurrences = [
        (*field, 1, 0.25, at(offset), at(offset))
        for field, offset in offset_by_field.items()
    ]
    assert collect_tuples(drift_df) == sorted(
        [*single_occurrences, ("$.a", "object", 2, 0.5, at(0), at(2))]
    )
