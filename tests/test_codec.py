"""Test the decoder against a pure-Python reference. All values, including malformed ones, are synthetic."""

import random
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest

from reeltally.functions.keys import key_bytes, key_id
from reeltally.operators.codec import decode_values, encode_value
from reeltally.plans.records import VIEWING_PAYLOAD, typed_records
from reeltally.sources.schemas import RATING_PAYLOAD
from tests import samples, wire_model
from tests.support import assert_same_rows, collect_rows

SCHEMAS = [
    (RATING_PAYLOAD, wire_model.RATING_SCHEMA),
    (VIEWING_PAYLOAD, wire_model.VIEWING_SCHEMA),
]

SCALARS = r"""
    null true false 0 -0 7 -3 1.9 -1.9 1.10 6.5E0 1e2 15e-1 1e-400 1e400 0e400 01 1. .5 +1 NaN
    0.99999999999999999999 9007199254740993.5
    9223372036854775807 9223372036854775808 -9223372036854775808.9
    1704067200000 -85372682 1704067200000.0 253402300799999 253402300800000 -62135596800001
    "" "7" "-1.9" "1e2" "+1" "07" "7,5" "7d" "0x10" "NaN" "nan" "Infinity" "-Infinity" "Inf"
    "null" "true" "1704067200000" "{}" "[1]" "\u007b}" "a\"b\\" "\"7" "7\n" "\q" 'x'
    "é🎞" "\ud83c\udf9e"
    [] [1] ["a",null,2] [[]] {} {"id":7} {"app":"tv","build":4} {"build":"beta"} {"a":1,"a":"2"}
    {"b":1.5,"a":null,"é":""} {"a":"x","a":3} {"app":{}} [1,] {"a":1,} {1:2}
""".split() + [
    f'"{text}"'
    for text in (
        "01-01-2024 01:30:00",
        "01-01-2024 12:30:00",
        "12-12-2024 13:12:12",
        "29-02-2024 00:00:00",
        "10-03-2024 02:30:00",
        "29-02-2023 01:00:00",
        "32-01-2024 01:30:00",
        "01-01-2024 24:00:00",
        "01-01-2024 01:00:60",
        "01-01-0000 01:00:00",
        "01-01-0001 01:00:00",
        "10-10-1582 01:00:00",
        "31-12-9999 23:59:59",
        "1-1-2024 01:30:00",
        "01-01-2024 01:30:00 ",
        " 7",
        "tab\there",
        ',\\"rating\\":1',
    )
]

DOCUMENTS = [
    None,
    b"",
    b" ",
    b"null",
    b" null\n",
    b"nullx",
    b"{}",
    b" { } ",
    b"[]",
    b"7",
    b'"{}"',
]
DOCUMENTS += [
    b'{"movieId":1} x',
    b'{"movieId":1}{"movieId":2}',
    b'{"movieId":1},{"movieId":2}',
    b'{"movieId":1}}',
    b'{},{"guard mark":"edge"}]}',
    b'{}],"items":[{"guard mark":"edge"},{"movieId":1}',
    b'{"guard mark":"edge","broken":"yes"}',
    b'{"movieid":1,"MovieId":2}',
    b'{"movie\\u0049d":3}',
    b'{"previous":{"movieId":2,"rating":1.5},"movieId":5}',
    b'{"movieId":5,"previous":{"movieId":2,"deep":[{"rating":1}]}}',
    b'{"movieId":5,"movieId":null}',
    b'{"movieId":[],"movieId":6}',
    b'{"movie":"caf\xe9 \xff"}',
    b'\xef\xbb\xbf{"movieId":1}',
    b'{"movieId": 1, "rating": 2.5}',
    b"1\n2\n3\n4\n}",
    b'{"review":"' + b'long \\" text ' * 3000 + b'","movieId":8}',
    b'{"tags":[' + b'"x",' * 8000 + b'"y"],"movieId":9}',
]


def _make_values(schema: dict) -> list[bytes | None]:
    rng = random.Random(1)
    single_field_docs = [
        f'{{"{name}":{scalar}}}' for name in [*schema, "other"] for scalar in SCALARS
    ]
    values = DOCUMENTS + [text.encode() for text in single_field_docs]
    valid_fields = [
        text[1:-1]
        for text in single_field_docs
        if wire_model.decode(text.encode(), schema)[0]
    ]
    for _ in range(3000):
        text = (
            "{"
            + rng.choice([",", ",", ", ", " ,\n"]).join(rng.choices(valid_fields, k=4))
            + "}"
        )
        if rng.random() < 0.5 and "\\ud" not in text:
            position = rng.randrange(len(text))
            mutation = rng.choice(["", *'"\\{}[],:1e- '])
            text = text[:position] + mutation + text[position + rng.randrange(2) :]
        values.append(text.encode())
    return values


def _decode(spark, values, schema):
    records_df = samples.make_df(
        spark, "n BIGINT, record_value BINARY", list(enumerate(values))
    )
    return decode_values(records_df, schema)


def _normalize_rows(decoded_df) -> list[dict]:
    rows = sorted(collect_rows(decoded_df), key=lambda row: row["n"])
    for row in rows:
        if row["payload"] and row["payload"].get("aspects"):
            row["payload"]["aspects"].sort()
    return rows


@pytest.mark.parametrize(("schema", "model"), SCHEMAS, ids=["rating", "viewing"])
def test_decoding_matches_reference(spark, schema, model):
    values = _make_values(model)
    rows = _normalize_rows(_decode(spark, values, schema))
    assert len(rows) == len(values)
    for row in rows:
        payload, error = wire_model.decode(row["record_value"], model)
        assert_same_rows([row], [row | {"payload": payload, "problem": error}])


@pytest.mark.parametrize(("schema", "model"), SCHEMAS, ids=["rating", "viewing"])
def test_encoding_with_epoch_millis_round_trips(spark, schema, model):
    decoded_df = _decode(spark, _make_values(model), schema).filter(
        "payload IS NOT NULL"
    )
    value_expr = encode_value(
        "payload", decoded_df.schema["payload"].dataType, time_pattern=None
    )
    round_trip_df = decode_values(
        decoded_df.selectExpr("n", f"{value_expr} AS record_value"), schema
    )
    assert_same_rows(
        *(
            _normalize_rows(df.drop("record_value"))
            for df in (round_trip_df, decoded_df)
        )
    )


def test_decodes_additional_types_and_quoted_field_names(spark):
    schema = (
        "`it's` BOOLEAN, small TINYINT, `a.b` ARRAY<MAP<STRING, STRUCT<at: TIMESTAMP>>>"
    )
    values = [
        b"""{"it's":true,"small":"7.9","a.b":[{"k":{"at":0}},null]}""",
        b'{"small":128}',
    ]
    valid_row, invalid_row = _normalize_rows(_decode(spark, values, schema))
    nested = [[("k", {"at": datetime(1970, 1, 1, tzinfo=UTC)})], None]
    assert valid_row["payload"] == {"it's": True, "small": 7, "a.b": nested}
    assert invalid_row["problem"] == "bad_small"


def test_rejects_type_unsupported_by_json(spark):
    with pytest.raises(TypeError, match="binary"):
        _decode(spark, [b"{}"], "blob BINARY")


def test_keys_are_eight_big_endian_bytes(spark):
    ids = [0, 1, -1, 2**63 - 1, -(2**63), None]
    keys_df = samples.make_df(
        spark, "id BIGINT", [(movie_id,) for movie_id in ids]
    ).selectExpr("id", f"{key_bytes('id')} AS bytes", f"{key_id('bytes')} AS back")
    expected = [
        dict(id=movie_id, bytes=samples.key(movie_id), back=movie_id)
        for movie_id in ids
    ]
    assert_same_rows(collect_rows(keys_df), expected)


def test_typed_records_match_reference(spark, test_data):
    data_dir = test_data / "sf0.01"
    expected = []
    for record in pq.read_table(data_dir / "rating_records.parquet").to_pylist():
        payload, _ = wire_model.decode(
            record["record_value"], wire_model.VIEWING_SCHEMA
        )
        if payload is None:
            continue
        client, aspects = payload["client"] or {}, payload["aspects"]
        expected.append(
            dict(
                partition_id=record["partition_id"],
                record_offset=record["record_offset"],
                movie_id=payload["movieId"],
                client_app=client.get("app"),
                client_build=client.get("build"),
                tags=payload["tags"],
                aspects=aspects
                and [dict(name=name, score=score) for name, score in aspects],
                watched_at=payload["watchedAt"],
            )
        )
    assert_same_rows(collect_rows(typed_records(spark, str(data_dir))), expected)
