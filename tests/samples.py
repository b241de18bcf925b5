"""Builders for small test datasets. All titles, ratings and corrupted records are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import schemas
from reeltally.sources.tables import TABLE_SCHEMAS

START = datetime(2024, 2, 20, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
SECONDS_PER_DAY = 86_400
HOT_MOVIE_ID = 3

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_SPECIAL_CHARS_NAME = 'Say "Hi" \\ 100% {}\nTwo'
_NAMES = [
    "Alpha",
    "Beta  Ray",
    None,
    "Hot Stuff",
    "",
    _SPECIAL_CHARS_NAME,
    "Élan 🎞",
    "Alpha",
]
_UNKNOWN_MOVIE_IDS = [-1, 2**63 - 1, -(2**63), 3_000_000_000]


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after START, or None if `seconds` is None."""
    return None if seconds is None else START + timedelta(seconds=seconds)


def key(movie_id: int | None) -> bytes | None:
    return None if movie_id is None else movie_id.to_bytes(8, "big", signed=True)


def make_arrow_table(schema: str, rows: list[dict] | list[tuple]) -> pa.Table:
    """Build an Arrow table from dictionaries or tuples. Columns missing from a row are null."""
    fields = [column.split() for column in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in fields]
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: list) -> str:
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def deliver(source_dir: Path, rows: list, schema: str = schemas.RECORDS) -> None:
    """Atomically add one Parquet file to a streaming source directory."""
    source_dir.mkdir(exist_ok=True)
    staging_path = source_dir / "_arriving"
    pq.write_table(make_arrow_table(schema, rows), staging_path)
    staging_path.rename(source_dir / f"{len(list(source_dir.iterdir()))}.parquet")


def value(**fields) -> bytes:
    """Serialize a record value as JSON, with epoch-millisecond times and quoted non-finite numbers."""

    def encode_field(field_value):
        if isinstance(field_value, datetime):
            return (field_value - EPOCH) // timedelta(milliseconds=1)
        if isinstance(field_value, float) and not math.isfinite(field_value):
            return json.dumps(field_value)
        return field_value

    encoded_fields = {
        name: encode_field(field_value) for name, field_value in fields.items()
    }
    return json.dumps(
        encoded_fields, separators=(",", ":"), ensure_ascii=False
    ).encode()


def make_record(
    offset, movie_id, rating, event_seconds, partition=0, append_seconds=None
) -> tuple:
    """Build a well-formed rating record. The append time defaults to `offset` seconds after START."""
    payload = value(
        movieId=movie_id, rating=rating, movie="ignored", time=at(event_seconds)
    )
    return (
        partition,
        offset,
        at(offset if append_seconds is None else append_seconds),
        key(movie_id),
        payload,
    )


def make_edge_case_tables(size: int = 700) -> dict[str, list[dict]]:
    """Generate all input tables with one hot key and many ties, nulls, duplicates and boundary values."""
    rng = random.Random(7)
    ratings = _ratings(rng, size)
    requests = [
        dict(
            request_id=i * 3,
            movie_id=_random_movie_id(rng),
            requested_at=row["received_at"],
        )
        for i, row in enumerate(rng.sample(ratings, size // 3))
    ]
    saved_totals = [
        (0, 4, 30.0, 7.5, "Alpha"),
        (1, 3, 20.0, 6.67, "Beta Ray"),
        (2, 0, 0.0, 0.0, None),
        (HOT_MOVIE_ID, 9, math.nan, math.nan, None),
        (20, 3, 10.0, 3.3, "Never Rated Again"),
        (21, -2, 5.0, math.inf, ""),
    ]
    tables = {
        "ratings": ratings,
        "rating_records": _make_rating_records(rng, _ratings(rng, size)),
        "store_records": _make_store_records(rng, size // 4),
        "movies": [*enumerate(_NAMES), (20, "Never Rated Again")],
        "saved_totals": saved_totals,
        "lookup_requests": requests + requests[:20],
        "events": [
            (i // 2, row["movie_id"], row["rating"]) for i, row in enumerate(ratings)
        ],
        "customer": list(enumerate(_NAMES)),
    }
    shuffled = {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    return {
        name: make_arrow_table(TABLE_SCHEMAS[name], rows).to_pylist()
        for name, rows in shuffled.items()
    }


def _random_movie_id(rng: random.Random) -> int | None:
    return rng.choice(
        [HOT_MOVIE_ID] * 12
        + [*range(len(_NAMES))] * 2
        + _UNKNOWN_MOVIE_IDS
        + [None] * 2
    )


def _ratings(rng: random.Random, size: int) -> list[dict]:
    arrival_gaps = [
        0,
        0,
        1e-6,
        0.5,
        20,
        60,
        60.000001,
        600,
        600.000001,
        900,
        5 * 3600,
        9 * 3600,
    ]
    delays = [
        0,
        0,
        0,
        1e-6,
        20,
        -200,
        3600,
        SECONDS_PER_DAY,
        SECONDS_PER_DAY + 1e-6,
        3 * SECONDS_PER_DAY,
    ]
    rows, clock, seq = [], 0.0, -50
    for i in range(size):
        in_burst = size // 2 <= i < size // 2 + 45
        clock += 1 if in_burst else rng.choice(arrival_gaps)
        if rng.random() < 0.1 and not in_burst:
            clock = math.ceil(clock / 900) * 900
        seq += rng.choice([1, 1, 2, 10**12])
        movie_id = 1 if in_burst else _random_movie_id(rng)
        rating = rng.choice([rng.randint(8, 20) / 2, rng.uniform(4, 10)])
        if rng.random() < 0.1:
            rating = rng.choice([None, -2.0, 0.0, 10.0, 10.5, 65.0])
        if movie_id in (5, 6) and rng.random() < 0.1:
            rating = math.inf if movie_id == 5 else rng.choice([math.nan, -math.inf])
        rated_at = at(clock - rng.choice(delays))
        if i < 6 or rng.random() < 0.12:
            rated_at = rng.choice(
                [None, None, None, EPOCH, EPOCH - timedelta(milliseconds=1)]
            )
        title = rng.choice(
            [*_NAMES, " ALPHA ", "beta ray", "Hot Stuf", "Hot Stufff", "élan 🎬"]
        )
        event = dict(movie_id=movie_id, rating=rating, movie=title, rated_at=rated_at)
        if rows and rng.random() < 0.15:
            event = rows[-1]
        rows.append(
            event | dict(seq=seq, received_at=at(clock - rng.choice([0, 0, 0, 30])))
        )
    return rows


def _make_rating_records(rng: random.Random, ratings: list[dict]) -> list[tuple]:
    """Build raw rating records. Some arrival times are out of order, even within a partition."""
    offsets = {0: 0, 1: 5_000_000_000, 7: 62}
    invalid_payloads = [
        None,
        b"null",
        b"",
        b'{"movieId":1,',
        b'{"rating":"7,5"}',
        b'{"time":"today"}',
        b"{}",
    ]
    records = []
    for row in ratings:
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1, 1, 1, 1, 2, 64])
        event_time = row["rated_at"]
        if event_time and event_time.second % 3:
            event_time = event_time.strftime(
                "%d-%m-%Y %I:%M:%S" if event_time.minute % 4 else "%d-%m-%Y %H:%M:%S"
            )
        payload = value(
            movieId=row["movie_id"],
            rating=row["rating"],
            movie=row["movie"],
            time=event_time,
        )
        if rng.random() < 0.06:
            payload = rng.choice(invalid_payloads)
        record_key = rng.choice(
            [key(row["movie_id"])] * 12 + [None, b"", b"\x07", key(4)]
        )
        records.append(
            (partition, offsets[partition], row["received_at"], record_key, payload)
        )
    return [*records, (9, 4, at(5), None, value(movieId=0, rating=5.0))]


def _make_store_records(rng: random.Random, size: int) -> list[tuple]:
    counts, records = {}, []
    for offset in range(size):
        movie_id = rng.choice([HOT_MOVIE_ID] * 8 + [0, 1, 4, 5, 30, 31, 32, 33, -7])
        count = counts[movie_id] = counts.get(movie_id, 4) + rng.choice(
            [1, 1, 1, 3, 0, -2]
        )
        valid_payload = value(
            movieId=99, count=count, sum=count * 6.5, average=6.4, movieName="Old Name"
        )
        payload = rng.choice(
            [valid_payload] * 6
            + [None, b"null", valid_payload[:20], value(count=count, sum=None)]
        )
        record_key = key(movie_id) if rng.random() < 0.95 else b"\x01"
        records.append((offset % 2, offset, at(offset // 3), record_key, payload))
    return records + records[::9]
