"""Tests for publishing multiple batches to the same topic."""

import struct

import pytest

from reeltally.jobs import ingest, publish
from reeltally.operators.records import decode_ratings, partition_id_sql
from reeltally.operators.totals import movie_totals
from reeltally.plans.records import append_to_topic
from reeltally.sources import schemas, topics
from reeltally.sources.topics import read_topic
from tests import samples
from tests.samples import at
from tests.support import assert_same_rows, collect_rows, collect_tuples


def murmur2(data: bytes) -> int:
    """Return Kafka's non-negative Murmur2 hash. The input length must be a multiple of four."""

    def multiply(value):
        return value * 0x5BD1E995 % 2**32

    state = 0x9747B28C ^ len(data)
    for (word,) in struct.iter_unpack("<I", data):
        state = multiply(state) ^ multiply(multiply(word) ^ multiply(word) >> 24)
    state = multiply(state ^ state >> 13)
    return (state ^ state >> 15) % 2**31


def make_ratings_df(spark, seqs):
    return samples.make_df(
        spark, schemas.RATINGS, [(n, n - 5, 2.0, None, at(n)) for n in seqs]
    )


def make_records_df(spark, seqs):
    return samples.make_df(
        spark, schemas.RECORDS, [samples.make_record(n, 1, 2.0, 0) for n in seqs]
    )


@pytest.fixture(
    params=["ratings", "sorted_ratings", "totals", "typed", "rekeyed", "salvaged"]
)
def send(request, spark, tmp_path_factory):
    """Publish one row per sequence number, parametrized over the publishers."""

    def make_input_df(seqs):
        match request.param:
            case "totals":
                ratings_df = make_ratings_df(spark, range(3)).selectExpr(
                    "movie_id", f"{seqs[0]}D rating"
                )
                return movie_totals(
                    ratings_df, samples.make_df(spark, schemas.CATALOGUE, [])
                )
            case "typed":
                output_dir = tmp_path_factory.mktemp("typed")
                ingest_result = ingest.ingest_typed(
                    make_records_df(spark, seqs), "rating DOUBLE", output_dir
                )
                return ingest_result.table.read()
            case "rekeyed":
                return make_records_df(spark, seqs)
            case "salvaged":
                wrap_in_array_expr = (
                    "concat(X'5B', record_value, X'5D') AS record_value"
                )
                return make_records_df(spark, seqs).selectExpr(
                    "* EXCEPT (record_value)", wrap_in_array_expr
                )
        return make_ratings_df(spark, seqs)

    return lambda seqs, *args: getattr(publish, f"send_{request.param}")(
        make_input_df(seqs), *args
    )


def test_each_batch_is_published_once_with_unique_offsets(spark, send, tmp_path):
    for seqs, batch_id in [([0, 1, 2], 7), ([3, 4, 5], 2), ([0, 1, 2], 7)]:
        send(seqs, tmp_path, batch_id)
    with pytest.raises(ValueError, match="other rows as batch 2"):
        send([6, 7, 8], tmp_path, 2)
    assert collect_tuples(read_topic(spark, tmp_path), *schemas.POSITION) == [
        (0, n) for n in range(6)
    ]


def test_key_partitioning_matches_kafka_default_partitioner(spark, tmp_path):
    ids = [0, 1, -1, 255, 3_000_000_000, 2**63 - 1, -(2**63)]
    ids_df = samples.make_df(spark, "id BIGINT", [(movie_id,) for movie_id in ids])
    actual = collect_tuples(
        ids_df.selectExpr("id", f"{partition_id_sql('id', 1_000_003)} AS home")
    )
    assert actual == sorted(
        (movie_id, murmur2(samples.key(movie_id)) % 1_000_003) for movie_id in ids
    )
    assert topics.ensure_topic(spark, tmp_path) == 1
    with pytest.raises(ValueError, match="has 1 partitions"):
        topics.ensure_topic(spark, tmp_path, 6)


def test_appending_to_topic_assigns_contiguous_offsets(
    spark, awkward, awkward_dir, tiny_pieces
):
    last_day = max(row["received_at"] for row in awkward["ratings"]).date()
    end_offsets = [0] * 6
    keyed_counts = [0] * 6
    expected = []
    sorted_ratings = sorted(awkward["ratings"], key=lambda row: row["seq"])
    for row in sorted(
        sorted_ratings, key=lambda row: row["received_at"].date() == last_day
    ):
        key = samples.key(row["movie_id"])
        time = row["rated_at"]
        partition = murmur2(key) % 6 if key else 0
        expected.append(
            {name: row[name] for name in ("seq", "movie_id", "rating", "movie")}
            | dict(
                partition_id=partition,
                record_offset=end_offsets[partition],
                keyed_place=key and keyed_counts[partition],
            )
            | dict(wire_time=time and time.strftime("%Y/%m/%d %H:%M:%S.%f")[:-3])
            | dict(
                rated_at=time
                and time.replace(microsecond=time.microsecond // 1000 * 1000)
            )
        )
        end_offsets[partition] += 1
        keyed_counts[partition] += key is not None
    assert_same_rows(collect_rows(append_to_topic(spark, awkward_dir)), expected)


def test_custom_time_format_accepts_only_that_format_and_epoch_millis(spark):
    times = [
        "20.02.2024 12:30",
        at(1),
        "",
        None,
        "20-02-2024 12:30:00",
        "30.02.2024 12:30",
        [1],
    ]
    records = [
        (0, n, at(0), None, samples.value(time=time)) for n, time in enumerate(times)
    ]
    decoded_df = decode_ratings(
        samples.make_df(spark, schemas.RECORDS, records), "dd.MM.yyyy HH:mm"
    )
    actual = [
        row[1:]
        for row in collect_tuples(decoded_df, "record_offset", "rated_at", "problem")
    ]
    assert actual == [(at(t), None) for t in (45_000, 1, None, None)] + 3 * [
        (None, "bad_time")
    ]


def test_broker_publish_is_chunked_and_resumes_after_failure(spark, monkeypatch):
    attempted_chunks = []

    def fake_produce(df, _location):
        assert df.columns == ["key", "value"]
        attempted_chunks.append([bytes(row.value) for row in df.collect()])
        if len(attempted_chunks) == 2:
            raise OSError("broker away")

    monkeypatch.setattr(topics, "_produce", fake_produce)
    monkeypatch.setattr(topics, "_RECORDS_PER_BROKER_SEND", 2)
    ratings_df = samples.make_df(
        spark, schemas.RATINGS, [(n, 1, float(n)) for n in (3, 0, 4, 1, 2)]
    )
    # Placeholder address; the test never connects to it.
    broker_url = "kafka://broker.invalid:9092/ratings"
    with pytest.raises(OSError, match="broker away"):
        publish.send_ratings(ratings_df, broker_url, 0)
    for _ in range(2):
        publish.send_ratings(ratings_df, broker_url, 0)
    values = [
        samples.value(movieId=1, rating=float(n), movie=None, time=None)
        for n in range(5)
    ]
    assert attempted_chunks == [values[:2], values[2:4], values[2:4], values[4:]]
