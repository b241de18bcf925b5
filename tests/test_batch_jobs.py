import json
import math
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reeltally.jobs import ingest, maintain, publish
from reeltally.operators import totals, windows
from reeltally.operators.records import decode_ratings
from reeltally.operators.selection import counted
from reeltally.operators.sketches import estimate_active_movies
from reeltally.plans import records as plans
from reeltally.plans.audits import partition_plan
from reeltally.plans.totals import count_sum_average
from reeltally.sources import schemas
from reeltally.sources.tables import read_table
from reeltally.sources.topics import read_topic
from tests import samples
from tests.samples import at, make_record
from tests.support import assert_same_rows, collect_rows, collect_tuples


@pytest.fixture
def table(spark, awkward_dir):
    return lambda name: read_table(spark, awkward_dir, name)


def _parse_strict_json(text: str) -> dict:
    return json.loads(
        text, parse_constant=lambda token: pytest.fail(f"bare {token} in {text}")
    )


def _quote_non_finite(number):
    return (
        json.dumps(number)
        if number is not None and not math.isfinite(number)
        else number
    )


def _key_hex(movie_id):
    return None if movie_id is None else samples.key(movie_id).hex().upper()


def _expected_published_record(rating: dict) -> dict:
    wire_time = rating["rated_at"] and rating["rated_at"].strftime("%d-%m-%Y %I:%M:%S")
    field_values = (
        rating["movie_id"],
        _quote_non_finite(rating["rating"]),
        rating["movie"],
        wire_time,
    )
    value = list(zip(("movieId", "rating", "movie", "time"), field_values))
    key_hex = _key_hex(rating["movie_id"])
    return dict(
        seq=rating["seq"], key_hex=key_hex, record_value=value, wire_time=wire_time
    )


def _collect_with_parsed_values(df) -> list[dict]:
    rows = collect_rows(df)
    return [
        row | {"record_value": list(_parse_strict_json(row["record_value"]).items())}
        for row in rows
    ]


def test_published_ratings_round_trip(spark, awkward, awkward_dir):
    expected = [
        _expected_published_record(row)
        | {name: row[name] for name in ("movie_id", "rating", "movie")}
        for row in awkward["ratings"]
    ]
    assert_same_rows(
        _collect_with_parsed_values(plans.publish_ratings(spark, awkward_dir)), expected
    )


def test_sorted_ratings_are_numbered_by_signed_id(
    spark, awkward, awkward_dir, tiny_pieces
):
    def sort_key(row):
        return row["movie_id"] is None, row["movie_id"] or 0, row["seq"]

    ordered = enumerate(sorted(awkward["ratings"], key=sort_key))
    expected = [
        _expected_published_record(row) | {"send_position": position}
        for position, row in ordered
    ]
    published_df = plans.publish_ratings_sorted(spark, awkward_dir)
    assert_same_rows(_collect_with_parsed_values(published_df), expected)


def test_exported_totals_round_trip(spark, awkward_dir):
    exported = _collect_with_parsed_values(
        plans.export_totals_records(spark, awkward_dir)
    )
    for row in exported:
        field_values = [
            _quote_non_finite(row[name]) for name in schemas.TOTALS_COLUMNS[:-1]
        ] + [row["movie_name"]]
        field_names = ("movieId", "count", "sum", "average", "movieName")
        assert row.pop("record_value") == list(zip(field_names, field_values))
        assert row.pop("key_hex") == _key_hex(row["movie_id"])
    assert_same_rows(exported, collect_rows(count_sum_average(spark, awkward_dir)))


def test_each_key_maps_to_one_partition_and_files_are_sorted(spark, table, tmp_path):
    for _ in range(2):
        publish.send_ratings(
            table("ratings"), tmp_path, 0, "dd-MM-yyyy HH:mm:ss", partitions=3
        )
    published_df = read_topic(spark, tmp_path)
    assert published_df.count() == table("ratings").count()
    partition_counts_df = published_df.groupBy("record_key").agg(
        F.count_distinct("partition_id").alias("homes")
    )
    assert partition_counts_df.filter("homes != 1").isEmpty()
    assert not decode_ratings(published_df).filter("time_text LIKE '% 17:%'").isEmpty()
    for path in Path(tmp_path).rglob("*.parquet"):
        positions = list(
            zip(*pq.ParquetFile(path).read(schemas.POSITION).to_pydict().values())
        )
        assert positions == sorted(positions)


def test_rekeying_preserves_arrival_order(spark, table, tmp_path, tiny_pieces):
    publish.send_rekeyed(table("rating_records"), tmp_path, 0, partitions=2)
    rekeyed_df = read_topic(spark, tmp_path, publish.REKEYED_RECORDS)
    valid_df = counted(decode_ratings(table("rating_records")))
    assert collect_tuples(rekeyed_df, "record_value") == collect_tuples(
        valid_df, "record_value"
    )
    assert decode_ratings(rekeyed_df).filter("key_id != movie_id").isEmpty()
    for partition in (0, 1):
        columns = (
            "appended_at",
            "source_partition_id",
            "source_offset",
            "record_offset",
        )
        rows_by_arrival = collect_tuples(
            rekeyed_df.filter(f"partition_id = {partition}"), *columns
        )
        assert [row[-1] for row in rows_by_arrival] == list(range(len(rows_by_arrival)))


def test_partition_plan_matches_rekeyed_output(spark, table, awkward_dir, tmp_path):
    publish.send_rekeyed(table("rating_records"), tmp_path, 0, partitions=4)
    records = collect_rows(read_topic(spark, tmp_path))
    sizes = Counter(row["partition_id"] for row in records).values()
    max_key_count = max(Counter(row["record_key"] for row in records).values())
    expected = (
        4,
        len(sizes),
        max(sizes),
        max(sizes) / len(records),
        max_key_count / len(records),
    )
    assert collect_tuples(partition_plan(spark, awkward_dir))[0] == expected


def test_ingest_stores_only_new_records(spark, tmp_path):
    # Synthetic records whose values are not valid JSON.
    malformed = [(partition, 1, at(1), None, b"oops") for partition in (0, 1)]
    records = [
        make_record(0, 1, 2.0, 0),
        *malformed,
        make_record(2, 1, 3.0, 0),
        make_record(0, 1, 4.0, 0, partition=2),
    ]
    for size in (3, 3, 5):
        topic_df = samples.make_df(spark, schemas.RECORDS, records[:size])
        result = ingest.ingest_ratings(topic_df, tmp_path)
    assert collect_tuples(result.table.read(), "rating") == [(2.0,), (3.0,), (4.0,)]
    assert collect_tuples(result.rejects.read()) == [
        (*row, "not_json_object") for row in malformed
    ]


def test_repaired_and_late_records_are_ingested_exactly_once(spark, tmp_path):
    # Synthetic record that uses single quotes, which are invalid in JSON.
    single_quoted = (0, 1, at(1), None, b"{'movieId':1,'rating':3.0}")
    first = make_record(0, 1, 2.0, 0)
    late = make_record(2, 1, 4.0, 0)
    last = make_record(3, 1, 5.0, 0)
    output_dir = tmp_path / "output"
    repairs_dir = tmp_path / "repairs"
    topic_df = samples.make_df(
        spark, schemas.RECORDS, [first, single_quoted, late, last]
    )
    result = ingest.ingest_ratings(topic_df.filter("record_offset != 2"), output_dir)
    publish.send_salvaged(result.rejects.read(), repairs_dir, 0)
    for records_df in (
        read_topic(spark, repairs_dir),
        topic_df,
        read_topic(spark, repairs_dir),
    ):
        ingest.ingest_ratings(records_df, output_dir)
    assert collect_tuples(result.table.read(), "rating") == [
        (2.0,),
        (3.0,),
        (4.0,),
        (5.0,),
    ]
    assert result.rejects.read().count() == 1


def test_validation_forwards_or_rejects_every_non_null_record(
    spark, awkward, table, tmp_path
):
    result = ingest.forward_valid_records(table("rating_records"), tmp_path)
    forwarded = collect_rows(read_topic(spark, tmp_path / "records"))
    rejected = collect_rows(result.rejects.read().drop("problem"))
    null_values = (None, b"null")
    expected = [
        row
        for row in awkward["rating_records"]
        if row["record_value"] not in null_values
    ]
    assert_same_rows(forwarded + rejected, expected)


def test_strict_ingest_fails_on_malformed_record_without_writing(table, tmp_path):
    with pytest.raises(Exception, match="malformed record at partition"):
        ingest.ingest_ratings(table("rating_records"), tmp_path, strict=True)
    assert not list(tmp_path.glob("*/batch=*"))


@pytest.mark.parametrize("operator", [totals.movie_totals, totals.unlisted_movies])
def test_strict_totals_raise_on_movie_missing_from_catalogue(table, operator):
    ratings_df = table("ratings")
    movies_df = table("movies")
    operator(
        ratings_df.filter("movie_id BETWEEN 0 AND 7"), movies_df, strict=True
    ).collect()
    with pytest.raises(Exception, match="movie_id -1 is not in the catalogue"):
        operator(
            ratings_df.filter("movie_id BETWEEN -1 AND 7"), movies_df, strict=True
        ).count()


def test_out_of_order_and_retried_batches_match_full_recompute(
    spark, table, awkward_dir, tmp_path
):
    view = maintain.open_totals_view(spark, tmp_path)
    for batch_id in (2, 1, 1, 0, 2):
        batch_df = table("ratings").filter(f"pmod(seq, 3) = {batch_id}")
        maintain.merge_ratings(view, batch_id, batch_df, table("movies"))
    assert_same_rows(
        collect_rows(view.read()), collect_rows(count_sum_average(spark, awkward_dir))
    )
    with pytest.raises(ValueError, match="other rows as batch 1"):
        maintain.merge_ratings(view, 1, batch_df, table("movies"))


def test_apply_change_records_is_idempotent(spark, table, tmp_path):
    view = maintain.open_totals_view(spark, tmp_path)
    view.replace(0, table("saved_totals"))
    states = []
    for batch_id in (1, 2):
        maintain.apply_change_records(
            view, batch_id, table("store_records"), tmp_path / "rejects"
        )
        states.append(
            collect_rows(view.read())
            + collect_rows(read_topic(spark, tmp_path / "rejects"))
        )
    assert_same_rows(*states)
    with pytest.raises(ValueError, match="later changes"):
        maintain.apply_change_records(
            view, 0, table("store_records"), tmp_path / "rejects"
        )


def test_save_report_overwrites_previous_report(spark, tmp_path):
    maintain.save_report(spark.range(5), tmp_path)
    assert maintain.save_report(spark.range(3), tmp_path).count() == 3


def test_incremental_daily_sketches_match_single_batch(table, tmp_path):
    full_df = maintain.add_daily_sketches(table("ratings"), tmp_path / "once", 0)
    for batch_id in (1, 0, 1):
        batch_df = table("ratings").filter(f"pmod(seq, 2) = {batch_id}")
        merged_df = maintain.add_daily_sketches(
            batch_df, tmp_path / "portions", batch_id
        )
    assert_same_rows(
        collect_rows(estimate_active_movies(merged_df)),
        collect_rows(estimate_active_movies(full_df)),
    )


def test_time_rule_accepts_arbitrary_column(spark):
    ratings = [(0, 1, 5.0, None, at(61), at(0)), (1, 1, 5.0, None, None, at(119))]
    ratings = samples.make_df(spark, schemas.RATINGS, ratings)
    counts_df = windows.count_by_time_rule(
        ratings, F.col("rated_at"), windows=windows.Tumbling(60)
    )
    assert collect_tuples(counts_df) == [(1, at(60), 2, 1)]
