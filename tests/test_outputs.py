from pathlib import Path

import pytest

from reeltally.session import fallback_settings
from reeltally.sources import outputs, topics
from reeltally.sources.folders import Folder, Workspace, get_shared_folder
from reeltally.sources.outputs import SEED_BATCH, AppendTable, KeyedTable
from reeltally.sources.schemas import RECORDS
from tests import samples

SCHEMA = "id BIGINT, n BIGINT"


@pytest.fixture
def rows(spark):
    return lambda *pairs: samples.make_df(spark, SCHEMA, list(pairs))


def _collect_sorted_rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = AppendTable(spark, tmp_path / "log", SCHEMA)
    assert _collect_sorted_rows(table.read()) == []
    for batch_id, n in [(0, 1), (1, 2), (1, 3)]:
        table.append(batch_id, rows((7, n)))
    assert _collect_sorted_rows(table.read()) == [(7, 1), (7, 2)]
    assert _collect_sorted_rows(spark.read.parquet(str(tmp_path / "log"))) == [
        (7, 1, 0),
        (7, 2, 1),
    ]


def test_failed_upsert_is_not_committed_and_can_be_retried(spark, rows, tmp_path):
    table = KeyedTable(spark, tmp_path / "view", SCHEMA, ["id"])
    table.upsert(0, rows((1, 1)))
    failing_df = spark.range(100).selectExpr(
        "id", "IF(id = 99, raise_error('disk full'), id) AS n"
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(1, failing_df)
    assert _collect_sorted_rows(table.read()) == [(1, 1)]
    table.upsert(1, rows((1, 2)))
    table.upsert(1, rows((1, 3)))
    assert _collect_sorted_rows(table.read()) == [(1, 2)]
    assert _collect_sorted_rows(table.read(before=1)) == [(1, 1)]


def test_compaction_keeps_latest_rows_and_removes_only_own_versions(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_CHANGE_SETS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(outputs, "_VERSIONS_KEPT_FOR_READERS", 2)
    previous_writer = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    previous_writer.replace(SEED_BATCH, rows((100, 0), (101, -1)))
    previous_writer.upsert(0, rows((0, 0)))
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"])
    expected = {100: 0, 0: 0}
    for batch_id in range(1, 10):
        table.upsert(
            batch_id, rows((batch_id % 4, batch_id), (50, batch_id)), keep="n >= 0"
        )
        expected |= {batch_id % 4: batch_id, 50: batch_id}
        assert _collect_sorted_rows(table.read().filter("n >= 0")) == sorted(
            expected.items()
        )
    assert _collect_sorted_rows(table.read()) == sorted(expected.items())
    retained_batch_ids = sorted(
        int(path.name.split("=")[1]) for path in tmp_path.iterdir()
    )
    assert retained_batch_ids == [SEED_BATCH, 0, 5, 6, 7, 8, 9]


def test_small_changes_accumulate_without_rewriting_large_snapshot(
    spark, rows, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_CHANGE_SETS_PER_SNAPSHOT", 2)
    monkeypatch.setattr(outputs, "_VERSIONS_KEPT_FOR_READERS", 0)

    def open_table():
        return KeyedTable(spark, tmp_path, SCHEMA, ["id"])

    open_table().replace(0, spark.range(50_000).selectExpr("id", "xxhash64(id) AS n"))
    open_table().revise(rows((0, 0)), deleted="true")
    for batch_id in range(1, 5):
        open_table().upsert(batch_id, rows((batch_id, batch_id)))
    current_df = open_table().read()
    assert _collect_sorted_rows(current_df.filter("id < 5")) == [
        (1, 1),
        (2, 2),
        (3, 3),
        (4, 4),
    ]
    assert {Path(name).parent.name for name in current_df.inputFiles()} == {
        "batch=0",
        "batch=4",
    }
    assert [Path(path).name for path in open_table().superseded()] == [
        "batch=0.1",
        "batch=1",
    ]
    with pytest.raises(ValueError, match="past batch -1"):
        open_table().upsert(SEED_BATCH, rows((9, 9)))


def test_workspace_is_created_in_shared_folder_and_cleaned_up_on_exit(spark, rows):
    shared_dir = get_shared_folder(spark)
    with Workspace(spark) as workspace:
        cached_df = workspace.cache(workspace.store(rows((1, 2))))
        workspace_dir = Folder(spark, str(Path(workspace.new_path("any")).parent))
        assert _collect_sorted_rows(cached_df) == [(1, 2)]
        assert workspace_dir.path.startswith(shared_dir.path) and workspace_dir.exists()
    assert (
        shared_dir.exists()
        and not workspace_dir.exists()
        and not cached_df.storageLevel.useMemory
    )


def test_folder_remove_rejects_paths_it_did_not_create(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    with pytest.raises(PermissionError):
        Folder(spark, tmp_path).remove("theirs")
    assert (tmp_path / "theirs").exists()


def test_fallback_settings_apply_only_to_unset_keys_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with fallback_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_kafka_location_parsing_and_column_mapping(spark):
    assert topics.parse_kafka_location("kafka://a:9092,b:9092/ratings") == (
        "a:9092,b:9092",
        "ratings",
    )
    assert topics.parse_kafka_location("hdfs://cluster/ratings") is None
    records = [
        samples.make_record(offset, 1, float(offset), 0, partition=2)
        for offset in (5, 3, 4)
    ]
    sink_df = topics.to_kafka_rows(samples.make_df(spark, RECORDS, records))
    assert sink_df.collect() == [(row[3], row[4]) for row in sorted(records)]
    source_df = sink_df.selectExpr(
        "*", "0L AS offset", "now() AS timestamp", "2 AS partition"
    )
    assert (
        topics.from_kafka_rows(source_df).dtypes
        == samples.make_df(spark, RECORDS, []).dtypes
    )
