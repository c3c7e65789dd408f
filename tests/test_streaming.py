import os
import time
from collections import Counter
from datetime import timedelta

import pytest

from sensorhouse.jobs import JOBS
from sensorhouse.model import FEED, READING_LOG
from sensorhouse.session import temporary_settings
from sensorhouse.sources.tables import read_table, create_small_df
from sensorhouse.streaming.base import OutOfOrderError
from sensorhouse.streaming.readings import Deduplication
from sensorhouse.streaming.tallies import DepartmentConflicts, HourlyCounts
from sensorhouse.streaming.upserts import UpsertTable
from sensorhouse.streaming.watch import BEHIND_WATERMARK
from sensorhouse.streaming.windows import FaultAlerts, SensorSessions
from tests.support import (
    assert_matches_sql_definition,
    at,
    to_multiset,
    reading,
    write_rows,
)


@pytest.fixture
def land(tmp_path):
    """Return a helper that writes any given rows to a new landing file, then processes all available data."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(stream, *rows):
        if rows:
            write_rows(
                landing_dir / f"{len(os.listdir(landing_dir))}.parquet", FEED, rows
            )
        stream.catch_up(str(landing_dir))

    return write_and_process


def remove_last_commit(stream, query_name):
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it commits."""
    commits_dir = f"{stream.out_dir}/progress/{query_name}/commits"
    last_batch_id = max(int(name) for name in os.listdir(commits_dir) if name.isdigit())
    for name in os.listdir(commits_dir):
        if name.strip(".").split(".")[0] == str(last_batch_id):
            os.remove(f"{commits_dir}/{name}")


def test_replayed_batch_is_not_double_counted(spark, tmp_path, land):
    stream = HourlyCounts(spark, str(tmp_path / "out"))
    land(stream, reading(delay_minutes=120))
    land(stream, reading(delay_minutes=121))
    remove_last_commit(stream, "counts")
    land(stream)
    assert to_multiset(stream.result()) == {("d1", at(0), 1, 1, at(days=88)): 1}


def test_late_reading_merges_open_sessions_and_closed_sessions_are_written(
    spark, tmp_path, land
):
    stream = SensorSessions(spark, str(tmp_path / "out"))
    land(stream, reading(time=at(0)), reading(time=at(20)), reading(time=at(30.001)))
    assert stream.result().count() == 3
    land(stream, reading(time=at(10), delay_minutes=72 * 60))
    land(stream, reading(time=at(days=9)))

    closed_sessions = {("s1", at(0), at(20), 3), ("s1", at(30.001), at(30.001), 1)}
    assert to_multiset(stream.from_files("sessions", stream.SCHEMA)) == Counter(
        closed_sessions
    )
    assert to_multiset(stream.result()) == Counter(
        {*closed_sessions, ("s1", at(days=9), at(days=9), 1)}
    )


def test_alerts_match_before_and_after_window_closes(spark, tmp_path, land):
    stream = FaultAlerts(spark, str(tmp_path / "out"))
    rows_at_threshold = [reading("d2")] * 19 + [reading("d2", shelf_days=None)]
    land(
        stream,
        *[reading()] * 18,
        reading(product=None),
        reading(shelf_days=90),
        *rows_at_threshold,
    )
    expected = Counter(
        ("d1", at(minutes), 20, 2, 0.1) for minutes in (0, -15, -30, -45)
    )
    assert (
        stream.from_files("alerts", stream.SCHEMA).isEmpty()
        and to_multiset(stream.result()) == expected
    )

    land(stream, reading(time=at(days=1)))
    assert (
        to_multiset(stream.from_files("alerts", stream.SCHEMA))
        == to_multiset(stream.result())
        == expected
    )


def test_out_of_order_row_updates_first_department(spark, tmp_path, land):
    stream = DepartmentConflicts(spark, str(tmp_path / "out"))
    land(stream, reading("d2", time=at(5)), reading("d3", time=at(6)))
    assert to_multiset(stream.result()) == {("s1", "d3", "d2", at(7), 1): 1}
    land(stream, reading("d1", time=at(0)))
    assert to_multiset(stream.result()) == {
        ("s1", "d2", "d1", at(6), 1): 1,
        ("s1", "d3", "d1", at(7), 1): 1,
    }


def test_rows_behind_watermark_raise_out_of_order_error(spark, tmp_path, land):
    stream = Deduplication(spark, str(tmp_path / "out"))
    land(stream, reading(time=at(days=20)))
    land(stream, reading(time=at(days=21)))
    with pytest.raises(OutOfOrderError):
        land(stream, reading(time=at(0)))


def write_backdated_file(path, rows, days_old):
    write_rows(path, FEED, rows)
    os.utime(path, (time.time() - days_old * 86_400,) * 2)


def test_backdated_file_is_loaded_exactly_once(spark, tmp_path, land):
    stream = HourlyCounts(spark, str(tmp_path / "out"))
    land(stream, reading())
    write_backdated_file(
        tmp_path / "landing" / "backfill.parquet", [reading("d2")], days_old=30
    )
    for _ in range(2):
        land(stream)
        assert to_multiset(stream.result().select("department_name", "n_on_time")) == {
            ("d1", 1): 1,
            ("d2", 1): 1,
        }
    assert not os.path.exists(tmp_path / "out" / "progress" / "counts" / "state")


@pytest.mark.parametrize("keeps_running", [False, True])
def test_row_dropped_by_watermark_in_earlier_batch_is_reported_and_persisted(
    spark, tmp_path, keeps_running
):
    landing_dir = tmp_path / "the landing"
    stream = Deduplication(spark, str(tmp_path / "out"))
    landing_dir.mkdir()
    batches = [
        [reading(time=at(days=day)) for day in days]
        for days in ([20], [21], [0, 22], [23], [24])
    ]
    for batch_index, rows in enumerate(batches):
        write_backdated_file(
            landing_dir / f"{batch_index}.parquet", rows, days_old=9 - batch_index
        )

    with temporary_settings(
        spark, {"spark.sql.streaming.numRecentProgressUpdates": "1"}
    ):
        if keeps_running:
            queries = stream.start(
                str(landing_dir), every=timedelta(milliseconds=10), max_bytes=1
            )
            for query in queries:
                query.processAllAvailable()
                query.stop()
            stream._watch.await_last_batches(queries)
            stream._stop_watching()
        else:
            with pytest.raises(OutOfOrderError, match="^1 rows"):
                stream.catch_up(str(landing_dir), max_bytes=1)
    assert to_multiset(read_table(spark, stream.out_dir, BEHIND_WATERMARK)) == {
        batches[2][0]: 1
    }
    assert stream.result().count() == 5


def test_replay_is_idempotent_and_independent_of_wave_count(
    spark, awkward_dir, tmp_path
):
    original_conf = spark.conf.getAll
    for _ in range(2):
        stream = Deduplication(spark, str(tmp_path))
        assert_matches_sql_definition(
            JOBS["stream_deduplicate"], stream.replay(awkward_dir, waves=7), awkward_dir
        )
    feed = to_multiset(read_table(spark, awkward_dir, FEED))
    expected_diverted = {
        row: n
        for row, n in feed.items()
        if not (row[2] and row[2] <= row[6] <= row[2] + timedelta(hours=72))
    }
    assert to_multiset(stream.from_files("diverted", FEED.schema)) == expected_diverted
    assert spark.conf.getAll == original_conf


def test_running_stream_processes_new_files_and_stays_active(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream = HourlyCounts(spark, str(tmp_path / "out"))
    (query,) = stream.start(
        str(tmp_path / "landing"), every=timedelta(milliseconds=100)
    )
    try:
        write_rows(tmp_path / "draft.parquet", FEED, [reading()])
        os.rename(tmp_path / "draft.parquet", tmp_path / "landing" / "0.parquet")
        query.processAllAvailable()
        assert query.isActive and stream.result().count() == 1
    finally:
        query.stop()


def test_upsert_keeps_latest_row_per_key_and_removes_stale_files(spark, tmp_path):
    schema = "key string, value int"
    table = UpsertTable(spark, str(tmp_path), "table", schema, ["key"])
    for rows in ([("a", 1), (None, 1)], [("a", 2)], [("b", 3)], [(None, None)]):
        table.upsert(create_small_df(spark, schema, rows))
    assert set(to_multiset(table.read())) == {("a", 2), ("b", 3), (None, None)}
    assert len(list(tmp_path.rglob("*.parquet"))) == 1
