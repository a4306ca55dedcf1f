"""Entry sessions and grade alerts over streams, with restarts, late rows and corrections. Rows are made up."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from helpers import assert_same, duck, spark_rows
from pyspark.sql import functions as F

from gradewise.sources.records import RECORD_SCHEMA
from gradewise.streaming import entry_sessions as sessions
from gradewise.streaming import grade_alerts as alerts

START = datetime(2024, 3, 1)


def _land(spark, landing, rows):
    spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def _entry(file, hours, student=1):
    time = None if hours is None else START + timedelta(hours=hours)
    return (student, 10, 3.0, "B", 20241, time, file, None)


def _sessions(spark, log):
    hours = lambda c: ((F.unix_micros(c) - F.unix_micros(F.lit(START))) / 3_600_000_000).cast("double")
    found = sessions.entry_sessions(spark, log).select("source_file", hours("started_at"), hours("ended_at"), "entries")
    return sorted(tuple(r) for r in found.collect())


def _track(spark, base):
    sessions.track_entry_sessions(spark, f"{base}/landing", f"{base}/log", f"{base}/late", f"{base}/ck")


def test_sessions_stay_open_across_restarts_and_late_entries_change_none(spark):
    base = tempfile.mkdtemp(prefix="run-sessions-")
    # Exactly the gap apart is still one session; a missing file or time is ignored.
    _land(spark, f"{base}/landing", [_entry("a", 0), _entry("a", 24), _entry("a", 24), _entry("b", 5), _entry(None, 1), _entry("a", None)])
    _track(spark, base)
    assert _sessions(spark, f"{base}/log") == [("a", 0.0, 24.0, 3), ("b", 5.0, 5.0, 1)]
    _land(spark, f"{base}/landing", [_entry("a", 48), _entry("a", 100)])
    _track(spark, base)
    assert _sessions(spark, f"{base}/log") == [("a", 0.0, 48.0, 4), ("a", 100.0, 100.0, 1), ("b", 5.0, 5.0, 1)]
    assert sessions.late_entries(spark, f"{base}/log", f"{base}/late").isEmpty()
    # The first session of a is closed: two rows for it are late, one before the open session still joins that.
    late = [_entry("a", 30, student=7), _entry("a", 72, student=7)]
    _land(spark, f"{base}/landing", [*late, _entry("a", 80), _entry("b", 6)])
    _track(spark, base)
    assert _sessions(spark, f"{base}/log") == [("a", 0.0, 48.0, 4), ("a", 80.0, 100.0, 2), ("b", 5.0, 6.0, 2)]
    assert spark_rows(sessions.late_entries(spark, f"{base}/log", f"{base}/late")) == spark_rows(spark.createDataFrame(late, RECORD_SCHEMA))


def test_replayed_batch_changes_no_session(spark):
    base = tempfile.mkdtemp(prefix="run-sessions-")
    _land(spark, f"{base}/landing", [_entry("a", 0), _entry("a", 50)])
    _track(spark, base)
    write = sessions._session_writer(f"{base}/log", f"{base}/late", sessions.GAP)
    batch = spark.createDataFrame([_entry("a", 3), _entry("a", 60), _entry("a", 200)], RECORD_SCHEMA)
    write(batch, 1)
    before = _sessions(spark, f"{base}/log")
    assert before == [("a", 0.0, 0.0, 1), ("a", 50.0, 60.0, 2), ("a", 200.0, 200.0, 1)]
    write(batch, 1)
    assert _sessions(spark, f"{base}/log") == before
    assert sessions.late_entries(spark, f"{base}/log", f"{base}/late").count() == 1


def test_sessions_in_one_batch_equal_sql(spark, small_folder, odd_folder):
    for folder in (small_folder, odd_folder):
        records = spark.read.parquet(f"{folder}/grade_records.parquet").where("source_file is not null and recorded_at is not null")
        found = sessions.join_stretches(sessions.entry_stretches(records, sessions.GAP), sessions.GAP)
        assert_same(found, duck(folder), sessions.ENTRY_SESSIONS_SQL)


def _grade(semester, grade, days, course=10, student=1):
    return (student, course, 3.0, grade, semester, START + timedelta(days=days), "f", None)


def _alerts(spark, base):
    alerts.watch_grades(spark, f"{base}/landing", f"{base}/log", f"{base}/ck", max_files=1)
    return sorted(tuple(r) for r in alerts.grade_alerts(spark, f"{base}/log").collect())


def test_alerts_are_raised_withdrawn_and_raised_again(spark):
    base = tempfile.mkdtemp(prefix="run-alerts-")
    falling = [_grade(20211, "A", 0), _grade(20212, "B", 1), _grade(20221, "W", 2), _grade(20222, "C", 3)]
    _land(spark, f"{base}/landing", falling + [_grade(20211, "C", 0, student=2), (None, 1, None, "A", 20211, None, None, None)])
    assert _alerts(spark, base) == []
    _land(spark, f"{base}/landing", [_grade(20231, "D", 4), _grade(20231, "D", 4)])
    assert _alerts(spark, base) == [(1, 20231, 3, 2.0)]
    # Repeated rows and a restart without new files change nothing.
    _land(spark, f"{base}/landing", falling)
    assert _alerts(spark, base) == _alerts(spark, base) == [(1, 20231, 3, 2.0)]
    assert spark.read.parquet(f"{base}/log").count() == 1
    _land(spark, f"{base}/landing", [_grade(20212, "A", 900)])
    assert _alerts(spark, base) == []
    # An older row than the correction doesn't count; a newer one does.
    _land(spark, f"{base}/landing", [_grade(20212, "B", 800)])
    assert _alerts(spark, base) == []
    _land(spark, f"{base}/landing", [_grade(20212, "B+", 901), _grade(20232, "F", 902)])
    assert _alerts(spark, base) == [(1, 20231, 3, 2.0), (1, 20232, 4, 0.0)]


def test_alerts_keep_one_state_for_many_students(spark, monkeypatch):
    """The same alerts whether students share a state or not, and no more states than buckets."""
    monkeypatch.setattr(alerts, "BUCKETS", 2)
    base = tempfile.mkdtemp(prefix="run-alerts-")
    for day, grade in enumerate(("A", "B", "C", "D")):
        _land(spark, f"{base}/landing", [_grade(20211 + day, grade if s % 2 else "B", day, student=s) for s in range(20)])
    query = alerts.watch_grades(spark, f"{base}/landing", f"{base}/log", f"{base}/ck")
    assert sorted(r.sid for r in alerts.grade_alerts(spark, f"{base}/log").collect()) == list(range(1, 20, 2))
    states = spark.read.format("statestore").load(f"{base}/ck")
    assert states.count() == 2
    assert not query.isActive and spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_alerts_equal_sql(spark, odd_folder, small_folder):
    for folder in (small_folder, odd_folder):
        base = tempfile.mkdtemp(prefix="run-alerts-")
        records = spark.read.parquet(f"{folder}/grade_records.parquet")
        records.repartition(3, "course_id").write.parquet(f"{base}/landing")
        alerts.watch_grades(spark, f"{base}/landing", f"{base}/log", f"{base}/ck", max_files=2)
        assert_same(alerts.grade_alerts(spark, f"{base}/log"), duck(folder), alerts.GRADE_ALERTS_SQL)
