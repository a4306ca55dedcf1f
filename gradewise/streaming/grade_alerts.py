"""Alerts for students whose mean grade falls several semesters running, from grade records arriving as files.

The state is the latest grade of each student, course and semester. Every
change of it is compared with the alerts that held before, and what differs goes to the
alert log: an alert raised (or raised anew with other figures) or withdrawn. So a correction that comes years
later still counts. State and log are committed per micro-batch, so a restart neither loses nor doubles an alert.

Students are dealt into BUCKETS groups that each keep their state as one compressed table. A micro-batch then
costs a few array operations a bucket, where a state per student would cost a call per student.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from gradewise.functions.grades import LETTERS
from gradewise.functions.sqltext import SCORE, VALID
from gradewise.plans.cleaning import LATEST_PER_ATTEMPT_SQL
from gradewise.sources.records import RECORD_SCHEMA, rename_id_columns
from gradewise.streaming.jobs import _run, _source

LEAST_FALLS = 3
# Groups of students that share a state. With another number, a stream needs a new checkpoint.
BUCKETS = 256

_STATE_SCHEMA = "latest binary, changes bigint"
_LOG_SCHEMA = "sid bigint, change bigint, semester int, falls int, mean_score double, raised boolean"
_SCORES = {letter: score for score, letter in enumerate(LETTERS)}
# Stands for a missing time, which is older than all others.
_NO_TIME = -(2**63)
_ATTEMPT = ["sid", "cid", "semester"]


def latest_grades(rows: pd.DataFrame) -> pd.DataFrame:
    """The latest row of each student, course and semester; of equal times the one with the greater grade, an empty one being least."""
    codes, letters = pd.factorize(rows["grade"].fillna("").to_numpy(object))
    rank = np.argsort(np.argsort(letters))[codes]
    keys = [rows[c].to_numpy() for c in _ATTEMPT]
    order = np.lexsort((rank, rows["time"].to_numpy(), *keys[::-1]))
    last = np.ones(len(order), bool)
    last[:-1] = np.any([k[order[1:]] != k[order[:-1]] for k in keys], axis=0)
    return rows.take(order[last])


def falling_semesters(latest: pd.DataFrame, students: np.ndarray, least_falls: int) -> dict[tuple[int, int], tuple[int, float]]:
    """Falls and mean score of each (student, semester) that ends ``least_falls`` or more falls running.

    ``latest`` has one row per student, course and semester. Grades other than the twelve letters don't count, and
    semesters without a letter are skipped.
    """
    codes, letters = pd.factorize(latest["grade"].to_numpy(object))
    score = np.array([*(_SCORES.get(x, -1) for x in letters), -1])[codes]
    sid, semester = latest["sid"].to_numpy(), latest["semester"].to_numpy()
    rows = np.flatnonzero((score >= 0) & np.isin(sid, students))
    if not len(rows):
        return {}
    rows = rows[np.lexsort((semester[rows], sid[rows]))]
    sid, semester, score = sid[rows], semester[rows], score[rows]
    first = np.flatnonzero(np.r_[True, (sid[1:] != sid[:-1]) | (semester[1:] != semester[:-1])])
    mean = np.add.reduceat(score, first) / np.diff(np.r_[first, len(rows)])
    sid, semester, places = sid[first], semester[first], np.arange(len(first))
    fell = np.r_[False, (sid[1:] == sid[:-1]) & (mean[1:] < mean[:-1])]
    falls = places - np.maximum.accumulate(np.where(fell, 0, places))
    long = falls >= least_falls
    return dict(zip(zip(sid[long].tolist(), semester[long].tolist()), zip(falls[long].tolist(), mean[long].tolist())))


def _pack(latest: pd.DataFrame) -> bytes:
    table = pa.table({
        "sid": pa.array(latest["sid"], pa.int64()), "cid": pa.array(latest["cid"], pa.int64()), "semester": pa.array(latest["semester"], pa.int32()),
        "time": pa.array(latest["time"], pa.int64()), "grade": pa.array(latest["grade"], pa.string(), from_pandas=True).dictionary_encode(),
    })
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _unpack(packed: bytes) -> pd.DataFrame:
    latest = pa.ipc.open_stream(packed).read_all().to_pandas()
    return latest.assign(grade=latest["grade"].astype(object))


def _watch(least_falls: int) -> Callable:
    def update(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        fresh = pd.concat([frame[[*_ATTEMPT, "time", "grade"]] for frame in frames], ignore_index=True)
        before, changes = fresh.iloc[:0], 0
        if state.exists:
            packed, changes = state.get
            before = _unpack(packed)
        latest = latest_grades(pd.concat([before, fresh], ignore_index=True) if len(before) else fresh)
        touched = fresh["sid"].unique()
        held, now = falling_semesters(before, touched, least_falls), falling_semesters(latest, touched, least_falls)
        rows = [(k[0], changes + 1, k[1], *now[k], True) for k in now if held.get(k) != now[k]]
        rows += [(k[0], changes + 1, k[1], *held[k], False) for k in held if k not in now]
        state.update((_pack(latest), changes + bool(rows)))
        if rows:
            yield pd.DataFrame(rows, columns=["sid", "change", "semester", "falls", "mean_score", "raised"])

    return update


def watch_grades(spark: SparkSession, landing: str, log: str, checkpoint: str, least_falls: int = LEAST_FALLS,
                 max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Follow arriving grade records and log every alert raised or withdrawn.

    Rows without student, course or semester are ignored.
    """
    rows = rename_id_columns(_source(spark, landing, RECORD_SCHEMA, max_files))
    attempts = rows.where("sid is not null and cid is not null and semester is not null").select(
        F.pmod(F.xxhash64("sid"), F.lit(BUCKETS)).alias("bucket"), "sid", "cid", "semester", F.coalesce(F.unix_micros("recorded_at"), F.lit(_NO_TIME)).alias("time"), "grade"
    )
    alerts = attempts.groupBy("bucket").applyInPandasWithState(
        _watch(least_falls), _LOG_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
    writer = alerts.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    return _run(writer.option("path", log), trigger_once)


def grade_alerts(spark: SparkSession, log: str) -> DataFrame:
    """(sid, semester, falls, mean_score) of the alerts that hold now."""
    last = F.max_by(F.struct("falls", "mean_score", "raised"), "change").alias("last")
    logged = spark.read.schema(_LOG_SCHEMA).parquet(log)
    return logged.groupBy("sid", "semester").agg(last).where("last.raised").select("sid", "semester", "last.falls", "last.mean_score")


GRADE_ALERTS_SQL = f"""
WITH m AS (SELECT sid, semester, avg({SCORE}) AS mean_score FROM ({LATEST_PER_ATTEMPT_SQL}) WHERE {VALID} GROUP BY sid, semester),
d AS (SELECT *, coalesce(mean_score < lag(mean_score) OVER (PARTITION BY sid ORDER BY semester), false) AS fell FROM m),
r AS (SELECT *, count(*) FILTER (WHERE NOT fell) OVER (PARTITION BY sid ORDER BY semester) AS run FROM d),
f AS (SELECT sid, semester, CAST(count(*) FILTER (WHERE fell) OVER (PARTITION BY sid, run ORDER BY semester) AS INTEGER) AS falls, mean_score FROM r)
SELECT sid, semester, falls, mean_score FROM f WHERE falls >= 3
"""
