"""Bursts of grade entry per source file, from grade records arriving as files.

Entries of one source file belong to one session as long as each is recorded at
most ``gap`` after the one before. Each file has one open session, the last;
those before it are closed and never change. An entry recorded no later than
``gap`` after the end of a closed session belongs to that session, so it comes too
late: it goes unchanged to a table of late entries. Records read in the order in
which they were recorded give no late entries.

Open sessions live in the session log, so a stopped stream goes on where it was.
Every micro-batch logs the sessions that it closed and the open session of each file it
touched; late entries are written first. A micro-batch replayed after a failure
logs the same sessions again, and readers take each only once.
"""

from __future__ import annotations

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gradewise.functions.sqltext import RECORDS
from gradewise.sources.records import RECORD_SCHEMA
from gradewise.streaming.jobs import _run, _source

GAP = timedelta(hours=24)

_LOG_SCHEMA = (
    "source_file string, started_at timestamp, ended_at timestamp, entries bigint, open boolean, "
    "closed_until timestamp, batch_id bigint, attempt string"
)


def _open_sessions(log: DataFrame) -> DataFrame:
    """The open session of each file, with the end of the closed one before it."""
    session = F.struct("started_at", "ended_at", "entries", "closed_until")
    return log.where("open").groupBy("source_file").agg(F.max_by(session, "batch_id").alias("s")).select("source_file", "s.*")


def join_stretches(stretches: DataFrame, gap: timedelta) -> DataFrame:
    """Join stretches of entries (``started_at``, ``ended_at``, ``entries``) of a file that lie at most ``gap`` apart."""
    by_time = Window.partitionBy("source_file").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = (F.unix_micros("started_at") - F.unix_micros(reached)) > gap // timedelta(microseconds=1)
    numbered = stretches.withColumn("_opens", F.coalesce(apart, F.lit(False)).cast("int")).withColumn("_session", F.sum("_opens").over(by_time))
    return numbered.groupBy("source_file", "_session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("entries").alias("entries")
    ).drop("_session")


def entry_stretches(records: DataFrame, gap: timedelta) -> DataFrame:
    """Entries counted per file and period of length ``gap``.

    Two entries of one period are never further apart than ``gap``, so they share a session. A file with
    very many entries shrinks to a row per period before anything is shuffled.
    """
    period = F.floor(F.unix_micros("recorded_at") / F.lit(gap // timedelta(microseconds=1)))
    return records.groupBy("source_file", period.alias("_period")).agg(
        F.min("recorded_at").alias("started_at"), F.max("recorded_at").alias("ended_at"), F.count(F.lit(1)).alias("entries")
    ).drop("_period")


def _session_writer(log_path: str, late_path: str, gap: timedelta):
    def write(batch: DataFrame, batch_id: int) -> None:
        stamp = {"batch_id": F.lit(batch_id).cast("bigint"), "attempt": F.lit(uuid.uuid4().hex)}
        log = batch.sparkSession.read.schema(_LOG_SCHEMA).parquet(log_path)
        # What a failed attempt at this batch has logged doesn't count.
        before = _open_sessions(log.where(F.col("batch_id") < batch_id))
        entries = batch.where(F.col("source_file").isNotNull() & F.col("recorded_at").isNotNull())
        closed = before.select("source_file", F.col("closed_until").alias("_closed_until"))
        marked = entries.join(closed, "source_file", "left").withColumn(
            "_late", F.coalesce(F.col("recorded_at") <= F.col("_closed_until") + F.lit(gap), F.lit(False))
        )
        late = marked.where("_late").select(*batch.columns)
        late.withColumns(stamp).write.mode("append").parquet(late_path)

        touched = before.join(entries.select("source_file").distinct(), "source_file", "left_semi")
        stretches = entry_stretches(marked.where("not _late"), gap).unionByName(touched.drop("closed_until"))
        by_time = Window.partitionBy("source_file").orderBy("started_at")
        sessions = join_stretches(stretches, gap).join(closed, "source_file", "left").select(
            "source_file", "started_at", "ended_at", "entries",
            F.lead("started_at").over(by_time).isNull().alias("open"),
            F.coalesce(F.lag("ended_at").over(by_time), "_closed_until").alias("closed_until"),
        )
        sessions.withColumns(stamp).write.mode("append").parquet(log_path)

    return write


def track_entry_sessions(spark: SparkSession, landing: str, log: str, late: str, checkpoint: str, gap: timedelta = GAP,
                         max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Follow arriving grade records and keep the session log and the table of late entries.

    Rows without source file or time are ignored.
    """
    spark.createDataFrame([], _LOG_SCHEMA).write.mode("ignore").parquet(log)
    rows = _source(spark, landing, RECORD_SCHEMA, max_files)
    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_session_writer(log, late, gap))
    return _run(writer, trigger_once)


def entry_sessions(spark: SparkSession, log: str) -> DataFrame:
    """(source_file, started_at, ended_at, entries) of all sessions so far, open ones included."""
    logged = spark.read.schema(_LOG_SCHEMA).parquet(log)
    columns = ["source_file", "started_at", "ended_at", "entries"]
    return logged.where("not open").select(*columns).distinct().unionByName(_open_sessions(logged).select(*columns))


def late_entries(spark: SparkSession, log: str, late: str) -> DataFrame:
    """The entries that came after their session was closed, as they were delivered."""
    finished = spark.read.schema(_LOG_SCHEMA).parquet(log).groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(late).join(finished, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


ENTRY_SESSIONS_SQL = f"""
WITH e AS (SELECT source_file, recorded_at, recorded_at - lag(recorded_at) OVER w > INTERVAL 24 HOUR AS opens
           FROM ({RECORDS}) WHERE source_file IS NOT NULL AND recorded_at IS NOT NULL
           WINDOW w AS (PARTITION BY source_file ORDER BY recorded_at)),
s AS (SELECT source_file, recorded_at, count(*) FILTER (WHERE opens) OVER (
        PARTITION BY source_file ORDER BY recorded_at RANGE UNBOUNDED PRECEDING) AS session FROM e)
SELECT source_file, min(recorded_at) AS started_at, max(recorded_at) AS ended_at, count(*) AS entries
FROM s GROUP BY source_file, session
"""
