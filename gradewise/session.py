"""Session settings and shared folders for jobs that write or checkpoint.

Jobs write their tables, models and stream checkpoints under the session's
``spark.checkpoint.dir``, which on a cluster names a shared file system. A
machine-local temporary folder is used only for a local-mode session that has
no checkpoint directory, as in tests and single-machine runs.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
# Partitions that a written table is read back in at least.
MIN_PARTITIONS = 8

# Settings a session for these jobs should carry: adaptive execution (runtime
# broadcast of small sides, partition coalescing, skew-join splitting), UTC, and
# stream state on disk, since it holds an entry per student and course.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "gradewise", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the session names, if any."""
    conf = spark.conf.get(CHECKPOINT_CONF, None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder; returns the root in use.

    The session's own setting always wins. Without one, a local session gets a
    fresh temporary folder; a cluster session is an error, because a folder on
    one machine is not visible to executors on others.
    """
    root = checkpoint_root(spark)
    sc = spark.sparkContext
    if root is None:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job on a cluster")
        root = tempfile.mkdtemp(prefix="gradewise-checkpoints-")
        sc.setCheckpointDir(root)
    elif not sc._jsc.sc().getCheckpointDir().isDefined():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of a job, under the checkpoint root."""
    root = ensure_checkpoint_dir(spark)
    return f"{root}/gradewise-{name}-{uuid.uuid4().hex[:12]}"


def materialise(spark: SparkSession, df, name: str, min_partitions: int = MIN_PARTITIONS):
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing the plan) and computes the plan once, where ``checkpoint()``
    computes it twice. Inputs that estimators scan many times are spread over
    at least ``min_partitions`` when the written table has fewer partitions than
    that, which only happens to small tables. Which row goes where is open: estimators
    that depend on it deal their rows themselves.
    """
    path = work_dir(spark, name)
    df.write.parquet(path)
    out = spark.read.parquet(path)
    if out.rdd.getNumPartitions() < min_partitions:
        out = out.repartition(min_partitions)
    return out


class Scratch:
    """Intermediate tables of one run of a job, each in a folder of its own under the checkpoint root.

    ``save`` writes a DataFrame once and returns it read back, so a lost
    executor re-reads the table instead of recomputing its plan. ``drop``
    removes a table that nothing reads any more; it only knows folders that this
    object made. Tables that a returned DataFrame still reads stay, and go with
    the checkpoint folder.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.root = work_dir(spark, job)
        self._made: dict[str, str] = {}

    def save(self, df, name: str):
        """Write ``df`` under an unused name and return the table read back with the same schema."""
        if name in self._made:
            raise ValueError(f"{name} was saved before; drop it first or use another name")
        path = f"{self.root}/{name}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table saved by this object."""
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self._made.pop(name))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
