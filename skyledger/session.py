"""Session helpers: time zone, scratch and checkpoint locations."""

from __future__ import annotations

import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

# Settings a booking job relies on.  Booking timestamps are UTC instants and
# calendar logic (months, quarters) must be evaluated in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "skyledger",
                  driver_memory: str = "8g") -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """Evaluate timestamps in UTC, the zone every booking timestamp is stored in."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


BATCH_BYTES = 8 << 20
_SHARED_WITH: set[str] = set()


def share_package(spark: SparkSession) -> None:
    """Send this package's source to the executors, once per application.

    Tasks then import its functions instead of unpickling copies, so what
    their modules keep (parsed tokenizers, known words) lasts as long as the
    Python worker.  A package loaded from an archive is already there.

    Rows go to these functions in batches that are bounded in bytes, since ten
    thousand long texts at once, copied on both sides, would take up an executor's memory.
    """
    sc = spark.sparkContext
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    package = Path(__file__).resolve().parent
    if sc.applicationId not in _SHARED_WITH and package.is_dir():
        folder = tempfile.mkdtemp(prefix="skyledger-")
        sc.addPyFile(shutil.make_archive(f"{folder}/{package.name}", "zip", package.parent, package.name))
    _SHARED_WITH.add(sc.applicationId)


# Each job in flight may hold broadcast tables, so that their number stays small.
JOBS_AT_ONCE = 4


def side_by_side(spark: SparkSession, function: Callable, items: Iterable) -> list:
    """``function`` of every item, in order; the Spark jobs that the calls start share the executors.

    One after another, small jobs and the last tasks of large ones leave most
    cores idle.  If a call fails, its error is raised once the running ones have ended.
    """
    with ThreadPoolExecutor(JOBS_AT_ONCE) as pool:
        return list(pool.map(inheritable_thread_target(spark)(function), items))


_LOCAL_ROOTS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Uses ``spark.checkpoint.dir`` as configured for the cluster, else the
    folder given to ``setCheckpointDir``.  Only a local
    session without either gets a fresh private folder, so tests and
    single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(sc.applicationId) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running booking jobs")
        root = tempfile.mkdtemp(prefix="skyledger-")
        _LOCAL_ROOTS[sc.applicationId] = root
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/skyledger/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint root and continue from the written copy.

    Used where several outputs derive from one expensive intermediate result:
    they then agree by construction, the work is done once, and a lost
    executor costs a re-read instead of a recomputation of the lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared storage and read it back.

    Large results that several later steps read are computed once this way,
    compressed and by column.  A lost executor costs a re-read, not a
    recomputation.
    """
    path = f"{new_run_dir(df.sparkSession, 'saved')}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
