"""Spark runtime utilities: session setup, shared scratch storage and concurrent execution."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from cartage.sources.storage import Storage

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings do not affect results; the last three only reduce job startup time.
_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # This is also the minimum file split size. Parsing 1 MB of compressed raw text justifies a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Capturing the Python call site of every column doubles the cost of building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each stream runs in its own session. Disabling isolation lets them share Spark's compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Maps each shared folder in use to the subfolder that holds this process's scratch data.
_owned_folders: dict[str, str] = {}
_settings_lock = threading.Lock()


def build_session(
    settings: Mapping[str, str] | None = None, name: str = "cartage"
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and partitions come from ``settings`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**_SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a session setting. Intended for short calls that cannot be configured any other way."""
    with _settings_lock:
        previous_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, previous_value)


def get_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks that the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def get_shared_folder(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may fall back on a temporary folder: on a cluster that folder would be a
    different one on each machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cartage-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    shared_dir = get_shared_folder(spark)
    process_dir = _owned_folders.setdefault(
        shared_dir, f"{shared_dir}/cartage-{uuid.uuid4().hex}"
    )
    return f"{process_dir}/{prefix}-{uuid.uuid4().hex}"


def remove_scratch_folders(spark: SparkSession) -> None:
    """Remove the scratch folders created by this process. DataFrames that read from them become unusable."""
    while _owned_folders:
        Storage(spark).discard(_owned_folders.popitem()[1])


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet in the shared folder and return a DataFrame that reads it back.

    This survives executor loss, truncates the lineage, and gives downstream joins accurate size statistics.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark, "step")
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
