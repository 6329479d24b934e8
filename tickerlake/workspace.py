"""Helpers for materializing intermediate results in a way that tolerates executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tickerlake.session import briefly_set

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-"))
    return sc.getCheckpointDir()


def generate_shared_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared folder."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/tickerlake/{prefix}-{uuid.uuid4().hex}"
    )


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def stored_copy(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize `rows` like `checkpoint_dataframe`, but as Parquet for compression, pruning and optimizer size stats."""
    path = generate_shared_path(rows.sparkSession, "copy")
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache `rows` within a `with` block. Lineage is preserved, so lost partitions are recomputed."""
    # Let AQE coalesce the cached plan's shuffle partitions; otherwise every later write creates a file for each.
    with briefly_set(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": True},
    ):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently so that small ones don't leave the cluster idle."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(targets), 1)) as pool:
        futures = [pool.submit(target) for target in targets]
    return [future.result() for future in futures]
