"""Base class for streaming jobs, with checkpointing, two trigger modes and idempotent micro-batches."""

import json
import math
from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.sources.captures import stream_capture
from tickerlake.sources.files import Folder, generate_temp_name
from tickerlake.sources.stored import Layout, StoredTable
from tickerlake.workspace import cached, generate_shared_path

FILES_PER_BATCH = 1000

_FILES_PER_BUCKET = 4


class StreamJob(ABC):
    """Incrementally updates the tables under `folder` from a stream.

    The checkpoint is also stored in that folder by default, so a new job on the same folder resumes where the
    previous one stopped. Spark then replays the uncommitted batch, so `apply` must be idempotent.

    Arbitrarily late rows are accepted, so state could never be evicted from Spark's state store. It is kept in
    partitioned tables instead, and each batch reads only the partitions it affects.
    """

    # Names of the input tables whose streams are passed to `prepare`.
    inputs: tuple[str, ...]
    # Whether batches must be processed in `seq` order. Row order within a batch never matters.
    needs_order = False
    # Ordered jobs read all pending files and process them in `seq` ranges of roughly this many rows.
    rows_per_step = 200_000_000

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: Layout = Layout(),
        checkpoint: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.layout = layout
        self.checkpoint = checkpoint or f"{folder}/checkpoint"
        self.quarantine = f"{folder}/quarantine"
        self.open_tables()

    def input_streams(self, data_dir: str) -> list[DataFrame]:
        """Open the input streams in `data_dir`. Pending files are unordered, so ordered jobs read them all at once.

        For other jobs, batch size scales with the layout to stay proportional to the partitions being rewritten.
        """
        max_files = (
            None
            if self.needs_order
            else max(FILES_PER_BATCH, _FILES_PER_BUCKET * self.layout.buckets)
        )
        return [
            stream_capture(self.spark, data_dir, name, max_files)
            for name in self.inputs
        ]

    @classmethod
    def backfill(cls, spark: SparkSession, data_dir: str, **kwargs) -> DataFrame:
        """Run the job in a new folder over all data in `data_dir` and return its result."""
        layout = Layout.for_capture(spark, data_dir, cls.inputs[0])
        job = cls(
            spark,
            generate_shared_path(spark, cls.__name__.lower()),
            layout=layout,
            **kwargs,
        )
        job.drain(*job.input_streams(data_dir))
        return job.result()

    @abstractmethod
    def open_tables(self) -> None:
        """Open the tables that the job maintains."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `foreachBatch`."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        """Write one prepared batch. `delivery_id` is an idempotency key that is stable across replays."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output the job has written so far."""

    def drain(self, *streams: DataFrame) -> None:
        """Process all available data, then stop."""
        self._start(streams, availableNow=True).awaitTermination()

    def follow(self, *streams: DataFrame, every: str = "5 seconds") -> StreamingQuery:
        """Run in the background on a processing-time trigger until the returned query is stopped."""
        return self._start(streams, processingTime=every)

    def stored_table(
        self, name: str, schema: str, partition_expr: Column
    ) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", schema, self.layout, partition_expr
        )

    def _start(self, streams: tuple[DataFrame, ...], **trigger) -> StreamingQuery:
        writer = self.prepare(*streams).writeStream.trigger(**trigger)
        return (
            writer.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._run_batch)
            .start()
        )

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Include the query id because batch ids restart with a new checkpoint.
        delivery_id = f"batch-{batch_id:08d}-{self.spark.sparkContext.getLocalProperty('sql.streaming.queryId')}"
        if self.needs_order:
            self._apply_in_steps(batch, delivery_id)
        else:
            with cached(batch):
                self.apply(batch, delivery_id)

    def _apply_in_steps(self, batch: DataFrame, delivery_id: str) -> None:
        """Apply a batch in `seq` ranges, persisting the boundaries first so that a replay uses the same ranges."""
        steps_dir = Folder(self.spark, f"{self.folder}/steps")
        staging_name = generate_temp_name()
        try:
            batch.write.parquet(f"{steps_dir.path}/{staging_name}/rows")
            backlog = self.spark.read.schema(batch.schema).parquet(
                f"{steps_dir.path}/{staging_name}/rows"
            )
            if not steps_dir.exists(delivery_id):
                steps_dir.create_text(delivery_id, json.dumps(self._step_ends(backlog)))
            for step, (lower, upper) in enumerate(
                pairwise([None, *json.loads(steps_dir.read_text(delivery_id)), None])
            ):
                df = backlog if lower is None else backlog.filter(F.col("seq") > lower)
                self.apply(
                    df if upper is None else df.filter(F.col("seq") <= upper),
                    f"{delivery_id}-{step:06d}",
                )
        finally:
            steps_dir.remove(staging_name)

    def _step_ends(self, backlog: DataFrame) -> list[int]:
        num_steps = math.ceil(backlog.count() / self.rows_per_step)
        quantiles = [step / num_steps for step in range(1, num_steps)]
        return (
            sorted(
                set(
                    backlog.select(
                        F.percentile_approx("seq", quantiles, 10 * num_steps)
                    ).first()[0]
                )
            )
            if quantiles
            else []
        )
