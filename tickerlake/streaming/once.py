"""Streaming aggregation that counts each row exactly once, even with late or duplicate data."""

from abc import abstractmethod

from pyspark.sql import DataFrame

from tickerlake.sources.stored import StoredTable
from tickerlake.streaming.job import StreamJob


class DistinctAggregationJob(StreamJob):
    """Maintains aggregates over the distinct rows returned by `prepare`.

    Deduplicated rows are stored in `seen`, partitioned like the aggregates in `table`. Each batch recomputes the
    partitions it affects, so replays are idempotent, even with a new checkpoint.
    """

    seen: StoredTable
    table: StoredTable

    @abstractmethod
    def add_up(self, df: DataFrame) -> DataFrame:
        """Aggregate the deduplicated rows from `prepare` into the output table's schema."""

    def apply(self, batch: DataFrame, delivery_id: str) -> None:
        self.seen.upsert(batch, DataFrame.distinct)
        partitions = self.seen.parts_of(batch)
        self.table.overwrite(partitions, self.add_up(self.seen.read(partitions)))

    def result(self) -> DataFrame:
        return self.table.read()
