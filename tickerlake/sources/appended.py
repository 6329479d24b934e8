"""Append-only Parquet tables with idempotent writes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerlake.functions.hashing import content_digest
from tickerlake.sources.files import Folder, generate_temp_name

# A row can hold an entire 1 MB message. With Parquet's defaults, a task would buffer gigabytes of such rows.
PARQUET_OPTIONS = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 8}


class DeliveryConflictError(ValueError):
    """Raised when a delivery ID is reused with different content."""


class AppendOnlyTable:
    """A table stored as one subfolder per delivery ID, used for event logs and topics."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)

    def append(
        self, df: DataFrame, delivery_id: str, same_in: Sequence[str] = ()
    ) -> None:
        """Append a delivery if it is new. Otherwise, `df` must match the stored rows on the `same_in` columns."""
        if same_in and self.folder.exists(delivery_id):
            incoming, stored = (
                side.select(content_digest(*same_in)).first()
                for side in (df, self.read(delivery_id))
            )
            if incoming != stored:
                raise DeliveryConflictError(
                    f"{self.folder.path} already has a delivery {delivery_id}, with other content"
                )
        deliver(df, self.folder, delivery_id)

    def read(self, delivery_id: str = "") -> DataFrame:
        """Read one delivery, or the whole table if `delivery_id` is omitted."""
        if not self.folder.exists(delivery_id):
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(f"{self.folder.path}/{delivery_id}")


def deliver(df: DataFrame, folder: Folder, delivery_id: str) -> None:
    """Atomically write `df` to a subfolder named `delivery_id`. Skip the write if it already exists."""
    if not folder.exists(delivery_id):
        temp_name = generate_temp_name()
        df.write.options(**PARQUET_OPTIONS).parquet(f"{folder.path}/{temp_name}")
        folder.publish(temp_name, delivery_id)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")
