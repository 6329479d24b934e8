"""Append-only quarantine for rejected input, so that jobs never drop data silently."""

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickerlake.sources.appended import AppendOnlyTable, deliver
from tickerlake.sources.files import Folder


def set_aside(
    rejects: DataFrame, quarantine: str, kind: str, delivery: str | None = None
) -> DataFrame:
    """Quarantine `rejects`, which must have a `reason` column, and return the stored rows.

    Writes are idempotent per `delivery` ID, which defaults to the current UTC timestamp.
    """
    if "reason" not in rejects.columns:
        raise ValueError("Rejected rows need a reason")
    spark = rejects.sparkSession
    folder = Folder(spark, f"{quarantine}/{kind}")
    delivery = delivery or f"{datetime.datetime.now(datetime.UTC):%Y%m%d-%H%M%S-%f}"
    deliver(rejects, folder, delivery)
    return spark.read.schema(rejects.schema).parquet(f"{folder.path}/{delivery}")


def quarantine_new_rejects(
    rejects: DataFrame, quarantine: str, kind: str, key: Sequence[str]
) -> None:
    """Deduplicate `rejects` on `key` and quarantine the rows whose key is not already stored."""
    existing = AppendOnlyTable(
        rejects.sparkSession,
        f"{quarantine}/{kind}",
        rejects.select(*key).schema.toDDL(),
    ).read()
    set_aside(
        rejects.dropDuplicates(list(key)).join(existing, list(key), "left_anti"),
        quarantine,
        kind,
    )


def read_quarantine(spark: SparkSession, quarantine: str, kind: str) -> DataFrame:
    """Read the quarantined rows of one kind, adding their delivery ID as a `delivery` column."""
    rejects = spark.read.option("recursiveFileLookup", True).parquet(
        f"{quarantine}/{kind}"
    )
    return rejects.selectExpr(
        "*", "split_part(_metadata.file_path, '/', -2) AS delivery"
    )
