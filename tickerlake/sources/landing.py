"""Landing folder I/O: `message_<tag>.json` files represented as `(file_name, modified_at, content)` rows."""

import re

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from tickerlake.operators.selection import union_all
from tickerlake.sources.files import Folder, get_listing_stats

# Each task gets the same number of files, assigned in size order, so keep tasks small to balance the load.
_BYTES_PER_TASK = 16 << 20
_TASKS_PER_CORE = 4


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per file, reading each `message_<tag>.json` file in full on the executors.

    Spark lists the folder once. Non-message files are not opened, so they have null content, as do empty files.
    """
    scan = spark.read.load(folder, "binaryFile")
    total_bytes, empty_file_count = get_listing_stats(scan)
    name_expr = "substring_index(path, '/', -1) AS file_name"
    is_message = "_metadata.file_name LIKE 'message_%.json'"
    messages = scan.filter(is_message).selectExpr(
        name_expr, "modificationTime AS modified_at", "string(content) AS content"
    )
    # By default, Spark packs at most 32 files into a task, however small they are.
    min_partitions = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    messages = messages.coalesce(max(min_partitions, total_bytes // _BYTES_PER_TASK))
    non_message_files = scan.filter(f"NOT {is_message}").selectExpr(name_expr)
    return union_all(
        [
            messages,
            non_message_files,
            *([_find_empty_files(spark, folder)] if empty_file_count else []),
        ]
    )


def _find_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """List zero-byte files in a single task, since Spark's file scans skip them."""
    uri = Folder(spark, folder).uri()

    def list_empty(_):
        filesystem, root = FileSystem.from_uri(uri)
        names = [
            entry.base_name
            for entry in filesystem.get_file_info(FileSelector(root))
            if entry.size == 0
        ]
        yield pa.record_batch({"file_name": pa.array(names, pa.string())})

    return (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_empty, "file_name string")
        .filter("file_name NOT RLIKE '^[._]'")
    )


def write_landing_folder(files: DataFrame, folder: str) -> None:
    """Write each row to a separate file from the executors, for tools that expect plain files.

    Characters that would allow path traversal or hide the file are percent-encoded. Task retries are idempotent
    because they rewrite the same bytes.
    """
    target = Folder(files.sparkSession, folder)
    target.create()
    uri = target.uri()

    def write_files(batches):
        filesystem, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(batch["file_name"].to_pylist(), batch["content"]):
                safe_name = (
                    re.sub(
                        r"^[._]|[/\\:%\x00]",
                        lambda match: f"%{ord(match[0]):02X}",
                        name,
                    )
                    or "%"
                )
                with filesystem.open_output_stream(
                    f"{root}/{safe_name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
            yield batch.select(["file_name"])

    contents = files.selectExpr("file_name", "binary(content) AS content")
    contents.mapInArrow(write_files, "file_name string").write.format("noop").mode(
        "append"
    ).save()
