"""Indexed WARC archives, read by random access instead of full scans.

The writer produces a Parquet index with the file, offset, length, URL and digest of every record. To read, filter
the index like any table; the selected byte ranges are sorted, and nearby ranges are coalesced into one request.

Each task attempt writes its own files, and only the attempt that Spark commits adds rows to the index. A lost
executor can leave orphaned files, but the index never references them.
"""

import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tickerlake.llm.corpus import read_corpus
from tickerlake.llm.tasks import configure_session_for_udfs
from tickerlake.llm.warc_records import (
    Capture,
    decode_record,
    encode_record,
    sha1_base32,
)
from tickerlake.operators.lookup import lookup_join
from tickerlake.operators.totals import block_count
from tickerlake.sources.files import Folder
from tickerlake.workspace import generate_shared_path

_PAGE_FIELDS = {"page_id": pa.int64(), "url": pa.string()}
_CONTENT_FIELDS = {
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
}
_INDEX_SCHEMA = pa.schema(
    _PAGE_FIELDS
    | _CONTENT_FIELDS
    | {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(_PAGE_FIELDS | _CONTENT_FIELDS | {"payload": pa.binary()})

_MAX_READ_BYTES = 8 << 20
_ROWS_PER_BATCH = 256


def write_archive(
    pages: DataFrame,
    archive_dir: str,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to a new archive and return its index.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id becomes the
    response record and the rest become revisit records. Null ids sort lowest, the greater URL breaks ties, and exact
    duplicates of the response row are also written as responses. Null `html` becomes an empty payload, and payloads
    are never truncated. A null URL is `about:blank` in the record and null in the index. Other columns are ignored,
    and empty input produces an empty index.
    """
    spark = pages.sparkSession
    configure_session_for_udfs(spark)
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    page_payloads = pages.select(
        F.expr("struct(bigint(page_id) AS page_id, url) AS page"),
        payload.alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 digest used by the format is vulnerable to collision attacks.
    page_payloads = page_payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    content_groups = page_payloads.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("content")
    originals = content_groups.agg(
        F.max("page").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    with_originals = lookup_join(
        page_payloads, originals.drop("copies"), ["content"], ["page"]
    )

    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records_dir = _records_folder(spark, archive_dir)
    records_dir.create()
    write_partition = partial(
        _write_files, records_uri=records_dir.uri(), date=date, file_bytes=file_bytes
    )
    records = with_originals.selectExpr(
        "page", "payload", "nullif(original, page) AS original"
    )
    records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{archive_dir}/index"
    )
    return read_index(spark, archive_dir)


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the index: one row per record, as in `read_records` but with `file`, `offset` and `length` replacing `payload`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{archive_dir}/index"
    )


def read_records(
    index_entries: DataFrame, archive_dir: str, max_gap_bytes: int = 64 << 10
) -> DataFrame:
    """Fetch one record per index entry and verify its digest.

    Returns `page_id`, `url`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to` and `payload` (null for
    revisit records). Records at most `max_gap_bytes` apart are read together. A corrupt record fails the job.
    """
    spark = index_entries.sparkSession
    configure_session_for_udfs(spark)
    offset_bucket = F.expr(f"offset div {_MAX_READ_BYTES}")
    ranges = index_entries.select("file", "offset", "length", "url", "payload_digest")
    ranges = ranges.repartition(
        block_count(index_entries), "file", offset_bucket
    ).sortWithinPartitions("file", "offset")
    read_partition = partial(
        _read_ranges,
        records_uri=_records_folder(spark, archive_dir).uri(),
        max_gap_bytes=max_gap_bytes,
    )
    return ranges.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def read_pages(index_entries: DataFrame, archive_dir: str) -> DataFrame:
    """Return `page_id`, `url` and `html` per index entry. Revisits resolve to their response, which is read only once."""
    spark = index_entries.sparkSession
    payload_key = F.expr(
        "struct(payload_digest, IF(record_type = 'revisit', refers_to, page_id) AS id) AS stored_as"
    )
    requested_pages = index_entries.select("page_id", "url", payload_key)
    responses = (
        read_index(spark, archive_dir)
        .where("record_type = 'response'")
        .select("*", payload_key)
    )
    matched_responses = responses.join(
        requested_pages.select("stored_as").distinct(), "stored_as"
    ).dropDuplicates(["stored_as"])
    payloads = read_records(matched_responses, archive_dir).select(
        payload_key, F.col("payload").cast("string").alias("html")
    )
    return lookup_join(
        requested_pages, payloads, ["stored_as"], ["page_id", "url"]
    ).select("page_id", "url", "html")


def coalesce_ranges(
    entries: Iterable[dict], max_gap_bytes: int
) -> Iterator[list[dict]]:
    """Group index entries into reads of bounded size. Entries must belong to one file and be sorted by `offset`."""
    group = []
    for entry in entries:
        if group and (
            entry["offset"] - group[-1]["offset"] - group[-1]["length"] > max_gap_bytes
            or entry["offset"] - group[0]["offset"] >= _MAX_READ_BYTES
        ):
            yield group
            group = []
        group.append(entry)
    if group:
        yield group


def _records_folder(spark: SparkSession, archive_dir: str) -> Folder:
    return Folder(spark, f"{archive_dir}/records")


def _write_files(
    batches: Iterator[pa.RecordBatch], records_uri: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(records_uri)
    records = (
        _encode_row(*(cell.as_py() for cell in row), date)
        for batch in batches
        for row in zip(*batch.columns)
    )

    def write_records() -> Iterator[dict]:
        for first_record in records:
            file_name = f"{uuid.uuid4().hex}.warc.gz"
            with filesystem.open_output_stream(
                f"{path}/{file_name}", compression=None, buffer_size=1 << 20
            ) as stream:
                for entry, gzip_member in chain([first_record], records):
                    yield entry | {
                        "file": file_name,
                        "offset": stream.tell(),
                        "length": len(gzip_member),
                    }
                    stream.write(gzip_member)
                    if stream.tell() >= file_bytes:
                        break

    for entries in batched(write_records(), _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entries), _INDEX_SCHEMA)


def _encode_row(
    page: dict, payload: bytes, original: dict | None, date: str
) -> tuple[dict, bytes]:
    digest = sha1_base32(payload)
    entry = page | {
        "payload_bytes": len(payload),
        "payload_digest": digest,
        "record_type": "revisit" if original else "response",
        "refers_to": original and original["page_id"],
    }
    return entry, encode_record(
        Capture(**page), payload, digest, date, original and Capture(**original)
    )


def _read_ranges(
    batches: Iterator[pa.RecordBatch], records_uri: str, max_gap_bytes: int
) -> Iterator[pa.RecordBatch]:
    filesystem, path = FileSystem.from_uri(records_uri)
    for file_name, entries in groupby(
        chain.from_iterable(batch.to_pylist() for batch in batches), itemgetter("file")
    ):
        with filesystem.open_input_file(f"{path}/{file_name}") as file:
            for group in coalesce_ranges(entries, max_gap_bytes):
                start = group[0]["offset"]
                buffer = file.read_at(
                    group[-1]["offset"] + group[-1]["length"] - start, start
                )
                for chunk in batched(group, _ROWS_PER_BATCH):
                    yield pa.RecordBatch.from_pylist(
                        [_decode_entry(entry, buffer, start) for entry in chunk],
                        _RECORD_SCHEMA,
                    )


def _decode_entry(entry: dict, buffer: bytes, buffer_offset: int) -> dict:
    start = entry["offset"] - buffer_offset
    record = decode_record(buffer[start : start + entry["length"]])
    if record.payload_digest != entry["payload_digest"]:
        raise ValueError(
            f"{entry['file']} holds another record at {entry['offset']} than the index says"
        )
    return record._asdict() | {"url": entry["url"]}


def archived_pages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive, read the records back and return their metadata."""
    archive_dir = generate_shared_path(spark, "archive")
    index = write_archive(read_corpus(spark, data_dir, "pages"), archive_dir)
    return read_records(index, archive_dir).select("page_id", *_CONTENT_FIELDS)
