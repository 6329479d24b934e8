"""CSV and JSON Lines exports that round-trip losslessly.

The CSV follows RFC 4180. Null is written as an empty field and an empty string as `""`, so there is no null
sentinel that could collide with real data.
"""

import csv
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickerlake.sources.files import Folder

_CSV = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
}

_WRITE_OPTIONS = {
    # Multiline CSV is not splittable, so cap the file size: each file is read by a single task.
    "csv": _CSV
    | {
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 2_000_000,
    },
    "json": {"ignoreNullFields": False},
}


class ExportError(ValueError):
    """Raised when an export is incomplete or its columns don't match the table schema."""


def write_export(
    rows: DataFrame, folder: str, file_format: str, single_file: bool = False
) -> None:
    """Write `rows` as `csv` or `json`, overwriting the previous export.

    `single_file` sends all rows through one task. Use it only for small exports meant for manual inspection.
    """
    Folder(rows.sparkSession, folder).check_replaceable()
    options = _WRITE_OPTIONS[file_format]
    if single_file:
        rows = rows.repartition(1)
        options = options | {"maxRecordsPerFile": 0}
    rows.write.save(folder, file_format, mode="overwrite", **options)


def read_export(
    spark: SparkSession, folder: str, file_format: str, schema: StructType | str
) -> DataFrame:
    """Read an export with an explicit schema, failing on any file or line that doesn't match it."""
    if file_format == "csv":
        # The reader first maps unquoted empty fields to nullValue; a random sentinel won't collide with real data.
        strict_options = {
            "multiLine": True,
            "enforceSchema": False,
            "mode": "FAILFAST",
            "nullValue": uuid.uuid4().hex,
        }
        return spark.read.load(folder, "csv", schema, **_CSV, **strict_options)

    row_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    columns_match = F.sort_array(F.json_object_keys("value")) == F.lit(
        sorted(row_schema.names)
    )
    parsed_row = F.when(
        columns_match, F.from_json("value", row_schema, {"mode": "FAILFAST"})
    ).otherwise(
        F.raise_error(
            F.lit(
                f"A line of {folder} doesn't have exactly the columns {row_schema.names}"
            )
        )
    )
    return spark.read.text(folder).select(F.inline(F.array(parsed_row)))


def check_export(
    spark: SparkSession, folder: str, file_format: str, columns: list[str]
) -> None:
    """Raise `ExportError` if the export is incomplete or its first line doesn't match `columns`.

    This check exists only to fail fast; `read_export` validates every file and line.
    """
    if not Folder(spark, folder).exists("_SUCCESS"):
        raise ExportError(f"The export {folder} is missing or unfinished")
    first_line = (
        spark.read.text(folder).filter("_metadata.file_block_start = 0").first()
    )
    if first_line is None:
        return
    if file_format == "csv":
        actual = next(csv.reader([first_line.value]))
        expected = columns
    else:
        actual = sorted(json.loads(first_line.value))
        expected = sorted(columns)
    if actual != expected:
        raise ExportError(
            f"The export {folder} has the columns {actual}, not {expected}"
        )
