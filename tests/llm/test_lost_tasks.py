"""Tests that results are unchanged when tasks fail partway through and are retried. The failures are simulated."""

from collections.abc import Iterator
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tests.compare import assert_same_rows
from tests.llm.samples import documents, generate_text
from tickerlake.llm.encoding import tokenizer_file
from tickerlake.llm.mixing import plan_curriculum, assign_schedules_round_robin
from tickerlake.llm.packing import with_checksum, pack_documents
from tickerlake.llm.simhash import near_duplicate_groups
from tickerlake.llm.warc import read_records, write_archive
from tickerlake.session import build_session
from tickerlake.workspace import generate_shared_path


def archived(docs: DataFrame) -> DataFrame:
    archive_dir = generate_shared_path(docs.sparkSession, "archive")
    pages = docs.selectExpr(
        "doc_id AS page_id",
        "concat('http://a.example/', doc_id) AS url",
        "text AS html",
    )
    return read_records(write_archive(pages, archive_dir), archive_dir)


# Operators that write files, assign row numbers within a partition or depend on row order.
OPERATORS = {
    "archive": archived,
    "packing": lambda docs: with_checksum(pack_documents(docs, tokenizer_file(), 64)),
    "mixing": lambda docs: plan_curriculum(docs, assign_schedules_round_robin(docs)),
    "near duplicates": near_duplicate_groups,
}


def with_first_attempt_failures(df: DataFrame) -> DataFrame:
    def fail_first_attempt(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("The task is lost")

    return df.mapInArrow(fail_first_attempt, df.schema)


def run_with_and_without_losses(folder: str) -> dict[str, list[list]]:
    spark_conf = {
        "spark.checkpoint.dir": f"{folder}/shared",
        "spark.sql.warehouse.dir": f"{folder}/catalog",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "5",
        "spark.ui.showConsoleProgress": "false",
    }
    with build_session("local[*,2]", spark_conf) as spark:
        spark.sparkContext.setLogLevel("FATAL")
        rows = [(i, generate_text(i % 70, 40), "ka", "abc"[i % 3]) for i in range(90)]
        documents(spark, rows).write.parquet(f"{folder}/documents")
        baseline_df = spark.read.parquet(f"{folder}/documents")
        input_dfs = baseline_df, with_first_attempt_failures(baseline_df)
        return {
            name: [operator(docs).collect() for docs in input_dfs]
            for name, operator in OPERATORS.items()
        }


@pytest.fixture(scope="module")
def results(tmp_path_factory):
    # Use a subprocess: the shared session doesn't retry tasks, and a process can have only one SparkContext.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        return pool.submit(
            run_with_and_without_losses, str(tmp_path_factory.mktemp("lost"))
        ).result()


@pytest.mark.parametrize("name", OPERATORS)
def test_task_retries_do_not_change_results(results, name):
    baseline, retried = results[name]
    assert len(baseline) >= 90
    assert_same_rows(retried, baseline)
