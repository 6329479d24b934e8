"""End-to-end tests for the corpus pipeline. The injected documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tickerlake.llm.corpus import read_corpus


def test_each_stage_processes_previous_stage_output(spark, data, tmp_path):
    corpus_df = read_corpus(spark, data, "documents")
    clean_df = corpus_df.join(
        read_corpus(spark, data, "labels").filter("toxic = 0 AND quality = 1"),
        "doc_id",
        "left_semi",
    )
    originals = {
        row.text: row[:4] for row in clean_df.orderBy("doc_id").limit(60).collect()
    }
    injected = [
        (9001, "the 1d10t, the m0r0n and the s t u p i d clown scum"),
        (9002, next(iter(originals)) + "\n"),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [*originals.values(), *injected, (9003, "1 + 2"), (9004, None)]
        )
    )

    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs, data)
        assert name == "packing" or result_df.dtypes == docs.dtypes
        result_df.write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = [
            row.doc_id
            for row in docs.orderBy(
                "_metadata.file_name", "_metadata.row_index"
            ).collect()
        ]

    ids = sorted(row[0] for row in originals.values())
    assert sorted(ids_by_stage["toxicity"]) == [*ids, 9002, 9003, 9004]
    assert sorted(ids_by_stage["language_id"]) == [*ids, 9002]
    assert sorted(ids_by_stage["simhash_near_dedup"]) == ids
    assert (
        set(ids_by_stage["source_mixing"]) <= set(ids)
        and max(Counter(ids_by_stage["source_mixing"]).values()) == 2
    )
    first_segments = docs.filter("start = 0").orderBy("sequence_id", "offset").collect()
    assert [row.doc_id for row in first_segments] == ids_by_stage["source_mixing"]


@pytest.mark.parametrize(
    "rows", [make_edge_case_documents(), []], ids=["odd rows", "no rows"]
)
def test_runs_end_to_end(spark, tmp_path, rows):
    with_conflicting_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(row[0], None) for row in rows], "doc_id long, toxic int"
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    segments = (
        corpus_pipeline.run(spark, str(tmp_path))
        .orderBy("sequence_id", "offset")
        .collect()
    )
    total_tokens = 0
    for segment in segments:
        assert (segment.sequence_id, segment.offset) == divmod(total_tokens, 1024)
        total_tokens += segment.length
    assert bool(segments) == bool(rows) and not {
        segment.doc_id for segment in segments
    } & {1, 2, 3, 4}
