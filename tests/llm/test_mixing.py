"""Tests for source targets and training positions against hand-computed values and numerical integration."""

import re
from collections import Counter

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm.samples import (
    documents,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
)
from tickerlake.llm.mixing import (
    Budget,
    mix_sources,
    plan_curriculum,
    assign_schedules_round_robin,
)


def make_corpus(spark, doc_counts: dict):
    """Build a corpus with the given number of ten-word documents per source."""
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return documents(
        spark, [(i, "w\xa0w " * 10, None, source) for i, source in enumerate(sources)]
    )


def schedules(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # In code point order the weights are 3, 1, 2 and 3. Of 1500 words, B is capped at 100, then null at 680, not 700.
    docs = make_corpus(spark, {None: 34, "\U0001f600": 31, "Ａ": 30, "B": 5})
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs))
    assert not re.search(
        "Python|Pandas|Arrow", get_physical_plan(plan)
    ) and "rangepartitioning" in get_physical_plan(plan)
    rows, words_by_source = plan.collect(), Counter()
    for row in rows:
        words_by_source[row.source] += row.taken
    assert words_by_source == {"B": 100, "Ａ": 240, "\U0001f600": 480, None: 680}
    assert {row.source: row.target for row in rows} == pytest.approx(words_by_source)
    assert {(row.size, row.taken) for row in rows} == {(10, 0), (10, 10), (10, 20)}
    assert (
        plan_curriculum(
            docs.repartition(5), assign_schedules_round_robin(docs)
        ).collect()
        == rows
    )


def test_positions_invert_cumulative_demand_and_determine_output_order(spark):
    weights = {
        "fading": [2.0, 0.0],
        "late": [0.0, 0.0, 4.0],
        "paused": [3.0, 0.0, 0.0, 3.0],
        "steady": [1.0],
    }
    docs = make_corpus(spark, dict.fromkeys([*weights, "unscheduled"], 50))
    args = docs, schedules(spark, **weights), Budget(share=1.2)
    rows = plan_curriculum(*args).collect()
    times = np.linspace(0, 1, 100_001)
    for source, knots in weights.items():
        positions = sorted(
            position
            for row in rows
            if row.source == source
            for position in row.positions
        )
        demand = np.cumsum(np.interp(times, np.linspace(0, 1, len(knots)), knots))
        assert np.interp(positions, times, 750 * demand / demand[-1]) == pytest.approx(
            np.arange(5, 750, 10), abs=0.05
        )
    assert {(row.target, row.taken) for row in rows if row.source == "unscheduled"} == {
        (0, 0)
    }

    remaining_positions = {row.doc_id: list(row.positions) for row in rows}
    output_positions = [
        remaining_positions[row.doc_id].pop(0) for row in mix_sources(*args).collect()
    ]
    assert output_positions == sorted(output_positions) and not any(
        remaining_positions.values()
    )


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_documents()
    docs = with_conflicting_columns(documents(spark, rows))
    args = docs, assign_schedules_round_robin(docs), Budget(share=9)
    sizes = [(row[0], len((row[1] or "").split())) for row in rows]
    plan = plan_curriculum(*args).select("doc_id", "size", "taken")
    assert_same_rows(
        plan.collect(), [(doc_id, size, 2 * size) for doc_id, size in sizes]
    )
    mixed_df = mix_sources(*args)
    assert mixed_df.dtypes == docs.dtypes and not re.search(
        "Python|Pandas|Arrow", get_physical_plan(mixed_df)
    )
    assert_same_rows(
        [row[:4] for row in mixed_df.collect()],
        [row for row in rows if (row[1] or "").strip()] * 2,
    )


def test_texts_are_shuffled_once_for_join_and_once_for_sort(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(
        mix_sources(make_corpus(session, {"a": 1}), schedules(session, a=[1.0]))
    )
    assert re.findall(r"Exchange (\w+)", plan[: plan.index("Scan")]) == [
        "rangepartitioning",
        "hashpartitioning",
    ]


@pytest.mark.parametrize("rows", [[], [(1, "")]], ids=["no rows", "no words"])
def test_handles_empty_input(spark, rows):
    docs = documents(spark, rows)
    assert plan_curriculum(docs, assign_schedules_round_robin(docs)).collect() == [
        (1, 0, 0, 0.0, 0, None, [])
    ] * len(rows)


def test_rejects_negative_weights(spark):
    with pytest.raises(Exception, match="non-negative weights"):
        plan_curriculum(make_corpus(spark, {"a": 1}), schedules(spark, a=[1.0, -1.0]))
