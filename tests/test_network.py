"""Test PageRank on the news co-mention graph against reference power iteration over all edges."""

from collections import Counter

import pytest

from tests.compare import fetch_sql_rows
from tickerlake.analytics.network import co_mention_rank_query
from tickerlake.analytics.network_sql import PAIRS_CTE


def test_degrees_strengths_and_scores_match_reference(spark, any_data):
    edges = fetch_sql_rows(
        f"WITH {PAIRS_CTE} SELECT symbol_a, symbol_b, shared FROM pairs", any_data
    )
    degrees, strengths = Counter(), Counter()
    for symbol, _, weight in edges:
        degrees[symbol] += 1
        strengths[symbol] += weight

    scores = dict.fromkeys(sorted(strengths), 0.0)
    for _ in range(300):
        previous_scores, scores = scores, {
            symbol: 0.15 / len(scores) for symbol in scores
        }
        for symbol, neighbour, weight in edges:
            scores[symbol] += (
                0.85 * previous_scores[neighbour] * weight / strengths[neighbour]
            )

    rows = sorted(co_mention_rank_query(spark, any_data).collect())
    assert [row[:3] for row in rows] == [
        (symbol, degrees[symbol], strengths[symbol]) for symbol in scores
    ]
    assert [row.score for row in rows] == pytest.approx(
        list(scores.values()), rel=1e-9, abs=0
    )
