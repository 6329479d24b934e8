"""Tests that compare sketch-based estimates with exact results."""

import math
import random
from collections import Counter

from tests.compare import fetch_sql_rows
from tests.tables import make_dataframe, utc_datetime
from tickerlake.analytics import sketches
from tickerlake.analytics.polls_sql import ARTICLES_CTE, POINTS_CTE
from tickerlake.functions.values_sql import (
    epoch_timestamp,
    is_valid_epoch,
    utc_timestamp,
)


def test_source_reach(spark, any_data):
    sql = f"""
        WITH {ARTICLES_CTE},
        dated AS (SELECT *, {epoch_timestamp("datetime")} AS published FROM copies WHERE {is_valid_epoch("datetime")})
        SELECT source, month, count(DISTINCT id), count(DISTINCT symbol), min(published), max(published)
        FROM (SELECT *, unnest([strftime(published, '%Y-%m'), 'all']) AS month FROM dated)
        WHERE id IS NOT NULL AND source IS NOT NULL GROUP BY ALL"""
    exact = sorted(fetch_sql_rows(sql, any_data))
    estimated = sorted(sketches.approx_source_reach_query(spark, any_data).collect())
    assert [row[:2] + row[4:] for row in estimated] == [
        row[:2] + row[4:] for row in exact
    ]
    errors = [
        (abs(actual[i] - expected[i]), expected[i])
        for actual, expected in zip(estimated, exact)
        for i in (2, 3)
    ]
    assert all(error <= max(2, 0.05 * count) for error, count in errors)


def test_high_cardinality_source_reach_ignores_duplicates_and_row_order(spark):
    polls = spark.range(100_000).selectExpr(
        "id AS seq",
        "string(id div 10) AS symbol",
        "now() AS fetched_at",
        "array(struct(id, 'Wire' AS source, 1L AS datetime)) AS articles",
    )
    reach = sorted(sketches.source_reach(polls).collect())
    assert all(
        abs(row.articles - 100_000) < 5_000 and abs(row.symbols - 10_000) < 500
        for row in reach
    )
    assert (
        sorted(sketches.source_reach(polls.union(polls).repartition(3)).collect())
        == reach
    )


def assert_quantiles(row, values):
    assert (row.points, row.min_v, row.max_v) == (len(values), values[0], values[-1])
    for name, quantile in sketches.QUANTILES.items():
        min_rank = math.floor((quantile - 0.01) * len(values))
        max_rank = math.ceil((quantile + 0.01) * len(values))
        assert row[name] in values[max(min_rank - 1, 0) : max_rank]


def test_metric_quantiles(spark, any_data):
    sql = f"""WITH {POINTS_CTE} SELECT frequency, metric, year(period), list(v ORDER BY v)
              FROM points WHERE v IS NOT NULL GROUP BY ALL"""
    exact = {row[:3]: row[3] for row in fetch_sql_rows(sql, any_data)}
    rows = sketches.approx_metric_quantiles_query(spark, any_data).collect()
    assert sorted(row[:3] for row in rows) == sorted(exact)
    for row in rows:
        assert_quantiles(row, exact[row[:3]])


def assert_most_polled(rows, counts):
    total = counts.total()
    reported = {row.symbol: row for row in rows}
    assert all(
        symbol in reported for symbol, count in counts.items() if count >= 0.01 * total
    )
    for symbol, row in reported.items():
        assert row.month_rows == total and counts[symbol] >= 0.005 * total
        assert abs(row.est_rows - counts[symbol]) <= 0.002 * total


def test_most_polled_symbols(spark, any_data):
    sql = f"SELECT CAST(date_trunc('month', {utc_timestamp('fetched_at')}) AS DATE), list(symbol) FROM quote_polls GROUP BY 1"
    rows = sketches.approx_most_polled_symbols_query(spark, any_data).collect()
    for month, symbols in fetch_sql_rows(sql, any_data):
        assert_most_polled(
            [row for row in rows if row.month == month], Counter(symbols)
        )


def test_most_polled_symbols_with_more_symbols_than_counters(spark):
    counts = Counter({f"RARE{i}": 2 for i in range(30_000)})
    counts.update({f"BUSY{count}": count for count in range(400, 1600, 30)})
    symbols = random.Random(6).sample(list(counts.elements()), counts.total())
    quotes = make_dataframe(
        spark,
        "quote_polls",
        [{"symbol": symbol, "fetched_at": utc_datetime(0)} for symbol in symbols],
    )
    assert_most_polled(sketches.most_polled_symbols(quotes).collect(), counts)
