"""Test models against brute-force references, baselines and held-out data. Hand-written headlines are synthetic."""

import datetime
import statistics
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, fetch_sql_rows
from tests.tables import make_dataframe, utc_datetime, seconds
from tickerlake.analytics.polls_sql import (
    ARTICLES_CTE,
    CLOSES_CTE,
    POINTS_CTE,
    PROFILES_CTE,
)
from tickerlake.functions.values_sql import numeric
from tickerlake.learning import comovement, earnings, headlines, industries, peers
from tickerlake.sources.captures import read_capture


def polls(spark, table_name, fields_by_symbol):
    rows = [
        {"seq": seq, "symbol": symbol, "fetched_at": utc_datetime(0)} | fields
        for seq, (symbol, fields) in enumerate(fields_by_symbol.items())
    ]
    return make_dataframe(spark, table_name, rows)


def reference_return_vectors(data_dir):
    """Compute the return count per symbol and a mean-centred unit vector of returns for each eligible symbol."""
    rows = fetch_sql_rows(
        f"WITH {CLOSES_CTE} SELECT symbol, day, ln(close / previous) FROM closes",
        data_dir,
    )
    day_to_index = {
        day: index for index, day in enumerate(sorted({row[1] for row in rows}))
    }
    counts = Counter()
    vectors = defaultdict(lambda: np.zeros(len(day_to_index)))
    for symbol, day, log_return in rows:
        if log_return is not None:
            counts[symbol] += 1
            vectors[symbol][day_to_index[day]] = log_return
    centred = {
        symbol: v - v.mean()
        for symbol, v in vectors.items()
        if counts[symbol] >= 30 and np.ptp(v)
    }
    return counts, {symbol: v / np.linalg.norm(v) for symbol, v in centred.items()}


def test_three_factor_model_maximizes_explained_variance(spark, any_data):
    counts, vectors = reference_return_vectors(any_data)
    rows = comovement.return_factor_model_query(spark, any_data).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (symbol, counts[symbol]) for symbol in vectors
    )
    if rows:
        matrix = np.array([vectors[row.symbol] for row in rows])
        loadings = np.array([row[2:5] for row in rows])
        factors = np.linalg.lstsq(matrix, loadings, rcond=1e-9)[0]
        assert matrix @ factors == pytest.approx(loadings, abs=1e-8)
        assert factors.T @ factors == pytest.approx(np.eye(3), abs=1e-8)
        assert [row.explained for row in rows] == pytest.approx(
            (loadings**2).sum(axis=1)
        )
        assert (loadings**2).sum() == pytest.approx(
            (np.linalg.svdvals(matrix)[:3] ** 2).sum()
        )


def assert_pairs(rows, vectors):
    expected = {
        (a, b): vectors[a] @ vectors[b] for a in vectors for b in vectors if a < b
    }
    expected = {
        pair: correlation
        for pair, correlation in expected.items()
        if correlation >= 0.9
    }
    assert len({row[:2] for row in rows}) == len(rows) >= 0.95 * len(expected)
    assert [row.correlation for row in rows] == pytest.approx(
        [expected[row[:2]] for row in rows], rel=1e-9
    )


def test_correlated_pairs(spark, any_data):
    assert_pairs(
        comovement.approx_correlated_pairs_query(spark, any_data).collect(),
        reference_return_vectors(any_data)[1],
    )


def test_finds_pairs_near_correlation_threshold(spark):
    rng = np.random.default_rng(8)
    returns = np.repeat(rng.normal(size=(200, 60)), 2, axis=0) + 0.31 * rng.normal(
        size=(400, 60)
    )
    returns[:, 0] = 0
    series = {f"S{i:03d}": row for i, row in enumerate(returns / 100)}
    quotes = [
        {"seq": 60 * i + day, "symbol": symbol, "t": 86_400 * day + 1, "c": price}
        for i, (symbol, row) in enumerate(series.items())
        for day, price in enumerate(np.exp(row.cumsum()))
    ]
    rows = comovement.find_correlated_pairs(
        make_dataframe(spark, "quote_polls", quotes)
    ).collect()
    assert len(rows) > 100
    assert_pairs(
        rows,
        {
            symbol: (v - v.mean()) / np.linalg.norm(v - v.mean())
            for symbol, v in series.items()
        },
    )


def k_means_cost(points, rng):
    """Return the within-cluster sum of squares from Lloyd's algorithm with k-means++ initialization and k=8."""

    def squared_distances(centroids):
        return ((points[:, None] - np.array(centroids)) ** 2).sum(axis=2)

    centroids = [rng.choice(points)]
    while len(centroids) < 8:
        min_sq_distances = squared_distances(centroids).min(axis=1)
        centroids.append(
            rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        labels = squared_distances(centroids).argmin(axis=1)
        centroids = [points[labels == label].mean(axis=0) for label in set(labels)]
    return squared_distances(centroids).min(axis=1).sum()


@pytest.mark.parametrize("size", ["data", "large_data"])
def test_peer_cluster_cost_is_near_best_of_ten_k_means_runs(spark, request, size):
    data_dir = request.getfixturevalue(size)
    columns = ", ".join(numeric(f"metric['{name}']") for name in peers.RATIOS)
    ratios = fetch_sql_rows(
        f"WITH {POINTS_CTE} SELECT symbol, {columns} FROM financials", data_dir
    )
    ratios = sorted(row for row in ratios if None not in row)
    points = np.array([row[1:] for row in ratios])
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    rows = sorted(peers.fundamental_peer_clusters_query(spark, data_dir).collect())
    labels = np.array([row.cluster for row in rows])
    assert [row.symbol for row in rows] == [row[0] for row in ratios] and set(
        labels
    ) == set(range(8))
    for row, point in zip(rows, points):
        members = points[labels == row.cluster]
        assert row[2:] == pytest.approx(
            (np.linalg.norm(point - members.mean(axis=0)), len(members))
        )
    best_cost = min(
        k_means_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )
    assert sum(row.distance**2 for row in rows) <= 1.15 * best_cost


@pytest.mark.parametrize("values", [[], ["0.1"], ["0.1"] * 7, ["1", "2", "2"]])
def test_peer_clusters_with_too_few_distinct_points(spark, values):
    snapshots = {
        f"S{i}": {"metric": dict.fromkeys(peers.RATIOS, value)}
        for i, value in enumerate([*values, "NaN"])
    }
    clusters_df = peers.peer_clusters(
        polls(spark, "financial_polls", snapshots)
    ).select("distance", "cluster_size")
    assert_same_rows(
        clusters_df.collect(), [(0.0, values.count(value)) for value in values]
    )


def test_industry_predictions_beat_majority_class_baseline(spark, data):
    sql = f"""
        WITH {POINTS_CTE}, {PROFILES_CTE}
        SELECT DISTINCT symbol, IF(industry IN ('', 'N/A'), NULL, industry)
        FROM (SELECT symbol, unnest(map_values(metric)) AS cell FROM financials) LEFT JOIN profiles USING (symbol)
        WHERE {numeric("cell")} IS NOT NULL"""
    rows = industries.predict_missing_industry_query(spark, data).collect()
    assert_same_rows([row[:2] for row in rows], fetch_sql_rows(sql, data))

    label_counts = Counter(row.known_industry for row in rows if row.known_industry)
    assert all(
        row.predicted_industry in label_counts and 0 <= row.confidence <= 1
        for row in rows
    )
    error_count = sum(
        row.known_industry not in (None, row.predicted_industry) for row in rows
    )
    assert error_count <= 0.3 * (label_counts.total() - max(label_counts.values()))


def test_own_label_does_not_leak_into_industry_prediction(spark, data):
    financials = read_capture(spark, data, "financial_polls")
    profiles = read_capture(spark, data, "profile_polls")
    before = max(
        industries.predict_industries(financials, profiles)
        .filter("known_industry IS NOT NULL")
        .collect()
    )
    is_target = F.col("symbol") == before.symbol
    relabelled = profiles.withColumn(
        "industry", F.when(is_target, "Invented").otherwise(F.col("industry"))
    )
    after = (
        industries.predict_industries(financials, relabelled).filter(is_target).first()
    )
    assert after[1:] == (
        "Invented",
        before.predicted_industry,
        pytest.approx(before.confidence),
    )


@pytest.mark.parametrize("labels", [0, 4, 5])
def test_industry_prediction_requires_five_labels(spark, labels):
    values = ["1", "1", "1", "1", "1e308", "-1e308", "-1e9", "N/A"]
    snapshots = {
        f"S{i}": {"metric": {f"m{i // 2}": value}} for i, value in enumerate(values)
    }
    profiles = {
        f"S{i}": {"company_name": "Acme", "industry": f"I{i}"} for i in range(labels)
    }
    inputs = polls(spark, "financial_polls", snapshots), polls(
        spark, "profile_polls", profiles
    )
    rows = industries.predict_industries(*inputs).collect()
    assert len(rows) == 7
    for row in rows:
        if labels < 5:
            assert row[2:] == (None, None)
        else:
            assert (
                row.predicted_industry not in (None, row.known_industry)
                and 0 < row.confidence <= 1
            )


def test_forecast_targets(spark, any_data):
    sql = f"""
        WITH {POINTS_CTE}, eps AS (SELECT * FROM quarter_values WHERE metric = 'eps'),
        targets AS (SELECT * FROM eps QUALIFY start = max(start) OVER (PARTITION BY symbol))
        SELECT symbol, targets.start, targets.v, arg_max(eps.v, eps.start) FROM targets JOIN eps USING (symbol)
        WHERE date_diff('quarter', eps.start, targets.start) BETWEEN 1 AND 4 GROUP BY ALL HAVING count(*) = 4"""
    rows = earnings.forecast_quarterly_eps_query(spark, any_data).collect()
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(sql, any_data))
    assert np.isfinite([row.forecast_eps for row in rows]).all()


def test_forecasts_beat_previous_quarter_baseline(spark, data):
    rows = earnings.forecast_quarterly_eps_query(spark, data).collect()
    forecast_error = statistics.median(
        abs(row.forecast_eps - row.actual_eps) for row in rows
    )
    assert forecast_error < 0.5 * statistics.median(
        abs(row.previous_eps - row.actual_eps) for row in rows
    )


def test_forecasts_learn_growth_without_target_leakage(spark):
    def make_history(values):
        points = [
            {"period": f"{2020 + i // 4}-{3 * (i % 4) + 3:02d}-28", "v": v}
            for i, v in enumerate(values)
        ]
        return {"quarterly": {"eps": points}}

    growing = {
        f"S{scale}": make_history([scale * 1.1**i for i in range(11)] + [-999.0])
        for scale in range(1, 30)
    }
    rows = earnings.forecast_eps(
        polls(spark, "financial_polls", growing | {"FLAT": make_history([0.0] * 9)})
    ).collect()
    assert len(rows) == 30
    assert [row.forecast_eps for row in rows] == pytest.approx(
        [1.1 * row.previous_eps for row in rows], rel=0.01
    )


def test_held_out_article_labels_match_sql(spark, any_data):
    sql = f"""
        WITH {ARTICLES_CTE}, {CLOSES_CTE}
        SELECT symbol, id, standing.day,
               arg_min(close, closes.day) FILTER (closes.day > standing.day)
               > arg_max(close, closes.day) FILTER (closes.day <= standing.day) AS went_up
        FROM standing JOIN closes USING (symbol) WHERE headline IS NOT NULL AND standing.day >= '2024-05-01'
        GROUP BY symbol, id, standing.day HAVING went_up IS NOT NULL"""
    rows = headlines.predict_move_from_news_query(spark, any_data).collect()
    assert_same_rows([row[:4] for row in rows], fetch_sql_rows(sql, any_data))
    assert all(0 <= row.probability_up <= 1 for row in rows)


def test_headline_model_auc_beats_random_baseline(spark, large_data):
    rows = headlines.predict_move_from_news_query(spark, large_data).collect()
    up_scores, down_scores = (
        np.array([r.probability_up for r in rows if r.went_up == up])
        for up in (True, False)
    )
    assert (np.sign(up_scores[:, None] - down_scores).mean() + 1) / 2 > 0.6


def test_held_out_prices_do_not_leak_into_headline_model(spark, data):
    news = read_capture(spark, data, "news_polls")
    quotes = read_capture(spark, data, "quote_polls")
    inverted_price = F.when(
        F.col("t") >= seconds("2024-05-01"), F.try_divide(F.lit(1), "c")
    ).otherwise(F.col("c"))
    baseline, perturbed = (
        headlines.predict_moves(news, df)
        for df in (quotes, quotes.withColumn("c", inverted_price))
    )
    assert_same_rows(
        perturbed.drop("went_up").collect(), baseline.drop("went_up").collect()
    )
