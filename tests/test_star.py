"""Tests for the star schema table builders, using hand-computed expected results."""

from datetime import date

from tests.compare import assert_same_rows
from tests.tables import envelope, make_dataframe, make_landed_file, watchlist
from tickerlake.model.feeds import FINANCIALS, NEWS, PRICE
from tickerlake.model.tables import ALL_TABLES
from tickerlake.operators.series import align_by_position
from tickerlake.plans import star


def records(spark, feed, **metrics):
    files = make_dataframe(
        spark,
        "landed_files",
        [make_landed_file(f"{feed}_1", envelope(f"{feed}_1", **metrics))],
    )
    return star.landed_records(files, feed, watchlist(spark, *metrics))


def quarterly(**series):
    payload = {
        name: [{"period": period, "v": v} for period, v in points]
        for name, points in series.items()
    }
    return {"series": {"quarterly": payload}}


UNEQUAL_LENGTH_SERIES = quarterly(
    eps=[("2024-03-31", 1.0), ("2023-12-31", 2.0), ("2023-09-30", 3.0)],
    pb=[("2023-12-31", 20.0), ("2023-09-30", 30.0)],
    ev=[],
)


def test_every_table_matches_its_declared_schema(spark, small_data):
    for table, df in star.build_captured_tables(spark, small_data, ALL_TABLES).items():
        assert df.dtypes == list(table.columns.items())
    assert [len(table.columns) for table in ALL_TABLES] == [
        40,
        38,
        127,
        9,
        10,
        14,
        7,
        3,
    ]


def test_unequal_length_series_align_by_period(spark):
    fact = star.fact_quarterly_financial(
        records(spark, FINANCIALS, AAA=UNEQUAL_LENGTH_SERIES)
    )
    assert sorted(fact.select("period", "eps_v", "pb_v", "ev_v").collect()) == [
        (date(2023, 7, 1), 3.0, 30.0, None),
        (date(2023, 10, 1), 2.0, 20.0, None),
        (date(2024, 1, 1), 1.0, None, None),
    ]


def test_legacy_alignment_shifts_values_and_fills_with_zero(spark):
    fact = star.fact_quarterly_financial(
        records(spark, FINANCIALS, AAA=UNEQUAL_LENGTH_SERIES), align_by_position
    )
    assert sorted(fact.select("period", "eps_v", "pb_v", "ev_v").collect()) == [
        (date(2023, 7, 1), 2.0, 30.0, 0.0),
        (date(2023, 10, 1), 0.0, 20.0, 0.0),
        (date(2024, 1, 1), 1.0, 0.0, 0.0),
    ]


def test_keeps_latest_numeric_point_per_quarter(spark):
    points = [
        ("2023-07-01", 1),
        ("2023-09-30", None),
        ("2023-09-29", "2"),
        ("2023-09-29", 3),
        ("2023-02-30", 4),
    ]
    fact = star.fact_quarterly_financial(
        records(spark, FINANCIALS, AAA=quarterly(eps=points))
    )
    assert fact.select("period", "eps_v").collect() == [(date(2023, 7, 1), 2.0)]


def test_all_metrics_fact_includes_undeclared_series(spark):
    df = records(
        spark,
        FINANCIALS,
        AAA=quarterly(eps=[("2024-03-31", 1)]),
        BBB=quarterly(EPS=[("2024-03-31", 2)]),
    )
    rows = (
        star.build_all_metrics_fact(df, "quarterly")
        .select("symbol", "eps_v", "EPS_v2")
        .collect()
    )
    assert sorted(rows) == [("AAA", 1.0, None), ("BBB", None, 2.0)]


def test_including_undeclared_series_preserves_declared_values(spark, any_data):
    fact = star.fact_quarterly_financial_query(spark, any_data)
    all_metrics = star.quarterly_all_metrics_query(spark, any_data)
    dropna_args = {"how": "all", "subset": fact.columns[2:]}
    assert_same_rows(
        all_metrics.select(fact.columns).dropna(**dropna_args).collect(),
        fact.dropna(**dropna_args).collect(),
    )


def test_lowest_chunk_takes_precedence_even_if_it_yields_no_row(spark):
    files = [
        make_landed_file(
            "price_10",
            envelope("price_10", AAA={"c": 10}, BBB={"c": 10}, CCC={"c": 10}),
        ),
        make_landed_file("price_9", envelope("price_9", AAA={"c": 9}, BBB={})),
    ]
    deduped = star.landed_records(
        make_dataframe(spark, "landed_files", files),
        PRICE,
        watchlist(spark, "AAA", "BBB", "CCC"),
    )
    assert dict(star.fact_price(deduped).select("symbol", "c").collect()) == {
        "AAA": 9.0,
        "CCC": 10.0,
    }


def test_duplicate_json_keys_resolve_to_last_value(spark):
    content = '{"AAA": {"metrics": {"c": 1}}, "AAA": {"metrics": {"c": 2, "c": 3}}}'
    files = make_dataframe(
        spark, "landed_files", [make_landed_file("price_1", content)]
    )
    fact = star.fact_price(star.landed_records(files, PRICE, watchlist(spark, "AAA")))
    assert fact.select("symbol", "c").collect() == [("AAA", 3.0)]


def test_replaces_commas_only_in_summaries(spark):
    news = records(spark, NEWS, AAA=[{"headline": "a, b", "summary": "a, b"}])
    assert star.fact_news(news).select("headline", "summary").collect() == [
        ("a, b", "a; b")
    ]
    assert star.fact_news(news, replace_commas=False).first().summary == "a, b"


def test_dim_date_range_and_attributes(spark):
    days = {row.date: row[1:] for row in star.dim_date(spark).collect()}
    assert len(days) == 2192
    assert days[date(2020, 2, 29)] == (2020, 2, 29, 7, 9, 1)
    assert days[date(2021, 1, 3)] == (2021, 1, 3, 1, 53, 1)
    assert days[date(2024, 12, 30)] == (2024, 12, 30, 2, 1, 4)
    assert star.dim_date(spark, date(2030, 1, 1), date(2030, 1, 1)).count() == 1
