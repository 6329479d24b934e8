"""Tests comparing reports on small inputs with manually calculated results."""

import datetime
import math

import pytest

from tests.compare import assert_matches_sql
from tests.tables import make_dataframe, utc_datetime, seconds
from tickerlake.analytics import portfolios, portfolios_sql
from tickerlake.analytics.polls import get_daily_closes
from tickerlake.operators.selection import filter_by_watchlist
from tickerlake.plans.price_repair import store_repaired_prices
from tickerlake.sources.captures import read_capture

DAY = 86_400
MONDAY = "2024-01-01"
date = datetime.date.fromisoformat


def day(day_offset: int) -> datetime.date:
    return date(MONDAY) + datetime.timedelta(day_offset)


def at(day_offset: int, second_offset: int = 0) -> int:
    return seconds(MONDAY) + day_offset * DAY + second_offset


def naive_datetime_at(day_offset: int, second_offset: int = 0) -> datetime.datetime:
    return utc_datetime(at(day_offset, second_offset)).replace(tzinfo=None)


def closes(symbol: str, prices: dict | list) -> list[dict]:
    """Build quotes timestamped at midnight UTC from prices indexed by day offset."""
    prices_by_day = prices if isinstance(prices, dict) else dict(enumerate(prices))
    return [
        {"symbol": symbol, "t": at(day_offset), "c": price}
        for day_offset, price in prices_by_day.items()
    ]


def make_profile(symbol: str, industry: str | None = "Tools", **fields) -> dict:
    return {
        "symbol": symbol,
        "company_name": symbol,
        "industry": industry,
        "currency": "X",
    } | fields


def points(*pairs: tuple) -> list[dict]:
    return [{"period": period, "v": value} for period, value in pairs]


def make_earnings_poll(symbol: str, eps: str, fetched_at: int) -> dict:
    return {
        "symbol": symbol,
        "metric": {"epsTTM": eps},
        "fetched_at": utc_datetime(fetched_at),
    }


def make_listing(
    fetch_day: int,
    symbol: str | None,
    description: str | None = None,
    exchange: str = "X",
) -> dict:
    return {
        "exchange_code": exchange,
        "fetched_at": utc_datetime(at(fetch_day)),
        "symbol": symbol,
        "description": description,
    }


def news(*articles: tuple) -> dict:
    return {
        "symbol": "A",
        "articles": [
            dict(zip(("id", "datetime", "source"), article)) for article in articles
        ],
    }


def watched(*symbols: str) -> list[dict]:
    return [{"symbol": symbol} for symbol in symbols]


QUARTERS_OF_2023 = [
    ("2023-03-31", -2),
    ("2023-06-30", 0),
    ("2023-09-30", 3),
    ("2023-12-31", 4),
]
FULL_QUOTE = {
    "symbol": "A",
    "c": 10,
    "d": 1,
    "dp": 11,
    "h": 10,
    "l": 10,
    "o": 10,
    "pc": 9,
    "t": 100,
}


def test_value_at_risk_matches_reference_sql(spark, any_data):
    result_df = portfolios.watchlist_value_at_risk_query(spark, any_data)
    assert_matches_sql(result_df, portfolios_sql.WATCHLIST_VALUE_AT_RISK, any_data)


def test_value_at_risk_on_short_history_with_gaps(spark, awkward_data):
    quotes_df, watchlist_df = (
        read_capture(spark, awkward_data, name) for name in ("quote_polls", "watchlist")
    )
    result_df = portfolios.value_at_risk(
        filter_by_watchlist(get_daily_closes(quotes_df), watchlist_df),
        history_days=8,
        worst_days=2,
    )
    assert not result_df.isEmpty()
    assert_matches_sql(result_df, portfolios_sql.value_at_risk(8, 2), awkward_data)


def test_store_repaired_prices_overwrites_existing_table(spark, tmp_path):
    for day_offset in (0, 1):
        polls = [{"seq": 1} | quote for quote in closes("A", {day_offset: 1})]
        stored_df = store_repaired_prices(
            make_dataframe(spark, "quote_polls", polls), str(tmp_path)
        )
    assert [row.day for row in stored_df.collect()] == [day(1)]
