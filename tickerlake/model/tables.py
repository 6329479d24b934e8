"""Star schema definitions: columns, keys and export settings for five fact tables, two dimensions and the listing."""

import datetime
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from tickerlake.model import feeds
from tickerlake.model.metrics import (
    ANNUAL_METRICS,
    QUARTERLY_METRICS,
    SNAPSHOT_DATES,
    SNAPSHOT_METRICS,
)

CALENDAR_START = datetime.date(2020, 1, 1)
CALENDAR_END = datetime.date(2025, 12, 31)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Key constraints are audited but not enforced: rows that violate them are still loaded.

    `columns` maps names to SQL types, in order. `foreign_key` is the column that references `parent`.
    """

    name: str
    export_name: str
    feed: str | None
    columns: Mapping[str, str]
    primary_key: str | None = None
    foreign_key: str | None = None
    parent: "Table | None" = None
    export_format: str = "csv"

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def date_key(self) -> str | None:
        """The key column for the date dimension, or None if the table has none."""
        key = self.primary_key or self.foreign_key
        return key if self.columns.get(key) == "date" else None


def snapshot_column(metric: str) -> str:
    """Return the column name for a snapshot metric. Warehouses don't allow slashes in column names."""
    return metric.replace("/", "_")


def series_column(metric: str) -> str:
    """Return the name of the value column for a time series metric."""
    return f"{metric}_v"


def _series_columns(metrics: Sequence[str]) -> dict[str, str]:
    return {"symbol": "string", "period": "date"} | {
        series_column(metric): "double" for metric in metrics
    }


DIM_DATE = Table(
    name="dim_date",
    export_name="dim_date",
    feed=None,
    columns={
        "date": "date",
        "year": "bigint",
        "month": "bigint",
        "day": "bigint",
        "day_of_week": "bigint",
        "week_of_year": "bigint",
        "quarter": "bigint",
    },
    primary_key="date",
)

DIM_COMPANY = Table(
    name="dim_company_info",
    export_name="company_info",
    feed=feeds.PROFILE,
    columns={
        "symbol": "string",
        "country": "string",
        "currency": "string",
        "estimateCurrency": "string",
        "exchange": "string",
        "industry": "string",
        "ipo": "date",
        "logo": "string",
        "marketCapitalization": "double",
        "name": "string",
        "phone": "bigint",
        "shareOutstanding": "double",
        "ticker": "string",
        "weburl": "string",
    },
    primary_key="symbol",
)

FACT_QUARTERLY = Table(
    name="fact_quarterly_financial",
    export_name="quarterly_financial",
    feed=feeds.FINANCIALS,
    columns=_series_columns(QUARTERLY_METRICS),
    foreign_key="period",
    parent=DIM_DATE,
)

FACT_YEARLY = Table(
    name="fact_yearly_financial",
    export_name="yearly_financial",
    feed=feeds.FINANCIALS,
    columns=_series_columns(ANNUAL_METRICS),
    foreign_key="period",
    parent=DIM_DATE,
)

FACT_SNAPSHOT = Table(
    name="fact_basic_financial",
    export_name="basic_financial",
    feed=feeds.FINANCIALS,
    columns={"symbol": "string"}
    | {
        snapshot_column(name): "date" if name in SNAPSHOT_DATES else "double"
        for name in SNAPSHOT_METRICS
    },
    foreign_key="symbol",
    parent=DIM_COMPANY,
)

FACT_PRICE = Table(
    name="fact_price",
    export_name="price",
    feed=feeds.PRICE,
    columns={"symbol": "string"}
    | dict.fromkeys(feeds.QUOTE_VALUES, "double")
    | {"t": "date"},
    foreign_key="t",
    parent=DIM_DATE,
)

FACT_NEWS = Table(
    name="fact_news",
    export_name="news",
    feed=feeds.NEWS,
    columns={
        "url": "string",
        "summary": "string",
        "id": "bigint",
        "source": "string",
        "headline": "string",
        "image": "string",
        "category": "string",
        "related": "string",
        "datetime": "date",
        "symbol": "string",
    },
    foreign_key="datetime",
    parent=DIM_DATE,
    export_format="json",
)

STOCK_INFO = Table(
    name="stock_info",
    export_name="stock_info",
    feed=feeds.LISTING,
    columns={"symbol": "string", "description": "string", "type": "string"},
)

FACTS = (FACT_QUARTERLY, FACT_YEARLY, FACT_SNAPSHOT, FACT_PRICE, FACT_NEWS)
STAR_TABLES = (*FACTS, DIM_COMPANY, DIM_DATE)
ALL_TABLES = (*STAR_TABLES, STOCK_INFO)
FEED_TABLES = tuple(table for table in ALL_TABLES if table.feed)
