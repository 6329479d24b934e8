"""Generators for small test tables with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the deliberately corrupted JSON and bytes.
"""

import json
import random

from tests.tables import utc_datetime, seconds
from tickerlake.model.feeds import FEEDS, QUOTE_VALUES

DAY = 86_400
START = seconds("2023-12-18")

# The last two sort differently by code point and by UTF-16 code unit.
EDGE_CASE_SYMBOLS = [
    "AAA",
    "aaa",
    "AAA ",
    "BB.B",
    "C-W",
    'Q"\\',
    "[x]",
    "",
    "category",
    "É",
    "E\u0301",
    "\uff21",
    "\U0001f600",
]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "\\N",
    "null",
    '""',
    'a, "b"',
    "line\nbreak\r\n",
    "tab\t",
    "ends in \\",
    "#1",
    "é\U0001f600",
]
NUMERIC_STRINGS = [
    None,
    "",
    "NaN",
    "N/A",
    "1,204.5",
    "1d",
    " 7",
    "7\n",
    "1e999",
    "3e-06",
    "+2",
    "-1.5",
    "0",
    "12.5",
    "8",
]
EDGE_CASE_TIMESTAMPS = [None, 0, -5, 1, 253_402_300_799, 253_402_300_800, 2**62]
PERIODS = [
    "2024-03-31",
    "2024-01-01",
    "2023-12-31",
    "2023-09-30",
    "2023-07-01",
    "2023-06-30",
    "2023-03-31",
    "2023-01-15",
    "2023-01-14",
    "2022-12-31",
    "2019-12-31",
    "0001-01-01",
    "1582-10-10",
    "9999-12-31",
    "2024-02-30",
    "2024-3-31",
    "0000-01-01",
    "2024-03-31 ",
    "2024-03-31\n",
    "",
    None,
]
JSON_EDGE_CASES = [
    None,
    {},
    [],
    "text",
    '{"c": 1}',
    "[{}]",
    5,
    True,
    {"error": "no access"},
    [None, 3, {}, []],
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def mostly(self, default, edge_cases: list, rate: float = 0.15):
        return self.pick(edge_cases) if self.random.random() < rate else default

    def some(self, items: list) -> list:
        return self.random.sample(items, self.random.randint(0, len(items)))

    def several(self, factory, max_count: int) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def symbol(self) -> str:
        return self.mostly("AAA", EDGE_CASE_SYMBOLS, 0.66)

    def time(self) -> int:
        day = self.mostly(
            self.random.randrange(45),
            [-364, -363, -340, -182, -150, -91, -60, 135, 136, 140],
        )
        return START + day * DAY + self.pick([0, 0, 1, 3599, 3600, DAY - 1])

    def polls(self, count: int, make_payload) -> list[dict]:
        seq_numbers = [
            -(2**63),
            2**63 - 1,
            *self.random.sample(range(-50, 20 * count), count),
        ]
        rows = [
            {
                "seq": seq,
                "symbol": self.symbol(),
                "fetched_at": utc_datetime(self.time()),
            }
            | make_payload()
            for seq in seq_numbers
        ]
        return rows + self.random.choices(rows, k=count // 5)

    def quote(self) -> dict:
        prices = [
            None,
            0.0,
            -5.0,
            5.0,
            10.0,
            10.0,
            10.5,
            10.51,
            9.5,
            0.1 + 0.2,
            1e-3,
            20.0,
        ]
        return {name: self.pick(prices) for name in QUOTE_VALUES} | {
            "t": self.mostly(self.time(), EDGE_CASE_TIMESTAMPS, 0.04)
        }

    def profile(self) -> dict:
        return {
            "company_name": self.mostly("Acme", [None, "acme", ""]),
            "exchange_name": self.mostly("North", [None, "South"]),
            "industry": self.mostly("Tools", [None, "N/A", "", "Food"], 0.3),
            "country": self.mostly("XA", [None]),
            "currency": self.mostly("XAQ", [None, "XBQ"]),
            "market_cap": self.pick([None, 0.0, 5.0, 5.0, 7.5]),
            "shares_outstanding": self.pick([None, 0.0, 2.0, 3.0, 3.0]),
        }

    def series(self, make_value, edge_case_points: list, edge_case_lists: list) -> dict:
        def make_point():
            return self.mostly(
                {
                    "period": self.mostly(self.pick(PERIODS[:10]), PERIODS, 0.3),
                    "v": make_value(),
                },
                edge_case_points,
            )

        names = [
            "eps",
            *self.some(
                ["EPS", "pb", "netMargin", "roeTTM", "salesPerShare", "odd/name"]
            ),
        ]
        return {
            name: self.mostly(self.several(make_point, 14), edge_case_lists)
            for name in names
        }

    def snapshot(self, make_value) -> dict:
        names = [
            "52WeekHigh",
            "52WeekHighDate",
            "totalDebt/totalEquityAnnual",
            "priceRelativeToS&P500Ytd",
            "a.b `c`",
        ]
        return {
            name: self.mostly(make_value(), PERIODS)
            for name in ["peTTM", "epsTTM", *self.some(names)]
        }

    def financials(self) -> dict:
        def make_series():
            points = self.series(
                lambda: self.pick([None, 0.0, -1.0, 1.0, 1.0, 2.5, 4.0]), [None], [None]
            )
            return self.mostly(points, [None, {}])

        metric = self.mostly(
            self.snapshot(lambda: self.pick(NUMERIC_STRINGS + ["8"] * 6)), [None, {}]
        )
        return {"metric": metric, "quarterly": make_series(), "annual": make_series()}

    def article(self) -> dict:
        text_fields = {
            name: self.pick(EDGE_CASE_STRINGS)
            for name in ("category", "headline", "source", "summary", "url")
        }
        article_id = self.mostly(self.random.randrange(150), [None, 2**63 - 1, -1], 0.1)
        return text_fields | {
            "id": article_id,
            "datetime": self.mostly(self.time(), EDGE_CASE_TIMESTAMPS),
        }

    def news(self) -> dict:
        return {
            "articles": self.mostly(
                self.several(lambda: self.mostly(self.article(), [None]), 5), [None]
            )
        }

    def listing(self) -> dict:
        return {
            "exchange_code": self.pick(["X", "x"]),
            "fetched_at": utc_datetime(START + self.random.randrange(5) * DAY),
            "symbol": self.mostly(self.symbol(), [None]),
            "description": self.pick(EDGE_CASE_STRINGS[:3]),
            "security_type": self.mostly("Stock", [None]),
        }

    def loosely(self, fields: dict) -> dict:
        """Simulate loosely typed JSON by randomly dropping fields, stringifying them or changing their type."""
        return {
            name: self.mostly(
                value, [str(value), True, [1], {"a": None}, *NUMERIC_STRINGS[:9]]
            )
            for name, value in (fields | {"Extra": 1}).items()
            if self.random.random() > 0.1
        }

    def answer(self, feed: str) -> object:
        def make_number():
            return self.mostly(
                self.pick([1, 2.5, -0.125, 1e-7, 1e22]),
                [True, [1], *NUMERIC_STRINGS],
                0.3,
            )

        if feed == "price":
            payload = self.loosely(self.quote() | {"C": 1})
        elif feed == "news":
            payload = self.several(
                lambda: self.mostly(self.loosely(self.article()), JSON_EDGE_CASES), 5
            )
        elif feed == "company_info":
            phones = [
                "15550100.0",
                "007",
                15550100,
                "+1-555",
                "1.",
                "1.5",
                "9" * 18,
                "9" * 19,
            ]
            profile = {
                "name": self.pick(EDGE_CASE_STRINGS),
                "industry": self.pick(EDGE_CASE_STRINGS),
                "ipo": self.pick(PERIODS),
            }
            payload = self.loosely(
                profile
                | {"phone": self.pick(phones), "marketCapitalization": make_number()}
            )
        elif feed == "stock_info":
            payload = self.loosely(
                {
                    "symbol": self.symbol(),
                    "description": self.pick(EDGE_CASE_STRINGS),
                    "type": "Stock",
                }
            )
        else:
            series = {
                name: self.mostly(
                    self.series(make_number, JSON_EDGE_CASES, JSON_EDGE_CASES),
                    JSON_EDGE_CASES,
                )
                for name in ("quarterly", "annual")
            }
            payload = {
                "metric": self.mostly(self.snapshot(make_number), JSON_EDGE_CASES),
                "series": series,
            }
        return self.mostly(payload, JSON_EDGE_CASES)

    def text(self, value: object) -> str:
        text = json.dumps(
            value, ensure_ascii=self.pick([True, False]), indent=self.pick([None, 1])
        )
        return self.mostly(
            text,
            [
                "",
                text[:-1],
                text + "]",
                text + " x",
                text + "," + text,
                f"[{text}]",
                "null",
            ],
        )

    def envelope(self, feed: str, category: object) -> str:
        def make_record(symbol: str):
            record = (
                self.answer(feed)
                if feed == "stock_info"
                else {"symbol": symbol, "metrics": self.answer(feed)}
            )
            return self.mostly(record, JSON_EDGE_CASES, 0.1)

        return self.text(
            {symbol: make_record(symbol) for symbol in self.some(EDGE_CASE_SYMBOLS)}
            | {"category": category}
        )

    def response(self, seq: int) -> dict:
        feed = self.mostly(self.pick(FEEDS), ["dividends"], 0.03)
        payload = (
            self.several(lambda: self.answer(feed), 4)
            if feed == "stock_info"
            else self.answer(feed)
        )
        return {
            "seq": seq,
            "feed": feed,
            "request_key": self.symbol(),
            "fetched_at": utc_datetime(self.time()),
            "status": self.mostly(200, [None, 429, 204]),
            "body": self.mostly(self.text(payload), [None], 0.05),
        }

    def message(self, offset: int) -> dict:
        feed = self.pick(FEEDS)
        edge_case_categories = [
            None,
            7,
            "",
            f"{feed}_0",
            f"{feed}_01",
            f"{feed}_1\n",
            f"../{feed}_1",
            "PRICE_1",
            f"{feed}_{'1' * 19}",
        ]
        value = self.envelope(
            feed,
            self.mostly(
                f"{feed}_{self.pick([1, 2, 600, 10**17])}", edge_case_categories
            ),
        ).encode()
        return {
            "msg_offset": offset,
            "msg_time": utc_datetime(self.time()),
            "msg_value": self.mostly(
                value, [None, value.replace(b"category", b"categor\xff")], 0.08
            ),
        }

    def files(self) -> list[dict]:
        name_templates = [
            f"message_{{}}_{chunk}.json"
            for chunk in (2, 3, 9, 10, 11, "01", 10**17, 10**18, "target_1")
        ]
        name_templates += [
            "message_{}_1.json.bak",
            "MESSAGE_{}_1.json",
            "../message_{}_1.json",
            "_message_{} +:%",
        ]
        return [
            {
                "file_name": template.format(feed),
                "modified_at": utc_datetime(self.time()),
                "content": self.envelope(feed, "x"),
            }
            for feed in FEEDS
            for template in name_templates
        ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    messages = [
        generator.message(offset) for offset in generator.random.sample(range(1000), 70)
    ]
    return {
        "watchlist": [
            {"symbol": symbol}
            for symbol in [
                *EDGE_CASE_SYMBOLS[:4],
                *EDGE_CASE_SYMBOLS[5:],
                "AAA",
                None,
                " c-w ",
                "é",
                "NEW",
            ]
        ],
        "api_responses": [
            generator.response(seq)
            for seq in generator.random.sample(range(-5, 5000), 220)
        ],
        "topic_messages": messages + messages[::4],
        "landed_files": generator.files(),
        "quote_polls": generator.polls(1500, generator.quote),
        "profile_polls": generator.polls(150, generator.profile),
        "financial_polls": generator.polls(60, generator.financials),
        "news_polls": generator.polls(150, generator.news),
        "listing_polls": generator.polls(120, generator.listing),
    }
