"""Small input tables covering edge cases. All data, including the malformed JSON, is synthetic.

The data is skewed: one symbol accounts for over a third of the rows, many with the same timestamp.
"""

from __future__ import annotations

import datetime
import json
import math
import random

import pyarrow as pa

from tests.support import make_arrow_table, timestamp_at

SAMPLE_SYMBOLS = ["HOT"] * 7 + [
    "hot",
    "HOT ",
    'Q"/\\Ø[]',
    " ",
    "FLAT",
    "HUGE",
    "😀",
    "",
    None,
]
INVALID_PRICES = [None, float("nan"), float("inf"), -float("inf"), 0.0, -0.4, -3.7]

MALFORMED_PAYLOADS = [
    None,
    "",
    "ping",
    "null",
    "7",
    "[]",
    "{}",
    "[{}]",
    "[1]",
    "[{",
    "[[]]",
    "[{}] x",
    "{}{}",
]
EDGE_CASE_TICKS = [
    '{"StockSymbol":"HOT","LastTradePrice":1}',
    '[{"StockSymbol":7,"LastTradePrice":1}]',
    '[{"StockSymbol":"7","LastTradePrice":" +1.5e1 ","LastTradeDateTime":"2019-02-30T10:00Z"}]',
    '[{"StockSymbol":"HOT","LastTradePrice":true}]',
    '[{"StockSymbol":"HOT","LastTradePrice":"1,234.50","LastTradeDateTime":"2024-01-01T00:00Z"}]',
    '[{"StockSymbol":"HOT","LastTradePrice":99,"LastTradeDateTime":"2024-01-01T00:01Z"},5,"x",[]]',
    '[5,{"StockSymbol":"HOT","LastTradePrice":1}]',
    '[{"stocksymbol":"HOT","LastTradePrice":1}]',
    '[{"StockSymbol":"HOT","LastTradePrice":1}]]',
]
EDGE_CASE_QUOTES = [
    '{"quote":{"latestPrice":"5"}}',
    '{"quote":7}',
    '{"latestPrice":5}',
    '[{"quote":{"latestPrice":5}}]',
    '{"quote":{"latestPrice":1e20}}',
]
EDGE_CASE_DAY_PAYLOADS = [
    '[5,{"average":2},"x",null,{"average":"3"},{"average":true},[{"average":9}],{"average":4}]'
]


def make_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    generator = _TestDataGenerator(seed)
    rows_by_table = {
        "watch_commands": generator.commands(),
        "quote_responses": generator.with_copies(generator.quotes()),
        "tick_records": generator.with_copies(generator.tick_records()),
        "result_records": generator.with_copies(generator.result_records()),
        "feed_envelopes": generator.envelopes(),
        "tick_history": generator.with_copies(generator.ticks()),
        "prediction_log": generator.with_copies(generator.predictions()),
        "bar_responses": generator.day_responses(),
        "minute_bars": generator.bars(),
        "svm_models": [
            (1, "a", timestamp_at(20), 0.5, -0.2),
            (4, "A", timestamp_at(60), 2.0, 0.3),
            (3, "no vectors", timestamp_at(60), 1.0, -1.0),
            (2, "a", timestamp_at(7200), 2.0, 0.1),
        ],
        "support_vectors": generator.support_vectors(),
    }
    return {
        name: make_arrow_table(name, generator.sample(rows, len(rows)))
        for name, rows in rows_by_table.items()
    }


def make_trending_tables(seed: int = 1) -> dict[str, pa.Table]:
    """Generate three weeks of bars with learnable multi-hour price trends and some invalid records."""
    generator = _TestDataGenerator(seed)
    bars = []
    responses = []
    for symbol in dict.fromkeys(SAMPLE_SYMBOLS):
        price = 3e6 if symbol == "HUGE" else 40.0
        drift = 0.03
        for day in range(1, 22):
            day_start, averages = (
                datetime.datetime(2019, 4, day, tzinfo=datetime.UTC),
                [],
            )
            for bar_index in range(20 * SAMPLE_SYMBOLS.count(symbol)):
                drift *= -1 if generator.random() < 0.008 else 1
                price += 0 if symbol == "FLAT" else generator.gauss(drift, 0.02)
                averages.append(
                    generator.choice(INVALID_PRICES)
                    if generator.random() < 0.03
                    else price
                )
                ts = day_start + datetime.timedelta(minutes=bar_index // 2)
                bars.append(
                    (len(bars), symbol, day_start.date(), ts, averages[-1], 100)
                )
            body = generator.spoiled(
                [{"average": _finite_or_none(average)} for average in averages],
                *EDGE_CASE_DAY_PAYLOADS,
            )
            responses.append((len(responses), symbol, 20190400 + day, day_start, body))
    rows_by_table = {"minute_bars": bars, "bar_responses": responses}
    return {name: make_arrow_table(name, rows) for name, rows in rows_by_table.items()}


def _finite_or_none(price: float | None) -> float | None:
    return price if price is not None and math.isfinite(price) else None


class _TestDataGenerator(random.Random):
    def with_copies(self, rows: list) -> list:
        return rows + self.sample(rows, len(rows) // 10) + [rows[0]] * 50

    def time(self) -> datetime.datetime:
        """Sample a timestamp from bursts hours apart and around midnight, favoring ties and window boundaries."""
        if self.random() < 0.2:
            return timestamp_at(30)
        burst_start = self.choice([0, 0, 0, 3570, 7200, 86380, 3 * 86400])
        return timestamp_at(
            burst_start
            + self.choice([self.randrange(0, 120, 5), self.randrange(120_000) / 1000])
        )

    def price(self, symbol: str | None) -> float | None:
        if symbol == "FLAT":
            return 0.1
        if self.random() < 0.05:
            return self.choice([*INVALID_PRICES, 1000.0])
        return (3e6 if symbol == "HUGE" else 100) + self.randrange(-300, 300) / 100

    def wire_price(self, symbol: str | None) -> float | None:
        return _finite_or_none(self.price(symbol))

    def spoiled(self, payload: object, *edge_cases: str) -> str | None:
        if self.random() < 0.15:
            return self.choice([*MALFORMED_PAYLOADS, *edge_cases, *edge_cases])
        return json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )

    def symbols(self, count: int) -> enumerate:
        return enumerate(self.choices(SAMPLE_SYMBOLS, k=count))

    def tick_message(self, symbol: str | None) -> str | None:
        price = self.wire_price(symbol)
        tick = {
            "LastTradePrice": self.choice([price, price, str(price)]),
            "StockSymbol": symbol,
            "LastTradeDateTime": f"{self.time():%Y-%m-%dT%H:%MZ}",
        }
        return self.spoiled([tick], *EDGE_CASE_TICKS)

    def result_message(self, symbol: str | None) -> str | None:
        result = {
            "symbol": symbol,
            "timestamp": self.time().timestamp(),
            "average": self.wire_price(symbol),
            "variance": self.random(),
            "trend": self.uniform(-1, 1),
            "prediction": self.choice("01"),
        }
        if self.random() < 0.2:
            result[self.choice(list(result))] = self.choice(
                [None, "5", 1, True, [], {}]
            )
        return self.spoiled(result)

    def commands(self) -> list:
        ops = ["add"] * 5 + ["remove"] * 3 + ["ADD", None]
        rows = [
            (i, symbol, self.time(), self.choice(ops))
            for i, symbol in self.symbols(150)
        ]
        filtered_rows = [
            row for row in rows if row[1] != "HOT" or row[2] < timestamp_at(40)
        ]
        return [
            *filtered_rows,
            (900, "HOT", timestamp_at(40), "add"),
            (901, "QUIET", timestamp_at(0), "add"),
        ]

    def quotes(self) -> list:
        return [
            (
                i,
                s,
                self.time(),
                self.spoiled(
                    {"quote": {"latestPrice": self.wire_price(s)}}, *EDGE_CASE_QUOTES
                ),
            )
            for i, s in self.symbols(500)
        ]

    def tick_records(self) -> list:
        return [
            (i // 3 * 7, i % 3, self.time(), self.tick_message(s))
            for i, s in self.symbols(600)
        ]

    def result_records(self) -> list:
        topics = ["stats", "signals", "ticks", "Stats"]
        return [
            (i // 4, 0, topics[i % 4], self.time(), self.result_message(s))
            for i, s in self.symbols(120)
        ]

    def envelopes(self) -> list:
        rows = []
        for i, symbol in self.symbols(1500):
            topic = self.choice(
                ["ticks"] * 5 + ["stats", "signals", "signals", "other", None]
            )
            value = (
                self.tick_message(symbol)
                if topic == "ticks"
                else self.result_message(symbol)
            )
            object_value_payload = (
                '{"topic":"stats","value":{"symbol":"HOT","timestamp":1}}'
            )
            rows.append(
                (
                    i,
                    self.time(),
                    self.spoiled(
                        {"topic": topic, "value": value}, object_value_payload
                    ),
                )
            )
        return rows

    def ticks(self) -> list:
        rows = []
        for i, symbol in self.symbols(900):
            ts = self.time()
            lag = self.choice([-1, 0, 1, 10, 15, 4000])
            rows.append(
                (
                    i * 5,
                    symbol,
                    ts,
                    self.price(symbol),
                    ts + datetime.timedelta(seconds=lag),
                )
            )
        return [
            *rows,
            (-1, "ZERO", timestamp_at(0), 0.0, timestamp_at(0)),
            (-2, "ZERO", timestamp_at(30), 0.0, timestamp_at(30)),
        ]

    def predictions(self) -> list:
        values = ["0", "1", "1", "1", "None", "", None]
        rows = [
            (i, symbol, self.time(), self.choice(values))
            for i, symbol in self.symbols(500)
        ]
        return [
            *rows,
            (900, "QUIET", timestamp_at(5), "1"),
            (901, "HOT", timestamp_at(-99), "1"),
            (902, "HOT", timestamp_at(9e5), "1"),
        ]

    def day_responses(self) -> list:
        dates = [
            20190331,
            20190401,
            20190402,
            20190415,
            20190430,
            20190501,
            20190400,
            20190231,
            2019041,
        ]
        rows = []
        for i, symbol in self.symbols(150):
            day_bars = [
                {"average": self.wire_price(symbol)}
                for _ in range(self.choice([0, 3, 40]))
            ]
            fetched_at = timestamp_at(self.randrange(3) / 1e6)
            rows.append(
                (
                    i,
                    symbol,
                    self.choice(dates),
                    fetched_at,
                    self.spoiled(day_bars, *EDGE_CASE_DAY_PAYLOADS),
                )
            )
        return [
            *rows,
            (900, "HOT", 20190410, timestamp_at(0), EDGE_CASE_DAY_PAYLOADS[0]),
        ]

    def bars(self) -> list:
        """Generate minute bars whose date order does not always match their timestamp order."""
        rows = []
        for i, symbol in self.symbols(1000):
            day = self.randrange(3)
            ts = timestamp_at(day * 86400 + 60 * self.randrange(60))
            date = datetime.date(2019, 4, 1 + (day if self.random() < 0.99 else 2))
            rows.append((i, symbol, date, ts, self.price(symbol), 100))
        return rows

    def support_vectors(self) -> list:
        model_ids = [1] * 40 + [2] * 6 + [4] * 3 + [99]
        return [
            (i, model_id, *(self.uniform(-1, 1) for _ in range(4)))
            for i, model_id in enumerate(model_ids)
        ]
