"""Small input tables that satisfy their data contracts while covering as many edge cases as possible.

All data is synthetic, including the malformed payloads. Values are drawn from small pools, so ties,
duplicates and collisions are frequent, and rows are written in random order.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from candleworks.operators.payloads import PAYLOAD_KEYS
from candleworks.schemas import CANDLE_FIELDS, TABLE_SCHEMAS
from tests.support import make_arrow_table

# Shortly before the cutoff timestamp that several queries apply to their input.
BASE_TIME = datetime(2024, 2, 14, 23, 30, tzinfo=UTC)

STREAMS = [
    "venue-aaa-1m",
    "venue-aaa-1m",
    "venue-aaa-1M",
    "venue-é币-1h",
    "venue-a-b-1m",
    "venue-aaa-1H",
    "notes",
    "",
]
SYMBOLS = ["AAA", "AAA", "aaa", "É币", "é币", "A-B", "AAA\n", " AAA", "", None]
INTERVAL_CODES = ["1m", "1m", "1M", "1h", "1H", "", None]
LIMITS = [None, 1, 2, 30, 1000, 1001, 0, -(2**31)]
JSON_TEXTS = [
    "{}",
    ' {"a": 1, "a": "x", "A": null} ',
    '{"a": {"b": 1, "b": 2}, "c.d": [1], "\\u0061": true}',
    '{"stream_id": "venue-aaa-1m", "a": "1"}',
    '{"stream_id": "", "say": "\\"\\\\"}',
    '{"stream_id": 7, "": -1.5e3}',
    '{"cause": {"stream_id": "notes"}, "价": "📈"}',
    '{"a": 1} {"a": 2}',
    '{"a": 1},{"a": 2}]',
    "{'a': 1}",
    '{"a": 01}',
    '{"stream_id": "notes"',
    "[{}]",
    '"text"',
    "-0.5",
    "true",
    "null",
    " ",
    "",
    None,
]


class EdgeCaseTables(random.Random):
    def write(self, output_dir: Path) -> str:
        for name, schema in TABLE_SCHEMAS.items():
            rows = getattr(self, name)()
            self.shuffle(rows)
            # Split narrow tables into more files so the same batch size replays every table in a few batches.
            num_files = 2 if name in ("candle_revisions", "topic_records") else 8
            (output_dir / f"{name}.parquet").mkdir()
            for part in range(num_files):
                pq.write_table(
                    make_arrow_table(schema, rows[part::num_files]),
                    output_dir / f"{name}.parquet/{part}.parquet",
                )
        return str(output_dir)

    def moment(self, steps: int = 60, seconds: int = 60) -> datetime:
        return BASE_TIME + timedelta(
            seconds=seconds * self.randrange(steps),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )

    def ids(self, count: int) -> list[int]:
        return self.sample(range(-count, 50 * count), count)

    def with_repeats(self, rows: list) -> list:
        return rows + self.choices(rows, k=len(rows) // 5) + rows[:1] * (len(rows) // 2)

    def candle(
        self, open_time: datetime | None, price: float, null_rate: float = 0.04
    ) -> dict:
        fields = {
            "open_price": self.choice([price, price + 1, price - 1, 0.0]),
            "high_price": price + self.choice([1, 1, 2, 0, -3]),
            "low_price": price - 1,
            "close_price": self.choices([price, 0.0, -1.0], [60, 1, 1])[0],
            "volume": self.choice([1.0, 2.0, 2.0, 3.0, 8.0, 40.0, 0.0, -1.0]),
            "close_time": open_time and open_time + timedelta(seconds=59.999),
            "quote_volume": self.choice([5.0, 7.5, 0.0]),
            "trades": self.choice([0, 3, -1, 2**40]),
            "taker_buy_base": self.choice([0.0, 0.6, 1.5]),
            "taker_buy_quote": 1e-7,
        }
        return {
            "open_time": open_time,
            **{
                name: value
                for name, value in fields.items()
                if self.random() > null_rate
            },
        }

    def candle_revisions(self) -> list[dict]:
        hours = [BASE_TIME + timedelta(hours=step - 30.5) for step in range(45)]
        minutes = [
            BASE_TIME + timedelta(minutes=step)
            for step in (*range(200), 300, 402, 1500)
        ]
        days = [
            datetime(1969, 12, 20, tzinfo=UTC) + timedelta(days=step)
            for step in range(45)
        ]
        months = [
            datetime(year, month, 1, tzinfo=UTC)
            for year in (1969, 2023, 2024, 2100)
            for month in (1, 2, 3, 12)
        ]
        all_series = [
            (
                "AAA",
                "1m",
                minutes
                + [BASE_TIME] * 200
                + [minute + timedelta(seconds=30) for minute in minutes[:3]],
            ),
            ("aaa", "1m", minutes[:25] + [None] * 3),
            ("AAA", "1M", months),
            ("AAA", "1w", days),
            ("AAA", "2m", minutes[:25]),
            ("A-B", "", [None]),
            *(
                (symbol, "1h", hours)
                for symbol in ("AAA", "B", "C", "D", "E", "F", "É币")
            ),
            *((symbol, "1d", days[10:14]) for symbol in "BCDEFGHIJKLMNOP"),
            ("AAA", "1d", days),
        ]
        base_prices = {hour: self.randrange(8, 20) for hour in hours}
        delays = [59.999999, 60, 60, 90, 179.999999, 180, 4000, 86400]
        rows = []
        for symbol, interval_code, open_times in all_series:
            for open_time in open_times:
                price = float(
                    base_prices.get(open_time, 9)
                    + self.randrange(self.choice([1, 4, 9]))
                )
                candle = self.candle(open_time, price)
                base_arrival_time = (
                    open_time if open_time and open_time.year == 2024 else BASE_TIME
                )
                for _ in range(self.choices([0, 1, 2, 3], [1, 14, 4, 2])[0]):
                    candle = self.choice([candle, self.candle(open_time, price)])
                    received_at = base_arrival_time + timedelta(
                        seconds=self.choice(delays)
                    )
                    rows.append(
                        {
                            "symbol": symbol,
                            "interval_code": interval_code,
                            **candle,
                            "received_at": received_at,
                        }
                    )
        return [
            {"revision": revision, **row}
            for revision, row in zip(self.ids(len(rows)), rows)
        ]

    def payload(self) -> bytes | None:
        if self.random() < 0.2:
            text = self.choice(JSON_TEXTS)
            return self.choices(
                [None if text is None else text.encode(), b'{"a": "\xff"}'], [9, 1]
            )[0]
        candle = self.candle(
            BASE_TIME + timedelta(minutes=self.randrange(30)),
            float(self.randrange(5, 9)),
            0.01,
        )
        fields = {PAYLOAD_KEYS[name]: value for name, value in candle.items()}
        if self.random() < 0.2:
            fields[self.choice([*fields, "extra"])] = self.choice(
                ["1.5", None, 2.0, {"close": 1}, "2024-02-14", True]
            )
        tz_suffix = self.choice(["", "", "Z", "+00:00", "-00:01"])
        text = json.dumps(
            fields, default=lambda ts: ts.replace(tzinfo=None).isoformat() + tz_suffix
        )
        return self.choices([text, text[:-1], text + "}", f"\n{text} "], [20, 1, 1, 1])[
            0
        ].encode()

    def topic_records(self) -> list[tuple]:
        return [
            (
                self.choice(STREAMS),
                self.randrange(3),
                offset,
                self.moment(),
                None,
                self.payload(),
            )
            for offset in self.ids(400)
        ]

    def trade_ticks(self) -> list[tuple]:
        rows = []
        for trade_id in self.ids(200):
            traded_at = self.moment(30, seconds=30)
            received_at = traded_at + timedelta(
                seconds=self.choice([0, 0, 1, 120, 120.000001, 150, 180, 9000])
            )
            traded_at = traded_at.replace(
                year=self.choices([2024, 1969, 2030], [20, 1, 1])[0]
            )
            price = self.choice([1.0, 9.0, 10.5, 1e9, 0.0, None])
            qty = self.choice([1.0, 0.25, 3.0, 0.0, None])
            side = self.choice([True, False, None])
            rows.append(
                (
                    trade_id,
                    self.choice(["AAA", "AAA", "aaa"]),
                    traded_at,
                    price,
                    qty,
                    side,
                    received_at,
                )
            )
        return self.with_repeats(rows)

    def entry(self) -> list:
        open_time_ms = int(BASE_TIME.timestamp() + 60 * self.randrange(40)) * 1000
        close_price = f"{self.randrange(5, 9)}.25"
        entry = [
            open_time_ms,
            "1.5",
            2,
            "1e-3",
            close_price,
            0.5,
            str(open_time_ms + 59999),
            "7",
            3,
            "1",
            "2",
            "0",
        ]
        if self.random() < 0.25:
            edge_values = [
                None,
                "",
                "NaN",
                "1e999",
                "1d",
                1.0,
                "1.0",
                True,
                [1],
                2**63,
                -(10**15),
                -1000,
            ]
            entry[self.randrange(len(entry))] = self.choice(edge_values)
        return entry[: self.choices([12, len(CANDLE_FIELDS), 10, 0], [20, 2, 1, 1])[0]]

    def feed_responses(self) -> list[tuple]:
        rows = []
        for poll_id in self.ids(80):
            body = json.dumps([self.entry() for _ in range(self.randrange(12))])
            malformed_body = self.choice(
                [body[:-1], body + "]", "[[1], 2]", "[null]", *JSON_TEXTS]
            )
            body = self.choices([body, malformed_body], [4, 1])[0]
            status = self.choices([200, 299, 199, 300, None], [15, 2, 1, 1, 1])[0]
            symbol, interval_code = self.choice(
                [
                    ("AAA", "1m"),
                    ("AAA", "1m"),
                    ("aaa", "1m"),
                    ("É币", "1h"),
                    ("AAA", "2m"),
                ]
            )
            rows.append((poll_id, symbol, interval_code, self.moment(), status, body))
        return self.with_repeats(rows)

    def config(self) -> dict:
        pools = {
            "symbol": SYMBOLS,
            "interval_code": INTERVAL_CODES,
            "candle_limit": LIMITS,
        }
        return {name: self.choice(pool) for name, pool in pools.items()}

    def subscriptions(self) -> list[dict]:
        return [
            {"subscription_id": key, "requested_at": self.moment(20), **self.config()}
            for key in self.ids(120)
        ]

    def stream_commands(self) -> list[tuple]:
        commands = self.choices(
            ["start", "pause", "resume", "stop", "Stop", ""],
            [8, 10, 16, 1, 1, 1],
            k=120,
        )
        return [
            (
                key,
                self.moment(),
                self.choice([*STREAMS, "quiet"]),
                command,
                self.choice([self.config(), None]),
            )
            for key, command in zip(self.ids(len(commands)), commands)
        ]

    def subscriber_events(self) -> list[tuple]:
        event_types = ["join", "join", "join", "leave", "fail", "JOIN"]
        rows = [
            (key, self.moment(), *map(self.choice, (STREAMS, "aaaaaabA", event_types)))
            for key in self.ids(200)
        ]
        return self.with_repeats(rows)

    def api_requests(self) -> list[tuple]:
        routes = ["list", "start", "start", "pause", "resume", "stop", "START"]
        return [
            (
                key,
                self.moment(12, seconds=15),
                self.choices(["key", "KEY", "other", "", None], [30, 2, 1, 1, 1])[0],
                self.choice(routes),
                self.choice([*STREAMS, None]),
                self.choice([self.config(), self.config(), None]),
            )
            for key in self.ids(600)
        ]

    def outbound_messages(self) -> list[tuple]:
        return [
            (
                key,
                self.moment(5),
                self.choice(["a", "A", "a/b"]),
                self.choice(JSON_TEXTS),
            )
            for key in self.ids(150)
        ]

    def analysis_jobs(self) -> list[tuple]:
        job_types = [None, "simple", "moving_average", "moving_average", "Simple"]
        window_sizes = [None, 1, 2, 7, 0, -1, 2**31 - 1]
        pools = (["a", "a", "", None], [*STREAMS, "x", None], job_types, window_sizes)
        return [(key, BASE_TIME, *map(self.choice, pools)) for key in self.ids(150)]

    def log_entries(self) -> list[tuple]:
        services = ["ingest-service"] * 8
        services += [
            "Ingest-Service",
            "../up",
            "007",
            "é" * 300,
            "__HIVE_DEFAULT_PARTITION__",
            "",
            None,
        ]
        levels = [
            "ERROR",
            "ERROR",
            "error",
            "Critical",
            "warn",
            "INFO",
            "debug",
            "NOTSET",
            " ERROR",
            "",
            None,
        ]
        return [
            (
                key,
                self.moment(25, seconds=self.choice([60, 120]))
                + timedelta(days=self.choice([14, 14, 14, 15, 17])),
                self.choice(services),
                self.choice(levels),
                self.choice(["Polled 3 candles", "two\r\nlines 📈", "%s %d", "", None]),
                self.choice(["2020-01-01T00:00:00", "yesterday", "", None]),
                self.choice([*JSON_TEXTS, *JSON_TEXTS[:7] * 3]),
            )
            for key in self.ids(400)
        ]
