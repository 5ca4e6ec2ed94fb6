"""Generate a small edge-case dataset. All names, codes and malformed payloads are synthetic.

Timestamps fall on a coarse grid, plus or minus a microsecond, to produce many ties and boundary
values. The data is skewed: investor 1 holds a third of the positions, and one valuation has a
third of the lines.
"""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from spotbook.sources import tables
from spotbook.sources.tables import Table

NOW = datetime(2025, 3, 14, 12)
DAY = timedelta(days=1)
TICK = timedelta(microseconds=1)

# Symbol -> (initial rate, first quoted day, last quoted day), with days counted back from NOW.
SERIES = {
    "AAA/USD": (1.25, 100, -1),
    "USD/BBB": (150.0, 100, 0),
    "CCC/USD": (0.5, 100, 5),
    "USD/CCC": (2.01, 100, 0),
    "DDD/USD": (4.0, 40, 0),
    "USD/DDD": (0.25, 100, 0),
    "AAA/BBB": (187.5, 100, 0),
    "BBB/AAA": (0.00534, 60, 0),
    "AAA/CCC": (2.5, 100, 0),
    "DDD/BBB": (600.0, 100, 0),
    "AAA/EEE": (7.0, 100, 0),
    "EEE/HHH": (3.0, 100, 0),
    "FFF/GGG": (9.0, 100, 0),
    "EEE/USDX": (0.2, 30, 0),
    "JJJ/USD": (3.0, 30, 3),
    "KKK/USD": (3.0, 30, 3),
}
EDGE_CASE_SYMBOLS = [
    *["aaa/usd", "AAA/USD ", "AAA_USD", "É/😀"],
    *["AAA/", "/USD", "A/B/C", "AAA/AAA", "USD/USD"],
]
INVALID_RATES = [None, math.nan, math.inf, 0.0, -1.5, 1e12, 9e-9]
INVESTOR_NAMES = [
    "Omnibus",
    "Ann",
    "ann",
    "Ann ",
    "Zoé",
    "Zoé",
    'O\'Neil, "Bo"',
    "x" * 255,
] + [f"Investor {i}" for i in range(22)]
UNKNOWN_INVESTOR_NAMES = [None, "ANN", "", "y" * 256]
NUMERIC_STRINGS = [
    *[
        "0",
        "-0",
        "+5",
        "007.50",
        "1.123456780000",
        "999999999999.99999999",
        "1000000000000",
    ],
    *[
        "1.123456789",
        "1000000000000.123456789",
        "1e3",
        " 1",
        "1.",
        ".5",
        "1,000",
        "",
        "NaN",
        None,
    ],
]


def generate_edge_case_tables() -> dict[Table, list[tuple]]:
    """Generate deterministic edge-case rows for each table."""
    rng = random.Random(7)
    rates = _generate_rates(rng)
    positions, fx_positions = _generate_positions(rng)
    headers, lines, details = _generate_history(rng, positions)
    rows_by_table = {
        tables.RATES: rates,
        tables.INVESTORS: [
            (
                investor_id,
                name,
                rng.choice([None, NOW - 200 * DAY]),
                rng.choice([None, NOW - DAY]),
            )
            for investor_id, name in enumerate(INVESTOR_NAMES, start=1)
        ],
        tables.POSITIONS: positions,
        tables.FX_POSITIONS: fx_positions,
        tables.VALUATION_HEADERS: headers,
        tables.VALUATION_LINES: lines,
        tables.VALUATION_DETAILS: details,
        tables.FEED_PROFILES: _generate_profiles(),
        tables.FEED_RESPONSES: _with_duplicates(rng, _generate_responses(rng)),
        tables.QUOTE_FILES: _with_duplicates(rng, _generate_quote_files(rng, rates)),
        tables.POSITION_REQUESTS: _with_duplicates(
            rng, _generate_position_requests(rng)
        ),
        tables.INVESTOR_REQUESTS: _with_duplicates(
            rng, _generate_investor_requests(rng, headers)
        ),
    }
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    return rows_by_table


def _random_timestamp(rng: random.Random, days_back: int) -> datetime:
    time_of_day = timedelta(hours=rng.choice([0, 8, 9, 12, 17]))
    return (
        NOW.replace(hour=0)
        - days_back * DAY
        + time_of_day
        + rng.choice([-1, 0, 0, 1]) * TICK
    )


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 5)


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.1 else default


def _generate_rates(rng: random.Random) -> list[tuple]:
    rates = {}
    for symbol, (level, first_day, last_day) in SERIES.items():
        for days_back in range(first_day, last_day - 1, -1):
            for _ in range(rng.choice([0, 2, 3, 4])):
                level *= math.exp(rng.gauss(0, 0.001))
                rate = _maybe_edge_case(
                    rng, *[level] * 10, level * 1.05, level * 0.95, *INVALID_RATES
                )
                rates[symbol, _random_timestamp(rng, days_back)] = rate and round(
                    rate, 9
                )
        if last_day <= 0:
            rates[symbol, NOW - timedelta(minutes=1)] = float(f"{level:.8f}5")
    for symbol in EDGE_CASE_SYMBOLS:
        rates |= {
            (symbol, _random_timestamp(rng, days_back)): 1.25 for days_back in (0, 1, 9)
        }
    rates |= {("PEG/USD", NOW - days_back * DAY): 2.0 for days_back in range(60)}
    rates |= {("JJJ/USD", NOW - DAY): 3.0, ("KKK/USD", NOW - DAY - TICK): 3.0}
    rates |= {
        ("NIL/USD", NOW - days_back * DAY): rate
        for days_back, rate in enumerate(INVALID_RATES)
    }
    return [(*key, rate) for key, rate in rates.items()]


def _generate_positions(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    valid_symbols = ["AAA/USD", "USD/BBB", "AAA/BBB", "BBB/AAA", "USD/DDD", "PEG/USD"]
    mixed_symbols = [*SERIES, "NIL/USD", "ZZZ/USD", "AAA/DDD", "AAA/AAA", "aaa/usd"]
    positions = []
    fx_positions = [(9000, "AAA", "USD", 1, 1)]
    for position_id in range(1, 241):
        investor_id = (
            1 if position_id % 3 == 0 else rng.randint(3, len(INVESTOR_NAMES) + 2)
        )
        symbol = rng.choice(mixed_symbols if investor_id > 18 else valid_symbols)
        opened_at = _random_timestamp(
            rng, rng.choice([3, 3, -2, 120, *range(0, 70, 7)])
        )
        position_type = _maybe_edge_case(rng, "FX_SPOT", "FX_FORWARD", "fx_spot")
        positions.append(
            (
                position_id,
                investor_id,
                position_type,
                symbol,
                opened_at,
                rng.choice([None, opened_at]),
                None,
            )
        )
        base, quote = symbol.split("/")
        if investor_id > 18:
            quote = _maybe_edge_case(rng, quote, quote.lower(), "US", "BBB")
        random_amount = Decimal(rng.randint(-(10**13), 10**14)) / 10**8
        amount = rng.choice([1000, -1000, 0, "0.00000001", random_amount])
        entry_rate = _maybe_edge_case(
            rng, round(SERIES.get(symbol, [2])[0] * rng.uniform(0.98, 1.02), 8), 0, 40
        )
        if rng.random() < 0.95:
            fx_positions.append(
                (
                    position_id,
                    base,
                    quote,
                    0 if investor_id == 5 else amount,
                    entry_rate,
                )
            )
    return positions, fx_positions


def _generate_history(
    rng: random.Random, positions: list[tuple]
) -> tuple[list[tuple], ...]:
    investor_ids = [1, 3, 4, *range(1, 34)]
    keys = {
        (rng.choice(investor_ids), _random_timestamp(rng, rng.randint(0, 9) ** 2))
        for _ in range(120)
    }
    amounts = [0, 5, -5, "-0.001", "0.005", "0.015", "1234567.125", "33.33333333"]
    headers = []
    lines = [(9000, 9000, 1, 1, 1)]
    details = [(9001, 1)]
    for valuation_id, (investor_id, date) in enumerate(
        [(1, NOW), *sorted(keys - {(1, NOW)})], start=1
    ):
        investor_positions = [
            position for position in positions if position[1] == investor_id
        ]
        deleted_position = (8000, 0, "", "")
        random_position = rng.choice(positions)
        valued_positions = set(
            rng.choices(
                [*investor_positions, deleted_position, random_position],
                k=rng.randint(0, 9),
            )
        )
        total = Decimal(_maybe_edge_case(rng, 0, "0.00000001"))
        for position in (
            positions
            if valuation_id == 1
            else sorted(valued_positions, key=lambda row: row[0])
        ):
            value = rng.choice(amounts)
            total += Decimal(value)
            lines.append(
                (len(lines), valuation_id, position[0], value, rng.choice(amounts))
            )
            if rng.random() < 0.95:
                level = SERIES.get(position[3], [2])[0]
                details.append((lines[-1][0], _maybe_edge_case(rng, level, "1.00005")))
        headers.append((valuation_id, investor_id, date, total))
    return headers, lines, details


def _generate_profiles() -> list[tuple]:
    json_configs = [
        (
            "one",
            '{\n"symbols": ["AAA/USD", null, "X/Y", "X/Y"],\n"base_rates": {"AAA/USD": 1.1}}',
        ),
        (
            "one",
            '{"symbols": null, "base_rates": {"AAA/USD": 0.9, "USD/BBB": 140, "AAA/BBB": 7}}',
        ),
        ("bare", "{}"),
        ("none", '{"symbols": [], "base_rates": {"PEG/USD": null}}'),
        ("cut", '{"base_rates": {"AAA/USD": 99'),
        ("trailing", '{"base_rates": {"AAA/USD": 98}} x'),
        ("list", "[{}]"),
        ("null", None),
    ]
    tickers = ["AAA/USD", "AAA/USD", "USD/BBB", "NIL/USD", "", None]
    profiles = [
        (name, "daily", tickers, NOW - 30 * DAY, None, config)
        for name, config in json_configs
    ]
    future_profile = ("later", "polled", ["JJJ/USD"], NOW + DAY, 5)
    idle_profile = ("idle", "polled", [], NOW, 5)
    polled_feeds = [
        ("fast", tickers, 420),
        ("fast", list(EDGE_CASE_SYMBOLS), 7),
        ("fast", ["USD/BBB"], 0),
    ]
    polled_feeds += [("slow", ["AAA/USD"], 7200), ("slow", ["USD/BBB"], None)]
    profiles += [
        (name, "polled", pairs, NOW + DAY, seconds)
        for name, pairs, seconds in polled_feeds
    ]
    return [*profiles, future_profile, idle_profile]


def _generate_responses(rng: random.Random) -> list[tuple]:
    def make_body(rate) -> str:
        return json.dumps(
            {"Realtime Currency Exchange Rate": {"5. Exchange Rate": rate}}, indent=1
        )

    edge_case_bodies = [
        *map(make_body, [0, -2.5, "1e-3", "NaN", "1,5", "", None, True, {}, "1e999"]),
        *[
            '{"Note": "slow down"}',
            '{"Information": "é", "Note": null}',
            '{"Information": "é"}',
        ],
        *[
            '{"Realtime Currency Exchange Rate": null, "Note": "x"}',
            '{"note": "x"}',
            "{}",
            "[]",
        ],
        '{"Realtime Currency Exchange Rate": "1.5"}',
        *[make_body(1)[:-1], make_body(1) * 2, f"[{make_body(1)}]"],
        *["{'Note': 'x'}", "<html>", "null", "", None],
    ]
    return [
        (
            i,
            rng.choice(["fast", "fast", "slow"]),
            _maybe_edge_case(
                rng, rng.choice(["AAA/USD", "USD/BBB"]), *EDGE_CASE_SYMBOLS
            ),
            _random_timestamp(rng, rng.randint(0, 1))
            + timedelta(minutes=10 * rng.randint(0, 4)),
            _maybe_edge_case(rng, 200, 429, 503, None),
            (
                edge_case_bodies[i // 2 % len(edge_case_bodies)]
                if i % 2
                else make_body(str(rng.random()))
            ),
        )
        for i in range(400)
    ]


def _generate_quote_files(rng: random.Random, rates: list[tuple]) -> list[tuple]:
    edge_case_fields = [
        *(
            ("symbol", value)
            for value in [None, "", 5, ["A"], "A" * 11, "A" * 10, "😀" * 10]
        ),
        *(("rate", value) for value in ["1.5", "n/a", "Infinity", "1,5"]),
        *(("rate", value) for value in [None, 0, -1, 1e-7, True, [1]]),
        *(
            ("date", value)
            for value in [None, "", 20250301, "2025-02-30 10:00:00", "2025-03-01"]
        ),
        *(
            ("date", f"2025-03-01{time}")
            for time in ["T10:00:00", " 24:00:00", " 10:00:60"]
        ),
        *(("date", f"2025-03-01 10:00:00{suffix}") for suffix in ["Z", " "]),
        *(
            ("date", f"2025-03-01 10:00:00.{digits}")
            for digits in ["", "5", "500", "1234567"]
        ),
        ("origin", {"rate": 0, "symbol": "inner"}),
    ]
    files = []
    for i in range(400):
        symbol = rng.choice([*SERIES, *EDGE_CASE_SYMBOLS, "NEW/USD"])
        date = _random_timestamp(rng, rng.randint(-1, 2))
        if i % 4 == 0:
            symbol, date, rate = rng.choice(rates)
        if i % 8 or not math.isfinite(rate or 0):
            rate = rng.choice([1.5, 2.25, 3])
        quote = {"symbol": symbol, "date": str(date), "rate": rate}
        body = json.dumps(quote | dict(edge_case_fields[i : i + 1]))
        if i >= len(edge_case_fields):
            reordered_body = json.dumps(quote, sort_keys=True, indent=2)
            malformed_bodies = [
                None,
                "",
                body[:-1],
                body + "}",
                f"[{body}]",
                f"{body},{body}",
            ]
            body = _maybe_edge_case(rng, body, *malformed_bodies, reordered_body)
        filename_date = _maybe_edge_case(rng, date, date - 9 * DAY)
        name = f"{symbol.replace('/', '_')}_{filename_date:%Y%m%d%H%M%S%f}.json"
        name = _maybe_edge_case(
            rng, name, "quote.json", f"{name}.tmp", name.upper(), f"X{name}"
        )
        delay = rng.choice(
            [TICK, timedelta(hours=2), DAY, DAY + TICK, -DAY, -DAY - TICK, 60 * DAY]
        )
        files.append(
            (
                name,
                _maybe_edge_case(rng, "fast", "", "a/b=c %", "Fast", "007"),
                date + delay,
                body,
            )
        )
    return files


def _generate_position_requests(rng: random.Random) -> list[tuple]:
    return [
        (
            request_id,
            NOW - rng.randint(0, 3) * DAY,
            rng.choice(
                [None, None, rng.randint(1, 25), _maybe_edge_case(rng, 3, 9000)]
            ),
            _maybe_edge_case(
                rng,
                rng.choice(["Omnibus", *INVESTOR_NAMES[:9], "Newcomer"]),
                *UNKNOWN_INVESTOR_NAMES,
            ),
            *_maybe_edge_case(
                rng,
                rng.choice(
                    [
                        ("AAA/USD", NOW - DAY, "AAA", "usd"),
                        ("USD/BBB", NOW, "USD", "BBB"),
                    ]
                ),
                ("ZZZ/USD", NOW, "ZZZ", "USD"),
                ("AAA/USD", None, "AAA", "USD"),
                ("AAA/USD", NOW, "USD", "AAA"),
                ("aaa/usd", NOW, "aaa", "usd"),
                ("EEE/USDX", NOW, "EEE", "USDX"),
                (None, NOW, None, "US"),
            ),
            (
                NUMERIC_STRINGS[request_id // 5 % len(NUMERIC_STRINGS)]
                if request_id % 5 == 0
                else f"{request_id}.25"
            ),
            _maybe_edge_case(rng, "1.25", *NUMERIC_STRINGS),
        )
        for request_id in range(300)
    ]


def _generate_investor_requests(
    rng: random.Random, headers: list[tuple]
) -> list[tuple]:
    requests = [
        (
            request_id,
            _random_timestamp(rng, rng.choice([0, 0, 1, 5, 50, 120])),
            _maybe_edge_case(
                rng,
                rng.choice(["VALUE", "VALUE", "OPEN", "RENAME"]),
                "CLEAR",
                "value",
                None,
            ),
            rng.choice(
                [
                    *INVESTOR_NAMES,
                    *["Omnibus"] * 10,
                    *UNKNOWN_INVESTOR_NAMES,
                    "omnibus",
                    "Newcomer",
                ]
            ),
            rng.choice([None, "Ann", "z" * 256, *(f"New name {i}" for i in range(9))]),
        )
        for request_id in range(300)
    ]
    return [
        *requests,
        (900, headers[0][2], "VALUE", "Omnibus"),
        (901, NOW, "CLEAR", "ann"),
    ]
