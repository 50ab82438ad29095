"""A small synthetic market dataset covering every kind of malformed row that the jobs must handle."""

import datetime as dt
import math
import random

from factorloom.sources.schemas import (
    BAR_NUMERIC_COLUMNS,
    INDEX_BARS,
    INDEX_NUMERIC_COLUMNS,
)
from tests.support import CUSTOM_FACTOR_COLUMNS

TRADING_DAYS = [
    date
    for date in (dt.date(2025, 1, 6) + dt.timedelta(days=n) for n in range(177))
    if date.weekday() < 5
]
LAST_STORED_DATE = dt.date(2025, 6, 18)
FUNDS = [f"F{n:02d}.X" for n in range(22)] + ["f00.x", "F00.X ", '基金,"甲"']
STOCKS = [f"S{n:02d}.X" for n in range(18)] + ["s00.x", "F00.X"]
INDICES = [f"I{n}.X" for n in range(6)]

_EDGE_CASE_VALUES = (None, math.nan, math.inf, -math.inf, 0.0)
_INVALID_DATES = (
    None,
    "",
    "n/a",
    "20250230",
    "2025-13-05",
    "250618",
    "20250618 ",
    "2025-06-18 24:00:00",
)


def tables() -> dict[str, list]:
    rng = random.Random(7)
    fund_bars = [
        bar
        for n, code in enumerate(FUNDS)
        for bar in _generate_bars(rng, code, late=n > 20, flat=n == 3)
    ]
    stock_bars = [
        bar
        for n, code in enumerate(STOCKS)
        for bar in _generate_bars(rng, code, late=n > 15, flat=False)
    ]
    index_bars = [
        {
            **dict.fromkeys(INDEX_NUMERIC_COLUMNS, 1.5),
            **bar,
            "pct_change": bar["pct_chg"],
            "name": "行业",
        }
        for code in INDICES
        for bar in _generate_bars(rng, code, late=False, flat=False)
    ]
    stored_fund_bars = [
        _format_trade_date(bar) for bar in fund_bars if _is_stored(rng, bar)
    ]
    stock_to_fund = {
        code: FUNDS[n % 5 if n % 2 else 0] for n, code in enumerate(STOCKS)
    } | {"F00.X": "F00.X"}
    return {
        "fund_bars": [
            *stored_fund_bars,
            *stored_fund_bars[::9],
            {**stored_fund_bars[0], "trade_date": "250106"},
        ],
        "stock_bars": [
            {
                **bar,
                "etf_code": (
                    stock_to_fund[bar["ts_code"]] if rng.random() < 0.95 else None
                ),
            }
            for bar in stock_bars
            if _is_stored(rng, bar)
        ],
        "fund_feed": _generate_feed(
            rng,
            [
                bar
                for bar in fund_bars
                if bar["trade_date"].month > 5 or rng.random() < 0.1
            ],
        ),
        "stock_feed": _generate_feed(
            rng, [bar for bar in stock_bars if bar["trade_date"].month > 4]
        ),
        "index_feed": _generate_feed(rng, index_bars),
        "outside_scores": _generate_scores(rng),
        "custom_factors": _generate_custom_factors(rng),
        "index_csv_files": [
            (1, "a.csv", _CSV_CONTENT),
            (2, "a.csv", _CSV_CONTENT),
            (3, "b.csv", _CSV_HEADER),
        ],
        **_generate_reference_lists(rng, stock_to_fund),
    }


def _generate_bars(rng: random.Random, code: str, late: bool, flat: bool) -> list[dict]:
    bars = []
    close = rng.uniform(1, 50)
    volatility = rng.uniform(0.003, 0.03)
    for date in TRADING_DAYS[40 * late :]:
        pre_close = close
        close = 8.0 if flat else round(close * math.exp(rng.gauss(0, volatility)), 3)
        pre_close = close if flat else pre_close
        high = max(pre_close, close) * (1 + volatility * (not flat))
        low = min(pre_close, close)
        vol = float(rng.randrange(1, int(20 / volatility)))
        values = (
            pre_close,
            high,
            low,
            close,
            pre_close,
            close - pre_close,
            100 * (close / pre_close - 1),
            vol,
            vol,
        )
        dirty_values = [
            rng.choice(_EDGE_CASE_VALUES) if rng.random() < 0.01 else value
            for value in values
        ]
        bars.append(
            {
                "ts_code": code,
                "trade_date": date,
                **dict(zip(BAR_NUMERIC_COLUMNS, dirty_values, strict=True)),
            }
        )
    return bars


def _is_stored(rng: random.Random, bar: dict) -> bool:
    """Return whether a bar is already stored: instrument 1 has no history, 2 is months stale, and all have gaps."""
    instrument_id = bar["ts_code"][1:3]
    cutoff_date = dt.date(2025, 3, 3) if instrument_id == "02" else LAST_STORED_DATE
    return (
        instrument_id != "01"
        and bar["trade_date"] <= cutoff_date
        and rng.random() < 0.96
    )


def _format_trade_date(bar: dict, date_format: str = "%Y%m%d") -> dict:
    return {**bar, "trade_date": bar["trade_date"].strftime(date_format)}


def _generate_feed(rng: random.Random, bars: list[dict]) -> list[dict]:
    rows = []
    for bar in [
        *bars,
        *({**bar, "close": rng.choice([None, 9.5])} for bar in bars[::11]),
    ]:
        delay = dt.timedelta(
            hours=rng.choice([9, 10, 23, 24, 24, 200]), minutes=rng.randrange(60)
        )
        row = _format_trade_date(
            bar, rng.choice(["%Y%m%d", "%Y%m%d", "%Y-%m-%d", "%Y-%m-%d 15:00:00"])
        )
        row["fetched_at"] = (
            dt.datetime.combine(bar["trade_date"], dt.time(), dt.UTC) + delay
        )
        row["request_code"] = bar["ts_code"]
        if rng.random() < 0.04:
            row["trade_date"] = rng.choice(_INVALID_DATES)
        if rng.random() < 0.04:
            row["ts_code"] = rng.choice([None, "", "nan", "UNLISTED"])
        rows.append(row)
    rows.sort(key=lambda row: row["fetched_at"])
    sequenced_rows = [{**row, "seq_id": 2**33 + 3 * n} for n, row in enumerate(rows)]
    return sorted(
        [*sequenced_rows, *sequenced_rows[::13]], key=lambda row: row["seq_id"]
    )


def _generate_scores(rng: random.Random) -> list[tuple]:
    rows = []
    for n, date in enumerate(TRADING_DAYS[3:]):
        for code in [*FUNDS[:-2], FUNDS[-1], "UNPRICED"]:
            score = rng.expovariate(2) - rng.expovariate(4)
            edge_cases = {
                0: round(score, 0),
                1: round(score, 1),
                2: None,
                3: rng.choice([*_EDGE_CASE_VALUES, score]),
            }
            if rng.random() < 0.93:
                rows.append((code, date, edge_cases.get(n % 17, score)))
    return [*rows, *rows[::7]]


def _generate_custom_factors(rng: random.Random) -> list[tuple]:
    rows = []
    for code in FUNDS[:12]:
        for date in TRADING_DAYS:
            values = [rng.gauss(0, 1) for _ in CUSTOM_FACTOR_COLUMNS[1:]]
            values += [0.6, 0.004 * values[0] + rng.gauss(0, 0.01)]
            rows.append(
                (
                    code,
                    date,
                    *(
                        rng.choice(_EDGE_CASE_VALUES[:4]) if rng.random() < 0.05 else v
                        for v in values
                    ),
                )
            )
    return [*rows, *rows[::5]]


def _generate_reference_lists(
    rng: random.Random, stock_to_fund: dict[str, str]
) -> dict[str, list]:
    names = [None, ' 甲,"乙" ', "nan", "", "丙" * 5_000]
    industries = [
        *zip(INDICES[:5], names, strict=True),
        (INDICES[0], "second name"),
        ("nan", "x"),
        (None, "y"),
    ]
    industry_funds = [
        *zip(INDICES, FUNDS, strict=False),
        (INDICES[0], FUNDS[7]),
        (INDICES[1], "nan"),
        ("", FUNDS[8]),
    ]
    holdings = [
        (STOCKS[4], "nan"),
        *stock_to_fund.items(),
        (STOCKS[1], FUNDS[3]),
        (None, FUNDS[9]),
        ("Z", FUNDS[9]),
    ]
    members = [
        (
            n,
            rng.choice(INDICES),
            rng.choice([*STOCKS, None, ""]),
            rng.choice(names),
            rng.choice(["20100104", "20250203", "20250401", "20250505", "junk", None]),
            rng.choice([None, None, "", "20250303", "20250512", "2025-05-12"]),
        )
        for n in range(120)
    ]
    return {
        "industries": [(10 * n, *row) for n, row in enumerate(industries)],
        "industry_funds": [
            *industry_funds,
            *industry_funds[:2],
            *((None, code) for code in FUNDS[10:]),
        ],
        "stock_fund_map": [
            (10 * n, *row) for n, row in enumerate(holdings) if row[0] != STOCKS[6]
        ],
        "member_feed": [*members, *members[::6]],
    }


_CSV_HEADER = "\ufeff" + ",".join(INDEX_BARS)
_CSV_NUMERIC_FIELDS = ",1.5" * 11
_CSV_CONTENT = "\r\n".join(
    [
        _CSV_HEADER,
        f'I1.X,20250618," 甲,""乙"" "{_CSV_NUMERIC_FIELDS},-2e3',
        "",
        f'I1.X,2025-06-18,nan{_CSV_NUMERIC_FIELDS},"nan"',
        f"I1.X,20250618,short{_CSV_NUMERIC_FIELDS}",
        f'I1.X,20250618,"open{_CSV_NUMERIC_FIELDS},1',
        f"nan,20250618,x{_CSV_NUMERIC_FIELDS},--",
        f"I1.X,20250618,x{_CSV_NUMERIC_FIELDS},1e999",
    ]
)
