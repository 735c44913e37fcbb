"""A small dataset covering all input tables, with edge-case rows that tend to break jobs.

All data is synthetic, including the deliberately malformed strings.
"""

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.building import HEADER, NOON, month, panel_row, request_row, series_rows

# The last two names sort in this order by code point, but in reverse order in UTF-16.
BRANDS = ["Orvanto", "eVolmi", "Éstrovan", "Orvanto ", "～", "\U0001f697"]
REGIONS = ["north", ' say "hi", then\nleave ', "x" * 300]
MISSING_MONTH = 17


def tables(seed: int = 7) -> dict[str, list]:
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(seed)
    history = _make_history(rng)
    recent = _make_recent(rng)
    return {
        "monthly_demand": _add_duplicates(history, rng),
        "recent_demand": _add_duplicates(recent, rng),
        "forecast_log": _add_duplicates(_make_forecasts(history + recent, rng), rng),
        "demand_updates": _add_duplicates(
            _make_updates(history[-40:] + recent, rng), rng
        ),
        "demand_files": _add_duplicates(_make_demand_files(), rng),
        "scoring_requests": _add_duplicates(_make_requests(rng), rng),
        "endpoint_log": _add_duplicates(_make_calls(rng), rng),
        "forecast_lookups": _add_duplicates(_make_lookups(), rng),
        "metric_files": _make_metric_files(),
        "saved_filters": _make_filters(),
        "region_catalog": [
            (REGIONS[0], "coast", 1.5),
            (REGIONS[1], "metro", 0.0),
            ("flat", None, None),
        ],
        "brand_catalog": [
            ("Orvanto", "core", 200, 35_000, [0.8 + step / 25 for step in range(12)]),
            ("eVolmi", "core", None, -5, [0.0, None, 1.1]),
            ("Éstrovan", None, 0, None, None),
            ("Newcomer", "core", 90, 0, []),
            ("Outsider", "premium", 90, 1, None),
        ],
        **_make_order_tables(),
    }


def _add_duplicates(rows: list, rng: random.Random) -> list:
    """Duplicate some rows, skew the table so that one row makes up a third of it, and shuffle."""
    with_duplicates = rows + rows[::9] + [rows[0]] * (len(rows) // 2)
    rng.shuffle(with_duplicates)
    return with_duplicates


def _make_noisy_rows(rng, brand, region, months, base_price):
    level = rng.randint(40, 400)
    for index in months:
        promotion = rng.choice([0, 0, 0, 1, 1, None, 2])
        seasonality = 1 + 0.25 * math.sin(index * math.pi / 6)
        sales = round(
            level * seasonality * (1.15 if promotion else 1) * rng.gauss(1, 0.05)
        )
        sales = rng.choices([sales, None, 0, -3, sales * 5], [200, 2, 1, 1, 2])[0]
        price = rng.choices(
            [base_price + rng.randint(0, 90_000), None, 700, -1], [50, 2, 1, 1]
        )[0]
        discount = rng.choice(["low", "medium", "high", " high", "", None])
        yield panel_row(month(index), brand, region, sales, price, promotion, discount)


def _make_history(rng: random.Random) -> list:
    rows = [
        *series_rows([50] * 84, "Constant", "flat"),
        *series_rows([50] * 84, "Constant", "level"),
        *series_rows([50] * 84, "Twin", "flat"),
        *series_rows([50] * 84, "Twin", "level"),
        *series_rows([0] * 84, "Unsold", "idle"),
        *series_rows(range(40, -44, -1), "Falling", "returns"),
        *series_rows([None] * 30, "Silent", "quiet", start=54),
        *series_rows([9] * 36, "Returning", "north", start=48, skip=range(12, 24)),
        *series_rows([5, 6, 7], "Newcomer", "north", start=81),
        *series_rows([5], "Outsider", "north", start=60),
        *series_rows([5] * 11, "Newcomer", "returns", start=73),
        *series_rows([5, None], "Newcomer", "lonely", start=82),
    ]
    for brand in BRANDS:
        for region in REGIONS:
            months = [index for index in range(84) if rng.random() > 0.01]
            rows += _make_noisy_rows(rng, brand, region, months, 600_000)
    rows.append(panel_row(month(84), "Silent", "quiet", None, None))
    return [row for row in rows if row[0] != month(MISSING_MONTH)]


def _make_recent(rng: random.Random) -> list:
    rows = [
        *series_rows([50] * 6, "Constant", "flat", start=84),
        *series_rows([51] * 6, "Twin", "flat", start=84),
        *series_rows([0] * 6, "Unsold", "idle", start=84),
        *series_rows([4] * 3, "Silent", "quiet", start=84),
        panel_row(month(85), "Unseen", "north", discount="unknown"),
    ]
    for brand in BRANDS:
        for region in [*REGIONS, "new region"]:
            rows += _make_noisy_rows(
                rng, brand, region, [83, 84, 85, 86, 87, 89], 900_000
            )
    return [row for row in rows if row[0] != month(88)]


def _make_forecasts(actuals: list, rng: random.Random) -> list:
    forecasts = [("champion", month(95), "Orvanto", "north", 12.75, None, None)]
    for day, brand, region, sales, *_ in actuals:
        for model in ("champion", "challenger", "seasonal") if day >= month(71) else ():
            for _ in range(rng.choice([0, 1, 1, 1, 1, 2])):
                estimate = (sales or 10) + rng.randint(-400, 400) / 16 + 1 / 64
                predicted = rng.choices([estimate, None, -2.5], [30, 1, 1])[0]
                bounds = (
                    estimate - 20,
                    rng.choice([estimate + 20, float(sales or 0), None]),
                )
                interval = bounds if model == "seasonal" else (None, None)
                forecasts.append((model, day, brand, region, predicted, *interval))
    forecasts.append(("one_pair", month(75), "Constant", "flat", 48.0, None, None))
    forecasts.append(("only_zeros", month(75), "Unsold", "idle", 3.0, 0.0, 4.0))
    return [
        (forecast_id, NOON, *forecast) for forecast_id, forecast in enumerate(forecasts)
    ]


def _make_updates(rows: list, rng: random.Random) -> list:
    monday_run = datetime(2025, 3, 10, 8)
    times = [
        monday_run,
        monday_run - timedelta(days=30),
        monday_run - timedelta(microseconds=1),
    ]
    times += [NOON + timedelta(hours=rng.randint(0, 2000)) for _ in range(20)]
    updates = [
        (*row[:3], rng.choice([row[3], row[3], 77, None, 0]), *row[4:])
        for row in rng.choices(rows, k=400)
    ]
    updates += [
        panel_row(None),
        panel_row(month(85), brand=None),
        panel_row(month(85), region=None),
        panel_row(date(2025, 2, 15), "Orvanto", "north"),
        *(
            panel_row(date(year, 2, 1), sales=sales)
            for year in (225, 9025)
            for sales in range(4)
        ),
    ]
    return [
        (update_id, rng.choice(times), *row) for update_id, row in enumerate(updates)
    ]


def _make_demand_files() -> list:
    valid = "2025-01-01,Orvanto,north,5,700,1,0,low"
    records = [
        valid,
        valid,
        "2024-12-01,Constant,flat,1,1,1,1,restates the history",
        "2025-02-01, Orvanto ,north,,,,,",
        '2025-03-01,"Orvanto",north,-0,007,999999999,-1, high',
        *(
            valid.replace("2025-01-01", day)
            for day in ("2025-13-01", "2025-01-02", "2025-1-01", "")
        ),
        *(
            valid.replace(",5,", f",{n},")
            for n in ("5.0", "five", " 5", "+5", "1234567890", "٥")
        ),
        valid.replace("Orvanto", ""),
        valid.replace("north", ""),
        f"{valid},stray",
        "2025-01-01,cut",
        " ",
    ]
    contents = [
        (len(records), "\n".join([HEADER, *records])),
        (1, f"\r\n\n{HEADER}\r\n\r\n{valid.replace(',5,', ',6,')}\r\n"),
        (
            None,
            f"remark,{HEADER},sales\nfine,2025-04-01,eVolmi,north,8,,0,1,,ignored\n",
        ),
        (2, f"{HEADER}\n2025-05-01,eVolmi,north,8,1,0,0,low\r"),
        (1, f"{HEADER.upper()}\n{valid}"),
        (9, f"{HEADER.replace('sales,', '')}\n{valid}"),
        (0, HEADER),
        (0, "\n\r\n"),
        (0, ""),
        (None, None),
    ]
    return [(file_id, NOON, *content) for file_id, content in enumerate(contents)]


def _make_requests(rng: random.Random) -> list:
    row = [float(value) for value in range(17)]
    valid = json.dumps({"features": [row]})
    bodies = [
        [row, row],
        [["3", "-1.5e2", None, *row[3:]]],
        [[None] * 17],
        json.dumps({"note": {"features": 1}, "features": [row], "x": "[["}, indent=2),
        *(
            [[value, *row[1:]]]
            for value in ("n/a", "", " 3", "03", "1,2", "NaN", True, [1], {})
        ),
        *([row, invalid_row] for invalid_row in (row[1:], row + [1], None, 5)),
        row,
        [],
        [[]],
        json.dumps({"features": json.dumps([row])}),
        '{"features": null}',
        valid.replace("features", "Features"),
        *(valid + suffix for suffix in (" x", "]", ", 1", valid)),
        *(valid[:-1], f"[{valid}]", valid.replace('"', "'"), "null", "7", "", None),
    ]
    requests = [(body, "application/json") for body in bodies]
    requests += [
        (valid, mime) for mime in (None, "Application/JSON", "application/json; v=1")
    ]
    requests += [
        ([[rng.randint(0, 900) for _ in row]], "application/json") for _ in range(20)
    ]
    sunday_night = datetime(2025, 3, 9, 23, 59, 59)
    return [
        request_row(
            request_id, *request, sunday_night + timedelta(hours=9 * (request_id % 40))
        )
        for request_id, request in enumerate(requests)
    ]


def _make_calls(rng: random.Random) -> list:
    boundary_calls = [(200, 500)] * 94 + [(200, 501)] * 5 + [(500, 1)]
    calls = [(NOON, "steady", *call) for call in boundary_calls]
    # This range includes the hour skipped by the DST transition in the session time zone.
    calls += [
        (
            datetime(2025, 3, 8, 23) + timedelta(minutes=rng.randint(0, 300)),
            rng.choice(["busy", "busy", "Busy"]),
            rng.choice([200] * 30 + [499, 500, 599, 600, None]),
            rng.choice([rng.randint(10, 530), None]),
        )
        for _ in range(600)
    ]
    calls.append((NOON, "untimed", None, None))
    return [(call_id, *call) for call_id, call in enumerate(calls)]


def _make_lookups() -> list:
    valid = "brand=Orvanto region=north month=2025-12"
    queries = [
        valid,
        " month=2025-12\tregion=north\n\x0bbrand=Orvanto unit=cars\r\n",
        f"month=2024-02 brand=nobody {valid}",
        *(
            f"brand={brand} region=north month=2025-0{n}"
            for brand in BRANDS
            for n in range(1, 7)
        ),
        *(
            valid.replace("2025-12", text)
            for text in ("2030-01", "2025-13", "2025-1", "2025-12-01")
        ),
        *(f"{valid} {extra}" for extra in ("please", "a=b=c")),
        valid.replace(" ", "\N{NO-BREAK SPACE}"),
        valid.replace("brand", "Brand"),
        valid.lower(),
        "",
        None,
    ]
    return [(lookup_id, NOON, query) for lookup_id, query in enumerate(queries)]


def _make_metric_files() -> list:
    documents = [
        [
            {"model": "market_arima", "MAE": 190.5, "RMSE": 240, "MAPE": 15},
            {"MAPE": 9.99, "model": "trees_a", "extra": [1]},
            {"model": "trees_a", "MAE": None, "RMSE": "12", "MAPE": 9.99},
            {"model": 5, "MAE": True, "mape": 1, "MAPE": 10.0},
        ],
        [{}, {"model": "Market_Arima", "MAPE": None}],
        [{"model": "trees_a", "MAPE": 1e-7}, None],
        [{"model": "trees_a"}, 5],
        {"model": "trees_a", "MAPE": 1},
        [],
    ]
    texts = [json.dumps(document, indent=2) for document in documents]
    texts += [texts[0][:-3], f"{texts[0]} more", "", None]
    return [(file_id, NOON, text) for file_id, text in enumerate(texts)]


def _make_filters() -> list:
    filters = [
        (None, None, None, None),
        (["Twin", "Constant", "Twin", None, "nobody"], None, 2019, None),
        (None, ["north", "north", None, "nowhere"], None, 2020),
        (["Orvanto", None], REGIONS, 2024, 2024),
        (["Unsold"], ["idle"], 0, 9999),
        (["Falling"], None, 2022, 2024),
        (["Silent"], None, None, None),
        ([], None, None, None),
        (None, [], None, None),
        ([None], [None], None, None),
        (None, None, 2022, 2021),
    ]
    return [(filter_id, *criteria) for filter_id, criteria in enumerate(filters)]


def _make_order_tables() -> dict[str, list]:
    return {
        "region": [(0, "EAST"), (1, "WEST"), (2, "WEST")],
        "nation": [(0, 0), (1, 1), (2, 2), (3, 9)],
        "customer": [(0, 0), (1, 1), (2, 2), (3, 3), (4, None)],
        "part": [(0, "Brand#1"), (1, "Brand#1"), (2, "brand#1"), (3, None)],
        "orders": [
            (0, 0, datetime(1995, 11, 30, 23, 59)),
            (1, 1, datetime(1996, 1, 1)),
            (2, 2, datetime(1996, 1, 31)),
            (3, 3, datetime(1996, 1, 5)),
            (4, None, datetime(1996, 4, 2)),
            (5, 0, None),
        ],
        "lineitem": [
            *(
                (order, part, 2.0, 50.5)
                for order in range(7)
                for part in (0, 0, 1, 3, 8, None)
            ),
            (0, 2, 1.0, 10.0),
            (0, 2, -1.0, 10.0),
            *(
                (1, 0, invalid, 1.0)
                for invalid in (None, math.nan, math.inf, -math.inf)
            ),
            *((1, 0, 1.0, invalid) for invalid in (None, math.nan, math.inf)),
        ],
    }
