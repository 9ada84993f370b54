"""Generate small versions of all source tables, populated with edge-case rows.

All data is synthetic, including the deliberately corrupted files and responses.
"""

import csv
import io
import json
import math
import random
from datetime import date, datetime, timedelta

from staplewatch.plans.inputs import DEFAULT_REGION
from staplewatch.schemas import QUOTE_COLUMNS
from tests.support import add_months, append_source_file, make_quote

START_DATE = date(2019, 3, 15)
LANDED_AT = datetime(2024, 1, 10, 23, 30)

# The last four distinguish Unicode normalisation forms, and code point order from UTF-16 order.
REGIONS = [
    DEFAULT_REGION,
    "N'ÉKO-EAST",
    "a/b, c",
    "NORTH ",
    "É",
    "E\u0301",
    "\uff21",
    "\U00010400",
]
COMMODITIES = ["Maize", "Maize (flint)", 'Tea ("dust" grade)']
UNITS = ["KG", "50 KG", "2.5 KG", " 40 KG", "1e1 KG", "+5. KG", ".5  KG", "4 KG KG"]
INVALID_UNITS = [
    "40KG",
    "40 kg",
    "40 KG ",
    "0 KG",
    "Sack KG",
    "Crate",
    " KG",
    "",
    "7d KG",
    "1_0 KG",
]
INVALID_UNITS += ["NaN KG", "Infinity KG", "1e999 KG", "0x1p3 KG", "\t5 KG", "5\n KG"]
EDGE_CASE_PRICES = [0.0, -0.0, -3.0, math.nan, math.inf, -math.inf, None]

# Price series that are hard to fit with a regression or fall on a threshold boundary.
SERIES_PATTERNS = {
    "CONSTANT": [5.0] * 14,
    "INEXACT": [0.1] * 15,
    "ZERO": [0.0] * 13,
    "LINE": [float(n) for n in range(1, 13)],
    "DOUBLING": [2.0**n for n in range(14)],
    "ZIGZAG": [3.0, 7.0] * 8,
    "CYCLE": [1.0, 2.0, 6.0] * 6,
    "LATE STEP": [2.0] * 8 + [3.0] * 4,
    "NEGATIVE": [4.0, -1.0, 3.0, -6.0, 2.0, 0.0, 5.0, -2.0, 1.0, 8.0, -3.0, 2.0, 6.0],
    "SHORT": [1.0, 1.2, 1.44, 1.5, 1.4, 1.3, 1.7, 1.8, 2.0, 2.4, 2.2],
    "SINGLE": [9.0],
}


def write_edge_case_tables(data_dir) -> str:
    rng = random.Random(7)
    prices = _generate_prices(rng)
    tables = {
        "prices": prices,
        "price_updates": _generate_updates(rng, prices),
        "weather_daily": _generate_weather(rng),
        "region_weather": _generate_region_weather(rng),
        "cpi": [
            dict(year=year, fp_cpi_totl=cpi)
            for year, cpi in zip(
                range(2017, 2023), [None, math.nan, 0.0, 150.0, 170.5, 201.0]
            )
        ],
        "price_files": _generate_price_files(rng, prices),
        "weather_payloads": _generate_payloads(
            rng, _generate_weather_bodies(rng), ["national", "NORTH"]
        ),
        "cpi_payloads": _generate_payloads(rng, _generate_cpi_bodies(rng), [None]),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        append_source_file(data_dir, name, rows[::2])
        append_source_file(data_dir, name, rows[1::2])
    return str(data_dir)


def _generate_prices(rng: random.Random) -> list[dict]:
    rows = []
    for market_id in range(12):
        market_fields = dict(
            admin1=REGIONS[market_id % 8], market=f"M, {market_id}", market_id=market_id
        )
        for commodity in COMMODITIES:
            base_price = rng.uniform(2, 6)
            for offset in range(rng.randrange(12), rng.choice([30, 40, 40])):
                base_price *= rng.lognormvariate(0.02, 0.15)
                for pricetype, markup in [("Wholesale", 1), ("Retail", 1.3)][
                    : rng.randint(1, 2)
                ]:
                    unit = rng.choice(UNITS)
                    price = round(
                        base_price * markup * float(unit.replace("KG", "") or 1), 2
                    )
                    price_fields = dict(pricetype=pricetype, unit=unit, price=price)
                    price_fields["usdprice"] = round(price / (3 + offset / 10), 2)
                    rows.append(
                        make_quote(
                            date=add_months(START_DATE, offset),
                            commodity=commodity,
                            **market_fields,
                            **price_fields,
                        )
                    )
    rows = [row for row in rows if rng.random() < 0.97]
    overrides = [{column: None} for column in QUOTE_COLUMNS] * 4
    overrides += [{"unit": unit} for unit in INVALID_UNITS] + [
        {"unit": "-2 KG"},
        {"price": 9e3},
    ]
    overrides += [
        {column: value}
        for column in ("price", "usdprice")
        for value in EDGE_CASE_PRICES
    ]
    overrides += [
        {"pricetype": "wholesale"},
        {"commodity": "maize"},
        {"currency": "QXX"},
        {},
        {},
    ]
    overrides += [{"date": date(year, 2, 28)} for year in (2006, 2017, 2018)]
    overrides += [
        {"admin1": ""},
        {"priceflag": "actual,aggregate"},
        dict.fromkeys(QUOTE_COLUMNS),
    ]
    overrides += [dict(admin1=None, commodity=None, date=None, market=None)]
    rows += [{**rng.choice(rows), **override} for override in overrides * 2]
    rows += [rows[0]] * 300
    for i, (region, prices) in enumerate(SERIES_PATTERNS.items()):
        market_fields = dict(
            admin1=region, market=region, market_id=100 + i, commodity="Salt"
        )
        start = add_months(START_DATE, 200 if region == "SINGLE" else 10)
        rows += [
            make_quote(date=add_months(start, n), price=p, **market_fields)
            for n, p in enumerate(prices)
        ]
    for length in range(2, 8):
        rows += [
            make_quote(
                date=add_months(START_DATE, 12 + n),
                commodity=f"Rare {length}",
                price=rng.uniform(1, 3),
            )
            for n in range(length)
        ]
    return rows


def _generate_updates(rng: random.Random, prices: list[dict]) -> list[dict]:
    corrections = rng.sample(prices, 150) + [
        row for row in prices if row["date"] is None
    ]
    new_quotes = [
        {**row, "date": add_months(row["date"], 3)}
        for row in prices
        if row["date"] and row["date"] >= add_months(START_DATE, 37)
    ]
    rows = []
    for row in corrections + new_quotes + rng.choices(corrections + new_quotes, k=200):
        price = (
            rng.choice(EDGE_CASE_PRICES) if rng.random() < 0.2 else rng.uniform(1, 90)
        )
        received_at = datetime(2022, 9, 1, 23, 30) + timedelta(
            hours=13 * rng.randrange(6)
        )
        rows.append(
            {**row, "price": price, "update_id": len(rows), "received_at": received_at}
        )
    return rows + rng.sample(rows, 40) + [rows[5]] * 200


def _generate_weather(rng: random.Random) -> list[dict]:
    def generate_reading(day: date, low: float, high: float) -> float | None:
        if (day.year, day.month) == (2020, 6) or rng.random() < 0.05:
            return rng.choice([None, math.nan])
        return round(rng.uniform(low, high), 1)

    days = [date(2019, 7, 20) + timedelta(offset) for offset in range(0, 1200, 3)]
    return [
        dict(
            time=day,
            precipitation_sum=generate_reading(day, 0, 20),
            temperature_2m_max=generate_reading(day, 20, 35),
        )
        for day in days
    ]


def _generate_region_weather(rng: random.Random) -> list[dict]:
    rows = [
        dict(admin1=region, **row)
        for region in [*REGIONS[:3], "NORTH"]
        for row in _generate_weather(rng)
    ]
    rows += [
        {**row, "admin1": REGIONS[4], "precipitation_sum": 0.0}
        for row in _generate_weather(rng)
    ]
    return rows + rng.sample(rows, 100) + [rows[0]] * 300


def _format_csv(header: list[str], rows: list[dict], **dialect) -> str:
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerows([header, *([row.get(name) for name in header] for row in rows)])
    return buffer.getvalue()


def _generate_price_files(rng: random.Random, prices: list[dict]) -> list[dict]:
    columns = list(QUOTE_COLUMNS)

    def make_csv(header: list[str] = columns, count: int = 60, **dialect) -> str:
        return _format_csv(header, rng.choices(prices, k=count), **dialect)

    overrides = [
        {"date": text}
        for text in ["15/03/2021", "2021-02-30", "2021-3-15", "0000-01-01"]
    ]
    overrides += [
        {"date": " 2021-03-15"},
        {"date": "2021-03-15T00:00"},
        {"market": '5" pipe'},
    ]
    overrides += [
        {"market_id": text}
        for text in ["1.0", "+7", "-0", "9" * 19, "1" * 19, "٣", "7 "]
    ]
    overrides += [
        {"price": text}
        for text in ["n/a", "1e3", "1.", ".5", ".", "7d", "1e999", " 1", "1,5"]
    ]
    valid_line = _format_csv(columns, [make_quote()]).splitlines()[1]
    edge_case_lines = [
        "",
        "#tag",
        valid_line + ",",
        valid_line.rpartition(",")[0],
        valid_line + '"',
        '"' + valid_line,
        " ",
        "," * 15,
    ]
    edge_case_lines += [
        valid_line.replace("NORTH", text)
        for text in ['"A"B', 'A"B', '""', '""""', '"A""', "A\rB"]
    ]
    contents = [
        make_csv(count=2300),
        "\ufeff" + make_csv(lineterminator="\r\n"),
        make_csv(quoting=csv.QUOTE_ALL),
        make_csv(columns[::-1]),
        make_csv(["remark", *columns[:2], "", *columns[7:], "price", "Price"]),
        make_csv().replace("\n", "\n#date,#adm1+name\n", 1)[:-30],
        _format_csv(columns, [make_quote(**override) for override in overrides]),
        make_csv(count=2) + "\n".join(edge_case_lines),
        make_csv([name.replace("admin1", "province") for name in columns]),
        make_csv([*columns, "never_filled"], count=0),
        make_csv(count=0).strip(),
        make_csv().partition("\n")[2],
        "\n" + make_csv(),
        '"' + make_csv(),
        "\ufeff",
        "",
        None,
    ]
    return [
        dict(
            file_id=n,
            country=f"Q{'ABC'[n % 3]}X",
            file_name=f"{n}.csv",
            landed_at=LANDED_AT,
            content=text,
        )
        for n, text in enumerate([*contents, contents[1]])
    ]


def _generate_weather_bodies(rng: random.Random) -> list[str | None]:
    def make_body(days: int = 2, indent: int | None = None, **overrides) -> str:
        start_date = date(2020, 12, 1) + timedelta(rng.randrange(40))
        daily = dict(
            temperature_2m_max=[rng.choice([None, 30, 25.5]) for _ in range(days)],
            time=[str(start_date + timedelta(n)) for n in range(days)],
            precipitation_sum=[
                rng.choice([None, 0, rng.random()]) for _ in range(days)
            ],
        )
        return json.dumps(
            {"daily": {**daily, **overrides}, "note": [{"daily": 1}]}, indent=indent
        )

    bodies = [make_body(70) for _ in range(14)] + [
        make_body(indent=1),
        make_body(0),
        make_body(gust=[1]),
        f" {make_body()}\n",
    ]
    bodies += [
        make_body(time=["2021-01-01", day])
        for day in ["2021-01-01", "2021-02-30", "2021-1-2", None, 5]
    ]
    bodies += [
        make_body(precipitation_sum=[1, value])
        for value in ["2", "NaN", math.nan, True, [2], ""]
    ]
    bodies += [make_body(precipitation_sum=value) for value in [[1], None, 3, "[1, 2]"]]
    bodies += [
        make_body()[:-1],
        make_body() + "x",
        make_body() + "]",
        make_body() * 2,
        f"{make_body()},{make_body()}",
        f"[{make_body()}]",
    ]
    return [
        *bodies,
        make_body().replace('"', "'"),
        '{"error": true}',
        "<html></html>",
        "null",
        "",
        None,
    ]


def _generate_cpi_bodies(rng: random.Random) -> list[str | None]:
    def make_body(*extra_records) -> str:
        records = [
            {
                "value": rng.choice([None, 0, 120, 133.25, rng.uniform(90, 300)]),
                "date": str(year),
            }
            for year in range(2022, rng.randrange(2017, 2021), -1)
        ]
        return json.dumps([{"page": 1}, [*records, *extra_records]])

    bodies = [make_body() for _ in range(9)] + [
        make_body({"date": "2001", "unit": {}}),
        "[null, [], 3]",
    ]
    bodies += [make_body().replace('"page": 1', '"page": 1, "page": 2')]
    bodies += [
        make_body({"date": year})
        for year in ["Y2001", 2001, "2022", "201", "2001\n", None, ""]
    ]
    bodies += [
        make_body({"date": "2001", "value": value})
        for value in ["5", True, math.nan, {}]
    ]
    bodies += [
        make_body(None),
        make_body(7),
        make_body([]),
        make_body()[:-1],
        make_body() + "]",
        json.dumps([{}, "[]"]),
    ]
    return [
        *bodies,
        "[{}, null]",
        '[{"message": []}]',
        '[{}, {"date": "2020"}]',
        "{}",
        "",
        None,
    ]


def _generate_payloads(
    rng: random.Random, bodies: list[str | None], sites: list
) -> list[dict]:
    return [
        dict(
            payload_id=payload_id,
            country=rng.choice(["QAX", "QBX"]),
            site=rng.choice(sites),
            fetched_at=LANDED_AT + timedelta(rng.randrange(3)),
            body=body,
        )
        for payload_id, body in enumerate(bodies)
    ]
