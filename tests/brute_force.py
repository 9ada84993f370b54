"""Brute-force reference implementations of jobs that SQL cannot express, run per series or file."""

import csv
import json
import math
import re
from collections import defaultdict
from datetime import date
from functools import cache

import numpy as np

from staplewatch.plans import forecasts_sql, inputs_sql, upserts_sql
from staplewatch.schemas import QUOTE_SCHEMA
from tests.support import add_months, make_arrow_table, fetch_sql_rows, read_table_rows

REQUIRED_COLUMNS = {
    "date",
    "admin1",
    "commodity",
    "unit",
    "priceflag",
    "pricetype",
    "price",
}


def group_by_prefix(rows, width: int) -> dict[tuple, list[tuple]]:
    """Sort rows and group them by their first ``width`` values."""
    groups = defaultdict(list)
    for row in sorted(rows):
        groups[row[:width]].append(row[width:])
    return groups


def fit_least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the intercept and minimum-norm coefficients, using an SVD of the centred features."""
    u, singular_values, vt = np.linalg.svd(x - x.mean(axis=0), full_matrices=False)
    nonzero = singular_values > 1e-12 * np.linalg.norm(x)
    coefficients = vt[nonzero].T @ (
        u[:, nonzero].T @ (y - y.mean()) / singular_values[nonzero]
    )
    return np.array([y.mean() - x.mean(axis=0) @ coefficients, *coefficients])


def predict(model: np.ndarray, x) -> np.ndarray:
    return model[0] + np.asarray(x) @ model[1:]


class Backtest:
    """A model trained on the first 80% of the rows and evaluated on the rest."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.n_train = len(y) * 4 // 5
        self.n_test = len(y) - self.n_train
        self.model = fit_least_squares(x[: self.n_train], y[: self.n_train])
        actual = y[self.n_train :]
        x_test = x[self.n_train :]
        predicted = predict(self.model, x_test)
        baseline = x_test[:, 0]
        self.scored = list(zip(actual, predicted, baseline))
        self.baseline_mae = np.abs(actual - baseline).mean()
        self.model_mae = np.abs(actual - predicted).mean()
        delta = self.model_mae - self.baseline_mae
        self.wins = bool(delta < -1e-9)
        self.scorecard = (self.baseline_mae, self.model_mae, delta, self.wins)


class Series:
    """The monthly price series for one region and commodity."""

    def __init__(self, rows: list[tuple[date, float]]):
        self.months, self.prices = map(list, zip(*rows))
        self.x, self.y = self.features(), np.array(self.prices[1:])

    def features(self, include_current: bool = True) -> np.ndarray:
        def build_feature_row(n: int) -> tuple:
            window = self.prices[: n + include_current][-3:]
            return self.prices[n - 1], sum(window) / len(window), self.months[n].month

        return np.array([build_feature_row(n) for n in range(1, len(self.prices))])

    def forecast(self, n_rows: int | None = None) -> list[tuple[int, date, float]]:
        """Return (step, month, forecast) tuples using the first ``n_rows`` rows (default: all)."""
        n_rows = n_rows or len(self.prices)
        model = fit_least_squares(self.x[: n_rows - 1], self.y[: n_rows - 1])
        history, forecasts = self.prices[:n_rows], []
        for step in (1, 2, 3):
            month = add_months(self.months[n_rows - 1], step)
            history.append(
                predict(model, [history[-1], sum(history[-3:]) / 3, month.month])
            )
            forecasts.append((step, month, history[-1]))
        return forecasts


@cache
def long_series(data_dir: str) -> dict[tuple[str, str], Series]:
    groups = group_by_prefix(fetch_sql_rows(inputs_sql.DATED_SERIES, data_dir), 2)
    return {key: Series(rows) for key, rows in groups.items() if len(rows) >= 12}


def forecast_errors(data_dir: str) -> list[tuple]:
    sql = inputs_sql.monthly_prices_sql(f"({upserts_sql.LATEST_UPDATES})")
    actuals = {row[:3]: row[3] for row in fetch_sql_rows(sql, data_dir)}
    return [
        (
            *key,
            month,
            step,
            forecast,
            actual,
            abs(actual - forecast),
            abs(actual - series.prices[-1]),
        )
        for key, series in long_series(data_dir).items()
        for step, month, forecast in series.forecast()
        if (actual := actuals.get((*key, month))) is not None
    ]


@cache
def pooled_backtests(data_dir: str) -> dict[str, tuple[list[tuple], Backtest]]:
    """Map each commodity to the (month, region) keys of its test rows and its backtest."""
    sql = f"""
        SELECT commodity, month, region, avg_price,
               prev_month_price, rolling_3mo_avg, rainfall_mm, month_num
        FROM ({forecasts_sql.POOLED_SPLIT})"""
    results = {}
    for (commodity,), rows in group_by_prefix(fetch_sql_rows(sql, data_dir), 1).items():
        if len(rows) > 1:
            matrix = np.array([row[2:] for row in rows])
            backtest = Backtest(matrix[:, 1:], matrix[:, 0])
            results[commodity] = [row[:2] for row in rows[backtest.n_train :]], backtest
    return results


def split_line(line: str) -> list[str] | None:
    try:
        fields = next(csv.reader([line.replace("\r", "\0")], strict=True))
    except csv.Error:
        return None
    return [field.replace("\0", "\r") for field in fields]


def try_cast(text: str, dtype: str):
    """Cast a nonempty field to ``dtype``, returning None if it is invalid."""
    patterns = {
        "date": r"\d{4}-\d\d-\d\d",
        "bigint": r"[-+\d]+",
        "double": r"[-+\d.eE]+",
    }
    if dtype == "string":
        return text
    if not re.fullmatch(patterns[dtype], text, re.ASCII):
        return None
    try:
        value = {"date": date.fromisoformat, "bigint": int, "double": float}[dtype](
            text
        )
    except ValueError:
        return None
    if dtype == "bigint":
        return value if -(2**63) <= value < 2**63 else None
    return value if dtype == "date" or math.isfinite(value) else None


def parse_csv(
    content: str | None,
) -> tuple[list[str], list[tuple[int, str, list[str] | None]]]:
    """Return the header and each data line's (number, text, fields); fields is None if malformed."""
    header_line, *body_lines = (
        (content or "").removeprefix("\ufeff").replace("\r\n", "\n").split("\n")
    )
    header, lines = split_line(header_line) or [], []
    for line_no, line in enumerate(body_lines, 2):
        if line and not line.startswith("#"):
            fields = split_line(line)
            lines.append(
                (
                    line_no,
                    line,
                    fields if fields and len(fields) == len(header) else None,
                )
            )
    return header, lines


@cache
def load_files(data_dir: str) -> tuple[list[dict], list[tuple]]:
    """Parse all raw price files and return the accepted quotes and rejected records."""
    quotes, rejects = [], []
    dtypes = {column.name: column.dataType.simpleString() for column in QUOTE_SCHEMA}
    for file in read_table_rows(data_dir, "price_files"):
        header, lines = parse_csv(file["content"])
        if not REQUIRED_COLUMNS <= set(header):
            reason = "missing_column" if file["content"] else "empty_file"
            rejects.append((file["file_id"], 0, reason, None))
            continue
        for line_no, line, fields in lines:
            if fields is None:
                rejects.append((file["file_id"], line_no, "bad_shape", line))
                continue
            raw_values = {
                name: fields[header.index(name)] if name in header else ""
                for name in dtypes
            }
            values = {
                name: try_cast(text, dtypes[name]) if text else None
                for name, text in raw_values.items()
            }
            if any(text and values[name] is None for name, text in raw_values.items()):
                rejects.append((file["file_id"], line_no, "bad_value", line))
            else:
                lineage = dict(
                    file_id=file["file_id"], country=file["country"], line_no=line_no
                )
                quotes.append({**lineage, **values})
    return quotes, rejects


def _to_float(value) -> float | None:
    if value is not None and type(value) not in (int, float):
        raise TypeError(value)
    return None if value is None else float(value)


def _require_list(value) -> list:
    if not isinstance(value, list):
        raise TypeError(value)
    return value


def _parse_daily_weather(document) -> list[dict]:
    names = ["time", "precipitation_sum", "temperature_2m_max"]
    days = zip(*(_require_list(document["daily"][name]) for name in names), strict=True)
    return [
        dict(zip(names, [try_cast(day, "date"), *map(_to_float, rest)]))
        for day, *rest in days
    ]


def _parse_annual_cpi(document) -> list[dict]:
    return [
        dict(
            year=int(re.fullmatch("[0-9]{4}", row["date"])[0]),
            fp_cpi_totl=_to_float(row.get("value")),
        )
        for row in _require_list(document[1])
    ]


@cache
def load_payloads(data_dir: str, table: str) -> tuple[list[dict], list[int]]:
    """Return the records of accepted payloads, oldest fetch first, and the rejected payload IDs."""
    parse = _parse_daily_weather if table == "weather_payloads" else _parse_annual_cpi
    accepted, rejected_ids = [], []
    for row in sorted(
        read_table_rows(data_dir, table),
        key=lambda r: (r["fetched_at"], r["payload_id"]),
    ):
        try:
            records = parse(json.loads(row.pop("body"), parse_constant=int))
            keys = {next(iter(record.values())) for record in records} - {None}
            if len(keys) < len(records):
                raise ValueError("a date is invalid or repeated")
        except (LookupError, TypeError, ValueError):
            rejected_ids.append(row["payload_id"])
        else:
            del row["fetched_at"]
            accepted += [{**row, **record} for record in records]
    return accepted, rejected_ids


def get_latest_records(records: list[dict], *key_columns: str) -> list[dict]:
    """Return the last record for each key, based on input order."""
    return list(
        {
            tuple(record[name] for name in key_columns): record for record in records
        }.values()
    )


def build_country_tables(data_dir: str) -> dict[str, dict[str, list[dict]]]:
    """Group the parsed feeds by country into rows for the three home-country input tables."""
    quotes, _ = load_files(data_dir)
    weather_records, _ = load_payloads(data_dir, "weather_payloads")
    cpi_records, _ = load_payloads(data_dir, "cpi_payloads")
    national_weather = [
        record for record in weather_records if record["site"] == "national"
    ]
    records_by_table = {
        "prices": quotes,
        "weather_daily": get_latest_records(national_weather, "country", "time"),
        "cpi": get_latest_records(cpi_records, "country", "year"),
    }
    return {
        country: {
            name: [record for record in records if record["country"] == country]
            for name, records in records_by_table.items()
        }
        for country in {quote["country"] for quote in quotes}
    }


def run_sql_per_country(sql: str, data_dir: str) -> list[tuple]:
    """Run a query on each country's parsed feeds in place of the home country's tables."""
    rows = []
    for country, records_by_table in build_country_tables(data_dir).items():
        tables = {
            name: make_arrow_table(name, records)
            for name, records in records_by_table.items()
        }
        rows += [(country, *row) for row in fetch_sql_rows(sql, data_dir, **tables)]
    return rows


def country_prices(data_dir: str) -> list[tuple]:
    sql = f"""
        SELECT region, commodity, month, count(*), avg(price_per_kg)
        FROM ({inputs_sql.USABLE_QUOTES}) GROUP BY ALL"""
    return run_sql_per_country(sql, data_dir)
