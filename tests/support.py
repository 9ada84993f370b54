"""Test helpers for building small tables, querying them with DuckDB, and comparing results."""

import io
import math
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from staplewatch.schemas import SOURCE_SCHEMAS

MONTHLY_SCHEMA = "region string, commodity string, month date, avg_price double"


def add_months(month: date, num_months: int) -> date:
    year, month_index = divmod(month.year * 12 + month.month - 1 + num_months, 12)
    return month.replace(year=year, month=month_index + 1)


def make_quote(**values) -> dict:
    """Return a default wholesale quote with the given fields overridden."""
    defaults = dict(
        date=date(2020, 1, 15),
        admin1="NORTH",
        market="Crossroads",
        market_id=1,
        commodity="Maize",
        unit="KG",
        priceflag="actual",
        pricetype="Wholesale",
        currency="QVD",
        price=10.0,
        usdprice=2.0,
    )
    return {**defaults, **values}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[table_name]))


def source(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the schema of the named source table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SOURCE_SCHEMAS[table_name]
    )


def make_monthly_prices_df(
    spark, region_prices: dict[str, list], start: date = date(2020, 1, 1)
):
    """Create a DataFrame of consecutive monthly maize prices per region; None skips a month."""
    rows = [
        (region, "Maize", add_months(start, offset), float(price))
        for region, prices in region_prices.items()
        for offset, price in enumerate(prices)
        if price is not None
    ]
    return spark.createDataFrame(rows, MONTHLY_SCHEMA)


def append_source_file(data_dir, table_name: str, rows: list[dict]) -> Path:
    """Write the rows to a new Parquet file in the source table's directory."""
    path = Path(data_dir, f"{table_name}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, rows), path)
    return path


def read_table_rows(data_dir, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def connect_duckdb(data_dir, **tables: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per source table; ``tables`` overrides them by name."""
    connection = duckdb.connect()
    for table_name in SOURCE_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        if table_name in tables:
            connection.register(table_name, tables[table_name])
        elif path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).to_view(table_name)
    return connection


def fetch_sql_rows(sql: str, data_dir, **tables: pa.Table) -> list[tuple]:
    with connect_duckdb(data_dir, **tables) as connection:
        return connection.sql(sql).fetchall()


def collect_rows(df) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def get_physical_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def rows_moved(spark) -> Iterator[Counter]:
    """Yield metrics populated on exit: ``shuffled`` and ``written`` rows and ``shuffled_bytes``."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_latest_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        jobs = jvm_context.statusStore().jobsList(None)
        return -1 if jobs.isEmpty() else jobs.head().jobId()

    metrics = Counter()
    prev_job_id = get_latest_job_id()
    tracker = spark.sparkContext.statusTracker()
    yield metrics
    jobs = map(tracker.getJobInfo, range(prev_job_id + 1, get_latest_job_id() + 1))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Skipped stages may already have been evicted from the status store.
        if tracker.getStageInfo(stage_id):
            stage = jvm_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                shuffled=stage.shuffleWriteRecords(), written=stage.outputRecords()
            )
            metrics.update(shuffled_bytes=stage.shuffleWriteBytes())


def get_input_files(df) -> list[Path]:
    """Return the DataFrame's input files, sorted by path."""
    return sorted(Path(unquote(urlparse(uri).path)) for uri in df.inputFiles())


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match in any order, with a relative or absolute tolerance for floats."""
    actual, expected = (
        sorted(
            rows if isinstance(rows, list) else collect_rows(rows), key=_row_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            _is_close(*pair, tolerance) for pair in zip(actual_row, expected_row)
        )
        assert (
            matches
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(expected)


def assert_matches_sql(df, sql: str, data_dir) -> None:
    """Assert that the DataFrame's column names, types and rows match the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        result = connection.sql(sql)
        dtypes = [
            str(dtype).lower().replace("varchar", "string") for dtype in result.types
        ]
        assert df.dtypes == list(zip(result.columns, dtypes))
        assert_same_rows(df, result.fetchall())


def _row_sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.5e}" for value in row if isinstance(value, float)
    ]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
