"""Command-line interface: each job is a subcommand, with its keyword arguments as options."""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterable, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from staplewatch.errors import BuildError
from staplewatch.plans import (
    alerts,
    audits,
    builds,
    causes,
    feeds,
    forecasts,
    inputs,
    serving,
    steps,
    studies,
    trends,
    upserts,
)
from staplewatch.session import build_session
from staplewatch.sources.catalog import run_statement
from staplewatch.sources.warehouse import Warehouse
from staplewatch.streaming import jobs as streams

JOB_MODULES = (
    builds,
    feeds,
    upserts,
    streams,
    audits,
    trends,
    causes,
    forecasts,
    alerts,
    serving,
    studies,
    inputs,
    steps,
)


def discover_jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions whose first parameters are ``(spark, data_dir)``, by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def build_from_files(
    spark: SparkSession, prices_csv: str, weather_json: str, cpi_json: str, target: str
) -> DataFrame:
    """Publish one country's mart from a CSV price export and two saved JSON responses."""
    return feeds.build_from_files(
        Warehouse(spark, target), prices_csv, weather_json, cpi_json
    )


def sql(
    spark: SparkSession, data_dir: str, statement: str, target: str | None = None
) -> DataFrame:
    """Run your own SQL on prices, weather_daily, cpi and all published tables."""
    serving.register_sql_views(
        Warehouse(spark, target), builds.MartSources.read(spark, data_dir)
    )
    return run_statement(spark, statement)


def show(spark: SparkSession, target: str, table: str) -> DataFrame:
    """Read a published table."""
    return Warehouse(spark, target).read(table)


def main(
    argv: Sequence[str] | None = None, offered: Iterable[Callable] | None = None
) -> int:
    """Run one job, print its first rows and its row count, and return the exit status."""
    offered = offered or (build_from_files, sql, show, *discover_jobs().values())
    options = vars(_build_parser(offered).parse_args(argv))
    job, output_path, preview_rows = (
        options.pop(name) for name in ("job", "output", "rows")
    )
    spark = build_session()
    try:
        result_df = job(spark, **options)
    except (BuildError, AnalysisException) as error:
        print(f"staplewatch: {str(error).strip().splitlines()[0]}", file=sys.stderr)
        return 1
    if output_path:
        result_df.write.parquet(output_path)
        result_df = spark.read.parquet(output_path)
    if preview_rows:
        result_df.show(preview_rows, truncate=40)
    print(f"{job.__name__}: {result_df.count()} rows")
    return 0


def _build_parser(offered: Iterable[Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staplewatch", description="Run one Spark job."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in offered:
        summary = inspect.getdoc(job).splitlines()[0]
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=summary
        )
        subparser.set_defaults(job=job)
        for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
            default = parameter.default
            if default is parameter.empty:
                subparser.add_argument(name)
            else:
                arg_type = str if default is None else type(default)
                subparser.add_argument(
                    f"--{name}",
                    type=arg_type,
                    default=default,
                    help="default: %(default)s",
                )
        subparser.add_argument(
            "--output", help="also write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=10, help="how many rows to print"
        )
    return parser
