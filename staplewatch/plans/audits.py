"""Data quality and profiling jobs for price quotes."""

from pyspark.sql import DataFrame, SparkSession

from staplewatch.distributed.workspace import (
    resolve_output_dir,
    checkpoint_rows,
    run_concurrently,
)
from staplewatch.operators import profiling, quality, sampling, series
from staplewatch.plans import inputs
from staplewatch.sources.exports import write_csv
from staplewatch.sources.tables import read_table
from staplewatch.sources.warehouse import Draft, Warehouse


def write_quality_report(draft: Draft, prices: DataFrame) -> DataFrame:
    """Write the null audit, duplicate keys, excluded units and their one-row summary."""

    def write_sorted_by_count(name: str, df: DataFrame) -> DataFrame:
        return draft.write(name, df, order=["n DESC", *df.drop("n").columns])

    def write_audit_tables() -> tuple[DataFrame, DataFrame]:
        audit, excluded = quality.audit_single_pass(prices)
        return draft.write("null_audit", audit), write_sorted_by_count(
            "excluded_units", excluded
        )

    (audit, excluded), duplicates = run_concurrently(
        draft.spark,
        write_audit_tables,
        lambda: write_sorted_by_count("duplicate_keys", quality.duplicate_keys(prices)),
    )
    return draft.write(
        "quality_report", quality.quality_report(audit, duplicates, excluded)
    )


def quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count rows, null keys, duplicate keys and unconvertible quotes, and publish the details."""
    with Warehouse(spark, target).release() as draft:
        return write_quality_report(draft, read_table(spark, data_dir, "prices"))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate quote keys, most frequent first."""
    return quality.duplicate_keys(read_table(spark, data_dir, "prices"))


def duplicate_key_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of duplicate quote keys on monthly prices."""
    return quality.duplicate_key_impact(read_table(spark, data_dir, "prices"))


def excluded_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quotes with no price per kilogram by commodity and unit, largest group first."""
    return quality.excluded_units(inputs.clean_quotes(spark, data_dir))


def suspect_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers far enough from the median to suggest a misplaced decimal or wrong unit."""
    return quality.find_outlier_quotes(read_table(spark, data_dir, "prices"))


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile source quote counts with the mart by year."""
    return quality.mart_reconciliation(
        read_table(spark, data_dir, "prices"),
        inputs.weather_monthly(spark, data_dir),
        read_table(spark, data_dir, "cpi"),
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing months within each price series."""
    return series.series_gaps(inputs.prices_monthly(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and distinct values in each quote column."""
    return profiling.column_profile(read_table(spark, data_dir, "prices"))


def coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count regions, markets and commodities by year, since growing coverage can mimic a trend."""
    return profiling.coverage_by_year(read_table(spark, data_dir, "prices"))


def priceflag_by_pricetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observed vs. estimated quotes per price type, showing why wholesale prices are used."""
    return profiling.priceflag_by_pricetype(read_table(spark, data_dir, "prices"))


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct market and quote key counts by commodity and year, with subtotals."""
    return profiling.approx_coverage(read_table(spark, data_dir, "prices"))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate wholesale price quantiles by commodity and month."""
    return profiling.approx_price_quantiles(inputs.clean_quotes(spark, data_dir))


def spot_check_sample(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a reproducible quote sample, stratified by commodity, as CSV to a new directory."""
    sample = checkpoint_rows(
        sampling.stratified_sample(read_table(spark, data_dir, "prices"), seed=seed)
    )
    write_csv(sample, resolve_output_dir(spark, target, "sample"))
    return sample
