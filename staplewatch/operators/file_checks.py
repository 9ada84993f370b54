"""Schema reports for landed price exports, used to detect provider schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.functions.parsing import parse_as
from staplewatch.schemas import QUOTE_COLUMNS
from staplewatch.sources.price_files import file_lines, with_header


def schema_drift_report(files: DataFrame) -> DataFrame:
    """Report the missing, unknown and moved columns in each file's header."""
    drift_sql = """
        CASE WHEN found_position IS NULL THEN 'missing'
             WHEN expected_position IS NULL THEN 'unknown'
             ELSE 'moved'
        END AS drift"""
    return (
        with_header(files)
        .withColumn("expected", F.lit(list(QUOTE_COLUMNS)))
        .withColumn(
            "column_name",
            F.explode(F.array_union("expected", F.array_remove("header", ""))),
        )
        .selectExpr(
            "file_id",
            "column_name",
            "nullif(array_position(expected, column_name), 0) AS expected_position",
            "nullif(array_position(header, column_name), 0) AS found_position",
        )
        .filter("expected_position IS DISTINCT FROM found_position")
        .selectExpr(
            "file_id", "column_name", drift_sql, "expected_position", "found_position"
        )
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value of each column in a country's exports."""
    header_hash = F.md5(F.to_json("header"))
    # Dates and numbers start with a sign, a decimal point or a digit, all of which sort before ':'.
    candidate = F.expr("if(value < ':', value, NULL)")
    # Aggregate files with the same header by column position, then join in the column names.
    type_counts = (
        file_lines(files, header_hash)
        .selectExpr("country", "layout", "posexplode_outer(fields) AS (place, value)")
        .groupBy("country", "layout", "place")
        .agg(
            F.expr("count_if(value != '') AS n_values"),
            F.count(parse_as(candidate, "date")).alias("n_dates"),
            F.count(parse_as(candidate, "bigint")).alias("n_integers"),
            F.count(parse_as(candidate, "double")).alias("n_numbers"),
        )
    )
    count_cols = ["n_values", "n_dates", "n_integers", "n_numbers"]
    column_names = (
        with_header(files)
        .selectExpr("country", "if(file_fault IS NULL, header, NULL) AS header")
        .distinct()
        .select(
            "*",
            header_hash.alias("layout"),
            F.posexplode_outer("header").alias("place", "column_name"),
        )
        .filter("column_name != '' AND array_position(header, column_name) = place + 1")
    )
    inferred_type_sql = """
        CASE n_values WHEN 0 THEN 'string'
                      WHEN n_dates THEN 'date'
                      WHEN n_integers THEN 'bigint'
                      WHEN n_numbers THEN 'double'
                      ELSE 'string'
        END"""
    return (
        column_names.join(type_counts, ["country", "layout", "place"], "left")
        .groupBy("country", "column_name")
        .agg(*(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols))
        .withColumn("inferred_type", F.expr(inferred_type_sql))
    )
