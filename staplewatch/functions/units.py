"""Conversion of quoted prices to prices per kilogram."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staplewatch.functions.numbers import as_column, finite_or_null
from staplewatch.functions.parsing import DECIMAL_PATTERN, matches_fully

KILOGRAM = "KG"
BAG_SUFFIX = " KG"


def unit_to_kilograms(unit: Column | str) -> Column:
    """Return the unit's weight: 1 for 'KG', n for 'n KG', null for counts, volumes and typos."""
    unit = as_column(unit)
    # Fast path: nearly all bag units look like '90 KG'. Rewritten as '90e0', only a valid decimal
    # casts successfully. This skips the regex, which costs a third of a monthly rollup's runtime.
    is_simple = unit.endswith(BAG_SUFFIX) & (unit >= "0") & (F.octet_length(unit) < 20)
    simple_weight = F.replace(unit, F.lit(BAG_SUFFIX), F.lit("e0")).try_cast("double")
    amount = F.replace(unit, F.lit(BAG_SUFFIX))
    is_bag = unit.endswith(KILOGRAM) & matches_fully(amount, f" *{DECIMAL_PATTERN} *")
    return F.coalesce(
        F.when(unit == KILOGRAM, 1.0).when(is_simple, simple_weight),
        F.when(is_bag, finite_or_null(amount.try_cast("double"))),
    )


def price_per_kilogram(
    price: Column | str = "price", unit: Column | str = "unit"
) -> Column:
    """Return the price per kg, or null unless the price is finite and the unit a nonzero weight."""
    return F.try_divide(finite_or_null(price), unit_to_kilograms(unit))
