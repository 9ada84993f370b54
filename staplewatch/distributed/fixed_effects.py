"""Exact two-way fixed effects for panels with very many units and relatively few periods.

Unit effects are eliminated from the normal equations, leaving one equation per period. These
equations are sums over units, so each task builds a partial system for its own units and only those
small systems are summed and solved. Memory is quadratic in periods and independent of unit count.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import add, itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Hash buckets per panel: its units are distributed across at most this many tasks.
LANES = 1024

_PARTIAL_SCHEMA = "panel string, periods binary, counts binary, sums binary, target binary, matrix binary"
_EFFECTS_SCHEMA = (
    "panel string, period date, n_units long, raw_effect double, effect double"
)


def fit_period_effects(
    df: DataFrame, panel: str, unit: str, period: str, value: str
) -> DataFrame:
    """Fit ``value = unit effect + period effect`` by least squares for each panel.

    ``df`` has one row per panel (string), unit and period (date). The result has ``n_units``,
    ``effect`` and ``raw_effect`` (the unadjusted mean) per panel and period. Both effects are
    relative to the base period, which is the latest period with the most units. ``effect`` is null
    for periods not connected to the base period through shared units.
    """
    histories_df = (
        df.withColumn("_lane", F.pmod(F.xxhash64(unit), F.lit(LANES)))
        .repartition(panel, "_lane")
        .groupBy(panel, "_lane", unit)
        .agg(
            F.collect_list(F.struct(F.unix_date(period).alias("day"), value)).alias(
                "seen"
            )
        )
        .selectExpr(
            f"{panel} AS panel", "seen.day AS periods", f"seen.{value} AS readings"
        )
    )
    return (
        histories_df.sortWithinPartitions("panel")
        .mapInArrow(_build_partial_equations, _PARTIAL_SCHEMA)
        .repartition("panel")
        .sortWithinPartitions("panel")
        .mapInArrow(_solve_panels, _EFFECTS_SCHEMA)
        .withColumnsRenamed({"panel": panel, "period": period})
    )


@dataclass(frozen=True)
class _Equations:
    """Normal equations ``matrix @ effects = target`` over sorted ``periods``.

    ``counts`` and ``sums`` hold each period's observation count and sum of values.
    """

    periods: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    target: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of_units(cls, units: pa.RecordBatch) -> "_Equations":
        lengths = pc.list_value_length(units["periods"]).to_numpy()
        values = units["readings"].flatten().to_numpy()
        periods, period_idx = np.unique(
            units["periods"].flatten().to_numpy(), return_inverse=True
        )
        unit_idx = np.repeat(np.arange(len(lengths)), lengths)
        incidence = np.zeros((len(lengths), len(periods)))
        incidence[unit_idx, period_idx] = 1
        counts = incidence.sum(axis=0)
        sums = np.bincount(period_idx, values)
        target = sums - incidence.T @ (np.bincount(unit_idx, values) / lengths)
        matrix = np.diag(counts) - incidence.T @ (incidence / lengths[:, None])
        return cls(periods.astype(float), counts, sums, target, matrix)

    @classmethod
    def of_record(cls, record: dict) -> "_Equations":
        arrays = {
            name: np.frombuffer(data)
            for name, data in record.items()
            if name != "panel"
        }
        return cls(
            **{**arrays, "matrix": arrays["matrix"].reshape(len(arrays["periods"]), -1)}
        )

    def __add__(self, other: "_Equations") -> "_Equations":
        periods = np.union1d(self.periods, other.periods)
        vectors = np.zeros((3, len(periods)))
        matrix = np.zeros((len(periods), len(periods)))
        for part in (self, other):
            indices = np.searchsorted(periods, part.periods)
            vectors[:, indices] += (part.counts, part.sums, part.target)
            matrix[np.ix_(indices, indices)] += part.matrix
        return _Equations(periods, *vectors, matrix)

    def effects(self, base_idx: int) -> np.ndarray:
        """Solve for effects relative to the period at ``base_idx``; NaN where not identified."""
        connected = frontier = np.arange(len(self.periods)) == base_idx
        while frontier.any():
            frontier = (self.matrix[frontier] < 0).any(axis=0) & ~connected
            connected = connected | frontier
        effects = np.where(connected, 0.0, np.nan)
        connected[base_idx] = False
        effects[connected] = np.linalg.solve(
            self.matrix[np.ix_(connected, connected)], self.target[connected]
        )
        return effects


def _sum_by_panel(
    partials: Iterable[tuple[str, _Equations]],
) -> Iterator[tuple[str, _Equations]]:
    for panel, group in groupby(partials, key=itemgetter(0)):
        yield panel, reduce(add, map(itemgetter(1), group))


def _build_partial_equations(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def iter_partials() -> Iterator[tuple[str, _Equations]]:
        for batch in batches:
            runs, start = pc.run_end_encode(batch["panel"]), 0
            for panel, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                yield panel, _Equations.of_units(batch[start:end])
                start = end

    for panel, equations in _sum_by_panel(iter_partials()):
        arrays = {name: [array.tobytes()] for name, array in vars(equations).items()}
        yield pa.record_batch({"panel": pa.array([panel], pa.string()), **arrays})


def _solve_panels(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (record for batch in batches for record in batch.to_pylist())
    for panel, equations in _sum_by_panel(
        (r["panel"], _Equations.of_record(r)) for r in records
    ):
        base_idx = np.flatnonzero(equations.counts == equations.counts.max())[-1]
        means = equations.sums / equations.counts
        yield pa.record_batch(
            {
                "panel": pa.array([panel] * len(means), pa.string()),
                "period": pa.array(equations.periods.astype("int32"), pa.date32()),
                "n_units": equations.counts.astype("int64"),
                "raw_effect": means - means[base_idx],
                "effect": pa.array(equations.effects(base_idx), from_pandas=True),
            }
        )


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
