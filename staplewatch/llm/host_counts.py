"""Host-level count aggregation for tasks that process one shard of a host's pages at a time.

Processing runs in steps. Each step receives the shard, the shard's state and the host-level totals
for the keys counted by the previous step. It may update the state, and returns the next keys and
counts.
"""

import pickle
import struct
from collections.abc import Callable, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from staplewatch.llm.staging import Scratch
from staplewatch.llm.words import is_run_start

SHARD_KEY = ["host", "shard"]

# Each task aggregates a hash range holding roughly this many shards' worth of counts.
SHARDS_PER_RANGE = 4

# A shard's counts for one hash range, or its pickled state if the range is negative.
_SLICE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        "shard": pa.int64(),
        "range": pa.int64(),
        "keys": pa.binary(),
        "values": pa.binary(),
    }
)
# Header fields: value count, bytes per value, and number of common trailing zero bits.
_HEADER_FORMAT = "<IBB"


class HashCounts(NamedTuple):
    """Unsigned 64-bit hashes in ascending order, and a count for each."""

    keys: np.ndarray
    counts: np.ndarray


CountStep = Callable[[Any, dict, np.ndarray], HashCounts]


def count_single_shard(
    shard: Any, steps: Sequence[CountStep]
) -> tuple[dict, np.ndarray]:
    """Run all steps for a single-shard host and return the final state and totals."""
    state, totals = {}, np.zeros(0, np.int64)
    for step in steps:
        totals = step(shard, state, totals).counts
    return state, totals


def count_across_shards(
    df: DataFrame,
    load_shard: Callable[[pa.Table], Any],
    steps: Sequence[tuple[CountStep, DataFrame]],
    finalise: Callable[[Any, dict, np.ndarray], pa.Table],
    schema: str,
    num_tasks: int,
    scratch: Scratch,
) -> DataFrame:
    """Run all steps, then apply ``finalise`` to each shard with its final state and totals.

    ``df`` has columns ``host``, ``shard`` and ``shards`` (the host's shard count). If it is
    bucketed by ``SHARD_KEY``, only counts and state are shuffled. ``load_shard`` must not depend on
    row order. Each step is paired with its own view of ``df``, which may omit values that the step
    does not read. The result reads from ``scratch``.
    """

    def apply_per_shard(
        view: DataFrame, context_df: DataFrame | None, func: Callable, output_schema
    ) -> DataFrame:
        shards = view.groupBy(SHARD_KEY)
        if context_df is None:
            return shards.applyInArrow(
                lambda table: func(table, _SLICE_SCHEMA.empty_table()), output_schema
            )
        return shards.cogroup(context_df.groupBy(SHARD_KEY)).applyInArrow(
            func, output_schema
        )

    def restore_shard(
        table: pa.Table, context: pa.Table
    ) -> tuple[Any, dict, np.ndarray]:
        slices = context.sort_by("range")["values"].to_pylist()
        state = pickle.loads(slices[0]) if slices else {}
        totals = np.concatenate(
            [np.zeros(0, np.uint64), *map(_unpack_integers, slices[1:])]
        )
        return load_shard(table), state, totals.view(np.int64)

    def make_count_udf(step: CountStep) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def count_shard(table: pa.Table, context: pa.Table) -> pa.Table:
            shard, state, totals = restore_shard(table, context)
            hash_counts = step(shard, state, totals)
            [shard_info] = table.select([*SHARD_KEY, "shards"])[:1].to_pylist()
            return _split_by_hash_range(hash_counts, state, **shard_info)

        return count_shard

    slice_schema, context_df = from_arrow_schema(_SLICE_SCHEMA), None
    for step, view in steps:
        slices = apply_per_shard(view, context_df, make_count_udf(step), slice_schema)
        ranges = slices.repartition(num_tasks // SHARDS_PER_RANGE + 1, "host", "range")
        context_df = scratch.store(
            ranges.groupBy("host", "range").applyInArrow(
                _merge_shard_counts, slice_schema
            )
        )
    return apply_per_shard(
        df,
        context_df,
        lambda table, context: finalise(*restore_shard(table, context)),
        schema,
    )


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Compress non-negative integers as byte planes, dropping unused high bytes and low bits."""
    numbers = numbers.astype("<u8")
    used_bits = int(np.bitwise_or.reduce(numbers)) or 1
    shift = (used_bits & -used_bits).bit_length() - 1
    width = ((used_bits >> shift).bit_length() + 7) // 8
    planes = (numbers >> shift).view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    header = struct.pack(_HEADER_FORMAT, len(numbers), width, shift)
    return header + pa.compress(planes, "zstd", asbytes=True)


def _unpack_integers(packed: bytes) -> np.ndarray:
    count, width, shift = struct.unpack_from(_HEADER_FORMAT, packed)
    planes = pa.decompress(
        packed[struct.calcsize(_HEADER_FORMAT) :], width * count, "zstd"
    )
    numbers = np.zeros((count, 8), np.uint8)
    for byte_index, plane in enumerate(
        np.frombuffer(planes, np.uint8).reshape(width, count)
    ):
        numbers[:, byte_index] = plane
    return numbers.view("<u8").ravel() << shift


def _split_by_hash_range(
    hash_counts: HashCounts, state: dict, host: str, shard: int, shards: int
) -> pa.Table:
    ranges = (hash_counts.keys >> 32) * (shards // SHARDS_PER_RANGE + 1) >> 32
    starts = np.flatnonzero(is_run_start(ranges))
    deltas = (
        _pack_integers(np.diff(keys, prepend=np.uint64(0)))
        for keys in np.split(hash_counts.keys, starts)[1:]
    )
    counts = map(_pack_integers, np.split(hash_counts.counts, starts)[1:])
    range_ids = [-1 - shard, *ranges[starts].tolist()]
    id_columns = [[host] * len(range_ids), [shard] * len(range_ids), range_ids]
    return pa.table(
        [*id_columns, [None, *deltas], [pickle.dumps(state), *counts]],
        schema=_SLICE_SCHEMA,
    )


def _merge_shard_counts(slices: pa.Table) -> pa.Table:
    """Replace each shard's counts with host-level totals. State rows pass through unchanged."""
    if slices["range"][0].as_py() < 0:
        return slices
    counts = [_unpack_integers(part) for part in slices["values"].to_pylist()]
    keys = np.concatenate(
        [_unpack_integers(deltas).cumsum() for deltas in slices["keys"].to_pylist()]
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    totals = np.bincount(key_indices, np.concatenate(counts))[key_indices]
    parts = np.split(totals, np.cumsum([len(part) for part in counts])[:-1])
    columns = [
        *slices.columns[:3],
        [None] * len(parts),
        [_pack_integers(part) for part in parts],
    ]
    return pa.table(columns, schema=_SLICE_SCHEMA)
