"""Find substrings shared by multiple token streams using a suffix array."""

import numpy as np

from staplewatch.llm.words import is_run_start, mix_hashes


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort all suffixes by their first ``depth`` tokens using prefix doubling.

    Returns the sorted suffix positions and a mask of the suffixes that differ from their
    predecessor within that depth.
    """
    order = np.argsort(tokens)
    is_new_prefix = is_run_start(tokens[order])
    rank = tokens.astype(np.int64) + 1
    sorted_depth = 1
    while sorted_depth < depth:
        step = min(sorted_depth, depth - sorted_depth)
        sort_key = rank << 32
        sort_key[:-step] |= rank[step:]
        order = np.argsort(sort_key)
        is_new_prefix = is_run_start(sort_key[order])
        rank[order] = np.cumsum(is_new_prefix)
        sorted_depth += step
    return order, is_new_prefix


class Substrings:
    """Distinct substrings of ``length`` tokens, with the number of ``streams`` containing each.

    ``stream_ids`` maps each concatenated token to its source stream. A longer repeat is a chain
    of overlapping substrings of that length, so suffixes only need sorting to that depth. If
    ``starts`` is given, only the tokens of the substrings at those positions are sorted.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        stream_ids: np.ndarray,
        length: int,
        starts: np.ndarray | None = None,
    ):
        starts = substring_starts(stream_ids, length) if starts is None else starts
        covered = np.flatnonzero(
            max_covering_counts(len(tokens), starts, np.full(len(starts), 2), length)
            > 1
        )
        order, is_new_prefix = build_suffix_array(tokens[covered], length)
        order = covered[order]
        is_start = np.zeros(len(tokens), bool)
        is_start[starts] = True
        is_start = is_start[order]
        is_new_substring = is_run_start(np.cumsum(is_new_prefix)[is_start])
        self.starts = order[is_start]
        self.numbers = np.cumsum(is_new_substring) - 1
        self.examples = self.starts[is_new_substring]
        occurrences = np.sort(self.numbers << 32 | stream_ids[self.starts])
        self.streams = np.bincount(occurrences[is_run_start(occurrences)] >> 32)


def substring_starts(stream_ids: np.ndarray, length: int) -> np.ndarray:
    """Return the start positions of ``length``-token substrings that lie within one stream."""
    end_stream_ids = stream_ids[length - 1 :]
    return np.flatnonzero(stream_ids[: len(end_stream_ids)] == end_stream_ids)


def substring_hashes(token_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring at each position so it can be matched across suffix arrays."""
    hashes = np.zeros(max(len(token_hashes) - length + 1, 0), np.uint64)
    for offset in range(length):
        hashes = mix_hashes(hashes ^ token_hashes[offset : offset + len(hashes)])
    return hashes


def max_covering_counts(
    num_tokens: int, starts: np.ndarray, counts: np.ndarray, length: int
) -> np.ndarray:
    """Return, for each token, the maximum count of any substring covering it (at least 1)."""
    start_counts = np.ones(num_tokens, np.int64)
    start_counts[starts] = counts
    max_counts = start_counts.copy()
    for offset in range(1, length):
        np.maximum(max_counts[offset:], start_counts[:-offset], out=max_counts[offset:])
    return max_counts


def count_sharing_streams(
    tokens: np.ndarray, stream_ids: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return the maximum stream count of any ``min_tokens`` substring covering each token."""
    substrings = Substrings(tokens, stream_ids, min_tokens)
    return max_covering_counts(
        len(tokens),
        substrings.starts,
        substrings.streams[substrings.numbers],
        min_tokens,
    )
