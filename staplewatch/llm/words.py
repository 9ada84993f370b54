"""Split Arrow batches of text into words within a task, without a per-word Python loop."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text is processed in batches of about this size to bound Python worker memory.
TEXT_BATCH_BYTES = 2 << 20


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``vocabulary[codes[starts[i]:starts[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.starts) - 1), self.counts)

    def per_text(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        """Aggregate per-word values by text, returning zero for texts without words."""
        has_words = self.counts > 0
        reduced = reducer.reduceat(values, self.starts[:-1][has_words])
        result = np.zeros(len(has_words), reduced.dtype)
        result[has_words] = reduced
        return result


def iter_batch_slices(
    texts: pa.Array, batch_bytes: int = TEXT_BATCH_BYTES
) -> Iterator[slice]:
    """Yield consecutive, similarly sized slices of whole texts, each about ``batch_bytes``."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy())
    total_bytes = int(end_offsets.max(initial=0)) + 1
    boundaries = (
        np.flatnonzero(
            np.diff(end_offsets * round(total_bytes / batch_bytes) // total_bytes)
        )
        + 1
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Texts must not be null."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Leading and trailing whitespace produce empty tokens.
    empty_indices = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
    starts = tokens.offsets.to_numpy()
    return TokenizedTexts(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        starts - np.searchsorted(empty_indices, starts),
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string, stable across processes."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix to unsigned 64-bit values, for order-sensitive hash chaining."""
    return (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor; the first is always true."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask
