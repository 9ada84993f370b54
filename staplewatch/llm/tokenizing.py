"""Encode batches of text with a ``tokenizers`` file, tokenizing each distinct word only once.

A byte-level tokenizer never merges across the space preceding a word. A text can therefore be
split there and encoded by concatenating the token ids of its words, most of which are already
cached. Other tokenizer types fall back to encoding whole texts.
"""

import json
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_WORDS = 300_000

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class TextEncoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._by_word = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                t["lstrip"] or t["rstrip"] or " " in t["content"] for t in added_tokens
            )
        )
        if self._by_word and hasattr(self._tokenizer.model, "_resize_cache"):
            # The model only sees uncached words, so its own cache would just add overhead.
            self._tokenizer.model._resize_cache(0)
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [
                *_UNICODE_SPACE_LEAD_BYTES,
                *(t["content"].encode()[0] for t in added_tokens),
            ]
        ] = False

        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[[t["id"] for t in added_tokens]] = [
            len(t["content"].encode()) for t in added_tokens
        ]
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Texts must not be null."""
        if not self._by_word:
            return pa.array(map(self._encode_one, texts.to_pylist()), self._ids.type)
        data, offsets = _get_bytes_and_offsets(texts)
        boundaries = np.zeros(len(data) + 1, bool)
        boundaries[:-2] = (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        # A space at the end of a text does not precede a word, so it is not a boundary.
        boundaries[offsets[offsets > 0] - 1] = False
        boundaries[offsets] = True
        boundaries = np.flatnonzero(boundaries)
        words = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        ).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return pa.LargeListArray.from_arrays(token_offsets, ids.values)

    def _encode_one(self, text: str) -> list[int]:
        # encode_batch_fast skips computing token offsets.
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.LargeListArray:
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays([self._ids, self._encode_words(uncached_words)])
        # Frequent words appear early, so a full cache stops growing instead of evicting entries.
        if len(self._words) < REMEMBERED_WORDS:
            self._words, self._ids = (
                pa.concat_arrays([self._words, uncached_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode concatenated runs of words, then split the ids per word by byte offset."""
        data, offsets = _get_bytes_and_offsets(words)
        starts = offsets[:-1]
        has_leading_space = (data[starts] == ord(" ")) & (np.diff(offsets) > 1)
        continues_run = (
            has_leading_space & self._opens_word[data.take(starts + 1, mode="clip")]
        )
        runs = pairwise(np.unique([0, *starts[~continues_run], len(data)]))
        encoded = (
            self._encode_one(data[start:stop].tobytes().decode())
            for start, stop in runs
        )
        ids = np.fromiter(chain.from_iterable(encoded), np.uint32)
        token_ends = np.cumsum(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_ends, offsets, side="right"), ids
        )


def _get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets, including the final end offset."""
    strings = strings.cast(pa.large_binary())
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[strings.offset :][
        : len(strings) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
