"""Heuristic labelling functions that vote on whether a text is good prose. Each one is noisy."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from staplewatch.llm.words import TokenizedTexts, is_run_start, mix_hashes

# The most frequent function words of English, French, German and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with"
    " au avec dans de des du en est et la le les par pas pour que qui sur un une"
    " als auf das dem den der die ein eine für ist mit nicht sich und von zu"
    " al con del el es las lo los no para por se su una y"
).split()

# Leading and trailing punctuation to strip from words.
PUNCTUATION = ".,;:!?¿¡()\"'«»“”‘’…"

# Bit flags for word shape features.
PLAIN, SHOUTED, NUMERIC, SYMBOLIC, ENDS_SENTENCE, FUNCTION_WORD, OVERLONG = (
    1 << bit for bit in range(7)
)

# An n-gram of NGRAM_SIZE words counts as a repeat at any distance within a text. Bigrams recur by
# chance in any long text, so they only count within a window of PHRASE_WORDS words.
NGRAM_SIZE = 5
PHRASE_WORDS = 10

_EMPTY_RANGE = (1, 0)


class Labeller(NamedTuple):
    """Word-ratio ranges that label a text of at least ``min_words`` words as good or bad."""

    good: tuple[float, float]
    bad: tuple[float, float]
    min_words: int


LABELLERS = {
    "plain_words": Labeller(good=_EMPTY_RANGE, bad=(0, 0.7), min_words=4),
    "shouted_words": Labeller(good=_EMPTY_RANGE, bad=(0.35, 1), min_words=4),
    "numbers": Labeller(good=_EMPTY_RANGE, bad=(0.35, 1), min_words=10),
    "symbols": Labeller(good=_EMPTY_RANGE, bad=(0.2, 1), min_words=4),
    "stutter": Labeller(good=_EMPTY_RANGE, bad=(0.3, 1), min_words=8),
    "repetition": Labeller(good=_EMPTY_RANGE, bad=(0.4, 1), min_words=20),
    "function_words": Labeller(good=(0.15, 0.6), bad=(0, 0.04), min_words=30),
    "sentence_ends": Labeller(good=(0.02, 0.3), bad=(0.6, 1), min_words=20),
    "running_prose": Labeller(good=(0.75, 1), bad=(0, 0.55), min_words=4),
}


def compute_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Return a bitmask of shape flags for each word in the vocabulary."""
    stripped = pc.utf8_trim(vocabulary, PUNCTUATION)
    length = pc.utf8_length(stripped).to_numpy()

    def to_mask(condition: pa.Array) -> np.ndarray:
        return condition.to_numpy(zero_copy_only=False)

    is_noisy = to_mask(
        pc.match_substring_regex(vocabulary, r"[#$%&*<=>\\^_{|}~]|[!?][!?]")
    )
    letters = pc.replace_substring(pc.replace_substring(stripped, "'", ""), "-", "")
    return (
        PLAIN * (to_mask(pc.utf8_is_alpha(letters)) & ~is_noisy)
        + SHOUTED * (to_mask(pc.utf8_is_upper(stripped)) & (length > 1))
        + NUMERIC * to_mask(pc.match_substring_regex(stripped, "[0-9]"))
        + SYMBOLIC * (is_noisy | (length == 0))
        + ENDS_SENTENCE * to_mask(pc.match_substring_regex(vocabulary, "[.!?]$"))
        + FUNCTION_WORD
        * to_mask(pc.is_in(pc.ascii_lower(stripped), pa.array(STOP_WORDS)))
        + OVERLONG * (length > 30)
    ).astype(np.uint8)


def flag_repeated_words(words: TokenizedTexts) -> np.ndarray:
    """Flag each word: 2 if it repeats the previous word, 1 if it ends a repeated n-gram, else 0."""
    word_keys = words.codes + (words.owners << 32)
    repeat_flags = np.zeros(len(word_keys), np.uint8)
    for lag in range(2, PHRASE_WORDS + 1):
        matches = word_keys[lag:] == word_keys[:-lag]
        repeat_flags[lag + 1 :] |= matches[1:] & matches[:-1]
    repeat_flags[NGRAM_SIZE - 1 :] |= _flag_repeated_ngrams(word_keys.astype(np.uint64))
    repeat_flags[~is_run_start(word_keys)] = 2
    return repeat_flags


def _flag_repeated_ngrams(word_keys: np.ndarray) -> np.ndarray:
    """Flag each n-gram of ``NGRAM_SIZE`` keys that also occurs at an earlier position."""
    hashes = np.zeros(max(len(word_keys) - NGRAM_SIZE + 1, 0), np.uint64)
    for offset in range(NGRAM_SIZE):
        hashes = mix_hashes(hashes ^ word_keys[offset : offset + len(hashes)])
    order = np.argsort(hashes)
    repeated = np.ones(len(hashes), bool)
    repeated[
        np.minimum.reduceat(order, np.flatnonzero(is_run_start(hashes[order])))
    ] = False
    return repeated


def apply_labellers(words: TokenizedTexts) -> np.ndarray:
    """Return a (texts, labellers) vote matrix: 1 for good, -1 for bad and 0 to abstain."""
    shapes = compute_word_shapes(words.vocabulary)[words.codes]
    repeat_flags = flag_repeated_words(words)
    # Mask repeated words so that repetition cannot inflate the positive signals.
    unrepeated_shapes = np.where(repeat_flags, 0, shapes)
    word_masks = {
        "plain_words": shapes & PLAIN > 0,
        "shouted_words": shapes & SHOUTED > 0,
        "numbers": shapes & NUMERIC > 0,
        "symbols": shapes & SYMBOLIC > 0,
        "stutter": repeat_flags == 2,
        "repetition": repeat_flags > 0,
        "function_words": unrepeated_shapes & FUNCTION_WORD > 0,
        "sentence_ends": unrepeated_shapes & ENDS_SENTENCE > 0,
        "running_prose": unrepeated_shapes & (PLAIN | SHOUTED | OVERLONG) == PLAIN,
    }
    votes = np.zeros((len(words.counts), len(LABELLERS)), np.int8)
    for column, (name, labeller) in enumerate(LABELLERS.items()):
        ratio = words.per_text(word_masks[name].astype(np.int32)) / np.maximum(
            words.counts, 1
        )
        has_min_words = words.counts >= labeller.min_words
        for vote, (low, high) in ((1, labeller.good), (-1, labeller.bad)):
            votes[has_min_words & (low <= ratio) & (ratio <= high), column] = vote
    return votes
