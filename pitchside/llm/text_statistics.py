"""Structural text statistics, computed over batches of texts."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchside.llm.arrays import RaggedArray, dictionary_encode_lists

_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_COUNTED_CHARACTERS,
)


def text_statistics(texts: pa.Array, words: RaggedArray) -> dict[str, np.ndarray]:
    """Compute the `STATISTICS` for each text, given its dictionary-encoded words.

    ``word_chars`` counts code points in words. Lines are split on line feeds and counted only if
    they contain a word; ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words in a trigram that occurs more than once in the text. All
    comparisons are exact.
    """
    text_bytes = RaggedArray.of_bytes(texts, np.uint8)

    def count_chars(characters: str) -> np.ndarray:
        byte_mask = np.zeros(256, bool)
        byte_mask[list(characters.encode())] = True
        return text_bytes.count_where(byte_mask.take(text_bytes.values))

    lines, distinct_lines = dictionary_encode_lists(pc.split_pattern(texts, "\n"))
    _, first_seen = np.unique(
        lines.owners * len(distinct_lines) + lines.values, return_index=True
    )
    return {
        "n_words": words.lengths,
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(string.whitespace),
        "n_lines": lines.lengths,
        "n_dup_lines": lines.lengths
        - np.bincount(lines.owners[first_seen], minlength=len(texts)),
        "n_repeat_words": words.count_where(_in_repeated_window(words)),
        **{
            name: count_chars(characters)
            for name, characters in _COUNTED_CHARACTERS.items()
        },
    }


def _in_repeated_window(words: RaggedArray) -> np.ndarray:
    """Return a mask of the words in a trigram that occurs more than once in the same text."""
    codes = words.values.astype(np.int64)
    text_indices = words.owners
    mask = np.zeros(len(codes), bool)
    if len(codes) < 3:
        return mask
    base = codes.max() + 1
    bigram_ids = _factorize(
        (text_indices[:-2] * base + codes[:-2]) * base + codes[1:-1]
    )
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    trigram_ids = _factorize(bigram_ids[starts] * base + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode keys as dense integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)
