"""Native column expressions for text processing, evaluated entirely in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    substring,
    transform,
    translate,
    unhex,
    when,
)

# A word is a run of ASCII letters, digits or non-ASCII characters. Separators are listed
# individually because Java's regex engine checks those in one step, but ranges sequentially.
_SEPARATORS = "".join(
    f"\\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
_DIGEST_BYTES = 16


def text_or_empty(col_name: str = "text") -> Column:
    """Return a text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def digest(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256 hash, for use as a join key."""
    return substring(unhex(sha2(text, 256)), 1, _DIGEST_BYTES)


def tokenize_words(text: Column) -> Column:
    """Split text into words on non-alphanumeric ASCII characters, lowercasing A-Z only."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def count_words(text: Column) -> Column:
    """Count the words in a text, as defined by `tokenize_words`."""
    return regexp_count(text, lit(_WORD_PATTERN)).cast("long")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    The optimizer may inline a plain column into a lambda, which then recomputes it per element.
    """
    return transform(F.array(value), lambda x: func(x))[0]


def map_sliding_windows(
    values: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each sliding window of ``width`` elements; shorter arrays yield none.

    Elements are indexed individually because ``slice`` inside a lambda copies the whole array.
    """

    def map_windows(array: Column) -> Column:
        last_start = size(array) - width
        starts = when(last_start >= 0, sequence(lit(0), last_start)).otherwise(
            F.array()
        )
        return transform(
            starts, lambda start: combine(*(array[start + i] for i in range(width)))
        )

    return bind_once(values, map_windows)
