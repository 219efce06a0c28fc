"""Vectorized, memory-bounded text processing inside Spark tasks, using Arrow and numpy."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

SLICE_BYTES = 1 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class RaggedArray(NamedTuple):
    """Variable-length rows stored as a flat array of values plus row offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Split flat values into rows of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, column: pa.Array) -> RaggedArray:
        """View an Arrow column of numeric lists as a ragged array."""
        return cls.of_lengths(
            column.flatten().to_numpy(), pc.list_value_length(column).to_numpy()
        )

    @classmethod
    def of_bytes(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
    ) -> RaggedArray:
        """View each entry of a binary or string column as a row of ``dtype`` values."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.lengths)

    def count_where(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each row where the mask is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter each row to the values where the mask is true."""
        return self.of_lengths(self.values[mask], self.count_where(mask))

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the rows at the given indices."""
        lengths = self.lengths[indices]
        shifts = np.repeat(
            self.offsets[indices] - (np.cumsum(lengths) - lengths), lengths
        )
        return self.of_lengths(self.values[np.arange(len(shifts)) + shifts], lengths)

    def to_bytes(self) -> pa.Array:
        """Convert to a binary column, which Spark can transfer without per-element processing."""
        offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def slice_bounds(lengths: np.ndarray) -> Iterator[slice]:
    """Yield row slices of at most `SLICE_BYTES` each; an oversized row gets its own slice."""
    end_offsets = np.cumsum(lengths + 1, dtype=np.int64)
    start = 0
    while start < len(end_offsets):
        max_offset = (end_offsets[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(end_offsets, max_offset, "right")))
        yield slice(start, stop)
        start = stop


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few slices, unless the session already sets a limit.

    Several copies of each batch are held outside the JVM heap, where Spark cannot spill them.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)


def in_slices(
    func: Callable[..., pa.Array], result_type: str, *columns: Column
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, one slice of bounded size at a time.

    The first column determines the size of each row and must not be null.
    """
    limit_arrow_batch_size(SparkSession.active())

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fields = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(fields[0].type)
                else pc.binary_length
            )
            for row_slice in slice_bounds(length_fn(fields[0]).to_numpy()):
                yield func(*(field[row_slice] for field in fields))

    # Mark as nondeterministic so the optimizer does not inline it in filters and join conditions.
    udf = arrow_udf(apply, result_type).asNondeterministic()
    return udf(
        struct(*(column.alias(f"field_{i}") for i, column in enumerate(columns)))
    )


def to_struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    """Build a struct column from equal-length arrays."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def dictionary_encode_lists(string_lists: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Encode lists of strings as codes and a dictionary, omitting blank strings from the codes."""
    encoded = string_lists.flatten().dictionary_encode()
    codes = RaggedArray.of_lengths(
        encoded.indices.to_numpy(), pc.list_value_length(string_lists).to_numpy()
    )
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(encoded.dictionary)).to_numpy() > 0
    )
    return codes.where(is_nonblank[codes.values]), encoded.dictionary


def dictionary_encode_words(texts: pa.Array) -> tuple[RaggedArray, pa.Array]:
    """Split each text on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_lists(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across tasks."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))
