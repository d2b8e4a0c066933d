"""Process Arrow text batches as flat NumPy arrays, so tasks never loop over bytes or words."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedlens.llm.corpus import named, repartition_if_small
from feedlens.operators.tasks import BatchIterator, map_batches

CHUNK_BYTES = 1024 * 1024
ROW_OVERHEAD_BYTES = 64


class RaggedArray(NamedTuple):
    """Variable-length rows stored contiguously. Row i is values[offsets[i] : offsets[i + 1]]."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build from the UTF-8 bytes of each string. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from an Arrow list array. Nulls become empty rows."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(np.asarray(pc.list_flatten(lists)), lengths_to_offsets(lengths))

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def distinct(self) -> RaggedArray:
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return RaggedArray(values, self.offsets).where(is_first[:-1])

    @property
    def byte_pairs(self) -> np.ndarray:
        """Each pair of adjacent bytes, packed into a 16-bit integer."""
        return self.values[:-1].astype(np.uint16) << 8 | self.values[1:]

    def cut(self, split_mask: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Split the texts in the middle of each of the `byte_pairs` selected by `split_mask`.

        Return the parts and the offsets of each text's first part.
        """
        is_part_start = np.ones(len(self.values) + 1, bool)
        is_part_start[1:-1] = split_mask
        is_part_start[self.offsets] = True
        starts = np.flatnonzero(is_part_start)
        return RaggedArray(self.values, starts).to_texts(), np.searchsorted(
            starts, self.offsets
        )

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = map(pa.py_buffer, [self.offsets * self.values.itemsize, self.values])
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, [None, *buffers]
        )

    def to_texts(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.large_string())

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's row index and position within its row, given the row lengths."""
    row_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - lengths_to_offsets(lengths)[row_indices],
    )


def byte_lookup_table(members: bytes | range) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in `members`."""
    return np.isin(np.arange(256), list(members))


def iter_chunks(
    batch: pa.RecordBatch, column: int | str, chunk_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about `chunk_size` bytes, or list items, in `column`."""
    values = batch.column(column)
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_fn(values).fill_null(0).to_numpy() + ROW_OVERHEAD_BYTES
    )[:-1]
    chunk_starts = np.flatnonzero(np.diff(offsets // chunk_size, prepend=-1)).tolist()
    return (batch[start:end] for start, end in pairwise([*chunk_starts, len(batch)]))


def map_chunks(
    df: DataFrame,
    keep_cols: Sequence[str],
    func: Callable[..., Sequence],
    schema: str,
    input_cols: Sequence[str] = ("text",),
) -> DataFrame:
    """Apply `func` to chunks of `input_cols` and return `keep_cols` followed by its outputs.

    An output column replaces a kept column of the same name.
    """
    output_schema = StructType.fromDDL(schema)
    passthrough = [name for name in keep_cols if name not in output_schema.names]
    names = [*passthrough, *input_cols]
    selected_df = df.select(
        *(named(name).alias(f"_{index}") for index, name in enumerate(names))
    )
    result_schema = StructType(
        [*(df.schema[name] for name in passthrough), *output_schema]
    )
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: BatchIterator) -> BatchIterator:
        for batch in batches:
            for chunk in iter_chunks(batch, len(passthrough), CHUNK_BYTES):
                columns = [
                    *chunk.columns[: len(passthrough)],
                    *func(*chunk.columns[len(passthrough) :]),
                ]
                yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    return map_batches(
        repartition_if_small(selected_df), process_batches, result_schema
    )
