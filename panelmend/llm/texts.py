"""Flat-array representation of a block of texts, with conversion to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelmend.llm.arrays import lengths_to_offsets, run_offsets, segment_sum

# Small enough for one block's working arrays to roughly fit in the CPU cache.
BLOCK_BYTES = 2**19
_ROW_BYTES = 64


class Spans(NamedTuple):
    """Ranges of a block's data in ascending order. `offsets` delimits the spans that belong to each text."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


class Texts(NamedTuple):
    """Concatenated texts, stored as UTF-8 bytes, code points or token ids."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from the bytes of a string or binary column. Nulls are treated as empty."""
        column = pc.fill_null(column.cast(pa.large_binary()), b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def n_texts(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        offsets = self.offsets.astype(np.int64) * self.data.itemsize
        data = np.ascontiguousarray(self.data)
        return pa.Array.from_buffers(
            pa.large_binary(),
            self.n_texts,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def distinct(self) -> tuple["Texts", np.ndarray]:
        """Dictionary-encode the texts, returning the distinct texts and each text's index into them."""
        encoded = pc.dictionary_encode(self.to_binary())
        data, offsets = Texts.of(encoded.dictionary)
        indices = encoded.indices.to_numpy().astype(np.int64)
        return Texts(data.view(self.data.dtype), offsets // self.data.itemsize), indices

    def starts_character(self) -> np.ndarray:
        return self.data & 0xC0 != 0x80

    def code_points(self) -> "Texts":
        points = np.frombuffer(self.data.tobytes().decode().encode("utf-32-le"), "<u4")
        return Texts(
            points,
            lengths_to_offsets(segment_sum(self.starts_character(), self.offsets)),
        )

    def edges(self) -> np.ndarray:
        """Return a mask of the positions where a text starts or ends, including the position one past the end."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[self.offsets] = True
        return is_boundary

    def runs(self, labels: np.ndarray) -> Spans:
        """Return the maximal runs of equal labels within each text, excluding positions labelled 0 or False."""
        is_boundary = self.edges()
        is_boundary[1:-1] |= labels[1:] != labels[:-1]
        bounds = np.flatnonzero(is_boundary)
        labelled_runs = np.flatnonzero(labels[bounds[:-1]])
        starts = bounds[labelled_runs]
        return Spans(
            starts,
            bounds[labelled_runs + 1] - starts,
            np.searchsorted(starts, self.offsets),
        )

    def words(self) -> Spans:
        """Return the spans of words delimited by ASCII whitespace."""
        return self.runs(
            (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        )


def byte_lengths(column: pa.Array) -> np.ndarray:
    return pc.fill_null(pc.binary_length(column), 0).to_numpy().astype(np.int64)


def iter_block_slices(
    sizes: np.ndarray, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield row slices of about `block_bytes` each. Rows are never split, so a block's last row may exceed the limit."""
    bounds = run_offsets(lengths_to_offsets(sizes + _ROW_BYTES)[:-1] // block_bytes)
    return (slice(start, end) for start, end in pairwise(bounds.tolist()))


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.Array:
    """Build an Arrow array with one list of structs per sequence."""
    return pa.LargeListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
