"""Ragged arrays: variable-length sequences (texts, id lists) stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def from_lengths(values: np.ndarray, lengths: np.ndarray) -> Ragged:
        return Ragged(values, lengths_to_offsets(lengths))

    @staticmethod
    def from_lists(lists: Sequence[Sequence[int]]) -> Ragged:
        lengths = np.fromiter(map(len, lists), np.int64, len(lists))
        return Ragged.from_lengths(
            np.fromiter(chain.from_iterable(lists), np.int32), lengths
        )

    @staticmethod
    def from_arrow(array: pa.Array) -> Ragged:
        """Convert a list array, or the bytes of a string or binary array. Nulls are not allowed."""
        if pa.types.is_list(array.type):
            offsets = array.offsets.to_numpy().astype(np.int64)
            return Ragged(
                array.flatten().to_numpy(zero_copy_only=False), offsets - offsets[0]
            )
        binary = array.cast(pa.large_binary())
        _, offset_buffer, data_buffer = binary.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][
            : len(binary) + 1
        ]
        values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
        return Ragged(values, offsets - offsets[0])

    @staticmethod
    def concat(parts: Sequence[Ragged]) -> Ragged:
        return Ragged.from_lengths(
            np.concatenate([part.values for part in parts]),
            np.concatenate([part.lengths for part in parts]),
        )

    @staticmethod
    def interleave(use_first: np.ndarray, first: Ragged, second: Ragged) -> Ragged:
        """Merge in order, taking from ``first`` where the mask is set and ``second`` elsewhere."""
        positions = np.where(
            use_first, np.cumsum(use_first), len(first) + np.cumsum(~use_first)
        )
        return Ragged.concat([first, second]).take(positions - 1)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the sequence that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its sequence."""
        return concat_ranges(np.zeros(len(self), np.int64), self.lengths)

    def take(self, selection: np.ndarray) -> Ragged:
        """Select sequences by index array or boolean mask."""
        indices = np.flatnonzero(selection) if selection.dtype == bool else selection
        # A binary array copies whole sequences, which avoids building an index for every value.
        taken = Ragged.from_arrow(self.to_binary().take(indices))
        return Ragged(
            taken.values.view(self.values.dtype), taken.offsets // self.values.itemsize
        )

    def joined(self, offsets: np.ndarray) -> Ragged:
        """Concatenate the sequences between each pair of consecutive ``offsets``."""
        return Ragged(self.values, self.offsets[offsets])

    def split(self) -> list[np.ndarray]:
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def to_binary(self) -> pa.LargeBinaryArray:
        offsets = np.multiply(self.offsets, self.values.itemsize, dtype=np.int64)
        buffers = [
            pa.py_buffer(np.ascontiguousarray(part)) for part in (offsets, self.values)
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def distinct(self) -> tuple[np.ndarray, Ragged]:
        """Dictionary-encode byte sequences, returning the indices and the distinct sequences."""
        encoded = self.to_binary().dictionary_encode()
        return encoded.indices.to_numpy().astype(np.int64), Ragged.from_arrow(
            encoded.dictionary
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(is_run_start(values)), len(values))
