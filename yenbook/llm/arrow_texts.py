"""Vectorized processing of text batches as flat NumPy arrays, avoiding per-character Python loops."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slice_by_bytes(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling roughly ``chunk_bytes`` each. Texts are never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // chunk_bytes
    )
    return (
        slice(start, end)
        for start, end in pairwise(
            [*np.unique(chunk_ids, return_index=True)[1], len(texts)]
        )
    )


def true_spans(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values. Runs are split at ``offsets``."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[:-1] & mask[1:]
    continues_span[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_span[:-1]),
        np.flatnonzero(mask & ~continues_span[1:]) + 1,
    )


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking positions inside any span. Spans may overlap."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a text batch, in order, with byte spans. ``numbers`` indexes into ``spellings``.

    The words of text ``t`` are those in the range ``offsets[t]:offsets[t + 1]``.
    """

    starts: np.ndarray
    ends: np.ndarray
    numbers: np.ndarray
    spellings: pa.LargeBinaryArray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def split_words(data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray) -> Words:
    """Tokenize the output of ``flat_bytes``, given a mask of the bytes that belong to a word."""
    starts, ends = true_spans(word_mask, offsets)
    encoded = binary_array(
        data[word_mask], np.concatenate([[0], np.cumsum(ends - starts)])
    ).dictionary_encode()
    return Words(
        starts,
        ends,
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, offsets),
    )
