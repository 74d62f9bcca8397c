"""Arrow and NumPy helpers for code that runs inside a task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20
_SLICE_ROWS = 2048


def slice_by_text_size(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into ranges of about two megabytes, which bounds the arrays made from each.

    A longer text is never cut.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    costs = np.maximum(sizes, _SLICE_BYTES // _SLICE_ROWS)
    return run_slices(lengths_to_offsets(costs)[:-1] // _SLICE_BYTES)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about two megabytes of ``text``."""
    return (
        batch[rows] for batch in batches for rows in slice_by_text_size(batch["text"])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """One batch for each run of an integer key, also where a run goes on in the next batch."""
    parts = (
        batch[rows] for batch in batches for rows in run_slices(batch[key].to_numpy())
    )
    for _, group in groupby(parts, key=lambda part: part[key][0].as_py()):
        yield pa.concat_batches(list(group))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Mark each row that differs from the row before it in any column."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def run_slices(*columns: np.ndarray) -> Iterator[slice]:
    """The ranges of consecutive rows that are equal in all columns."""
    bounds = [*np.flatnonzero(run_start_mask(*columns)).tolist(), len(columns[0])]
    return (slice(start, end) for start, end in pairwise(bounds))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive parts starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column of lists, and the row that each came from."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), np.repeat(np.arange(len(lists)), lengths)


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray
) -> pa.ListArray:
    """Deal consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in the order in which they first occur."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def to_utf8_bytes(strings: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of each string."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, to_utf8_bytes(strings)), np.uint64)


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A random-looking permutation of the 64-bit integers, another for each seed (SplitMix64)."""
    mixed = (
        values.astype(np.uint64, copy=False) + (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)


def hash_to_bin(hashes: np.ndarray, bins: int) -> np.ndarray:
    """Spread hashes evenly over bins by their high half, which leaves the low half independent."""
    return ((hashes >> 32) * bins >> 32).astype(np.int64)
