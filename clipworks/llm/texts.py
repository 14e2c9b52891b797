"""Utilities for applying Python functions to text columns in size-bounded batches."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from clipworks.session import configure_for_large_rows, ship_package

SLICE_BYTES = 6 << 20
_MAX_CACHE_BYTES = 64 << 20
_COMPUTE_BATCH_SIZE = 1 << 15
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# ASCII punctuation, excluding characters that appear in contractions and special tokens.
_ENDS_WORD = np.isin(
    np.arange(256), list(set(string.punctuation.encode()) - set(b"'<|>[]_/-"))
)


def prepare_text_column(spark: SparkSession) -> Column:
    """Configure small batches and return the ``text`` column with nulls as empty strings and invalid UTF-8 replaced."""
    configure_for_large_rows(spark)
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of all texts, and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_runs(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose i-th element holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, strings.cast(pa.large_binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


def byte_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of roughly equal byte size, each at most ``max_bytes`` plus one text."""
    if len(texts):
        offsets = utf8_bytes(texts)[1]
        target_offsets = np.linspace(
            0, offsets[-1], offsets[-1] // max_bytes + 1, endpoint=False
        )
        boundaries = np.unique([*np.searchsorted(offsets, target_offsets), len(texts)])
        yield from map(slice, boundaries[:-1], boundaries[1:])
        pa.default_memory_pool().release_unused()


def map_texts(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies ``func`` to the ``text`` column as an Arrow UDF.

    ``func`` is broadcast, so its size must be bounded. Each Python worker reuses it across tasks,
    along with any state it has cached.
    """
    ship_package(spark)
    broadcast_func = spark.sparkContext.broadcast(func)

    def apply_in_slices(texts):
        return pa.concat_arrays(
            [broadcast_func.value(texts[row_slice]) for row_slice in byte_slices(texts)]
        )

    # Mark the UDF nondeterministic so the optimizer does not evaluate it once for a filter and again for its value.
    return F.arrow_udf(apply_in_slices, return_type).asNondeterministic()(
        prepare_text_column(spark)
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment ``values[offsets[i]:offsets[i + 1]]``. Segments may be empty but must cover all values."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros(
        (len(offsets) - 1, *values.shape[1:]), np.result_type(values, np.int64)
    )
    if len(non_empty):
        sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Text i is the concatenation of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_into_chunks(texts: pa.Array) -> Chunks:
    """Split texts where whitespace begins and where punctuation follows a letter. No word or token spans a split.

    Most chunks are a repeated word with its leading space, so expensive work runs on few distinct values.
    """
    data, offsets = utf8_bytes(texts)
    space_idx = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(space_idx - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, every non-ASCII whitespace character starts with the byte C2, E1, E2 or E3.
    may_follow_space = (
        (prev1 <= ord(" ")) | (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    is_split = np.zeros(len(data) + 1, bool)
    punct_idx = np.flatnonzero(_ENDS_WORD[data])
    is_split[punct_idx[_IS_LETTER[data[punct_idx - 1]]]] = is_split[
        space_idx[~may_follow_space]
    ] = is_split[offsets] = True
    splits = np.flatnonzero(is_split)
    chunks = pa.LargeStringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), pa.py_buffer(data)
    ).dictionary_encode()
    return Chunks(
        chunks.dictionary, chunks.indices.to_numpy(), np.searchsorted(splits, offsets)
    )


class StringCache:
    """Memoizes a function over distinct strings. When full, it evicts all but the latest call's keys.

    The function is passed on each call. Storing a bound method of the cache's owner would create a
    reference cycle and hold worker memory long after the job ends.
    """

    def __init__(self, max_bytes: int = _MAX_CACHE_BYTES):
        self._limit, self._keys = max_bytes, None

    def _keep(
        self,
        keys: pa.Array,
        values: pa.Array,
        hashes: np.ndarray,
        key_indices: np.ndarray,
    ) -> None:
        """Replace the cache contents. ``hashes`` must be ascending, and ``key_indices`` maps each hash to its key."""
        self._keys, self._values, self._hashes, self._places = (
            keys,
            values,
            hashes,
            key_indices,
        )

    def get(self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
        if self._keys is None:
            sentinel = pa.array([""], pa.large_string())
            self._keep(
                sentinel,
                compute(sentinel),
                hash_strings(sentinel),
                np.zeros(1, np.int32),
            )
        hashes = hash_strings(keys)
        order = hashes.argsort()
        slots = self._hashes.searchsorted(hashes[order])
        key_indices = np.empty(len(keys), np.int32)
        key_indices[order] = self._places.take(slots, mode="clip")
        is_miss = pc.not_equal(self._keys.take(key_indices), keys).to_numpy(
            zero_copy_only=False
        )[order]
        misses, slots = order[is_miss], slots[is_miss]
        key_indices[misses] = len(self._keys) + np.arange(len(misses))
        new_keys = keys.take(misses)
        computed = (
            compute(new_keys.slice(i, _COMPUTE_BATCH_SIZE))
            for i in range(0, len(misses), _COMPUTE_BATCH_SIZE)
        )
        self._keep(
            pa.concat_arrays([self._keys, new_keys]),
            pa.concat_arrays([self._values, *computed]),
            np.insert(self._hashes, slots, hashes[misses]),
            np.insert(self._places, slots, key_indices[misses]),
        )
        values = self._values.take(key_indices)
        if len(keys) and self._keys.nbytes + self._values.nbytes > self._limit:
            self._keep(keys, values, hashes[order], order.astype(np.int32))
        return values
