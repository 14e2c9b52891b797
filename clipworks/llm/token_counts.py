"""Count byte-level BPE tokens without materializing token IDs."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from clipworks.llm.tables import read_tokenizer
from clipworks.llm.texts import StringCache, split_into_chunks, map_texts, segment_sums

MergeRanks = dict[tuple[str, str], int]

# Pre-tokenizes a text into words, which merges never cross, and maps each byte to one character.
_split_into_words = ByteLevel(add_prefix_space=False).pre_tokenize_str
# Fast path: most chunks are a single word of ASCII letters, where only the space needs remapping.
_PLAIN_WORD = re.compile(" ?[A-Za-z]+")
_SPACE_SYMBOL = "Ġ"
# Lists and tuples are faster but use ten times the memory of flat arrays. Words longer than this use arrays.
_LONG_WORD_THRESHOLD = 1 << 16


class _CompactHeap:
    """A min-heap of ``(rank, left, end)`` using four bytes per entry: a heap of ranks, each with a position array."""

    def __init__(self, entries: Iterable[tuple[int, int, int]]):
        self._pairs = []
        self._places = {}
        self._unsorted = set()
        for entry in entries:
            self.push(entry)

    def __bool__(self) -> bool:
        return bool(self._pairs)

    def push(self, entry: tuple[int, int, int]) -> None:
        rank, left, end = entry
        if rank not in self._places:
            self._places[rank] = array("i")
            heappush(self._pairs, (rank, end - left))
        self._places[rank].append(left)
        self._unsorted.add(rank)

    def pop(self) -> tuple[int, int, int]:
        rank, width = self._pairs[0]
        if rank in self._unsorted:
            np.frombuffer(self._places[rank], np.intc)[::-1].sort()
            self._unsorted.remove(rank)
        left = self._places[rank].pop()
        if not self._places[rank]:
            del self._places[heappop(self._pairs)[0]]
        return rank, left, left + width


def count_merges(word: str, ranks: MergeRanks) -> int:
    """Count the BPE merges applied to ``word``, starting from one symbol per character.

    Symbols form a doubly linked list over their start positions, and a heap holds the mergeable
    pairs by rank and position. An entry is stale once either of its symbols has changed, and is
    skipped when popped. A word of n symbols takes O(n log n) time.
    """
    size = len(word)
    entries = (
        (ranks[pair], left, left + 2)
        for left, pair in enumerate(pairwise(word))
        if pair in ranks
    )
    if size <= _LONG_WORD_THRESHOLD:
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap, push, pop = list(entries), heappush, heappop
        heapify(heap)
    else:
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        heap = _CompactHeap(entries)
        push = _CompactHeap.push
        pop = _CompactHeap.pop
    n_merges = 0
    while heap:
        _, left, end = pop(heap)
        right = next_pos[left]
        if next_pos[right] != end:
            continue
        n_merges += 1
        next_pos[left], prev_pos[end], next_pos[right] = end, left, size
        merged = word[left:end]
        prev_start = prev_pos[left]
        if (
            left > 0
            and (rank := ranks.get((word[prev_start:left], merged))) is not None
        ):
            push(heap, (rank, prev_start, end))
        if (
            end < size
            and (rank := ranks.get((merged, word[end : next_pos[end]]))) is not None
        ):
            push(heap, (rank, left, next_pos[end]))
    return n_merges


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
    ]
    unsupported += map(
        model.get,
        ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
    )
    for token in spec["added_tokens"]:
        is_split = len(split_into_chunks(pa.array([f"a{token['content']}"])).codes) > 1
        unsupported += token["lstrip"], token["rstrip"], token["single_word"], is_split
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE tokenizers can be counted by merging."
        )


class TokenCounter:
    """Counts tokens to match the ``tokenizers`` library: a special token inside a text counts as one token."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        _require_plain_byte_level(spec)
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in spec["model"]["merges"]
        )
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._memo = StringCache()

    def _count(self, chunk: str) -> int:
        if _PLAIN_WORD.fullmatch(chunk):
            n_special, words = 0, [chunk.replace(" ", _SPACE_SYMBOL)]
        else:
            segments = self._special.split(chunk)
            n_special, words = len(segments) - 1, [
                word for text in segments for word, _ in _split_into_words(text)
            ]
        return n_special + sum(
            [len(word) - count_merges(word, self._ranks) for word in words]
        )

    def _count_all(self, chunks: pa.Array) -> pa.Array:
        return pa.array(map(self._count, chunks.to_pylist()), pa.int32())

    def __call__(self, texts: pa.Array) -> pa.Array:
        chunks = split_into_chunks(texts)
        counts = self._memo.get(chunks.distinct, self._count_all).to_numpy()
        return pa.array(segment_sums(counts[chunks.codes], chunks.bounds))


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``n_tokens``, the token count of each text under the byte-level BPE file ``tokenizer``, without a shuffle.

    BOS and EOS tokens are not added. Null and empty texts have 0 tokens, and long texts are never
    truncated. Duplicate rows and rows with a null ID are counted like any other. Empty input gives
    empty output, and an existing ``n_tokens`` column is overwritten.
    """
    return docs.withColumn(
        "n_tokens",
        map_texts(docs.sparkSession, TokenCounter(read_tokenizer(tokenizer)), "bigint"),
    )
