"""Packing of tokenized documents into training sequences of even cost.

Attention over a piece of ``n`` tokens costs a part linear in ``n`` and a
quadratic one.  Pieces are placed in descending length, each in the sequence
with the lowest cost so far among those with room for it, so sequences end up
full and about equally expensive.  What fits nowhere whole is cut.

Every task packs its own documents in pools of bounded size: nothing is
shuffled, and a task that runs again gives the same sequences.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

END = np.uint32(1).tobytes()
# Tokens gathered before packing: 4 million 32-bit ids.
POOL_TOKENS = 1 << 22
CACHED_CHUNKS = 800_000
BATCH_TEXTS = 512
# How byte-level vocabularies of this kind split a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LINEAR_COST, QUADRATIC_COST = 1.0, 1 / 4096


def merge_encoder(path: str) -> tiktoken.Encoding:
    """The vocabulary of a byte-level tokenizer file in a faster encoder with equal ids.

    The encoder merges by id; that is the file's merge order when its merges
    are numbered in turn, which is checked.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    # The file writes bytes that are no visible Latin-1 character as the code points from 256 on.
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    values = {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}
    ranks = {bytes(map(values.__getitem__, token)): number for token, number in model["vocab"].items() if values.keys() >= set(token)}
    return tiktoken.Encoding("chunks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


class CachedTokenizer:
    """Ids of whole texts, joined from the cached ids of their chunks.

    The vocabulary's split pattern always parts a text at a newline and before
    a space that follow or precede other characters, so a text's ids are those
    of the chunks between.  Longer runs of white space may form one token;
    texts with such runs, or with a special token, are encoded whole.
    """

    WHOLE = re.compile(r"\s\s(?:\s|\Z)")
    PLAIN = re.compile(r"\n?\S+")

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.newline = self._ids("\n")
        self.fast = merge_encoder(path)
        self.chunks: dict[str, bytes] = {}

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _learn(self, chunks: set[str]) -> None:
        """Cache the ids of chunks: after a newline if they begin with one, else after a space."""
        plain = list(filter(self.PLAIN.fullmatch, chunks))
        self.chunks.update((chunk, self._ids(chunk if chunk.startswith("\n") else " " + chunk)) for chunk in chunks.difference(plain))
        # One call encodes all plain chunks as lines; newline ids part them again.
        lines = "\n".join(chunk[1:] if chunk[0] == "\n" else " " + chunk for chunk in plain)
        ids = np.array(self.fast.encode_ordinary(lines), np.uint32)
        found, start = ids.tobytes(), 0
        ends = [*(4 * np.flatnonzero(ids == np.frombuffer(self.newline, np.uint32))).tolist(), len(found)]
        for chunk, end in zip(plain, ends, strict=bool(plain)):
            self.chunks[chunk] = self.newline + found[start:end] if chunk[0] == "\n" else found[start:end]
            start = end + 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit numbers."""
        if len(self.chunks) > CACHED_CHUNKS:
            self.chunks.clear()
        # With a newline in front every chunk follows a newline or a space; its id is dropped again.
        parts = [
            None if self.WHOLE.search("\n" + text) or any(token in text for token in self.special)
            else ("\n" + text).replace("\n", " \n").split(" ")[1:]
            for text in texts
        ]
        self._learn(set(chain.from_iterable(filter(None, parts))).difference(self.chunks))
        known = self.chunks.__getitem__
        return [b"".join(map(known, part))[4:] if part else self._ids(text) for text, part in zip(texts, parts, strict=True)]


@cache
def _tokenizer(path: str) -> CachedTokenizer:
    return CachedTokenizer(path)


def fill_sequences(sizes: list[int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pieces ``(document, start, length, sequence, offset)`` that fill every sequence.

    As many sequences as the tokens fill have full capacity; the remainder
    goes to sequences whose lengths are different powers of two.
    """
    total = sum(sizes)
    rooms = [capacity] * (total // capacity) + [1 << bit for bit in range(capacity.bit_length()) if total % capacity >> bit & 1]
    room, cost = np.array(rooms, np.int64), np.zeros(len(rooms))
    waiting = [(-size, document, 0) for document, size in enumerate(sizes) if size]
    heapify(waiting)
    pieces = []
    while waiting:
        size, document, start = heappop(waiting)
        size = -size
        fits = np.flatnonzero(room >= size)
        if not len(fits):
            fits = np.flatnonzero(room)
        to = int(fits[np.argmin(cost[fits])])
        length = min(size, int(room[to]))
        pieces.append((document, start, length, to, rooms[to] - int(room[to])))
        room[to] -= length
        cost[to] += LINEAR_COST * length + QUADRATIC_COST * length * length
        if length < size:
            heappush(waiting, (length - size, document, start + length))
    return pieces


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Pieces of all documents: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document's tokens are its text's ids and an end id.  Each token lies in
    one piece: ``length`` tokens from ``start`` in the document, at ``offset``
    in the sequence, with their ids in ``ids`` (little-endian unsigned 32-bit).
    Every sequence is full: ``capacity`` tokens (a power of two), or a smaller
    power of two for the remainder of a pool.  Null and empty texts consist of
    the end id.  An empty table gives an empty result; other columns are
    ignored.
    """
    if capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, next_sequence = _tokenizer(tokenizer_path), TaskContext.get().partitionId() << 32
        ids: list[int] = []
        tokens: list[np.ndarray] = []
        gathered = 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence, gathered
            pieces = fill_sequences([len(one) for one in tokens], capacity)
            document, start, length, sequence, offset = np.array(pieces, np.int64).T
            rows = {
                "doc_id": pa.array([ids[i] for i in document], pa.int64()), "start": start, "length": length,
                "ids": [tokens[i][a : a + n].tobytes() for i, a, n, *_ in pieces],
                "doc_tokens": [len(tokens[i]) for i in document], "sequence_id": sequence + next_sequence, "offset": offset,
            }
            next_sequence += int(sequence.max()) + 1
            gathered = 0
            ids.clear()
            tokens.clear()
            return pa.RecordBatch.from_pydict(rows)

        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                encoded = tokenizer.encode([text or "" for text in part["text"].to_pylist()])
                ids += part["doc_id"].to_pylist()
                tokens += [np.frombuffer(one + END, np.uint32) for one in encoded]
                gathered += sum(map(len, tokens[-len(encoded) :]))
                if gathered >= POOL_TOKENS:
                    yield flush()
        if tokens:
            yield flush()

    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return narrow.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
