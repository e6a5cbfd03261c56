"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, read as eight positional bytes.  Two fingerprints
that differ in at most three bits differ in at most three bytes, so they share
at least five positional bytes.  The inverted index lists fingerprints under
positional bytes; single bytes would give lists of a 256th of the corpus, so
an entry joins four positions.  Fourteen sets of four positions suffice: the
sets whose position numbers XOR to zero.  Every set of five positions contains
one of them.  Inside a list the shared positional bytes of each pair are
tallied, pairs below the guaranteed minimum are dropped, and the rest is
verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.components import connected_components
from tillwright.llm.text import map_batches, shingle_hashes, utf8
from tillwright.sources.sinks import ensure_checkpoint_dir

INDEX_POSITIONS = [four for four in combinations(range(8), 4) if four[0] ^ four[1] ^ four[2] ^ four[3] == 0]
FARTHEST = 3


def simhash(text: bytes, shingle_words: int = 3) -> str:
    """Fingerprint as 16 hex digits: a bit is set when it is set in over half the shingle hashes.

    A text without words has fingerprint zero.
    """
    hashes = shingle_hashes(text.lower().split(), shingle_words)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)).tobytes().hex()


def fingerprint_documents(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, version, fingerprint`` of every document; a null text counts as empty.

    ``version`` is a hash of the text as it stands, which tells rows apart that share a ``doc_id``.
    """

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        prints = [simhash(text, shingle_words) for text in utf8(batch["text"])]
        return {"doc_id": batch["doc_id"], "version": batch["version"], "fingerprint": prints}

    narrow = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.col("text").cast("string"))
    return map_batches(narrow, convert, "doc_id long, version long, fingerprint string")


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(bytes.fromhex("".join(column.to_pylist())), ">u8").astype(np.uint64)


def _index_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per fingerprint and set of four positions: the set with its bytes, and the fingerprint."""
    for batch in batches:
        prints = _numbers(batch["fingerprint"])
        for number, positions in enumerate(INDEX_POSITIONS):
            entry = np.full(len(prints), number, np.uint64)
            for position in positions:
                entry = entry << np.uint64(8) | (prints >> np.uint64(8 * position)) & np.uint64(255)
            yield pa.RecordBatch.from_pydict({"entry": entry.view(np.int64), "print": prints.view(np.int64)})


def _links_in_list(prints: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Connect the near fingerprints of one list, each to the first of its group.

    Walks each group outwards and compares a member only with those not yet
    reached, so a list of n gives under n links, never all its pairs.
    """
    rest = prints
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        reached = [first]
        while reached and len(rest):
            gap = rest ^ reached.pop()
            shared = (gap.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = np.flatnonzero(shared >= 8 - max_bits)
            near = near[np.bitwise_count(gap[near]) <= max_bits]
            if len(near):
                yield first, rest[near]
                reached.extend(rest[near])
                rest = np.delete(rest, near)


def near_fingerprints(prints: DataFrame, max_bits: int = FARTHEST) -> DataFrame:
    """Links ``a, b`` that connect the distinct ``fingerprint`` values at most ``max_bits`` apart.

    The links span each group of near fingerprints found under an index entry;
    they keep every connection without listing every pair.
    """
    if not 0 <= max_bits <= FARTHEST:
        raise ValueError(f"the index guarantees matches up to {FARTHEST} differing bits")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                entries = np.concatenate([entries, batch["entry"].to_numpy()])
                values = np.concatenate([values, batch["print"].to_numpy()])
            edges = np.flatnonzero(np.diff(entries)) + 1
            starts, ends = np.r_[0, edges], np.r_[edges, len(entries)]
            if batch is not None:  # the last list may go on in the next batch
                starts, ends = starts[:-1], ends[:-1]
            a, b = [], []
            for i in np.flatnonzero(ends - starts > 1):
                for first, near in _links_in_list(values[starts[i] : ends[i]].view(np.uint64), max_bits):
                    a.append(np.full(len(near), first))
                    b.append(near)
            if a:
                yield pa.RecordBatch.from_pydict({"a": np.concatenate(a).view(np.int64), "b": np.concatenate(b).view(np.int64)})
            done = ends[-1] if len(ends) else 0
            entries, values = entries[done:], values[done:]

    entries = prints.select("fingerprint").mapInArrow(_index_entries, "entry long, print long")
    return entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(link, "a long, b long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = FARTHEST) -> DataFrame:
    """``doc_id, fingerprint, component_id, version`` of every document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are
    linked; ``component_id`` is the smallest ``doc_id`` reachable over links,
    the document's own without any.  Copies share a fingerprint and are
    searched once.  Null and empty texts have fingerprint zero and form one
    group.  Rows without a ``doc_id`` get the group's id too, null if no member
    has one.  An empty table gives an empty result; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprint_documents(docs, shingle_words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    as_number = F.conv("fingerprint", 16, -10).cast("long")
    roots = connected_components(near_fingerprints(distinct, max_bits))
    rooted = distinct.withColumn("node", as_number).join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = rooted.join(lowest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id", "version")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = FARTHEST) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Of rows that share this id and differ in text, the one whose text has the
    smallest hash stays; of equal rows any one.  Rows without a ``doc_id`` all
    stay.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_bits)
    keepers = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.min("version").alias("version"))
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), F.struct("*").alias("doc"))
    kept = rows.join(keepers, ["doc_id", "version"], "left_semi").dropDuplicates(["doc_id", "version"])
    return kept.unionByName(rows.where("doc_id IS NULL")).select("doc.*")
