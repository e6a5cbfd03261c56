"""Words, shingles and batch plumbing shared by the text operators.

A word is a run of characters other than space and ``\\t \\n \\v \\f \\r``.
Working on UTF-8 bytes makes ``bytes.split`` and ``bytes.lower`` exactly that
rule and ASCII-only case folding, without decoding the text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

HASH_SEED = 42
# Text that one step holds in memory at a time; a longer text is taken alone.
PART_BYTES = 1 << 22


def utf8(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; null becomes the empty text."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """XXH64 of every run of ``size`` words joined by one space, repeats included.

    Fewer words than ``size`` form one shingle; no words form none.
    """
    if not words:
        return np.empty(0, np.uint64)
    if len(words) <= size:
        return np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)
    line = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths)[: len(words) - size + 1].tolist()
    spans = zip(starts, ends[size - 1 :].tolist(), strict=True)
    return np.array([xxh64_intdigest(line[a:b], HASH_SEED) for a, b in spans], np.uint64)


def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PART_BYTES`` of ``text``, so memory doesn't follow the texts' lengths."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // PART_BYTES)) + 1
        for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
            if end > start:
                yield batch.slice(start, end - start)


def map_batches(df: DataFrame, convert: Callable[[pa.RecordBatch], dict[str, object]], schema: str) -> DataFrame:
    """Run ``convert`` on every part of ``df``, which has a ``text`` column; it returns the new columns by name, in schema order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            yield pa.RecordBatch.from_pydict(convert(batch))

    return df.mapInArrow(run, schema)
