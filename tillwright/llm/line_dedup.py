"""Removal of lines that many documents repeat.

The texts are taken apart once; what follows reads the stored line keys.  Two
Bloom filters over these tell keys seen once from keys seen at least twice.
Every task fills a pair for its own lines; merging keeps what two tasks saw once
each as seen twice.  Only lines in the merged second filter are shuffled.  A
filter may suspect too many lines, never too few: the suspected ones are counted
exactly.

The filters have about four bits per line, up to 64 MB each.  When the corpus
outgrows that, more lines are suspected and shuffled; the result stays the same.

Texts stay where they are too, unless they lose a line: a bitmap of those
documents, 8 MB at most, tells the others apart before the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

from tillwright.llm.text import parts, utf8
from tillwright.sources.sinks import shared_scratch

SEGMENTS = 128
SALTS = 16
BITS_PER_LINE = 4
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 29
DOCUMENT_BITS = 1 << 26
LINE_SCHEMA = "doc_id long, version long, key binary, lines array<int>"


def line_count(text: str) -> F.Column:
    """Number of lines of a text column; a null or empty text is one empty line."""
    return F.size(F.split(F.coalesce(text, F.lit("")), "\n")).cast("long")


def filter_size(lines: int) -> int:
    """Bits of the line filters: a power of two that grows with the number of lines, within the limits."""
    return min(max(1 << (BITS_PER_LINE * lines).bit_length(), MIN_FILTER_BITS), MAX_FILTER_BITS)


def line_keys(text: bytes, min_chars: int) -> dict[bytes, list[int]]:
    """128-bit hash of each long enough line key in the text, with the numbers of its lines.

    A key is the line without white space at its ends, in lower case (A-Z).
    """
    found: dict[bytes, list[int]] = {}
    for number, line in enumerate(text.split(b"\n")):
        key = line.strip()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            found.setdefault(xxh3_128_digest(key.lower()), []).append(number)
    return found


def document_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """``doc_id, version, key, lines`` of every long enough line key of every document."""

    def take_apart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            rows, keys, lines = [], [], []
            for row, text in enumerate(utf8(batch["text"])):
                found = line_keys(text, min_chars)
                rows += [row] * len(found)
                keys += found.keys()
                lines += found.values()
            owners = {name: batch[name].take(pa.array(rows, pa.int64())) for name in ("doc_id", "version")}
            yield pa.RecordBatch.from_pydict(owners | {"key": pa.array(keys, pa.binary()), "lines": pa.array(lines, pa.list_(pa.int32()))})

    return docs.select("doc_id", "version", "text").mapInArrow(take_apart, LINE_SCHEMA)


def _probes(keys: pa.Array, bits: int) -> np.ndarray:
    """The bit positions of each key, one row per key."""
    halves = np.frombuffer(b"".join(keys.to_pylist()), np.uint64).reshape(-1, 2)
    return (halves % np.uint64(bits)).astype(np.int64)


def _set(bitmap: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, at >> 3, _mask(at))


def _mask(at: np.ndarray) -> np.ndarray:
    """The bit of each position within its byte, highest first."""
    return (128 >> (at & 7)).astype(np.uint8)


def repeated_key_filter(lines: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of the positions that at least two rows of ``lines`` set."""
    per_segment = bits // SEGMENTS // 8

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            for probe in _probes(batch["key"], bits).T:
                at, times = np.unique(probe, return_counts=True)
                _set(twice, at[(once[at >> 3] & _mask(at) > 0) | (times > 1)])
                _set(once, at)
        pack = zstandard.ZstdCompressor(level=1).compress
        for segment in range(SEGMENTS):
            part = slice(segment * per_segment, (segment + 1) * per_segment)
            if once[part].any():
                row = {"segment": [segment], "once": [pack(once[part].tobytes())], "twice": [pack(twice[part].tobytes())]}
                yield pa.RecordBatch.from_pydict(row)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = (np.frombuffer(unpack(row[name]), np.uint8) for name in ("once", "twice"))
                before = merged.get(row["segment"])
                merged[row["segment"]] = (once, twice) if before is None else (before[0] | once, before[1] | twice | before[0] & once)
        for segment, (_, twice) in merged.items():
            yield pa.RecordBatch.from_pydict({"segment": [segment], "twice": [zstandard.compress(twice.tobytes(), 1)]})

    filled = lines.select("key").mapInArrow(fill, "segment long, once binary, twice binary")
    result = np.zeros(bits // 8, np.uint8)
    for row in filled.repartition("segment").mapInArrow(merge, "segment long, twice binary").toLocalIterator():
        start = row["segment"] * per_segment
        result[start : start + per_segment] = np.frombuffer(zstandard.decompress(bytes(row["twice"])), np.uint8)
    return result


def suspected_lines(lines: DataFrame, bits: int) -> DataFrame:
    """The rows of ``lines`` whose key the second filter holds."""
    shared = lines.sparkSession.sparkContext.broadcast(repeated_key_filter(lines, bits))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = _probes(batch["key"], bits)
            yield batch.filter(pa.array((shared.value[at >> 3] & _mask(at) > 0).all(axis=1)))

    return lines.mapInArrow(pick, LINE_SCHEMA)


@F.pandas_udf(StringType())
def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.Series:
    """Each text without the lines of the given numbers; null where there are none to drop."""

    def cut(text: str, numbers: np.ndarray) -> str:
        gone = set(numbers.tolist())
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number not in gone)

    return pd.Series([None if numbers is None else cut(text, numbers) for text, numbers in zip(texts, dropped, strict=True)], dtype=object)


def flag_listed(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """``docs`` with a column ``listed``: false only for documents that are not in ``listed``.

    Both have ``doc_id`` and ``version``.  The broadcast bitmap has a fixed size;
    a document may share its bit with a listed one.
    """
    position = F.pmod(F.xxhash64("doc_id", "version"), F.lit(DOCUMENT_BITS))
    bucket, bit = F.bitmap_bucket_number(position), F.bitmap_bit_position(position)
    bitmaps = listed.groupBy(bucket.alias("bucket")).agg(F.bitmap_construct_agg(bit).alias("bitmap"))
    byte = F.conv(F.hex(F.substring("bitmap", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (
        docs.withColumns({"bucket": bucket, "bit": bit})
        .join(F.broadcast(bitmaps), "bucket", "left")
        .withColumn("listed", F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False)))
        .drop("bucket", "bit", "bitmap")
    )


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, filter_bits: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped`` and the ``keep`` columns: every document without the lines that others repeat.

    A key of at least ``min_chars`` characters found in at least ``min_docs``
    documents loses all its lines, except in the document with the largest
    ``doc_id``, which keeps all of them.  Other lines stay in order, joined by
    newlines.  A null text counts as one empty line and stays null; a document
    that loses every line has an empty text.  Rows that share a ``doc_id``
    count as documents of their own and keep their lines together; rows
    without one count too but lose nothing.  An empty table gives an empty
    result; columns outside ``keep`` are ignored.  ``filter_bits`` sets the size
    of the line filters, which otherwise follows the number of lines.
    """
    if min_docs < 2 or (filter_bits or 0) % (8 * SEGMENTS):
        raise ValueError(f"min_docs is at least 2 and filter_bits a multiple of {8 * SEGMENTS}")
    # The text's hash tells rows apart that share an id.
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("version"), *keep)
    read, folder = docs.sparkSession.read, shared_scratch(docs.sparkSession)
    document_lines(narrow, min_chars).write.parquet(f"{folder}/lines")
    lines = read.parquet(f"{folder}/lines")
    suspected_lines(lines, filter_bits or filter_size(lines.count())).write.parquet(f"{folder}/suspects")
    suspects = read.parquet(f"{folder}/suspects")
    repeated = suspects.groupBy("key").agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("keeper")).where(F.col("n_docs") >= min_docs)
    # A line of a third of all documents is spread over SALTS tasks.
    salted = suspects.withColumn("salt", F.pmod("doc_id", F.lit(SALTS)))
    keepers = repeated.select("key", "keeper", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt"))
    (
        salted.join(keepers, ["key", "salt"])
        .where("doc_id != keeper")
        .groupBy("doc_id", "version")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped"))
        .write.parquet(f"{folder}/dropped")
    )
    dropped = read.parquet(f"{folder}/dropped")
    flagged = flag_listed(narrow, dropped)
    losing = flagged.where("listed").join(dropped.hint("shuffle_hash"), ["doc_id", "version"], "left")
    whole = flagged.where("NOT listed").withColumn("dropped", F.lit(None).cast("array<int>"))
    shorter = F.coalesce(without_lines(F.when(F.col("dropped").isNotNull(), F.col("text")), "dropped"), "text")

    def result(rows: DataFrame, text: F.Column) -> DataFrame:
        n_dropped = F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped")
        return rows.select("doc_id", text.alias("text"), line_count("text").alias("n_lines"), n_dropped, *keep)

    return result(losing, shorter).unionByName(result(whole, F.col("text")))
