"""Secrets in texts: known forms by pattern, unknown ones by how their characters follow each other.

Two character Markov models are trained on labelled samples of the corpus: the
characters inside pattern matches are samples of secrets, all others of
ordinary words and identifiers.  A run of key characters is reported when it
is far more likely as a random string than as an ordinary identifier.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.text import map_batches, parts, utf8

ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_=-"
STATES = len(ALPHABET) + 1  # 0 stands for any other character
CODES = np.zeros(256, np.int32)
CODES[np.frombuffer(ALPHABET.encode(), np.uint8)] = np.arange(1, STATES)

# How many samples a character's overall frequency counts for.
FREQUENCY_WEIGHT = 100

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_HINTS = (b"password", b"passwd", b"secret", b"token", b"api")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
LETTER = re.compile(rb"[A-Za-z]")

Span = tuple[int, int, int]


def pattern_spans(data: bytes) -> list[Span]:
    """``(start, kind, end)`` in code points of the secrets that a pattern describes.

    Assignments need a value of 8 characters, access keys 16 in all and hex
    strings 32.
    """
    folded = data.lower()
    text = data.decode()
    found = [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)] + [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if any(hint in folded for hint in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    return sorted(found)


def secret_values(data: bytes) -> list[str]:
    """The secrets among the patterns' matches; of an assignment only the value."""
    text = data.decode()
    return [(ASSIGN.match(text, start)[2] if kind == 0 else text[start:end]) for start, kind, end in pattern_spans(data)]


def _pairs(data: bytes) -> np.ndarray:
    """For each character the number of its transition from the one before."""
    codes = CODES[np.frombuffer(b"\n" + data, np.uint8)]
    return codes[:-1] * STATES + codes[1:]


def train_string_models(docs: DataFrame, uniform_share: float = 0.5, other_case_share: float = 0.01) -> np.ndarray:
    """Log-likelihood ratio of random string to ordinary identifier for each transition.

    Counts cover the whole corpus; at most two square tables reach the driver.
    The random model mixes what secrets show with a uniform choice
    (``uniform_share``), so alphabets that no sample used count as random
    too.  The ordinary model credits words in the other case with
    ``other_case_share`` of their count.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in parts(batches):
            texts = utf8(batch["text"])
            secrets = "\n".join(value for text in texts for value in secret_values(text)).encode()
            totals[0] += np.bincount(_pairs(b"\n".join(texts)), minlength=STATES * STATES)
            totals[1] += np.bincount(_pairs(secrets), minlength=STATES * STATES)
        label, pair = np.nonzero(totals)
        yield pa.RecordBatch.from_pydict({"label": label, "pair": pair, "n": totals[label, pair]})

    counts = np.zeros((2, STATES, STATES))
    summed = docs.select("text").mapInArrow(count, "label long, pair long, n long").groupBy("label", "pair").agg(F.sum("n").alias("n"))
    for label, pair, n in summed.collect():
        counts[label, pair // STATES, pair % STATES] = n
    ordinary, secret = np.maximum(counts[0] - counts[1], 0), counts[1]
    lower, upper = slice(1, 27), slice(27, 53)
    spread = ordinary.copy()
    for one, other in ((lower, upper), (upper, lower)):
        spread[one, one] += other_case_share * ordinary[other, other]
        spread[0, one] += other_case_share * ordinary[0, other]

    def chances(table: np.ndarray) -> np.ndarray:
        """Of each next character; after rarely seen characters close to its overall frequency."""
        overall = table[:, 1:].sum(axis=0) + 0.1
        table = table[:, 1:] + FREQUENCY_WEIGHT * overall / overall.sum()
        return table / table.sum(axis=1, keepdims=True)

    ratio = np.zeros((STATES, STATES), np.float32)
    ratio[:, 1:] = np.log((1 - uniform_share) * chances(secret) + uniform_share / (STATES - 1)) - np.log(chances(spread))
    return ratio.ravel()


def random_spans(texts: list[bytes], ratio: np.ndarray, min_chars: int, min_ratio: float) -> Iterator[tuple[int, int, int]]:
    """``(text number, start, end)`` in bytes of the runs of key characters that look random.

    Runs without a letter are numbers, such as those of cards and phones, and
    are left out.
    """
    data = b"\n".join(texts) + b"\n"
    inside = CODES[np.frombuffer(data, np.uint8)] > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    long = ends - starts >= min_chars
    starts, ends = starts[long], ends[long]
    if len(starts):
        sums = np.concatenate([[0.0], np.cumsum(ratio[_pairs(data)], dtype=np.float64)])
        likely = sums[ends] - sums[starts] >= min_ratio
        firsts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        for start, end in zip(starts[likely].tolist(), ends[likely].tolist(), strict=True):
            if not LETTER.search(data, start, end):
                continue
            number = int(np.searchsorted(firsts, start, "right")) - 1
            yield number, start - int(firsts[number]), end - int(firsts[number])


def scan_secrets(docs: DataFrame, min_chars: int = 16, min_ratio: float = 14.0) -> DataFrame:
    """``doc_id, secrets`` of every document; secrets are structs ``kind, start, end`` by start.

    Positions count code points, the end is exclusive.  Kinds are those of
    ``KINDS``; ``random`` marks runs of at least ``min_chars`` characters
    whose log-likelihood ratio reaches ``min_ratio`` (14 is about a million to
    one) and that no pattern covers even in part.  Null and empty texts hold
    no secrets, an empty table gives an empty result, other columns are
    ignored.
    """
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ratio = docs.sparkSession.sparkContext.broadcast(train_string_models(narrow))

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        texts = utf8(batch["text"])
        found = [pattern_spans(text) for text in texts]
        for number, start, end in random_spans(texts, ratio.value, min_chars, min_ratio):
            first = len(texts[number][:start].decode())
            span = (first, 3, first + end - start)
            if all(span[0] >= known[2] or span[2] <= known[0] for known in found[number] if known[1] < 3):
                found[number].append(span)
        secrets = [[{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)] for spans in found]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
        return {"doc_id": batch["doc_id"], "secrets": pa.array(secrets, pa.list_(kind))}

    return map_batches(narrow, convert, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")
