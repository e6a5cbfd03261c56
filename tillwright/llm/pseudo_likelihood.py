"""Fluency of documents by masked pseudo-likelihood.

A small network predicts every word from the words on both sides; the summed
log-probabilities score a document.  Words are dealt to cells: the commonest
have one each, the others share the rest by hash.  The network predicts a word in
two steps, its group of cells and its cell in the group, which is much cheaper
than choosing among all cells at once.  Within a cell a word counts with its
share of the cell's words in the whole corpus.  Tasks hold the counts of frequent
words; all other words are joined with the table of counts, which grows with the
vocabulary.

Texts are turned into cells once and stored.  Training spreads over the whole
corpus: every task improves its own copy of the network on its documents, and the
copies are averaged after each round.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from itertools import chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.text import parts, utf8
from tillwright.sources.sinks import ensure_checkpoint_dir, shared_scratch

GROUPS = 32
# Cells in a group: half for common words, half shared by the others.
GROUP_CELLS = 64
CELLS = GROUPS * GROUP_CELLS
COMMON_WORDS = CELLS // 2
OUTSIDE = CELLS  # stands beyond a document's ends
AROUND = (-2, -1, 1, 2)
WIDTH = 16
PLACES = 8192  # predicted at a time
RATE = 0.1
LARGEST_SCORE = 60
# Words with more than this share of all words are frequent, so no word that is joined weighs down a task.
FREQUENT_SHARE = 2**-20
ENCODED = "row long, doc_id long, cells binary, known double, rare array<binary>"


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each lower-case word stands in the whole corpus."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter(chain.from_iterable(text.lower().split() for text in utf8(batch["text"])))
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.binary()), "n": pa.array(counts.values(), pa.int64())})

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shared_cell(number: int) -> int:
    """The cell of an uncommon word, given its CRC-32."""
    return number % GROUPS * GROUP_CELLS + GROUP_CELLS // 2 + number // GROUPS % (GROUP_CELLS // 2)


@dataclass(frozen=True)
class Vocabulary:
    """Frequent words by number, with each one's cell and log-share of it; how often each cell's words occur."""

    numbers: dict[bytes, int]
    cells: np.ndarray
    shares: np.ndarray
    totals: np.ndarray


def build_vocabulary(counts: DataFrame, frequent_share: float = FREQUENT_SHARE) -> Vocabulary:
    """The driver holds the common and the frequent words, at most ``1 / frequent_share``, and one number per cell."""
    common = [(bytes(row["word"]), row["n"]) for row in counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).collect()]
    number = F.crc32("word")
    cell = number % GROUPS * GROUP_CELLS + GROUP_CELLS // 2 + F.floor(number / GROUPS) % (GROUP_CELLS // 2)
    totals = np.zeros(CELLS)
    for at, n in counts.groupBy(cell.cast("int")).agg(F.sum("n")).collect():
        totals[at] = n
    least = frequent_share * totals.sum()
    frequent = {bytes(row["word"]): row["n"] for row in counts.where(F.col("n") > float(least)).collect()} | dict(common)
    cells = {}
    for rank, (word, n) in enumerate(common):
        cells[word] = rank % GROUPS * GROUP_CELLS + rank // GROUPS
        totals[shared_cell(crc32(word))] -= n
        totals[cells[word]] = n
    own = np.array([cells.get(word, shared_cell(crc32(word)) if word not in cells else 0) for word in frequent], np.int64)
    times = np.fromiter(frequent.values(), np.float64, len(frequent))
    return Vocabulary({word: i for i, word in enumerate(frequent)}, own, np.log(times) - np.log(np.maximum(totals[own], 1)), totals)


def encode(vocabulary: Vocabulary, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bytes], np.ndarray]:
    """All texts as one array of cells, where each text ends, the summed log-shares, and the words that are still to be joined.

    Of a word to be joined the sum has only what its cell's total says; the
    last array tells where each text's words to be joined end.
    """
    listed = [text.lower().split() for text in texts]
    words = list(chain.from_iterable(listed))
    ends = np.cumsum([0, *map(len, listed)])
    numbers = np.fromiter(map(vocabulary.numbers.get, words, repeat(-1)), np.int64, len(words))
    unknown = np.flatnonzero(numbers < 0)
    rare = [words[i] for i in unknown.tolist()]
    cells = vocabulary.cells[numbers] if len(vocabulary.cells) else np.zeros(len(words), np.int64)
    shares = vocabulary.shares[numbers] if len(vocabulary.cells) else np.zeros(len(words))
    cells[unknown] = shared_cell(np.fromiter(map(crc32, rare), np.int64, len(rare)))
    shares[unknown] = -np.log(np.maximum(vocabulary.totals[cells[unknown]], 1))
    sums = np.concatenate([[0.0], np.cumsum(shares)])[ends]
    return cells.astype(np.uint16), ends, np.diff(sums), rare, np.searchsorted(unknown, ends)


def encode_documents(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Every document as in ``ENCODED``: its cells, the log-shares known so far and the words still to be joined."""
    shared = docs.sparkSession.sparkContext.broadcast(astuple(vocabulary))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(*shared.value)
        for batch in parts(batches):
            cells, ends, sums, rare, rare_ends = encode(known, utf8(batch["text"]))
            lines = [cells[a:b].tobytes() for a, b in zip(ends, ends[1:])]
            lists = pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), pa.array(rare, pa.binary()))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(lines, pa.binary()), pa.array(sums), lists], ["row", "doc_id", "cells", "known", "rare"])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(convert, ENCODED)


@dataclass
class Network:
    """Cell vectors per neighbouring place; weights and biases that choose a group, and in each group a cell."""

    vectors: np.ndarray
    groups: np.ndarray
    group_bias: np.ndarray
    cells: np.ndarray
    cell_bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.vectors, self.groups, self.group_bias, self.cells, self.cell_bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([part.ravel() for part in self.parts()])

    def filled(self, flat: np.ndarray) -> Network:
        """A network of the same shape with the given numbers."""
        cuts = np.cumsum([part.size for part in self.parts()])[:-1]
        return Network(*(new.reshape(part.shape).astype(np.float32) for new, part in zip(np.split(flat, cuts), self.parts(), strict=True)))


def new_network(totals: np.ndarray, seed: int = 0) -> Network:
    """Random vectors, and biases that give each cell its frequency whatever stands around it."""
    draw = np.random.default_rng(seed)
    table = totals.reshape(GROUPS, GROUP_CELLS) + 0.5
    in_groups = table.sum(axis=1, keepdims=True)

    def small(*shape: int) -> np.ndarray:
        return draw.normal(0, 0.1, shape).astype(np.float32)

    bias, cell_bias = np.log(in_groups[:, 0] / in_groups.sum()).astype(np.float32), np.log(table / in_groups).astype(np.float32)
    return Network(small(len(AROUND), CELLS + 1, WIDTH), small(WIDTH, GROUPS), bias, small(GROUPS, WIDTH, GROUP_CELLS), cell_bias)


def joined_lines(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Documents as one array of cells with two outside cells around each; the places of their words, and where each document's places end."""
    sizes = np.array([len(line) // 2 for line in lines], np.int64)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    line = np.insert(np.frombuffer(b"".join(lines), np.uint16).astype(np.int64), np.repeat(ends, 2), OUTSIDE)
    return line, np.arange(ends[-1]) + np.repeat(2 * np.arange(1, len(lines) + 1), sizes), ends


def _around(line: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Rows of the cell vectors that the neighbours of the given places use, one neighbouring place after the other."""
    return np.concatenate([line[at + step] + place * (CELLS + 1) for place, step in enumerate(AROUND)])


def _hidden(network: Network, rows: np.ndarray) -> np.ndarray:
    return np.tanh(network.vectors.reshape(-1, WIDTH).take(rows, axis=0).reshape(len(AROUND), -1, WIDTH).sum(axis=0))


def _weights(scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exponentials of the scores, in place, and their sum per row; scores are clipped so that nothing overflows or vanishes."""
    np.clip(scores, -LARGEST_SCORE, LARGEST_SCORE, out=scores)
    np.exp(scores, out=scores)
    return scores, scores @ np.ones(scores.shape[1], np.float32)


def _error(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Softmax of each row less 1 at its target, in place."""
    weights, sums = _weights(scores)
    weights *= (1 / sums)[:, None]
    weights[np.arange(len(targets)), targets] -= 1
    return weights


def _chance(scores: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The softmax of each row at its target."""
    weights, sums = _weights(scores)
    return weights[np.arange(len(targets)), targets] / sums


def _by_group(targets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each group among the target cells with the positions that belong to it."""
    groups = targets // GROUP_CELLS
    order = np.argsort(groups, kind="stable")
    edges = np.searchsorted(groups[order], np.arange(GROUPS + 1))
    return ((group, order[edges[group] : edges[group + 1]]) for group in range(GROUPS) if edges[group] < edges[group + 1])


def train_on(network: Network, line: np.ndarray, at: np.ndarray, rate: float = RATE) -> None:
    """One pass of gradient steps over the places ``at``, in shuffled order.

    A weight's steps are summed and divided by the root of their number, so
    common and rare cells learn at a like pace.
    """
    numbers = np.arange(network.vectors.size).reshape(-1, WIDTH)
    for places in np.array_split(np.random.default_rng(0).permutation(at), max(1, len(at) // PLACES)):
        rows, targets = _around(line, places), line[places]
        hidden = _hidden(network, rows)
        step = rate / np.sqrt(len(places))
        error = _error(hidden @ network.groups + network.group_bias, targets // GROUP_CELLS)
        back = error @ network.groups.T
        network.groups -= step * (hidden.T @ error)
        network.group_bias -= step * error.sum(axis=0)
        for group, own in _by_group(targets):
            seen = hidden[own]
            error = _error(seen @ network.cells[group] + network.cell_bias[group], targets[own] % GROUP_CELLS)
            back[own] += error @ network.cells[group].T
            step = rate / np.sqrt(len(own))
            network.cells[group] -= step * (seen.T @ error)
            network.cell_bias[group] -= step * error.sum(axis=0)
        back *= 1 - hidden * hidden
        sums = np.bincount(numbers.take(rows, axis=0).ravel(), np.tile(back.ravel(), len(AROUND)), numbers.size).reshape(-1, WIDTH)
        sums *= rate / np.sqrt(np.maximum(np.bincount(rows, minlength=len(numbers)), 1))[:, None]
        network.vectors -= sums.reshape(network.vectors.shape).astype(np.float32)


def train_network(encoded: DataFrame, network: Network, rounds: int = 1) -> Network:
    """The network after training on all documents.

    Each round sends the network to all tasks and averages what they return,
    weighted by words.  Averages are formed in groups first, so the driver
    gets a fixed number of networks.
    """
    for _ in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(network)

        def improve(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            own, seen = shared.value.filled(shared.value.flat()), 0
            for batch in batches:
                line, at, _ = joined_lines(batch["cells"].to_pylist())
                if len(at):
                    train_on(own, line, at)
                    seen += len(at)
            if seen:
                yield pa.RecordBatch.from_pydict({"n": [seen], "weights": [own.flat().tobytes()]})

        def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0.0, 0
            for batch in batches:
                for n, weights in zip(batch["n"].to_pylist(), batch["weights"], strict=True):
                    total = total + n * np.frombuffer(weights.as_buffer(), np.float32).astype(np.float64)
                    seen += n
            if seen:
                yield pa.RecordBatch.from_pydict({"n": [seen], "weights": [(total / seen).astype(np.float32).tobytes()]})

        schema = "n long, weights binary"
        means = encoded.select("cells").mapInArrow(improve, schema).repartition(8).mapInArrow(average, schema).collect()
        if means:
            network = network.filled(np.average([np.frombuffer(bytes(row["weights"]), np.float32) for row in means], axis=0, weights=[row["n"] for row in means]))
    return network


def log_likelihoods(network: Network, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Summed log-probability of the cells of each document, and its number of words."""
    line, at, ends = joined_lines(lines)
    logs = np.zeros(len(at))
    for start in range(0, len(at), PLACES):
        places = at[start : start + PLACES]
        targets, hidden = line[places], _hidden(network, _around(line, places))
        found = _chance(hidden @ network.groups + network.group_bias, targets // GROUP_CELLS)
        for group, own in _by_group(targets):
            found[own] *= _chance(hidden[own] @ network.cells[group] + network.cell_bias[group], targets[own] % GROUP_CELLS)
        logs[start : start + len(places)] = np.log(np.maximum(found, 1e-30))
    return np.diff(np.concatenate([[0.0], np.cumsum(logs)])[ends]), np.diff(ends)


def score_documents(docs: DataFrame, rounds: int = 1, frequent_share: float = FREQUENT_SHARE) -> DataFrame:
    """``doc_id, n_words, log_likelihood, mean_log_likelihood`` of every document.

    The network is trained on the documents themselves.  Null and empty texts
    have no words, a sum of 0 and a null mean.  An empty table gives an empty
    result; rows that share a ``doc_id`` are scored one by one; other columns
    are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    narrow = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    counts = word_counts(narrow).checkpoint()
    vocabulary = build_vocabulary(counts, frequent_share)
    path = shared_scratch(spark)
    encode_documents(narrow, vocabulary).write.parquet(path)
    encoded = spark.read.parquet(path)
    shared = spark.sparkContext.broadcast(train_network(encoded, new_network(vocabulary.totals), rounds))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums, sizes = log_likelihoods(shared.value, batch["cells"].to_pylist())
            total = pa.array(sums + batch["known"].to_numpy())
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), total], ["row", "doc_id", "n_words", "known"])

    scored = encoded.select("row", "doc_id", "cells", "known").mapInArrow(score, "row long, doc_id long, n_words long, known double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(F.sum(F.ln("n")).alias("joined"))
    total = F.col("known") + F.coalesce("joined", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_words", total.alias("log_likelihood"), F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood")
    )
