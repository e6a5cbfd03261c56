"""Language of texts by character language models with Kneser-Ney smoothing.

Texts become lower-case letters with single spaces for all else.  Each language
has an interpolated Kneser-Ney model; the models share sorted arrays of n-gram
hashes, with one column of log-probabilities per language, so one binary
search serves all languages.  The language with the lowest cross-entropy per
character wins.  How far a text's cross-entropy may lie above its language's
mean is calibrated on the training texts; beyond that the result is not
accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.text import map_batches, parts

ORDER = 4
EDGE, SPACE = 1, 32
STEP = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """Lower-case code point of every letter, a space for any other character."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            table[code] = ord(char.lower()[0])
    return table


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one symbol array; where each begins and ends in it.

    Before each text stand ``ORDER - 1`` edge symbols, its first context.
    """
    raw = _letters()[np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)]
    limits = np.cumsum([0, *map(len, texts)])
    keep = np.ones(len(raw), bool)
    keep[1:] = (raw[1:] != SPACE) | (raw[:-1] != SPACE)
    keep[limits[:-1][np.diff(limits) > 0]] = True
    counts = np.concatenate([[0], np.cumsum(keep)])[limits]
    edges = np.repeat(counts[:-1], ORDER - 1)
    line = np.insert(raw[keep], edges, EDGE)
    starts = counts[:-1] + (ORDER - 1) * np.arange(1, len(texts) + 1)
    return line, starts, starts + np.diff(counts)


def _positions(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Places of the real symbols, without the edges."""
    steps = np.zeros(size + 1, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.flatnonzero(np.cumsum(steps[:-1], dtype=np.int8))


def _hashes(columns: list[np.ndarray]) -> np.ndarray:
    """Hash of the symbols in the columns, first column first."""
    total = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        total = total * STEP + column.astype(np.uint64)
    return total


def count_ngrams(labelled: DataFrame) -> DataFrame:
    """``lang, s0 .. s3, n``: how often each run of ``ORDER`` symbols occurs in each language."""
    names = [f"s{i}" for i in range(ORDER)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            langs, texts = np.array(batch["lang"].to_pylist(), object), np.array(batch["text"].to_pylist(), object)
            for lang in sorted(set(langs)):
                line, starts, ends = symbols(texts[langs == lang].tolist())
                at = _positions(starts, ends, len(line))
                columns = [line[at - back] for back in range(ORDER - 1, -1, -1)]
                _, first, times = np.unique(_hashes(columns), return_index=True, return_counts=True)
                grams = {name: column[first].astype(np.int32) for name, column in zip(names, columns, strict=True)}
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(first)} | grams | {"n": times})

    schema = "lang string, " + ", ".join(f"{name} int" for name in names) + ", n long"
    return labelled.select("lang", "text").mapInArrow(count, schema).groupBy("lang", *names).agg(F.sum("n").alias("n"))


@dataclass
class LanguageModels:
    """Per order: sorted n-gram hashes with log-probabilities, sorted history hashes with log back-off weights."""

    langs: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    histories: list[tuple[np.ndarray, np.ndarray]] = field(default_factory=list)
    unseen: float = 0.0
    usual: np.ndarray = field(init=False)  # mean cross-entropy per language
    limit: np.ndarray = field(init=False)  # most it may lie above, times the root of the text's length

    def __post_init__(self) -> None:
        self.usual, self.limit = np.zeros(len(self.langs)), np.full(len(self.langs), np.inf)

    def log_chances(self, line: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probability of the symbols at ``at`` given those before, one column per language."""
        result = np.zeros((len(at), len(self.langs)), np.float32)
        todo = np.arange(len(at))
        for order in range(ORDER, 0, -1):
            places = at[todo]
            columns = [line[places - back] for back in range(order - 1, -1, -1)]
            row, known = _find(self.grams[order - 1][0], _hashes(columns))
            result[todo[known]] += self.grams[order - 1][1][row[known]]
            todo, history = todo[~known], [column[~known] for column in columns[:-1]]
            if not len(todo):
                return result
            row, known = _find(self.histories[order - 1][0], _hashes(history) if history else np.zeros(len(todo), np.uint64))
            result[todo[known]] += self.histories[order - 1][1][row[known]]
        result[todo] += self.unseen
        return result


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return row, table[row] == keys


def _group(columns: list[np.ndarray], counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the distinct rows, first row of each, and the counts summed."""
    keys, first, group = np.unique(_hashes(columns) if columns else np.zeros(len(counts), np.uint64), return_index=True, return_inverse=True)
    total = np.zeros((len(keys), counts.shape[1]))
    np.add.at(total, group, counts)
    return keys, first, total


def kneser_ney(langs: list[str], grams: np.ndarray, counts: np.ndarray) -> LanguageModels:
    """Models from distinct n-grams (one row of symbols each) and their counts per language.

    Lower orders count the distinct symbols before an n-gram instead of its
    occurrences.  Each order's discount follows from how many n-grams occur
    once and twice.
    """
    levels = [(grams, counts)]
    while grams.shape[1] > 1:
        shorter = list(grams.T[1:])
        _, first, seen = _group(shorter, (counts > 0).astype(float))
        grams, counts = grams[first, 1:], seen
        levels.append((grams, counts))
    models = LanguageModels(langs, unseen=float(-np.log(len(grams) + 1)))
    lower_keys, lower = np.zeros(1, np.uint64), np.full((1, len(langs)), 1 / (len(grams) + 1))
    for rows, seen in reversed(levels):
        once, twice = (seen == 1).sum(axis=0), (seen == 2).sum(axis=0)
        cut = np.clip(once / np.maximum(once + 2 * twice, 1), 0.1, 0.9)
        columns = list(rows.T)
        histories, _, total = _group(columns[:-1], seen)
        _, _, types = _group(columns[:-1], (seen > 0).astype(float))
        weight = np.where(total > 0, cut * types / np.maximum(total, 1), 1.0)
        at, _ = _find(histories, _hashes(columns[:-1]) if columns[:-1] else np.zeros(len(rows), np.uint64))
        below, _ = _find(lower_keys, _hashes(columns[1:]) if columns[1:] else np.zeros(len(rows), np.uint64))
        chance = np.maximum(seen - cut, 0) / np.maximum(total[at], 1) + weight[at] * lower[below]
        keys = _hashes(columns)
        order = np.argsort(keys)
        lower_keys, lower = keys[order], chance[order]
        models.grams.append((lower_keys, np.log(lower).astype(np.float32)))
        models.histories.append((histories, np.log(weight).astype(np.float32)))
    return models


def _entropies(models: LanguageModels, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Cross-entropy per character of each text in each language, and the character counts."""
    line, starts, ends = symbols(texts)
    at = _positions(starts, ends, len(line))
    total = np.zeros((len(line) + 1, len(models.langs)))
    total[at + 1] = models.log_chances(line, at)
    np.cumsum(total, axis=0, out=total)
    sizes = ends - starts
    return (total[starts] - total[ends]) / np.maximum(sizes, 1)[:, None], sizes


def train_language_models(labelled: DataFrame, max_rows: int = 20_000, accepted_share: float = 0.999) -> LanguageModels | None:
    """Models of every ``lang`` in ``labelled(text, lang)``; None when there is no labelled text.

    Learns from about ``max_rows`` distinct texts per language, chosen by their
    hash and used whole; copies count once.  ``accepted_share`` of them set the limit of acceptance.
    """
    usable = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {row["lang"]: row["n"] for row in usable.groupBy("lang").agg(F.count_distinct(F.xxhash64("text")).alias("n")).collect()}
    if not sizes:
        return None
    langs = sorted(sizes)
    share = F.element_at(F.create_map(*[F.lit(x) for lang in langs for x in (lang, min(1.0, max_rows / sizes[lang]))]), F.col("lang"))
    chosen = usable.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000).select("text", "lang").distinct()
    rows = count_ngrams(chosen).toPandas()
    if rows.empty:
        return None
    names = [f"s{i}" for i in range(ORDER)]
    grams = rows[names].to_numpy(np.uint32)
    counts = np.zeros((len(rows), len(langs)))
    counts[np.arange(len(rows)), np.searchsorted(langs, rows["lang"])] = rows["n"]
    _, first, summed = _group(list(grams.T), counts)
    models = kneser_ney(langs, grams[first], summed)
    found = identify(chosen, models, keep=("lang",)).where("lang_pred = lang")
    usual = dict(found.groupBy("lang").agg(F.avg("entropy")).collect())
    mean = F.element_at(F.create_map(*[F.lit(x) for lang in langs for x in (lang, usual.get(lang, 0.0))]), F.col("lang"))
    above = found.select("lang", ((F.col("entropy") - mean) * F.sqrt("n_symbols")).alias("above"))
    for lang, limit in above.groupBy("lang").agg(F.percentile_approx("above", accepted_share, 10_000)).collect():
        models.usual[langs.index(lang)], models.limit[langs.index(lang)] = usual[lang], limit
    return models


def identify(docs: DataFrame, models: LanguageModels | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred, score, entropy, n_symbols, accepted`` for every text.

    ``score`` is the probability of the predicted language among those
    learned, each as likely beforehand; ties go to the first by name.
    ``accepted`` is false where the cross-entropy lies further above the
    language's mean than its training texts did, given the text's length.
    Null texts, texts without a letter and any text without models are
    ``und`` with score 0 and not accepted.  An empty table gives an empty
    result; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        model, texts = shared.value, [text or "" for text in batch["text"].to_pylist()]
        langs = np.full(len(texts), UNKNOWN, object)
        score, entropy, sizes, accepted = np.zeros(len(texts)), np.zeros(len(texts)), np.zeros(len(texts), np.int64), np.zeros(len(texts), bool)
        lettered = np.array([any(map(str.isalpha, text)) for text in texts])
        if model is not None and lettered.any():
            costs, size = _entropies(model, [text for text, ok in zip(texts, lettered, strict=True) if ok])
            best = costs.argmin(axis=1)
            least = costs[np.arange(len(best)), best]
            langs[lettered] = np.array(model.langs, object)[best]
            score[lettered] = 1 / np.exp((least[:, None] - costs) * size[:, None]).sum(axis=1)
            entropy[lettered], sizes[lettered] = least, size
            accepted[lettered] = (least - model.usual[best]) * np.sqrt(size) <= model.limit[best]
        return {name: batch[name] for name in keep} | {"lang_pred": pa.array(langs.tolist(), pa.string()), "score": score, "entropy": entropy, "n_symbols": sizes, "accepted": accepted}

    kinds = dict(docs.dtypes)
    schema = ", ".join(f"{name} {kinds[name]}" for name in keep) + ", lang_pred string, score double, entropy double, n_symbols long, accepted boolean"
    return map_batches(docs.select(*keep, "text"), convert, schema)
