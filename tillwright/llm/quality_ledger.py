"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores one bit per
failed rule beside the measurements, so a policy is a set of bits: applying
another version, or finding what a rule changes, never reads a text again.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.text import map_batches, utf8

SYMBOLS = b"#*$%&|<>"
WINDOW = 5

# Each rule's SQL condition for failure over the measurements. A rule's bit is its place here, so new ones go last.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "stuttered_words": "100 * n_stutters > 30 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_filled_lines",
    "odd_word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
}
POLICIES: dict[str, tuple[str, ...]] = {
    "v1": ("few_words", "repeated_words"),
    "v2": tuple(RULES),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_filled_lines", "n_dup_lines", "n_repeat_words", "n_stutters")


def policy_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def measure(text: bytes) -> tuple[int, ...]:
    """The ``MEASURES`` of one text.

    ``n_repeat_words`` counts the words inside any run of five words that
    occurs at least twice in the text, the first occurrence included.
    ``n_stutters`` counts words equal to the word just before.
    """
    words, lines = text.split(), text.split(b"\n")
    chars = sum(map(len, words)) if text.isascii() else len(b"".join(words).decode())
    filled = [line for line in lines if line.strip()]
    ids = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    repeated = 0
    if len(words) > WINDOW:
        runs = np.zeros(len(words) - WINDOW + 1, np.uint64)
        for place in range(WINDOW):
            runs = runs * np.uint64(0x9E3779B97F4A7C15) + ids[place : place + len(runs)]
            runs ^= runs >> np.uint64(29)
        _, group, times = np.unique(runs, return_inverse=True, return_counts=True)
        if len(times) < len(runs):
            inside = np.zeros(len(words) + 1, np.int64)
            starts = np.flatnonzero(times[group] > 1)
            np.add.at(inside, starts, 1)
            np.add.at(inside, starts + WINDOW, -1)
            repeated = int(np.count_nonzero(np.cumsum(inside)))
    return (
        len(words), chars, sum(text.count(symbol) for symbol in SYMBOLS), len(lines), len(filled),
        len(filled) - len(set(filled)), repeated, int(np.count_nonzero(ids[1:] == ids[:-1])),
    )


def quality_ledger(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, the measurements and ``failed_rules`` (bits) of every document.

    Null and empty texts have no words and fail ``few_words`` alone.  An empty
    table gives an empty ledger; columns outside ``keep`` are ignored.
    """

    def convert(batch: pa.RecordBatch) -> dict[str, object]:
        rows = np.array([measure(text) for text in utf8(batch["text"])], np.int64)
        return {name: batch[name] for name in keep} | dict(zip(MEASURES, rows.T, strict=True))

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"{name} {kinds[name]}" for name in keep] + [f"{name} long" for name in MEASURES])
    measured = map_batches(docs.select(*keep, "text"), convert, schema)
    bits = [F.when(F.expr(failed), F.lit(1 << bit)).otherwise(F.lit(0)) for bit, failed in enumerate(RULES.values())]
    return measured.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str = "v2") -> F.Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(POLICIES[policy]))) == 0


def ablations(ledger: DataFrame, policies: Mapping[str, tuple[str, ...]] = POLICIES) -> DataFrame:
    """What each rule does in each policy: ``policy, rule, n_failed, n_failed_alone``.

    ``n_failed_alone`` counts the documents that would be kept without the
    rule.  Documents are first counted by their failure bits, of which there
    are few distinct values; the rest works on those counts.
    """
    counts = ledger.groupBy("failed_rules").agg(F.count("*").alias("n"))
    asked = list(chain.from_iterable([(name, rule, policy_mask((rule,)), policy_mask(rules)) for rule in rules] for name, rules in policies.items()))
    rows = F.explode(F.array(*[F.struct(F.lit(p).alias("policy"), F.lit(r).alias("rule"), F.lit(b).cast("long").alias("bit"), F.lit(m).cast("long").alias("mask")) for p, r, b, m in asked]))
    hit, alone = "failed_rules & bit != 0", "failed_rules & mask = bit"
    return (
        counts.select("failed_rules", "n", rows.alias("asked")).select("failed_rules", "n", "asked.*")
        .groupBy("policy", "rule")
        .agg(F.sum(F.expr(f"if({hit}, n, 0)")).alias("n_failed"), F.sum(F.expr(f"if({alone}, n, 0)")).alias("n_failed_alone"))
    )
