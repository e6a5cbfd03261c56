"""Customer records that belong to one person, despite typing errors and changed contact data.

Record linkage in four steps.  Records that share two or three near-identifying
values become candidate pairs.  Each pair is compared field by field: equal, one
letter apart, different, or missing on a side.  How much a comparison says comes
from two sources: random pairs show how often strangers agree, and expectation
maximisation over the candidates learns how often records of one person do.
Pairs whose summed evidence outweighs the chance that any two records belong
together are linked, and linked records form a person.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwright.functions.components import connected_components
from tillwright.sources.sinks import ensure_checkpoint_dir

FIELDS = ("first_name", "last_name", "email", "phone", "address", "zip")
DIFFERENT, CLOSE, EQUAL = 0, 1, 2
# Odds that a linked pair must reach of being one person.
LEAST_ODDS = 20
# Random pairs: each record with the next ones in hash order, within buckets of about this many records.
RANDOM_PARTNERS = 8
BUCKET_RECORDS = 10_000


def normalised(records: DataFrame) -> DataFrame:
    """``record_id`` and the compared fields without case, outer and doubled spaces; a phone number as digits only."""
    def plain(name: str) -> Column:
        text = F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))
        return F.nullif(F.regexp_replace(text, r"\D", "") if name == "phone" else text, F.lit("")).alias(name)

    return records.select("record_id", *[plain(name) for name in FIELDS])


def blocks() -> Column:
    """Keys under which a record meets its candidates: values that few strangers share.

    A changed letter in the last name spares its beginning or its end, and
    a changed address, phone number or email leaves other keys.
    """
    last = F.col("last_name")
    keys = [("email", "first_name"), ("email", "zip"), ("phone", "first_name"), ("phone", "zip"), ("address", "zip"), ("address", "first_name"),
            ("first_name", "zip", F.left(last, F.lit(2))), ("first_name", "zip", F.right(last, F.lit(2)))]
    filled = [F.when(~F.isnull(F.concat(*key)), F.xxhash64(F.lit(number), *key)) for number, key in enumerate(keys)]
    return F.array_compact(F.array(*filled))


def compared(a: str, b: str) -> list[Column]:
    """How the fields of two struct columns agree; null where one lacks a value."""
    def level(name: str) -> Column:
        x, y = F.col(a)[name], F.col(b)[name]
        return F.when(x.isNull() | y.isNull(), None).when(x == y, EQUAL).when(F.levenshtein(x, y, 1) >= 0, CLOSE).otherwise(DIFFERENT).alias(name)

    return [level(name) for name in FIELDS]


def _patterns(pairs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The distinct outcomes of comparing pairs (-1 for missing) and how often each occurs: at most 4 to the power of the fields."""
    rows = pairs.groupBy(*FIELDS).count().collect()
    levels = np.array([[-1 if row[name] is None else row[name] for name in FIELDS] for row in rows], np.int64).reshape(-1, len(FIELDS))
    return levels, np.array([row["count"] for row in rows], float)


def _shares(levels: np.ndarray, counts: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Share of each outcome per field, with ``start`` as if seen once before."""
    seen = np.stack([[counts[levels[:, f] == level].sum() for level in (DIFFERENT, CLOSE, EQUAL)] for f in range(len(FIELDS))])
    return (seen + start) / (seen + start).sum(axis=1, keepdims=True)


def evidence(candidates: DataFrame, strangers: DataFrame, records: int, rounds: int = 25) -> np.ndarray:
    """Log-odds that each outcome of each field speaks for one person."""
    among_strangers = _shares(*_patterns(strangers), np.array([0.98, 0.01, 0.01]))
    levels, counts = _patterns(candidates)
    usual = np.array([0.08, 0.04, 0.88])
    same = np.tile(usual, (len(FIELDS), 1))
    for _ in range(rounds if len(levels) else 0):
        weights = np.log(same / among_strangers)
        score = sum(np.where(levels[:, f] < 0, 0, weights[f, levels[:, f]]) for f in range(len(FIELDS)))
        belongs = 1 / (1 + np.exp(np.clip(math.log(records) - score, -50, 50)))
        same = _shares(levels, counts * belongs, 10 * usual)
    return np.log(same / among_strangers)


def customer_identities(records: DataFrame) -> DataFrame:
    """``record_id, person_id``: the smallest ``record_id`` among the records of one person.

    ``records`` holds one row per ``record_id`` with the columns ``FIELDS``.
    Records equal in all fields are compared once, together.
    """
    ensure_checkpoint_dir(records.sparkSession)
    profile = F.sha2(F.to_json(F.struct(*FIELDS)), 256).alias("profile")
    known = normalised(records).select("record_id", profile, F.struct(*FIELDS).alias("fields")).checkpoint()
    profiles = known.groupBy("profile").agg(F.min("record_id").alias("node"), F.first("fields").alias("fields")).checkpoint()
    count = known.count()

    keyed = profiles.select("node", "fields", "fields.*").select("node", "fields", F.explode(F.array_distinct(blocks())).alias("key"))
    met = keyed.toDF("a", "one", "key").join(keyed.toDF("b", "other", "key"), "key").where("a < b")
    candidates = met.select("a", "b", *compared("one", "other")).distinct().checkpoint()
    mixed = Window.partitionBy(F.pmod(F.xxhash64("profile"), F.lit(count // BUCKET_RECORDS + 1))).orderBy("profile")
    partners = F.array(*[F.lead("fields", n).over(mixed) for n in range(1, RANDOM_PARTNERS + 1)])
    paired = profiles.select(F.col("fields").alias("one"), partners.alias("others")).select("one", F.explode("others").alias("other"))
    strangers = paired.where("other IS NOT NULL").select(*compared("one", "other"))

    weights = evidence(candidates, strangers, max(count, 1))
    least = math.log(max(count, 1) * LEAST_ODDS)

    def score(level_of) -> Column:
        def weight(name: str, different: float, close: float, equal: float) -> Column:
            level = level_of(name)
            return F.when(level == EQUAL, equal).when(level == CLOSE, close).when(level == DIFFERENT, different).otherwise(0.0)

        return sum((weight(name, *of_field) for name, of_field in zip(FIELDS, weights.tolist(), strict=True)), F.lit(0.0))

    links = candidates.where(score(F.col) >= least).select("a", "b")
    # Equal records with little in them, such as a first name only, stay apart.
    telling = score(lambda name: F.when(F.col("fields")[name].isNotNull(), EQUAL)) >= least
    people = profiles.where(telling).join(connected_components(links), "node", "left").select("profile", F.coalesce("root", "node").alias("person_id"))
    return known.join(people, "profile", "left").select("record_id", F.coalesce("person_id", "record_id").alias("person_id"))
