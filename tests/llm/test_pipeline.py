"""The corpus pipeline's stages on odd rows, and a whole run.

All texts are made up for the tests.
"""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size string, copy int, rest string, version string, dropped int"
STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghijklmnop", k=draw.randint(3, 9))) for _ in range(words))


def table(spark, rows):
    """Documents ``(doc_id, text)`` with further columns named like the operators' own."""
    return spark.createDataFrame([(i, text, None, None if n % 4 == 0 else "web", 0, "s", 1, "r", "v", 2) for n, (i, text) in enumerate(rows)], COLUMNS)


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, name):
    rows = [(1, None), (2, ""), (3, " \n "), (None, prose(1)), (None, None), (4, prose(2)), (4, prose(2)), (4, prose(3))]
    docs = table(spark, rows)
    result = STAGES[name](spark, docs, "")
    assert result.count() > 0
    assert STAGES[name](spark, docs.limit(0), "").count() == 0
    if name != "packing":
        assert result.columns == docs.columns


def test_quality_keeps_clean_rows_as_they_are(spark):
    docs = table(spark, [(1, prose(1)), (1, prose(1)), (None, prose(2)), (3, "too short"), (4, None)])
    kept = STAGES["quality rules"](spark, docs, "").collect()
    assert Counter(map(tuple, kept)) == Counter(map(tuple, docs.collect()[:3]))


def test_line_stage_returns_each_row_once(spark):
    line = "a line that many documents share"
    docs = table(spark, [(1, f"{prose(1)}\n{line}"), (1, f"{prose(1)}\n{line}"), (2, line), (7, f"{line}\n{prose(2)}"), (None, prose(3))])
    got = STAGES["line dedup"](spark, docs, "").collect()
    assert Counter(r["text"] for r in got) == Counter([prose(1), prose(1), "", f"{line}\n{prose(2)}", prose(3)])
    assert all(r["n_chars"] == len(r["text"]) and r["rest"] == "r" for r in got)


def test_one_row_of_each_group_stays(spark):
    rows = [(1, prose(1)), (2, prose(1)), (2, prose(2)), (3, prose(3)), (3, prose(3)), (None, prose(4)), (5, None), (6, "")]
    got = STAGES["near duplicates"](spark, table(spark, rows), "").collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in got if r["text"]) == [(0, prose(4)), (1, prose(1)), (2, prose(2)), (3, prose(3))]
    assert [r["doc_id"] for r in got if not r["text"]] == [5]


def test_run_packs_what_the_stages_keep(spark, tmp_path):
    rows = [(i, prose(i % 40, 100)) for i in range(60)] + [(100, "bad"), (101, None)]
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} <= set(range(40))
    filled = Counter()
    for row in packed:
        filled[row["sequence_id"]] += row["length"]
    assert all(size <= 2048 and size & (size - 1) == 0 for size in filled.values())
