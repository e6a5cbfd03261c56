"""Each corpus operator against a brute-force version, a round trip or held-out rows.

All texts, keys and tokens here are made up for the tests.
"""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwright.llm import document_sketch as sketches
from tillwright.llm import language_id, license_scan, line_dedup, packing, pseudo_likelihood, quality_ledger, secret_scan, simhash, source_mix
from tillwright.functions.components import connected_components
from tillwright.llm.queries import tokenizer_file

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, size long, taken string, KEY string, fingerprint string, lines string, target double, salt int"
SHARED = "This very common line stands in many documents."
PROSE = "the quick brown fox jumps over the lazy dog while seven grey geese watch from the old stone bridge near town"
SECRET = "q7Zp2LxW9vKd3TfR8mNb5YhJ4cGs6QaE"


def documents(spark, texts, source=lambda i: None if i % 5 == 0 else f"s{i % 3}"):
    """One row per text, with extra columns named like the operators' own."""
    rows = [(i, text, None, source(i), None, 1, "x", "k", "f", "l", 0.5, 3) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS)


ODD_TEXTS = [
    None, "", " \n\t", "word", f"{SHARED}\nfirst", f"  {SHARED.upper()} \nsecond\n{SHARED}", f"{SHARED}\nthird", PROSE, PROSE,
    PROSE + " again", " ".join(random.Random(1).choice(PROSE.split()) for _ in range(30_000)),
    f"token = '{SECRET}'", f"see {SECRET} there", "Released under the MIT License.", "ü" * 30, "a  \n\n\n  b   ", "x <|endoftext|> y",
]

OPERATORS = {
    "secrets": secret_scan.scan_secrets,
    "near duplicates": simhash.near_duplicate_groups,
    "repeated lines": line_dedup.drop_repeated_lines,
    "languages": lambda docs: language_id.identify(docs, language_id.train_language_models(docs.select("text", "lang"))),
    "fluency": pseudo_likelihood.score_documents,
    "quality": quality_ledger.quality_ledger,
    "source mix": source_mix.mix_sources,
    "packing": lambda docs: packing.pack_documents(docs, tokenizer_file()),
    "licenses": license_scan.scan_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_empty_tables(spark, name):
    docs = documents(spark, ODD_TEXTS)
    got = OPERATORS[name](docs).select("doc_id").distinct().collect()
    assert sorted(row[0] for row in got) == list(range(len(ODD_TEXTS)))
    assert OPERATORS[name](docs.limit(0)).count() == 0


def test_components_follow_long_chains(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 100), (7, 7)]
    got = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert {node: root for node, root in got.items() if node != root} == {i: 0 for i in range(1, 61)} | {200: 100}


def test_near_fingerprints_equal_all_pairs(spark):
    draw = random.Random(3)
    prints = {0, (1 << 64) - 1}
    for _ in range(120):
        base = draw.getrandbits(64)
        prints |= {base, *(base ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 5))) for _ in range(4))}
    values = sorted(prints)
    parent = {v: v for v in values}

    def root(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for i, a in enumerate(values):
        for b in values[i + 1 :]:
            if (a ^ b).bit_count() <= 3:
                parent[root(b)] = root(a)
    links = simhash.near_fingerprints(spark.createDataFrame([(f"{v:016x}",) for v in values], "fingerprint string")).collect()
    found = {v: v for v in values}

    def found_root(v):
        while found[v] != v:
            v = found[v]
        return v

    for a, b in links:
        found[found_root(b % 2**64)] = found_root(a % 2**64)
    groups = [defaultdict(set), defaultdict(set)]
    for v in values:
        groups[0][root(v)].add(v)
        groups[1][found_root(v)].add(v)
    assert sorted(map(sorted, groups[0].values())) == sorted(map(sorted, groups[1].values()))


def test_repeated_lines_stay_in_the_last_document_only(spark):
    got = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(documents(spark, ODD_TEXTS), filter_bits=1 << 14).collect()}
    assert [got[i]["text"] for i in (0, 4, 5, 6)] == [None, "first", "second", f"{SHARED}\nthird"]
    assert [(got[i]["n_lines"], got[i]["n_dropped"]) for i in (0, 4, 5, 6)] == [(1, 0), (2, 1), (3, 2), (2, 0)]
    assert got[15]["text"] == ODD_TEXTS[15]


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    line = "a line that is repeated in full"
    rows = [(1, f"{line}\nx"), (1, f"{line}\nx"), (1, f"y\n{line}"), (None, f"{line}\nz"), (9, line)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or 0, r["text"], r["n_dropped"]) for r in got) == [(0, f"{line}\nz", 0), (1, "x", 1), (1, "x", 1), (1, "y", 1), (9, line, 0)]


def test_repeated_lines_equal_a_plain_count(spark):
    draw = random.Random(7)
    lines = [f"line {i} of the shared passages" for i in range(40)] + ["short", "", "  ", "Ünicode line of some length", "\tline 3 OF the shared passages "]
    texts = [None if i % 40 == 0 else "\n".join([*draw.choices(lines, k=draw.randint(0, 4)), f"only in text {i} and nowhere else"]) for i in range(300)]
    texts += [f"a text of its own, number {i}" for i in range(100)]

    def key(line):
        return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})

    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    expected = []
    for i, text in enumerate(texts):
        before = (text or "").split("\n")
        after = [x for x in before if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        expected.append((i, None if text is None else "\n".join(after), len(before), len(before) - len(after)))
    got = line_dedup.drop_repeated_lines(documents(spark, texts))
    assert sorted(map(tuple, got.select("doc_id", "text", "n_lines", "n_dropped").collect())) == expected


def test_a_full_line_filter_changes_nothing(spark):
    docs = documents(spark, [f"{SHARED}\nline number {i} of this text\n{'shared by some documents' if i % 3 else ''}" for i in range(200)])
    small, large = (sorted(map(tuple, line_dedup.drop_repeated_lines(docs, filter_bits=bits).collect())) for bits in (1 << 10, 1 << 20))
    assert small == large


def test_line_dedup_reads_each_text_three_times_at_most(spark):
    """Once for its lines, and once in each half of the result."""
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    docs = documents(spark, [f"{SHARED}\nonly in text {i} and nowhere else" for i in range(30)])
    assert line_dedup.drop_repeated_lines(docs.mapInArrow(counted, docs.schema)).agg({"n_dropped": "sum"}).first()[0] == 29
    assert read.value <= 3 * 30


def test_sketches_estimate_containment():
    words = [f"w{i}" for i in range(9000)]

    def sketch(part):
        return sketches.kept_hashes(" ".join(part))

    whole, other = sketch(words), sketch([f"v{i}" for i in range(500)])
    assert sketches.containment(sketch(words[4000:4400]), whole) == 1.0
    assert sketches.containment(other, whole) < 0.02
    assert abs(sketches.containment(sketch(words[:600] + [f"v{i}" for i in range(300)]), whole) - 2 / 3) < 0.1
    np.testing.assert_array_equal(sketches.merge(sketch(words[:4502]), sketch(words[4500:])), whole)
    np.testing.assert_array_equal(sketches.from_text(sketches.as_text(whole)), whole)
    assert [sketches.containment(*pair) for pair in ((sketch([]), sketch([])), (sketch([]), whole))] == [1.0, 0.0]


def test_short_texts_are_found_in_long_ones():
    draw = random.Random(8)
    words = [draw.choice(PROSE.split()) + str(draw.randrange(999)) for _ in range(3000)]
    whole = sketches.kept_hashes(" ".join(words))
    for size, least in ((5, 0.8), (8, 0.95), (12, 0.99)):
        shares = [sketches.containment(sketches.kept_hashes(" ".join(words[i : i + size])), whole) for i in range(0, 2900, 10)]
        assert set(shares) <= {0.0, 1.0} and np.mean(shares) > least


def test_random_strings_are_found_without_a_pattern(spark):
    texts = [PROSE, "internationalisation of configuration_file_names"] * 40 + [f"see {SECRET} there", f"token = '{SECRET}'"]
    got = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in secret_scan.scan_secrets(documents(spark, texts)).collect()}
    assert got.pop(80) == [("random", 4, 36)]
    assert got.pop(81) == [("assign", 0, 41)]
    assert not any(got.values())


def test_long_numbers_are_no_secrets(spark):
    # A made-up card number, the only digits in the corpus.
    got = secret_scan.scan_secrets(documents(spark, [PROSE] * 40 + ["card 4916275083194628", "card 4916-2750-8319-4628"])).collect()
    assert not any(row["secrets"] for row in got)


def test_languages_of_held_out_texts(spark):
    words = {"en": "the of and with house water green morning".split(), "de": "der und nicht haus wasser grün morgen straße".split(), "fr": "le et dans maison eau très matin où".split()}
    draw = random.Random(2)
    rows = [(i, " ".join(draw.choices(words[lang], k=8)), lang) for i, lang in enumerate(["en", "de", "fr"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.train_language_models(docs.where("doc_id < 150").select("text", "lang"))
    got = language_id.identify(docs.where("doc_id >= 150"), models).join(docs, "doc_id")
    assert got.where("lang = lang_pred AND score > 0.9").count() == 150
    odd = language_id.identify(documents(spark, [None, "123 !", "зима пришла в старый город и остановила время"]), models).orderBy("doc_id").collect()
    assert [(r["lang_pred"], r["accepted"]) for r in odd[:2]] == [("und", False)] * 2
    assert not odd[2]["accepted"]


def test_copies_do_not_outweigh_other_training_texts(spark):
    texts = [f"{PROSE} {'x' * i}" for i in range(20)]
    once, copied = (spark.createDataFrame([(text, "en") for text in rows], "text string, lang string") for rows in (texts, texts + texts[:1] * 500))
    models = [language_id.train_language_models(docs) for docs in (once, copied)]
    assert all(np.array_equal(a[1], b[1]) for a, b in zip(models[0].grams, models[1].grams, strict=True))


def test_kneser_ney_chances_sum_to_one():
    texts = ["ab ba abba", "baab ab"]
    line, starts, ends = language_id.symbols(texts)
    at = language_id._positions(starts, ends, len(line))
    grams = np.stack([line[at - back] for back in range(language_id.ORDER - 1, -1, -1)], axis=1)
    _, first, counts = language_id._group(list(grams.T), np.ones((len(grams), 1)))
    models = language_id.kneser_ney(["x"], grams[first], counts)
    for context in grams[:5, :-1]:
        ends_with = np.concatenate([[*context, symbol] for symbol in {*line[at], 999}]).astype(np.uint32)
        places = np.arange(language_id.ORDER - 1, len(ends_with), language_id.ORDER)
        assert np.exp(models.log_chances(ends_with, places)).sum() == pytest.approx(1, abs=1e-4)


def encoded_lines(texts):
    """A vocabulary of the texts' own words, and the texts in its cells."""
    counts = Counter(word for text in texts for word in text.lower().split())
    own = np.array([rank % pseudo_likelihood.GROUPS * pseudo_likelihood.GROUP_CELLS + rank // pseudo_likelihood.GROUPS for rank in range(len(counts))])
    totals = np.zeros(pseudo_likelihood.CELLS)
    totals[own] = [n for _, n in counts.most_common()]
    vocabulary = pseudo_likelihood.Vocabulary({word: i for i, (word, _) in enumerate(counts.most_common())}, own, np.zeros(len(own)), totals)
    cells, ends, *_ = pseudo_likelihood.encode(vocabulary, texts)
    return totals, [cells[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def test_network_tells_fluent_from_shuffled_text():
    draw = random.Random(2)
    after = {word: draw.sample(PROSE.split(), 2) for word in PROSE.split()}

    def fluent():
        words = [draw.choice(PROSE.split())]
        while len(words) < 50:
            words.append(draw.choice(after[words[-1]]))
        return " ".join(words).encode()

    held = [fluent() for _ in range(40)]
    shuffled = [b" ".join(draw.sample(text.split(), 50)) for text in held]
    totals, lines = encoded_lines(held + shuffled + [fluent() for _ in range(3000)])
    network = pseudo_likelihood.new_network(totals)
    line, at, _ = pseudo_likelihood.joined_lines(lines[80:])
    for _ in range(4):
        pseudo_likelihood.train_on(network, line, at)
    sums, sizes = pseudo_likelihood.log_likelihoods(network, lines[:80])
    assert sizes.tolist() == [50] * 80
    assert (sums[:40] > sums[40:]).all() and sums[:40].mean() > 0.75 * sums[40:].mean()


def test_network_survives_extreme_weights():
    totals, lines = encoded_lines([b"one two three four", b"two one", b""])
    network = pseudo_likelihood.new_network(totals)
    for part in network.parts():
        part *= 1e4
    line, at, _ = pseudo_likelihood.joined_lines(lines)
    pseudo_likelihood.train_on(network, line, at)
    assert np.isfinite(network.flat()).all()
    assert np.isfinite(pseudo_likelihood.log_likelihoods(network, lines)[0]).all()


def test_every_word_counts_towards_fluency(spark):
    common = [" ".join(f"c{i:04}" for i in range(pseudo_likelihood.COMMON_WORDS))] * 9
    pairs = ["c0001 house c0002 garden", "c0001 garden c0002 house"]  # rare words that change places
    texts = [*common, *pairs, *[pairs[0]] * 6, None]
    # With the second share, every word is joined with the table of counts.
    found = [
        pseudo_likelihood.score_documents(documents(spark, texts).coalesce(1), rounds=3, frequent_share=share).orderBy("doc_id").collect()
        for share in (pseudo_likelihood.FREQUENT_SHARE, 1.0)
    ]
    for rows in found:
        assert [row["n_words"] for row in rows[8:12]] == [pseudo_likelihood.COMMON_WORDS, 4, 4, 4]
        assert rows[9]["log_likelihood"] > rows[10]["log_likelihood"]
        assert (rows[-1]["log_likelihood"], rows[-1]["mean_log_likelihood"]) == (0, None)
    assert [row["log_likelihood"] for row in found[0]] == pytest.approx([row["log_likelihood"] for row in found[1]], abs=1e-3)


def test_every_document_trains_the_network(spark):
    totals, _ = encoded_lines([b"a b c d e f g h"])
    network = pseudo_likelihood.new_network(totals)
    for cells in ([0, 64], [1, 5], [900, 2]):
        encoded = spark.createDataFrame([(bytearray(np.array(cells, np.uint16).tobytes()),)], "cells binary")
        assert (pseudo_likelihood.train_network(encoded, network).flat() != network.flat()).any()


def test_quality_measures_and_ablations(spark):
    stuttered = " ".join(word for word in PROSE.split() for _ in range(3))
    texts = [PROSE, "few words", "one two three four five six " * 5, " ".join(f"{word}###" for word in PROSE.split()), stuttered]
    ledger = quality_ledger.quality_ledger(documents(spark, texts)).orderBy("doc_id")
    kept = ledger.select(quality_ledger.passes("v1"), quality_ledger.passes("v2")).collect()
    assert [tuple(row) for row in kept] == [(True, True), (False, False), (False, False), (True, False), (True, False)]
    assert ledger.collect()[2]["n_repeat_words"] == 30
    effect = {(r["policy"], r["rule"]): (r["n_failed"], r["n_failed_alone"]) for r in quality_ledger.ablations(ledger).collect()}
    assert effect["v2", "many_symbols"] == (1, 1) and effect["v1", "few_words"] == (1, 1)


def test_mix_meets_targets_and_reruns_agree(spark):
    draw = random.Random(6)
    docs = documents(spark, [" ".join(["w"] * draw.randrange(40)) for _ in range(900)], lambda i: None if i % 50 == 0 else f"s{min(i % 9, 5)}")
    mixed = source_mix.mix_sources(docs)
    rows = mixed.select("source", "size", "target", "source_size", "taken").collect()
    taken = defaultdict(int)
    for row in rows:
        taken[row["source"]] += row["taken"]
        assert 0 <= row["taken"] <= 2 * row["size"]
        assert row["target"] <= 2 * row["source_size"]
    assert all(abs(taken[row["source"]] - row["target"]) <= 0.5 for row in rows)
    total = sum(row["size"] for row in rows)
    assert sum({row["source"]: row["target"] for row in rows}.values()) == pytest.approx(1.5 * total)
    again = source_mix.mix_sources(docs.repartition(5)).select("doc_id", "taken")
    assert sorted(again.collect()) == sorted(mixed.select("doc_id", "taken").collect())
    copies = source_mix.repeat_taken(mixed)
    assert copies.agg(F.sum(source_mix.word_count(F.col("text")))).first()[0] == sum(taken.values())


def test_packed_tokens_round_trip(spark):
    texts = ODD_TEXTS + ["don't  stop\n", "a\tb\r\nc", " lead", "trail ", "two  ", "à b  c 　d", "\n\n"]
    rows = packing.pack_documents(documents(spark, texts), tokenizer_file(), capacity=256).collect()
    tokenizer = packing.Tokenizer.from_file(tokenizer_file())
    found, filled = defaultdict(list), defaultdict(list)
    for row in rows:
        found[row["doc_id"]].append((row["start"], bytes(row["ids"])))
        filled[row["sequence_id"]].append((row["offset"], row["length"]))
    for number, text in enumerate(texts):
        ids = np.frombuffer(b"".join(part for _, part in sorted(found[number])), np.uint32).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for pieces in filled.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0


def test_license_blocks_equal_every_window():
    templates = license_scan.build_templates({b"license": 50, b"the": 900, b"under": 40})
    draw = random.Random(8)
    notice = license_scan.license_words(license_scan.NOTICES[3][1].encode())
    for _ in range(300):
        kept = [word for word in notice if draw.random() < 0.97]
        words = [b"w%d" % draw.randrange(9) for _ in range(draw.randrange(30))]
        at = draw.randrange(len(words) + 1)
        words[at:at] = kept
        for t in templates:
            fullest = max((len(t.words.intersection(words[i : i + t.span])) for i in range(len(words))), default=0)
            found = max(license_scan.notice_blocks(words, t), key=lambda block: block[2], default=None)
            assert (found is None) == (fullest < t.needed)
            assert found is None or found[2] == fullest / len(t.words)


def test_a_notice_is_found_wherever_it_stands(spark):
    notice = license_scan.NOTICES[0][1]
    size = len(license_scan.license_words(notice.encode()))
    row = license_scan.scan_licenses(documents(spark, [f"{notice} {PROSE} {notice} {notice}"])).first()
    gap = len(PROSE.split())
    assert [(n["label"], n["end"], n["containment"]) for n in row["notices"]] == [("mit", size, 1), ("mit", 2 * size + gap, 1), ("mit", 3 * size + gap, 1)]


def test_license_phrases(spark):
    text = "Released under the MIT-License; under the mit license. CC BY-NC, Apache License, Version 2.0"
    row = license_scan.scan_licenses(documents(spark, [text])).first()
    words = re.findall(r"[a-z0-9]+", text.lower())
    assert row["n_words"] == len(words)
    assert [tuple(p) for p in row["phrases"]] == [(1, "mit"), (5, "mit"), (9, "cc-by-nc"), (12, "apache-2")]


def test_ids_equal_the_files_own_tokenizer_for_any_white_space():
    draw = random.Random(9)
    tokenizer = packing.CachedTokenizer(tokenizer_file())
    pieces = [*" \n\t\r\v\f\u00a0\u2003\u3000\u0085\u2028", " ", "\n", "a", "Word", "don't", "7", "42", "é", "...", "!?", "你好", "🙂", "<|endoftext|>"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(1, 9))) for _ in range(20_000)]
    own = [np.array(one.ids, np.uint32).tobytes() for one in tokenizer.tokenizer.encode_batch(texts, add_special_tokens=False)]
    wrong = [text for text, ids, expected in zip(texts, tokenizer.encode(texts), own, strict=True) if ids != expected]
    assert not wrong, wrong[:5]
