"""Quality, toxicity and benchmark passages on rows made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from skylag.llm import decontaminate, quality, toxicity
from skylag.llm.fm_index import FMIndex


def _labelled(spark, rows, column):
    return spark.createDataFrame(rows, f"doc_id long, {column} int")


def test_quality_learns_the_form_of_text(spark, table, prose):
    good = [(n, " ".join(prose(40)).capitalize() + ".") for n in range(0, 120, 2)]
    bad = [(n, " | ".join(prose(40)) + " ###") for n in range(1, 120, 2)]
    docs = table(good + bad)
    model = quality.fit_neighbours(docs, _labelled(spark, [(n, 1 - n % 2) for n in range(80)], "quality"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs, model).alias("s")).collect()}
    assert all((scores[n] >= 0.5) == (n % 2 == 0) for n in range(80, 120))


def test_quality_reads_texts_without_spaces_to_the_end(spark, table):
    # Made up for the test: all texts start alike and differ only far behind the start.
    start = "\u6587\u5b57" * 40
    rows = [(n, start + ("\u7ae0\u8282" * (50 + n) if n % 2 == 0 else "|#9;" * (80 + n))) for n in range(120)]
    docs = table(rows)
    model = quality.fit_neighbours(docs, _labelled(spark, [(n, 1 - n % 2) for n in range(80)], "quality"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", quality.quality_score(docs, model).alias("s")).collect()}
    assert all((scores[n] >= 0.5) == (n % 2 == 0) for n in range(80, 120))


def test_long_words_count_piece_by_piece():
    assert quality.word_forms(b"Ab " + b"x" * 130 + b" 12") == {b"Aa": 1, b"a": 3, b"9": 1}


def test_quality_of_odd_rows_and_without_labels(spark, table, odd_rows):
    docs = table(odd_rows)
    model = quality.fit_neighbours(docs, _labelled(spark, [(4, 1), (5, 0), (6, None), (99, 1)], "quality"))
    found = docs.select(quality.quality_score(docs, model).alias("s")).collect()
    assert len(found) == len(odd_rows) and all(0 <= r.s <= 1 for r in found)
    unlearnt = quality.fit_neighbours(docs, _labelled(spark, [], "quality"))
    assert {r.s for r in docs.select(quality.quality_score(docs, unlearnt).alias("s")).collect()} == {0.5}


def test_toxicity_grades_rise_with_markers(spark, table, prose):
    markers = ["vilea", "vileb", "vilec"]  # stand for insults; made up for the test
    rows = [(n, " ".join(prose(30) + markers[:n % 4])) for n in range(400)]
    docs = table(rows)
    model = toxicity.fit_severity(docs, _labelled(spark, [(n, int(n % 4 > 0)) for n in range(300)], "toxic"))
    assert (np.diff(model.thresholds) > 0).all()
    found = {r.doc_id: r.g for r in docs.select("doc_id", toxicity.severity(docs, model).alias("g")).collect()}
    for n in range(300, 400):
        assert found[n].toxic == (n % 4 > 0)
        assert abs(found[n].expected - n % 4) < 0.6


def test_toxicity_learns_from_thousands_of_documents_by_their_telling_words(spark, table, prose, monkeypatch):
    seen, fit = [], toxicity.fit_cumulative_link

    def watched(rows, columns, grades, width, levels):
        seen.append((len(grades), width))
        return fit(rows, columns, grades, width, levels, steps=5)

    monkeypatch.setattr(toxicity, "fit_cumulative_link", watched)
    # "vilea" stands for an insult; made up for the test.
    docs = table([(n, " ".join(prose(3) + ["vilea"] * (n % 2) + [f"own{n}"])) for n in range(4000)])
    toxicity.fit_severity(docs, _labelled(spark, [(n, n % 2) for n in range(4000)], "toxic"))
    assert seen == [(4000, 1)]


def test_toxicity_of_odd_rows_and_of_one_class(spark, table, odd_rows):
    docs = table(odd_rows)
    model = toxicity.fit_severity(docs, _labelled(spark, [(4, 0), (5, 0)], "toxic"))
    found = docs.select(toxicity.severity(docs, model).alias("g")).collect()
    assert len(found) == len(odd_rows) and not any(r.g.toxic or r.g.expected for r in found)


def test_index_finds_every_occurrence():
    draw = np.random.default_rng(2)
    for size, symbols in ((1, 2), (40, 1), (300, 4), (900, 70)):
        text = draw.integers(1, symbols + 1, size)
        index = FMIndex(text, sample_every=5)
        for length in (1, 2, 4):
            patterns = np.array([draw.integers(1, symbols + 2, length) for _ in range(30)])
            for pattern, low, high in zip(patterns, *index.search(patterns)):
                want = [i for i in range(size - length + 1) if (text[i:i + length] == pattern).all()]
                assert sorted(index.locate(np.arange(low, max(low, high))).tolist()) == want


def _passages(rows, items, window):
    def words(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    result = {}
    for number, text in rows:
        own, hit, found = words(text), set(), set()
        for item, passage in items:
            wanted = words(passage)
            size = min(window, len(wanted))
            runs = {tuple(wanted[i:i + size]) for i in range(len(wanted) - size + 1)} if wanted else set()
            for start in range(len(own) - size + 1 if size else 0):
                if tuple(own[start:start + size]) in runs:
                    hit.update(range(start, start + size))
                    found.add(str(item))
        result[number] = (len(own), len(hit), sorted(found), len(hit) > 0 and 20 * len(hit) >= len(own))
    return result


def test_passages_equal_brute_force_in_one_pass_and_in_several(spark, table, prose):
    draw = random.Random(3)
    items = [(n, " ".join(prose(draw.choice([2, 5, 9, 14]), 12))) for n in range(25)] + [(90, None), (91, "--")]
    rows = [(n, ", ".join(prose(60, 12)).upper() + " " + draw.choice(items[:25])[1]) for n in range(40)]
    rows += [(100, None), (101, ""), (102, "w1")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = _passages(rows, items, 5)
    for pass_bytes in (10 ** 6, 200):
        found = decontaminate.find_passages(table(rows), benchmark, window=5, pass_bytes=pass_bytes)
        got = {r.doc_id: (r.passages.n_words, r.passages.n_hit, r.passages.items, r.passages.contaminated)
               for r in found.collect()}
        assert got == want
        for row in found.select("passages.spans").collect():
            assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_a_long_item_is_spread_over_passes(spark, table, prose, monkeypatch):
    sizes, search = [], decontaminate._search

    def counted(docs, phrases, text_col):
        sizes.append(sum(map(len, phrases.by_length.values())))
        return search(docs, phrases, text_col)

    monkeypatch.setattr(decontaminate, "_search", counted)
    item = prose(300, 5000)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    docs = table([(1, " ".join(item)), (1, " ".join(item[100:150])), (None, "other words")])
    found = decontaminate.find_passages(docs, benchmark, pass_bytes=5000).collect()
    assert sorted((r.passages.n_words, r.passages.n_hit) for r in found) == [(2, 0), (50, 50), (300, 300)]
    assert len(sizes) > 2 and sum(sizes) == 288 and max(sizes) < 144


def test_passages_of_odd_rows_and_an_empty_benchmark(spark, table, odd_rows):
    nothing = spark.createDataFrame([], "item_id long, text string")
    found = decontaminate.find_passages(table(odd_rows), nothing).collect()
    assert len(found) == len(odd_rows) and not any(r.passages.contaminated for r in found)
