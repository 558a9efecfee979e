"""Exact and near duplicates against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
from pyspark.sql import functions as F

from skylag.llm import exact_duplicates, near_duplicates
from skylag.llm.components import connected_components


def _near_groups(rows, size):
    """Smallest reachable id of each row, comparing all pairs."""
    sets = []
    for _, text in rows:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        short = [tuple(words)] if words else []
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or set(short))
    group = [i for i, _ in rows]
    changed = True
    while changed:
        changed = False
        for a in range(len(rows)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(s), g) for (i, _), s, g in zip(rows, sets, group)}


def test_near_duplicates_equal_all_pairs(table, prose):
    rows, number = [], 100
    for _ in range(12):
        base = prose(80, 400)
        for _ in range(9):
            copy = list(base)
            for _ in range(number % 5):
                copy[(number * 37) % len(copy)] = f"edit{number}"
                number += 3
            rows.append((number, " ".join(copy)))
            number += 1
    rows += [(1, None), (2, " \n"), (3, "A b"), (4, "a  B"), (5, "a b c")]
    found = near_duplicates.find_near_duplicates(table(rows), shingle_words=4)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()}
    assert got == _near_groups(rows, 4)


def test_blocks_of_a_large_group_give_the_same_groups(table, prose, monkeypatch):
    base = prose(60, 400)
    rows = [(n, " ".join(base[:n % 50] + [f"edit{n}"] + base[n % 50 + 1:])) for n in range(40)]
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 7)
    found = near_duplicates.find_near_duplicates(table(rows), shingle_words=4)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == _near_groups(rows, 4)


def test_near_duplicates_of_odd_rows(table, odd_rows):
    found = near_duplicates.find_near_duplicates(table(odd_rows)).collect()
    assert len(found) == len(odd_rows)
    by_id = {r.doc_id: r for r in found}
    assert [by_id[n].component_id for n in (1, 2, 3, 4, 5, 6, 7)] == [1, 2, 3, 4, 5, 6, 6]
    assert by_id[None].kept and by_id[None].component_id is None
    assert near_duplicates.find_near_duplicates(table([])).count() == 0


def test_signature_agreement_follows_similarity():
    draw = np.random.default_rng(1)
    shared, own = draw.integers(0, 1 << 63, 900, np.uint64), draw.integers(0, 1 << 63, 200, np.uint64)
    first, second = np.concatenate((shared, own[:100])), np.concatenate((shared, own[100:]))
    agree = near_duplicates.signature(first) == near_duplicates.signature(second)
    assert abs(agree.mean() - 900 / 1100) < 0.12


def test_components_of_chains_stars_and_repeats(spark):
    edges = [(n, n + 1) for n in range(10, 40)] + [(n, 50) for n in range(51, 70)] + [(70, 70), (81, 80), (80, 81)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"))
    got = {r.node: r.component for r in found.collect()}
    want = {n: 10 for n in range(10, 41)} | {n: 50 for n in range(50, 70)} | {80: 80, 81: 80}
    assert got == want and found.count() == len(want)


def test_exact_copies_equal_brute_force(table, odd_rows, prose):
    rows = odd_rows + [(100 + n, (" " * (n % 3)).join(prose(2, 3))) for n in range(60)]
    found = exact_duplicates.find_copies(table(rows), capacity=3).collect()
    classes = {}
    for number, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        classes.setdefault(key, []).append((-len(text or ""), number is None, number or 0))
    want = []
    for number, text in rows:
        key = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        _, missing, first = min(classes[key])
        keep = None if missing else first
        want.append((number, keep, len(classes[key]), number == keep, hashlib.sha256(key.encode()).hexdigest()))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))
    assert exact_duplicates.find_copies(table([])).count() == 0


def test_dropping_copies_keeps_one_whole_row_of_each_text(table, odd_rows):
    kept = exact_duplicates.drop_copies(table(odd_rows))
    assert kept.columns == table([]).columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 7, 8]


def test_directory_splits_overfull_buckets_only():
    buckets = exact_duplicates.grow_directory({0: 5, 1: 5, 8: 1, 15: 1}, capacity=6, max_depth=4)
    assert buckets == [(0, 4), (1, 4), (2, 3), (4, 2), (8, 1)]


def test_every_hash_lies_in_its_bucket(spark, table):
    docs = table([(n, f"text {n}") for n in range(300)])
    _, index = exact_duplicates.build_index(docs, capacity=20)
    sizes = index.groupBy("bucket").agg(F.count("*").alias("n"), F.min(exact_duplicates._slot(F.col("hash"))).alias("low"))
    found = sizes.collect()
    assert len(found) > 10 and all(r.n <= 20 and r.low >= r.bucket for r in found)


def test_texts_are_looked_up_in_their_own_bucket(table):
    docs = table([(n, f"text {n % 200}") for n in range(300)])
    fingerprints, index = exact_duplicates.build_index(docs, capacity=20)
    found = fingerprints.join(index, ["bucket", "hash", "digest"])
    assert found.count() == 300 and found.select("bucket").distinct().count() > 5
    dropped = exact_duplicates.drop_copies(docs, capacity=20)
    assert sorted(r.doc_id for r in dropped.collect()) == list(range(200))
