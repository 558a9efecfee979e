"""The whole pipeline on the smallest stored tables and on odd rows."""

from __future__ import annotations

import corpus_pipeline
from skylag.llm.word_cache import WordCache


def test_stages_keep_columns_and_only_drop_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, small)
        assert kept.dtypes == docs.dtypes
        docs = spark.createDataFrame(kept.collect(), kept.schema)
        assert 0.5 * left < docs.count() <= left
        left = docs.count()
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, small)
    assert pieces.select("doc_id").distinct().count() == left


def test_stages_accept_odd_and_empty_tables(spark, small, table, odd_rows):
    for rows, least in ((odd_rows, 5), ([], 0)):
        docs = table(rows)
        for _, stage in corpus_pipeline.STAGES:
            kept = stage(spark, docs, small)
            assert kept.count() >= least
            docs = docs if "sequence_id" in kept.columns else kept


def test_clashing_columns_and_shared_ids_lose_nothing(spark, small, prose):
    texts = [" ".join(prose(60, 5000)) for _ in range(4)]
    rows = [(1, texts[0]), (1, texts[1]), (2, texts[1] + " more"), (3, texts[2]), (None, texts[3]), (4, texts[0])]
    names = ["_hash", "_digest", "_keep", "_bucket", "_passages", "_found_passages", "_row", "_tie", "row"]
    docs = spark.createDataFrame([(i, t, *[7] * len(names)) for i, t in rows],
                                 "doc_id long, text string, " + ", ".join(f"{n} int" for n in names))
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, small)
        assert {tuple(r)[2:] for r in docs.collect()} == {(7,) * len(names)}
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(0, texts[3]), (1, texts[0]), (1, texts[1]), (3, texts[2])])


def test_remembered_words_stay_within_their_bound():
    cache = WordCache(room=5_000)
    for n in range(100):
        words = {f"w{n}", "long" * 100}
        cache.known.update(dict.fromkeys(words, b"1234"))
        cache.settle(words)
    assert "w0" in cache.known and 10 < len(cache.known) < 25 and cache.room >= 0
