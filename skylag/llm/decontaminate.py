"""Find passages of benchmark items in training documents.

Each batch of documents is a shard with an index of its own.  The benchmark's
phrases (windows of consecutive words) are searched backwards through it, the
matches are located, and overlapping ones merge into spans to remove.

Words that no phrase contains end a stretch of text, and stretches shorter
than the shortest phrase cannot match, so the index holds only the rest.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.fm_index import FMIndex
from skylag.llm.words import plain_words
from skylag.llm.columns import free_name
from skylag.session import work_folder

WINDOW_WORDS = 13
#: Distinct phrases, with the ids of their items, searched in one pass over the
#: documents.  This bounds what the driver and every task hold; larger
#: benchmarks take several passes.
PASS_BYTES = 16_000_000
#: Phrases that a task cuts from items before it hands them on.
CUT_PHRASES = 20_000
#: A document is contaminated when at least one word in so many is matched.
CONTAMINATED_ONE_IN = 20

_SEPARATOR = 1
_HITS = "n_words long, starts array<long>, ends array<long>, items array<string>"
_ROW = "_passages_row"


def _cut_phrases(window: int):
    """Function that cuts items into windows of words, joined by spaces."""
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        items, phrases = [], []
        for batch in batches:
            for item, text in zip(batch["item"], batch["text"]):
                words = plain_words(text)
                length = min(window, len(words))
                for start in range(len(words) - length + 1 if words else 0):
                    items.append(item)
                    phrases.append(b" ".join(words[start:start + length]))
                    if len(phrases) == CUT_PHRASES:
                        yield pd.DataFrame({"item": items, "phrase": phrases})
                        items, phrases = [], []
        if phrases:
            yield pd.DataFrame({"item": items, "phrase": phrases})
    return cut


@dataclass
class Phrases:
    """Distinct windows of a set of items, as symbols, and the items that have each."""

    symbols: dict[bytes, int]
    by_length: dict[int, np.ndarray]
    items: dict[int, list[list[str]]]

    @classmethod
    def of(cls, phrases: Iterable[tuple[bytes, list[str]]]) -> Phrases:
        symbols: dict[bytes, int] = {}
        coded: dict[int, array] = {}
        items: dict[int, list[list[str]]] = {}
        for phrase, owners in phrases:
            words = [symbols.setdefault(w, len(symbols) + 2) for w in phrase.split()]
            coded.setdefault(len(words), array("q")).extend(words)
            items.setdefault(len(words), []).append(owners)
        return cls(symbols, {n: np.array(c, np.int64).reshape(-1, n) for n, c in coded.items()}, items)

    def find(self, texts: pd.Series) -> pd.DataFrame:
        """Matched spans (in words, merged, end exclusive) and items of each text."""
        symbol = self.symbols.get
        coded = [np.array([symbol(w, 0) for w in plain_words(t)], np.int32) for t in texts]
        sizes = np.array([len(c) for c in coded], np.int64)
        spans: dict[int, list[tuple[int, int]]] = {}
        items: dict[int, set[str]] = {}
        for document, start, length, found in self._matches(coded, sizes):
            spans.setdefault(document, []).append((start, start + length))
            items.setdefault(document, set()).update(found)
        merged = [merge_spans(spans.get(d, [])) for d in range(len(coded))]
        return pd.DataFrame({"n_words": sizes, "starts": [[s for s, _ in m] for m in merged],
                             "ends": [[e for _, e in m] for m in merged],
                             "items": [sorted(items.get(d, ())) for d in range(len(coded))]})

    def _matches(self, coded: list[np.ndarray], sizes: np.ndarray):
        if not self.by_length or not sizes.sum():
            return
        # All documents in one row, each followed by an unknown word.
        text = np.zeros(int(sizes.sum()) + len(sizes), np.int32)
        begins = np.concatenate(([0], np.cumsum(sizes + 1)))[:-1]
        for begin, words in zip(begins, coded):
            text[begin:begin + len(words)] = words
        edges = np.flatnonzero(np.diff(np.concatenate(([0], text > 0, [0])).astype(np.int8)))
        first, last = edges[::2], edges[1::2]
        long_enough = last - first >= min(self.by_length)
        first, last = first[long_enough], last[long_enough]
        if not len(first):
            return
        # Stretches with one separator after each; `places` leads back to `text`.
        lengths = last - first + 1
        offsets = np.concatenate(([0], np.cumsum(lengths)))
        places = np.arange(offsets[-1]) + np.repeat(first - offsets[:-1], lengths)
        indexed = text[places]
        indexed[offsets[1:] - 1] = _SEPARATOR
        index = FMIndex(indexed)
        for length, phrases in self.by_length.items():
            low, high = index.search(phrases)
            counts = np.maximum(high - low, 0)
            which = np.repeat(np.arange(len(phrases)), counts)
            within = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
            at = places[index.locate(low[which] + within)]
            documents = np.searchsorted(begins, at, side="right") - 1
            for document, start, phrase in zip(documents.tolist(), (at - begins[documents]).tolist(),
                                               which.tolist()):
                yield document, start, length, self.items[length][phrase]


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def _search(docs: DataFrame, phrases: Phrases, text_col: str) -> tuple[Column, Broadcast]:
    shared = docs.sparkSession.sparkContext.broadcast(phrases)

    def search(texts: pd.Series) -> pd.DataFrame:
        return shared.value.find(texts)

    return F.pandas_udf(search, f"struct<{_HITS}>")(F.col(text_col).cast("binary")), shared


def _search_in_passes(docs: DataFrame, parts: Iterable[Phrases], text_col: str, folder: str,
                      into: str) -> DataFrame:
    """``docs`` with the hits of all parts; each part's are stored before the next is sent out."""
    row = free_name(docs, _ROW)
    spark = docs.sparkSession
    numbered = docs.withColumn(row, F.monotonically_increasing_id())
    numbered.write.parquet(f"{folder}/documents")
    stored = spark.read.schema(numbered.schema).parquet(f"{folder}/documents")
    written = []
    for number, phrases in enumerate(parts):
        hits, shared = _search(stored, phrases, text_col)
        written.append(f"{folder}/hits-{number}")
        # The first pass keeps all documents, for their numbers of words.
        (stored.select(row, hits.alias("hits")).select(row, "hits.*")
         .where((F.size("items") > 0) | F.lit(number == 0)).write.parquet(written[-1]))
        shared.destroy()
    spans = F.arrays_zip(F.col("starts").alias("start"), F.col("ends").alias("end"))
    hits = (spark.read.schema(f"{row} long, {_HITS}").parquet(*written).groupBy(row)
            .agg(F.max("n_words").alias("n_words"), F.flatten(F.collect_list(spans)).alias("spans"),
                 F.flatten(F.collect_list("items")).alias("items"))
            .select(row, F.struct("n_words", _merged(F.array_sort("spans")).alias("spans"),
                                   F.array_sort(F.array_distinct("items")).alias("items")).alias(into)))
    return stored.join(hits, row).drop(row)


def find_passages(docs: DataFrame, benchmark: DataFrame, into: str = "passages",
                  text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", window: int = WINDOW_WORDS,
                  pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct column ``into`` (replacing one of that name).

    Its fields: ``n_words``; ``spans``, matched word ranges that neither touch
    nor overlap, end exclusive; ``n_hit``, words inside them; ``items``, sorted
    ids of the items found; ``contaminated``.  Null and empty texts have no
    words and match nothing; items without words are ignored; an item without
    id is reported as an empty string.  A benchmark that takes several passes
    is searched at once, over a stored copy of ``docs``.
    """
    queries = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"),
                               F.col(item_text_col).cast("binary").alias("text"))
    folder = work_folder(docs.sparkSession, "passages")
    (queries.mapInPandas(_cut_phrases(window), "item string, phrase binary")
     .groupBy("phrase").agg(F.array_sort(F.collect_set("item")).alias("items"))
     .write.parquet(f"{folder}/phrases"))
    stored = docs.sparkSession.read.schema("phrase binary, items array<string>").parquet(f"{folder}/phrases")
    held = F.length("phrase") + F.aggregate("items", F.lit(0).cast("long"), lambda n, i: n + F.length(i))
    passes = int((stored.agg(F.sum(held)).first()[0] or 0) // pass_bytes) + 1

    def part(number: int) -> Phrases:
        chosen = stored.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == number)
        return Phrases.of((bytes(r.phrase), r["items"]) for r in chosen.collect())

    hits = free_name(docs, "_passages")
    if passes == 1:
        found, _ = _search(docs, part(0), text_col)
        docs = docs.withColumn(hits, found)
        spans = F.arrays_zip(F.col(f"{hits}.starts").alias("start"), F.col(f"{hits}.ends").alias("end"))
        docs = docs.withColumn(into, F.struct(f"{hits}.n_words", spans.alias("spans"), f"{hits}.items"))
    else:
        found = _search_in_passes(docs, map(part, range(passes)), text_col, folder, hits)
        docs = found.withColumn(into, F.col(hits))
    hit = F.aggregate(F.col(f"{into}.spans"), F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    docs = docs.withColumn(into, F.col(into).withField("n_hit", hit))
    contaminated = (F.col(f"{into}.n_hit") > 0) & (
        F.col(f"{into}.n_hit") * CONTAMINATED_ONE_IN >= F.col(f"{into}.n_words"))
    return docs.withColumn(into, F.col(into).withField("contaminated", contaminated)).drop(hits)


def _merged(spans: Column) -> Column:
    """Join overlapping and touching spans of a sorted array column."""
    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (F.when((F.size(done) > 0) & (last["end"] >= span["start"]),
                       F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
                .otherwise(F.concat(done, F.array(span))))
    return F.aggregate(spans, F.array().cast("array<struct<start: bigint, end: bigint>>"), add)
