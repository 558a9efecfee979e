"""Groups of near-duplicate documents: MinHash candidates, exact confirmation.

A document is the set of its word shingles.  Two permutations give its whole
signature: the first scatters shingles over the slots of a table, the second
ranks the slots, and coordinate ``k`` is the smallest rank when the table is
shifted by ``k``.  Documents that agree in a band of coordinates become
candidates, candidates form groups, and inside a group the full sets decide.

Equal sets are collapsed first, so a text copied a million times is compared
once.  Groups too large for one task are compared block against block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.columns import free_name
from skylag.llm.components import connected_components
from skylag.llm.words import shingles, spaced_words
from skylag.session import work_folder

SHINGLE_WORDS = 5
#: Least Jaccard similarity of linked documents, in percent.
LEAST_PERCENT = 80
#: Pairs at the least similarity share one of 32 bands of 5 with a chance of 0.999997.
BANDS, BAND_ROWS = 32, 5
SLOT_BITS = 18
#: Documents and shingles of one block of a candidate group.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 4_000, 4_000_000

_ranks = np.random.default_rng(20).permutation(1 << SLOT_BITS).astype(np.uint32)
#: Row ``s`` holds the ranks of slot ``s`` under every shift.
_SHIFTED = sliding_window_view(np.concatenate((_ranks, _ranks[:BANDS * BAND_ROWS])), BANDS * BAND_ROWS)
_FACTORS = np.random.default_rng(21).integers(1, 1 << 63, (BANDS, BAND_ROWS), np.uint64) * 2 + 1


def signature(found: np.ndarray) -> np.ndarray:
    """Circulant MinHash signature of a non-empty set of shingle hashes."""
    slots = (found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
    return np.min([_SHIFTED[slots[i:i + 8192]].min(axis=0) for i in range(0, len(slots), 8192)], axis=0)


def _sketch(texts: pd.Series, size: int) -> pd.DataFrame:
    """Size, digest and band keys of each text's shingle set."""
    sizes, keys, bands = [], [], []
    for text in texts:
        found = shingles(spaced_words(text), size)
        sizes.append(len(found))
        if len(found):
            keys.append(xxhash.xxh3_128_digest(found.tobytes()))
            rows = signature(found).reshape(BANDS, BAND_ROWS).astype(np.uint64) + np.uint64(1)
            mixed = (rows * _FACTORS).sum(axis=1, dtype=np.uint64)
            bands.append(((mixed ^ (mixed >> np.uint64(31))) * _FACTORS[:, 0]).view(np.int64))
        else:
            keys.append(None)
            bands.append(None)
    return pd.DataFrame({"size": sizes, "key": keys, "bands": bands})


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component number of each set, where similar enough sets are linked.

    Each set taken from the queue is compared with all sets not reached yet at
    once, by marking its shingles; a group that hangs together closely is done
    after a few steps.
    """
    sizes = np.array([len(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(codes, np.cumsum(sizes)[:-1])
    component = np.full(len(sets), -1)
    marked = np.zeros(codes.max() + 1, np.int64)
    rest = np.arange(len(sets))
    rest_codes, rest_starts = codes, np.cumsum(sizes) - sizes
    while len(rest):
        queue = [rest[0]]
        component[rest[0]] = number = rest[0]
        fresh = True
        while queue:
            if fresh:
                rest = rest[component[rest] < 0]
                if not len(rest):
                    break
                rest_codes = np.concatenate([parts[i] for i in rest])
                rest_starts = np.cumsum(sizes[rest]) - sizes[rest]
            current = queue.pop()
            marked[parts[current]] = 1
            shared = np.add.reduceat(marked[rest_codes], rest_starts)
            marked[parts[current]] = 0
            near = rest[100 * shared >= percent * (sizes[rest] + sizes[current] - shared)]
            component[near] = number
            queue.extend(near.tolist())
            fresh = len(near) > 0
    return component


def find_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS,
                         least_percent: int = LEAST_PERCENT) -> DataFrame:
    """``(id, n_shingles, component_id, kept)``, one row per document.

    ``component_id`` is the smallest id reachable over links.  Texts with fewer
    words than a shingle are one shingle; null and blank texts have none and
    stay alone.  Ids are integers and should be unique; where rows share
    one, each is placed by its own text, and groups they name merge.  A row without
    id is never compared and always kept.
    """
    spark = docs.sparkSession

    def sketch(texts: pd.Series) -> pd.DataFrame:
        return _sketch(texts, shingle_words)

    folder = work_folder(spark, "near-duplicates")
    (docs.select(F.col(id_col).cast("long").alias("id"), F.pandas_udf(
        sketch, "struct<size: long, key: binary, bands: array<long>>")(
        F.col(text_col).cast("binary")).alias("sketch"))
        .select("id", "sketch.*").write.parquet(f"{folder}/sketches"))
    sketches = spark.read.parquet(f"{folder}/sketches")
    comparable = sketches.where("id is not null and key is not null")

    sets = comparable.groupBy("key").agg(F.min("id").alias("first_id"), F.max("size").alias("size"))
    firsts = (comparable.select("id", "key", "bands").join(
        sets.select("key", F.col("first_id").alias("id")), ["key", "id"], "left_semi")
        .select("id", F.explode("bands").alias("band")))
    shared = (firsts.groupBy("band").agg(F.min("id").alias("lowest"), F.max("id").alias("highest"))
              .where("lowest < highest").select("band", "lowest"))
    candidates = connected_components(firsts.join(shared, "band").select("id", "lowest"))
    members = (candidates.join(sets, candidates.node == sets.first_id)
               .select(F.col("node").alias("id"), "component", "size").dropDuplicates(["id"]))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    linked = connected_components(_confirm(texts, members, shingle_words, least_percent))
    groups = (sets.join(linked, sets.first_id == linked.node, "left")
              .select("key", F.coalesce("component", "first_id").alias("component_id")))
    component = F.coalesce("component_id", "id")
    return (sketches.where("id is not null").join(groups, "key", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    component.alias("component_id"), (component == F.col("id")).alias("kept"))
            .unionAll(sketches.where("id is null").select(
                "id", "size", F.lit(None).cast("long"), F.lit(True))))


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest id.

    Where rows share an id, all rows are numbered anew in the order of their ids
    (rows without one last), so that each is judged on its own.
    """
    row, numbered = id_col, docs
    if not docs.groupBy(id_col).count().where("count > 1").isEmpty():
        row, tie = free_name(docs, "_row"), free_name(docs, "_tie")
        path = f"{work_folder(docs.sparkSession, 'numbered')}/documents"
        (docs.withColumn(tie, F.monotonically_increasing_id()).orderBy(F.col(id_col).asc_nulls_last(), tie).drop(tie)
         .withColumn(row, F.monotonically_increasing_id()).write.parquet(path))
        numbered = docs.sparkSession.read.parquet(path)
    copies = find_near_duplicates(numbered, row, text_col).where("not kept").select(row)
    return numbered.join(copies, row, "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def _confirm(texts: DataFrame, members: DataFrame, shingle_words: int,
             least_percent: int) -> DataFrame:
    """Links ``(id, other)`` that connect the truly similar documents of each candidate group."""
    blocks = members.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    placed = (members.join(blocks, "component")
              .select("id", "component", own.alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
              .select("id", "component", F.least("own", "other").alias("low"),
                      F.greatest("own", "other").alias("high")))

    def link(group: pd.DataFrame) -> pd.DataFrame:
        found = [shingles(spaced_words(text), shingle_words) for text in group["text"]]
        ids = group["id"].to_numpy()
        filled = np.array([len(s) > 0 for s in found])
        ids, found = ids[filled], [s for s in found if len(s)]
        if not found:
            return pd.DataFrame({"id": [], "other": []}, dtype="int64")
        return pd.DataFrame({"id": ids, "other": ids[link_sets(found, least_percent)]})

    return (texts.join(placed, "id").groupBy("component", "low", "high")
            .applyInPandas(link, "id long, other long").where("id <> other"))
