"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they agree after white space is removed.  The leading
bits of a text's hash name a slot of the directory, and slots share buckets.
The directory starts with one bucket; while a bucket holds too many distinct
hashes it is split, and the directory doubles when it has to.  Every bucket is
a folder of the index.  Texts are compared, and looked up later, only within
their bucket; those with the same hash are told apart by their bytes and stored
one after the other.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.columns import free_name
from skylag.session import work_folder

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Distinct hashes a bucket may hold before it is split.
BUCKET_CAPACITY = 1_000_000
#: Bits of the largest directory (65,536 slots).
MAX_DEPTH = 16

_LAST_ID = 2 ** 63 - 1
_LENGTH_STEP = Decimal(10) ** 20


def without_white_space(text: Column) -> Column:
    """The text that decides equality; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def grow_directory(slots: dict[int, int], capacity: int, max_depth: int) -> list[tuple[int, int]]:
    """Buckets ``(first slot, depth)`` after splitting overfull ones.

    ``slots`` counts hashes by their leading ``max_depth`` bits.  A bucket of
    depth ``d`` holds the ``2 ** (max_depth - d)`` slots from its first one on.
    """
    buckets, waiting = [], [(0, 0, slots)]
    while waiting:
        first, depth, held = waiting.pop()
        if sum(held.values()) <= capacity or depth == max_depth:
            buckets.append((first, depth))
            continue
        middle = first + (1 << (max_depth - depth - 1))
        waiting.append((middle, depth + 1, {s: n for s, n in held.items() if s >= middle}))
        waiting.append((first, depth + 1, {s: n for s, n in held.items() if s < middle}))
    return sorted(buckets)


def _slot(hashed: Column) -> Column:
    return F.shiftrightunsigned(hashed, 64 - MAX_DEPTH).cast("int")


def _bucket(hashed: Column, buckets: list[tuple[int, int]]) -> Column:
    """First slot of the bucket that a hash belongs to."""
    depth = max(d for _, d in buckets)
    firsts = {first: first for first, _ in buckets}
    directory, current = [], 0
    for slot in range(0, 1 << MAX_DEPTH, 1 << (MAX_DEPTH - depth)):
        current = firsts.get(slot, current)
        directory.append(current)
    if len(directory) == 1:
        return F.lit(0)
    table = F.from_json(F.lit(str(directory)), "array<int>")
    return F.get(table, F.shiftrightunsigned(hashed, 64 - depth).cast("int"))


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = BUCKET_CAPACITY) -> tuple[DataFrame, DataFrame]:
    """Fingerprints of all rows and the index of distinct texts, both read from shared files.

    Fingerprints: ``id``, ``hash``, ``digest``, ``bucket``.  Index: ``bucket``,
    ``hash``, ``digest``, ``keep_id``, ``group_size``.
    """
    return _build(docs, id_col, text_col, capacity)[:2]


def _build(docs: DataFrame, id_col: str, text_col: str, capacity: int
           ) -> tuple[DataFrame, DataFrame, list[tuple[int, int]]]:
    """Fingerprints, index and the buckets of its directory."""
    spark = docs.sparkSession
    folder = work_folder(spark, "text-index")
    texts = docs.select(F.col(id_col).cast("long").alias("id"),
                        F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("length"),
                        without_white_space(F.col(text_col)).alias("plain"))
    (texts.select("id", F.xxhash64("plain").alias("hash"), F.unhex(F.sha2("plain", 256)).alias("digest"))
     .write.parquet(f"{folder}/fingerprints"))
    fingerprints = spark.read.parquet(f"{folder}/fingerprints")
    slots = fingerprints.select("hash").distinct().groupBy(_slot(F.col("hash")).alias("slot")).count()
    buckets = grow_directory({r["slot"]: r["count"] for r in slots.collect()}, capacity, MAX_DEPTH)

    # Longest text first, then smallest id, as one number: such aggregates stay in hash tables.
    order = (F.col("length").cast("decimal(17,0)") * F.lit(_LENGTH_STEP)
             + (F.lit(_LAST_ID).cast("decimal(20,0)") - F.coalesce("id", F.lit(_LAST_ID))))
    (texts.withColumn("hash", F.xxhash64("plain")).withColumn("bucket", _bucket(F.col("hash"), buckets))
     .groupBy("bucket", "hash", "plain")
     .agg(F.max(order.cast("decimal(38,0)")).alias("best"), F.count("*").alias("group_size"))
     .select("bucket", "hash",
             F.unhex(F.sha2("plain", 256)).alias("digest"),
             (F.lit(_LAST_ID).cast("decimal(20,0)") - F.col("best") % F.lit(_LENGTH_STEP))
             .cast("long").alias("keep_id"), "group_size")
     .repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash", "digest")
     .write.partitionBy("bucket").parquet(f"{folder}/index"))
    schema = "hash long, digest binary, keep_id long, group_size long, bucket int"
    return (fingerprints.withColumn("bucket", _bucket(F.col("hash"), buckets)),
            spark.read.schema(schema).parquet(f"{folder}/index"), buckets)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``(id, keep_id, group_size, kept, text_sha256)``, one row per document.

    Of equal texts the row with the most characters stays, then the one with
    the smallest id.  A row without id stays only if all its copies lack one
    too; ``keep_id`` is then null.  Repeated rows of the id that stays are all
    marked as kept.
    """
    fingerprints, index = build_index(docs, id_col, text_col, capacity)
    keep = F.nullif("keep_id", F.lit(_LAST_ID))
    return (fingerprints.join(index, ["bucket", "hash", "digest"])
            .select(F.col("id").alias(id_col), keep.alias("keep_id"), "group_size",
                    F.col("id").eqNullSafe(keep).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                capacity: int = BUCKET_CAPACITY) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    _, index, buckets = _build(docs, id_col, text_col, capacity)
    key = bucket, hashed, digest, keep = [free_name(docs, c) for c in ("_bucket", "_hash", "_digest", "_keep")]
    stays = index.select(*[F.col(c).alias(k) for c, k in zip(["bucket", "hash", "digest", "keep_id"], key)])
    plain = without_white_space(F.col(text_col))
    keyed = (docs.withColumns({hashed: F.xxhash64(plain), digest: F.unhex(F.sha2(plain, 256)),
                               keep: F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST_ID))})
             .withColumn(bucket, _bucket(F.col(hashed), buckets)))
    return (keyed.join(stays, list(key), "left_semi")
            .dropDuplicates([digest, keep]).select(*[F.col(f"`{c}`") for c in docs.columns]))
