"""Tokenized documents as flat binary files that readers map into memory.

A folder holds, for each part: ``.ids`` (unsigned integers of 16 or 32 bits, by
the size of the vocabulary), ``.offsets`` (unsigned 64-bit starts of the
documents within the part, and its end) and ``.docs`` (signed 64-bit document
ids).  ``parts.json`` lists the parts in order with the number of ids before
each, the running sum of their sizes.  All numbers are little-endian.

The folder must be on storage that all machines mount under the same path.
"""

from __future__ import annotations

import json
import os
import uuid
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.llm.tokens import TokenEncoder

#: Stored for a document without id.
NO_ID = -2 ** 63


def mounted(folder: str) -> Path:
    """The folder as a path that can be opened; other stores than mounted ones are refused."""
    if "://" in folder.removeprefix("file://") or not folder.removeprefix("file:").startswith("/"):
        raise ValueError(f"{folder} is not a mounted folder; token files are mapped into memory")
    return Path("/" + folder.removeprefix("file:").lstrip("/"))


def part_number(names: pd.Series) -> pd.Series:
    """Numbers of parts by name; as text, ``part-100000`` would come before ``part-99999``."""
    return names.astype(str).str.removeprefix("part-").astype("int64")


def _write_whole(path: Path, chunks) -> None:
    """Write a file under a name of its own first, so repeated tasks never leave half a file."""
    draft = path.with_name(f"{path.name}.{uuid.uuid4().hex}.draft")
    with draft.open("wb") as out:
        for chunk in chunks:
            out.write(chunk)
    os.replace(draft, path)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all documents and write them to ``folder`` in ascending order of their id.

    Each document ends with ``end_id``; null texts count as empty.  Documents
    without id come first; rows that share an id are ordered by text hash.
    """
    target = mounted(folder)
    target.mkdir(parents=True, exist_ok=True)
    wide = max(TokenEncoder.load(tokenizer).vocabulary, end_id + 1) > 1 << 16
    kind = "<u4" if wide else "<u2"

    def write(batches):
        name = f"part-{TaskContext.get().partitionId():05d}"
        encoder, sizes, ids = TokenEncoder.load(tokenizer), [], []

        def encoded():
            for batch in batches:
                ids.append(batch["id"].fillna(NO_ID).to_numpy(np.int64))
                for text in batch["text"]:
                    tokens = np.frombuffer(encoder.encode(text), "<u4")
                    sizes.append(len(tokens) + 1)
                    yield np.append(tokens, end_id).astype(kind).tobytes()

        _write_whole(target / f"{name}.ids", encoded())
        _write_whole(target / f"{name}.offsets", [np.cumsum([0, *sizes]).astype("<u8").tobytes()])
        _write_whole(target / f"{name}.docs", [i.astype("<i8").tobytes() for i in ids])
        yield pd.DataFrame({"name": [name], "docs": [len(sizes)], "ids": [sum(sizes)]})

    order = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    parts = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
             .repartitionByRange(*order).sortWithinPartitions(*order)
             .mapInPandas(write, "name string, docs long, ids long").where("docs > 0")
             .toPandas().sort_values("name", key=part_number))
    listed = parts.assign(base=parts["ids"].cumsum() - parts["ids"]).to_dict("records")
    _write_whole(target / "parts.json", [json.dumps({"type": kind, "parts": listed}).encode()])


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """``(id, start, ids)`` per stored document: ids before it, and its own as 32-bit bytes."""
    source = mounted(folder)
    stored = json.loads((source / "parts.json").read_text())
    kind = stored["type"]
    rows = [(p["name"], p["base"]) for p in stored["parts"]]

    def read(batches):
        for batch in batches:
            for name, base in zip(batch["name"], batch["base"]):
                ids = np.memmap(source / f"{name}.ids", kind, "r")
                offsets = np.memmap(source / f"{name}.offsets", "<u8", "r").astype(np.int64)
                docs = np.memmap(source / f"{name}.docs", "<i8", "r")
                for first in range(0, len(docs), 1000):
                    cuts = offsets[first:first + 1001]
                    yield pd.DataFrame({
                        "id": pd.array([None if d == NO_ID else d for d in docs[first:first + 1000].tolist()],
                                       dtype="Int64"),
                        "start": base + cuts[:-1],
                        "ids": [ids[a:b].astype("<u4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]})

    parts = spark.createDataFrame(rows, "name string, base long").repartition(max(1, len(rows)), "name")
    return parts.mapInPandas(read, "id long, start long, ids binary").withColumnRenamed("id", id_col)
