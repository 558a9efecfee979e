"""Pack tokenized documents into training windows as they arrive.

A document fills whole windows first.  What is left of it goes into the partly
filled window whose new fill level keeps the sum of squared level counts
smallest: levels stay evenly used, so some window fits almost any length.
Full windows leave the task at once.  At its end the few open windows are
joined and cut anew, which leaves at most one of them padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.llm.tokens import TokenEncoder

WINDOW_TOKENS = 1024
_PIECES = ("id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")

#: A piece: document id, tokens of the document before it, tokens of the document, ids.
Piece = tuple[int | None, int, int, np.ndarray]


class LevelPacker:
    """Open windows by fill level, and the count of windows at each level."""

    def __init__(self, window: int):
        self.window = window
        self.counts = np.zeros(window + 1, np.int64)
        self.open: list[list[list[Piece]]] = [[] for _ in range(window)]

    def place(self, piece: Piece) -> list[Piece] | None:
        """Add a piece shorter than a window; return the window if that fills it."""
        size = len(piece[3])
        # Moving a window from level h to h + size changes the sum of squares by
        # 2 * (count[h + size] - count[h]) + 2; an empty or full one has no level.
        change = 2 * self.counts[size:] + 1
        change[-1] = 0
        leaving = self.counts[:self.window + 1 - size]
        change = np.where(leaving > 0, change - 2 * leaving + 1, np.iinfo(np.int64).max)
        change[0] = 2 * self.counts[size] + 1
        level = int(np.argmin(change))
        held = self.open[level].pop() if level else []
        held.append(piece)
        self.counts[level] -= level > 0
        if level + size == self.window:
            return held
        self.open[level + size].append(held)
        self.counts[level + size] += 1
        return None

    def finish(self) -> Iterator[list[Piece]]:
        """Join the open windows, fullest first, and cut them into whole ones."""
        held, room = [], self.window
        for level in reversed(self.open):
            for document, start, total, ids in (piece for window in level for piece in window):
                while len(ids):
                    held.append((document, start, total, ids[:room]))
                    start, room, ids = start + len(ids[:room]), room - len(ids[:room]), ids[room:]
                    if not room:
                        yield held
                        held, room = [], self.window
        if held:
            yield held


def pack(documents: Iterator[tuple[int | None, np.ndarray]], window: int) -> Iterator[list[Piece]]:
    """Windows of pieces; every token of every document lies in exactly one piece."""
    packer = LevelPacker(window)
    for document, ids in documents:
        whole = len(ids) - len(ids) % window
        for start in range(0, whole, window):
            yield [(document, start, len(ids), ids[start:start + window])]
        if whole < len(ids):
            # A copy, so an open window does not hold on to the whole document.
            full = packer.place((document, whole, len(ids), ids[whole:].copy()))
            if full:
                yield full
    yield from packer.finish()


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document, with its place in a training sequence.

    ``start`` counts the document's tokens before the piece, ``offset`` the
    sequence's; ``ids`` are unsigned 32-bit little-endian bytes.  Each document
    ends with ``end_id``, so null and empty texts are one token long.  Rows that
    share an id are packed as separate documents.
    """
    def run(batches):
        encoder = TokenEncoder.load(tokenizer)
        end = end_id.to_bytes(4, "little")
        documents = ((None if pd.isna(document) else int(document),
                      np.frombuffer(encoder.encode(text) + end, "<u4"))
                     for batch in batches for document, text in zip(batch["id"], batch["text"]))
        sequence, rows, held = TaskContext.get().partitionId() << 32, [], 0
        for pieces in pack(documents, window):
            offset = 0
            for document, start, total, ids in pieces:
                rows.append((document, start, len(ids), total, sequence, offset, ids.tobytes()))
                offset += len(ids)
            sequence, held = sequence + 1, held + offset
            if held > 2_000_000:
                yield _frame(rows)
                rows, held = [], 0
        yield _frame(rows)

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(run, _PIECES).withColumnRenamed("id", id_col))


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [field.split()[0] for field in _PIECES.split(", ")]
    return pd.DataFrame(rows, columns=names).astype({"id": "Int64"})
