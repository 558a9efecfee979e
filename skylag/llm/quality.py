"""Text quality by a vote of the most similar labelled documents.

Documents are described by the forms of their words (letters folded to ``a``
and ``A``, digits to ``9``, signs kept), which separates prose from tables,
symbol noise, shouting and stuttering in any language.  Long words, such as
whole paragraphs of scripts without spaces, are described piece by piece.  A truncated singular
value decomposition turns form counts into latent-semantic vectors.  The
labelled vectors are broadcast; every document takes exact cosine products
with all of them, in blocks, and the nearest ones vote with their similarity
as weight.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.session import work_folder

#: Labelled documents kept as neighbours; bounds what is collected and broadcast.
LABELLED_SAMPLE = 6000
MAX_TERMS = 2000
DIMENSIONS = 32
NEIGHBOURS = 15
BLOCK_ROWS = 512
#: Longer words are cut into pieces of this size, each with a form of its own.
PIECE_BYTES = 64

_RUNS = re.compile(rb"(a|A|9)\1+")
_FOLD = bytes(ord("a") if code >= 0x80 or chr(code).islower() else
              ord("A") if chr(code).isupper() else
              ord("9") if chr(code).isdigit() else code for code in range(256))
_PIECES = re.compile(rb"\S{1,%d}" % PIECE_BYTES)
_REPEAT = b"="
#: Stands for all forms that are not terms of the model; no word has an empty form.
_OTHER = b""


class _Forms(dict):
    """Form of each piece of a word, worked out once per worker for frequent ones."""

    def __missing__(self, word: bytes) -> bytes:
        form = _RUNS.sub(rb"\1", word.translate(_FOLD))
        if len(self) < 500_000:
            self[word] = form
        return form


_FORMS = _Forms()


def word_forms(text: bytes | None) -> Counter:
    """Counts of word forms in a text, and of words that repeat the one before."""
    words = text.split() if text else []
    long = max(map(len, words), default=0) > PIECE_BYTES
    counts = Counter(map(_FORMS.__getitem__, _PIECES.findall(text) if long else words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    if repeats:
        counts[_REPEAT] += repeats
    return counts


_COUNTS = "struct<forms: array<binary>, counts: array<long>>"


def _as_columns(found: list[Counter]) -> pd.DataFrame:
    return pd.DataFrame({"forms": [list(c) for c in found],
                         "counts": [list(c.values()) for c in found]})


def _form_counts(texts: pd.Series) -> pd.DataFrame:
    return _as_columns([word_forms(text) for text in texts])


def _term_counts(terms: dict[bytes, int]):
    """Function that adds up the counts of all forms outside ``terms``."""
    def reduce(forms: pd.Series, counts: pd.Series) -> pd.DataFrame:
        found = []
        for own, numbers in zip(forms, counts):
            found.append(Counter())
            for form, count in zip(own, numbers):
                found[-1][form if form in terms else _OTHER] += int(count)
        return _as_columns(found)
    return reduce


@dataclass
class NeighbourModel:
    """Latent-semantic projection and the labelled vectors that vote."""

    terms: dict[bytes, int]
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def embed(self, documents: list[dict[bytes, int]]) -> np.ndarray:
        """Unit vectors; documents without known terms stay zero."""
        shares = np.zeros((len(documents), len(self.terms)), np.float32)
        for row, counts in enumerate(documents):
            total = sum(counts.values())
            for form, count in counts.items():
                column = self.terms.get(form)
                if column is not None:
                    shares[row, column] = (count / total) ** 0.5
        vectors = shares @ self.projection
        norms = np.linalg.norm(vectors, axis=1, keepdims=True)
        return np.divide(vectors, norms, out=np.zeros_like(vectors), where=norms > 1e-6)

    def score(self, texts: pd.Series) -> np.ndarray:
        """Similarity-weighted share of good labels among the nearest neighbours."""
        scores = np.full(len(texts), self.prior)
        nearest = min(NEIGHBOURS, len(self.labels))
        if not nearest or not self.terms:
            return scores
        for start in range(0, len(texts), BLOCK_ROWS):
            block = self.embed([word_forms(t) for t in texts.iloc[start:start + BLOCK_ROWS]])
            cosines = block @ self.vectors.T
            chosen = np.argpartition(-cosines, nearest - 1, axis=1)[:, :nearest]
            weights = np.clip(np.take_along_axis(cosines, chosen, axis=1), 0, 1).astype(float)
            total = weights.sum(axis=1)
            votes = (weights * self.labels[chosen]).sum(axis=1)
            known = total > 0
            scores[start:start + len(block)][known] = votes[known] / total[known]
        return np.clip(scores, 0, 1)


def fit_neighbours(docs: DataFrame, labels: DataFrame, label_col: str = "quality",
                   id_col: str = "doc_id", text_col: str = "text",
                   sample: int = LABELLED_SAMPLE) -> NeighbourModel:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of their id.

    Labels other than 0 and 1 and labels without a document are ignored.  With
    no usable label at all, every document later scores 0.5.  Terms are chosen
    before counts are collected, as encoded texts have a new form in every piece.
    """
    chosen = (labels.where(F.col(label_col).isin(0, 1))
              .select(F.col(id_col).alias("_id"), F.col(label_col).alias("_label"))
              .orderBy(F.xxhash64("_id"), "_id", "_label").limit(sample))
    counted = F.pandas_udf(_form_counts, _COUNTS)
    forms = f"{work_folder(docs.sparkSession, 'labelled-forms')}/forms"
    (docs.select(F.col(id_col).alias("_id"), F.col(text_col).cast("binary").alias("_text"))
     .join(F.broadcast(chosen), "_id")
     .select("_label", counted("_text").alias("found"))
     .select(F.col("_label").cast("int"), "found.*").write.parquet(forms))
    found = docs.sparkSession.read.schema("_label int, forms array<binary>, counts array<long>").parquet(forms)
    frequent = (found.select(F.explode("forms").alias("form")).groupBy("form").agg(F.count("*").alias("n"))
                .where("n >= 3").orderBy(F.desc("n"), "form").limit(MAX_TERMS).collect())
    terms = {bytes(r.form): column for column, r in enumerate(frequent)}
    reduced = F.pandas_udf(_term_counts(terms), _COUNTS)
    rows = (found.select("_label", reduced("forms", "counts").alias("found"))
            .select("_label", "found.*").limit(2 * sample).collect())
    documents = [dict(zip(map(bytes, r.forms), r.counts)) for r in rows]
    labelled = np.array([r._label for r in rows], float)
    model = NeighbourModel(terms, np.eye(len(terms), dtype=np.float32), np.empty((0, 0)),
                           labelled, float(labelled.mean()) if len(rows) else 0.5)
    if terms:
        shares = np.zeros((len(documents), len(terms)), np.float32)
        for row, counts in enumerate(documents):
            total = sum(counts.values())
            for form in counts.keys() & terms.keys():
                shares[row, terms[form]] = (counts[form] / total) ** 0.5
        _, axes = np.linalg.eigh(shares.T @ shares)
        model.projection = np.ascontiguousarray(axes[:, ::-1][:, :DIMENSIONS])
        model.vectors = model.embed(documents)
    return model


def quality_score(docs: DataFrame, model: NeighbourModel, text_col: str = "text") -> Column:
    """Score column (0 to 1) over whole texts of ``docs``.

    Null and empty texts, and texts without any known word form, get the share
    of good labels in the sample.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts))

    return score(F.col(text_col).cast("binary"))
