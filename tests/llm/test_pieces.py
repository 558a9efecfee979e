"""Pieces, spans and decoded texts against the sentencepiece library, for plain and mapped models."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from skylag.llm import pieces
from skylag.llm.queries import encoded_pieces
from skylag.llm.tokens import tokenizer_path

NAME = "piece_bpe_32k.model"


def _texts(seed: int, letters: str, count: int = 1500) -> list[str]:
    draw = random.Random(seed)
    return ["", " ", "\n", "a\x00b", "▁ ▁a"] + ["".join(draw.choices(letters, k=draw.randrange(1, 25)))
                                                for _ in range(count)]


def _same(encoder: pieces.PieceEncoder, library, text: str) -> None:
    ids, starts, ends = encoder.encode(text)
    expected = library.encode(text, return_type="proto").pieces
    assert ids.tolist() == [p.id for p in expected], text
    assert list(zip(starts, ends)) == [(p.begin, p.end) for p in expected], text
    assert encoder.decode(ids) == library.decode(ids.tolist()), text


def test_pieces_and_spans_equal_the_library(monkeypatch):
    path = tokenizer_path(NAME)
    encoder, library = pieces.PieceEncoder(path), sentencepiece.SentencePieceProcessor(model_file=path)
    monkeypatch.setattr(pieces, "_CHUNK", 3)
    for text in _texts(1, "ab \n\t'sé.1Σ<|▁字𓀀 the"):
        _same(encoder, library, text)


@pytest.mark.parametrize("single_spaces", [True, False])
def test_character_maps_lead_back_to_the_source(tmp_path, single_spaces):
    folder = os.path.join(os.path.dirname(sentencepiece.__file__), "package_data")
    with open(tokenizer_path(NAME), "rb") as model, open(os.path.join(folder, "nmt_nfkc.bin"), "rb") as rules:
        spec = sentencepiece_model_pb2.ModelProto.FromString(model.read())
        spec.normalizer_spec.precompiled_charsmap = rules.read()
    spec.normalizer_spec.remove_extra_whitespaces = single_spaces
    path = tmp_path / "mapped.model"
    path.write_bytes(spec.SerializeToString())
    encoder, library = pieces.PieceEncoder(str(path)), sentencepiece.SentencePieceProcessor(model_file=str(path))
    for text in _texts(2, "ａﬁ ½Åﾞｱ① 　​Áe▁­"):
        _same(encoder, library, text)


def test_query_round_trips_odd_documents(spark, table, odd_rows, tmp_path):
    table(odd_rows).write.parquet(str(tmp_path / "documents.parquet"))
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(NAME))
    expected = []
    for i, text in odd_rows:
        ids = library.encode(text or "")
        expected.append((i, len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256((text or "").encode()).hexdigest(), len((text or "").encode())))
    found = [tuple(r) for r in encoded_pieces(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert pieces.encode_pieces(table([]), tokenizer_path(NAME)).count() == 0
