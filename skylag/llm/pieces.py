"""SentencePiece ids of whole texts, each piece with the bytes it stands for.

The model's compiled character map is applied first: at every place the longest
sequence it knows is replaced, and each resulting byte remembers where its
source begins.  Merging then runs on the normalised text, and the places of the
pieces there lead back to spans of bytes in the original.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

#: White space as the model's pieces write it.
SPACE = "▁"
#: Tokens that are decoded, or sent back to Spark, at once.
_CHUNK = 200_000
_BYTE_PIECE = 6


class CharacterMap:
    """A compiled table of replacements: a trie in one array of 32-bit cells, then the replacements' bytes.

    A cell holds the byte that leads to it and the offset of its children; the
    cell at that offset has the place of the replacement where a sequence ends.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.cells = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length of the longest known sequence at a place, and its replacement."""
        found, place = None, self._children(0)
        for end in range(at, len(text)):
            place ^= text[end]
            cell = self.cells[place]
            if cell & 0x800000FF != text[end]:
                break
            place ^= self._offset(cell)
            if cell >> 8 & 1:
                found = end + 1 - at, self.cells[place] & 0x7FFFFFFF
        if found:
            length, start = found
            return length, self.replacements[start:self.replacements.index(0, start)]
        return None

    def _offset(self, cell: int) -> int:
        return cell >> 10 << (8 if cell >> 9 & 1 else 0)

    def _children(self, place: int) -> int:
        return place ^ self._offset(self.cells[place])

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The mapped text, and for each of its bytes (and its end) the source place it begins at."""
        if not self.cells:
            codes = np.frombuffer(text, np.uint8)
            starts = np.where(codes & 0xC0 == 0x80, 0, np.arange(len(codes)))
            return text, np.append(np.maximum.accumulate(starts), len(text)) if text else np.zeros(1, np.int64)
        mapped, lengths, sources, at = [], [], [], 0
        while at < len(text):
            size = 1 + sum(text[at] >= least for least in (0xC0, 0xE0, 0xF0))
            length, new = self.longest(text, at) or (size, text[at:at + size])
            mapped.append(new)
            lengths.append(len(new))
            sources.append(at)
            at += length
        return b"".join(mapped), np.append(np.repeat(sources, lengths), len(text)).astype(np.int64)


class PieceEncoder:
    """Encodes texts with a SentencePiece model that falls back to bytes for unknown characters."""

    _loaded: dict[str, PieceEncoder] = {}

    def __init__(self, path: str):
        with open(path, "rb") as model:
            spec = sentencepiece_model_pb2.ModelProto.FromString(model.read())
        if not spec.trainer_spec.byte_fallback or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path}: only models with byte fallback and leading white space are supported")
        self.decoder = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        rules = spec.normalizer_spec
        self.characters = CharacterMap(rules.precompiled_charsmap)
        self.prefix, self.single_spaces = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        # Texts reach the merges already normalised.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=spec.SerializeToString())
        self.sizes = np.array([1 if p.type == _BYTE_PIECE else len(p.piece.encode()) for p in spec.pieces])
        self.first = next(i for i, p in enumerate(spec.pieces) if p.piece == f"{SPACE}a")

    @classmethod
    def load(cls, path: str) -> PieceEncoder:
        """The worker's encoder for a model, read once."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def normalise(self, text: bytes) -> tuple[str, np.ndarray]:
        """Text as the merges see it, and the source place of each of its bytes and of its end."""
        text, places = self.characters.apply(text)
        codes = np.frombuffer(text, np.uint8)
        if self.single_spaces:
            space = codes == 0x20
            kept = ~(space & np.append(True, space[:-1])[:len(space)])
            codes, places = codes[kept], np.append(places[:-1][kept], places[-1])
        if not len(codes):
            return "", places
        places = np.repeat(places, np.append(np.where(codes == 0x20, 3, 1), 1))
        normal = codes.tobytes().decode(errors="replace").replace(" ", SPACE)
        if self.prefix:
            normal, places = SPACE + normal, np.concatenate((places[:1].repeat(3), places))
        if self.single_spaces:
            normal, whole = normal.rstrip(SPACE), normal
            places = places[:len(places) - 3 * (len(whole) - len(normal))]
        return normal, places

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, and the first byte and the end of each piece in the UTF-8 text; null counts as empty."""
        normal, places = self.normalise((text or "").encode())
        ids = np.array(self.merger.encode(normal), np.int32)
        ends = np.cumsum(self.sizes[ids])
        return ids, places[ends - self.sizes[ids]], places[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids, in chunks that never part the bytes of a character."""
        texts, start = [], 0
        while start < len(ids):
            end = start + _CHUNK
            while end < len(ids) and self.sizes[ids[end]] == 1:
                end += 1
            chunk = ids[start:end].tolist()
            # White space at the start of a text is dropped, so later chunks follow a letter.
            texts.append(self.decoder.decode([self.first, *chunk])[1:] if start else self.decoder.decode(chunk))
            start = end
        return "".join(texts)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).astype(np.int32))


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, ids, starts, ends)`` of every document.

    ``starts`` and ``ends`` give each piece's span of bytes in the document's
    UTF-8 text.  Of a character written as several byte pieces, the last one has
    the whole span.  Null and empty texts have no pieces; repeated rows and
    rows without id are encoded like others.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.load(model)
        for batch in batches:
            first, held, size = 0, [], 0
            for row, text in enumerate(batch["text"], 1):
                held.append(encoder.encode(text.as_py()))
                size += len(held[-1][0])
                if size > _CHUNK or row == len(batch):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"][first:row], *map(_lists, zip(*held))], ["id", "ids", "starts", "ends"])
                    first, held, size = row, [], 0

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {id_type}, ids array<int>, starts array<int>, ends array<int>")
            .withColumnRenamed("id", id_col))


def decode_pieces(ids: Column, model: str) -> Column:
    """The text that the model gives for an array of ids; null for null."""
    def run(column: pa.Array) -> pa.Array:
        decoder = PieceEncoder.load(model)
        return pa.array([None if row.as_py() is None else decoder.decode(row.values.to_numpy()) for row in column],
                        pa.string())

    return F.arrow_udf(run, "string")(ids)
