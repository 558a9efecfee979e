"""Token ids of whole texts, with each distinct word encoded once per worker.

White space never shares a token with the word before it, so a text can be cut
before each single space or line break and the ids of the pieces joined.  Texts
where white space follows white space are encoded in one go instead.  If the
tokenizer always parts letters from a punctuation mark after them, marks at the
end of words are pieces too, so that a word is encoded once for all its endings.
New words of letters go straight to the tokenizer's model, which skips the
search for places to cut them.
"""

from __future__ import annotations

import os
import re
import string
import struct

from skylag.llm.word_cache import WordCache

#: Bytes of words and their ids that a worker process remembers for each tokenizer.
CACHE_BYTES = 96_000_000

#: Punctuation that may end a word, and where it does.
ENDINGS = ".,;:!?"
_ENDING = re.compile(f"([{ENDINGS}])(?<=[A-Za-z].)(?![^ ])")
#: Letters of which the model's words can be made without normalising and cutting them.
LETTERS = string.ascii_letters
#: Punctuation that byte-level tokenizers part from letters before it, and how much of it is remembered by itself.
#: An apostrophe is none, for it may begin an ending such as 's.
TAIL = string.punctuation.replace("'", "")
LONGEST_TAIL = 3


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class _Letters(dict):
    """What a byte-level model sees of each letter beyond ASCII, by code point; a space where words are cut."""

    def __init__(self, cut):
        super().__init__((ord(letter), letter) for letter in LETTERS)
        self.cut = cut

    def __missing__(self, code: int) -> str:
        parts = self.cut.pre_tokenize_str(f"a{chr(code)}b")
        form = self[code] = parts[0][0][1:-1] if len(parts) == 1 else " "
        return form


class _Pieces(dict):
    """Ids by piece; those of a new one are worked out when it is first looked up, and it is noted."""

    def __init__(self, learn):
        super().__init__()
        self.learn, self.added = learn, []

    def __missing__(self, piece: str) -> bytes | None:
        ids = self[piece] = self.learn(piece)
        self.added.append(piece)
        return ids


class TokenEncoder:
    """Encodes texts with a ``tokenizers`` file; ids are little-endian unsigned 32-bit bytes."""

    _loaded: dict[str, TokenEncoder] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer = Tokenizer.from_file(path)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.words = WordCache(CACHE_BYTES)
        self.words.known = _Pieces(self._learn)
        self.line_break = self._encode("\n")
        self.model = self.tokenizer.model
        self.after_space, self.after_break = self._word_form(" "), self._word_form("\n")
        cut = self.tokenizer.pre_tokenizer
        # Each letter has a form of its own there, whatever stands beside it.
        self.letters = (_Letters(cut) if isinstance(cut, pre_tokenizers.ByteLevel) and self.tokenizer.normalizer is None
                        else None)
        self.tails: dict[str, bytes] = {}
        self.parts_endings = all(self._parts(ending) for ending in ENDINGS)
        if self.parts_endings:
            # No piece of a text ends with a line break, so these keys are free.
            word = len(self._encode(" ab"))
            self.words.known.update({f"{ending}\n": self._encode(f" ab{ending}")[word:] for ending in ENDINGS})

    @classmethod
    def load(cls, path: str) -> TokenEncoder:
        """The worker's encoder for a file, read once."""
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _word_form(self, before: str) -> tuple[str, bool] | None:
        """What the model sees before a word of plain letters after white space, and whether in lower case.

        None if the tokenizer treats such words in another way.
        """
        normalizer, cut = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        if cut is None or any(token.isalpha() for token in added):
            return None
        text = before + LETTERS if normalizer is None else normalizer.normalize_str(before + LETTERS)
        word = cut.pre_tokenize_str(text)[-1][0]
        for lower, letters in ((False, LETTERS), (True, LETTERS.lower())):
            if text[1:] == letters and word.endswith(letters):
                return word.removesuffix(letters), lower
        return None

    def _parts(self, ending: str) -> bool:
        """Whether no token can hold both letters and the mark after them."""
        cut = self.tokenizer.pre_tokenizer
        return cut is not None and (3, 4) in [span for _, span in cut.pre_tokenize_str(f" ab{ending}")]

    def _encode(self, text: str) -> bytes:
        ids = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of one text; null counts as empty."""
        if not text:
            return b""
        # Pieces follow a space, or begin with the line break they follow; so does the first.
        spaced = "\n" + text.replace("\n", " \n")
        pieces = (_ENDING.sub(" \\1\n", spaced) if self.parts_endings else spaced).split(" ")
        words = self.words.known
        try:
            return b"".join(map(words.__getitem__, pieces))[len(self.line_break):]
        except TypeError:
            return self._encode(text)
        finally:
            self.words.settle(words.added)
            words.added.clear()

    def _learn(self, piece: str) -> bytes | None:
        """Ids of a piece; None where white space meets white space."""
        word = piece.removeprefix("\n")
        letters = word.rstrip(TAIL) if self.letters is not None else word
        if self.after_space and self.after_break and letters.isalpha() and len(word) - len(letters) <= LONGEST_TAIL:
            (start, lower), lead = (self.after_space, b"") if word == piece else (self.after_break, self.line_break)
            form = (letters if letters.isascii() else
                    letters.translate(self.letters) if self.letters is not None else " ")
            if " " not in form:
                ids = [token.id for token in self.model.tokenize(start + (form.lower() if lower else form))]
                ids = lead + struct.pack(f"<{len(ids)}I", *ids)
                return ids if letters == word else ids + self._tail(word[len(letters):])
        if not word or word.strip() != word:
            return None
        return self._encode(piece if piece[0] == "\n" else f" {piece}")

    def _tail(self, marks: str) -> bytes:
        """Ids of punctuation right after a word."""
        if marks not in self.tails:
            self.tails[marks] = self._encode(f" ab{marks}")[len(self._encode(" ab")):]
        return self.tails[marks]
