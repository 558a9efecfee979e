"""A bounded memory of what was computed for the words of a text."""

from __future__ import annotations

from collections.abc import Iterable

#: Words longer than this are not kept; they seldom come again.
LONGEST_WORD = 48
#: Bytes that a word takes besides its characters: its object, its value's and its place in the table.
_OVERHEAD = 200


class WordCache:
    """``known`` values by word, up to about ``room`` bytes; frequent words come first, so they stay.

    Add the values of a text's new words to ``known``, use them, then call ``settle``.
    """

    def __init__(self, room: int):
        # A plain dict: sets subtract those quickly.
        self.known: dict = {}
        self.room = room

    def settle(self, added: Iterable) -> None:
        """Keep the short words among those just added while there is room, and forget the others."""
        known = self.known
        for word in added:
            size = _OVERHEAD + len(word) + len(known[word] or b"")
            if len(word) > LONGEST_WORD or size > self.room:
                del known[word]
            else:
                self.room -= size
