"""Token ids of whole texts, from a vocabulary file of the ``tokenizers`` library.

Byte-pair encoding never merges across white space, so a text is cut into its
blank-separated units and the library encodes each distinct unit once per
worker.  Running text repeats its words so much that this is several times
faster than encoding every text from scratch, with the same ids.
"""

from __future__ import annotations

import functools
import os
import struct

import numpy as np
from tokenizers import Tokenizer

#: Units whose ids a worker remembers (about 250 MB); when full, it starts over, which only costs time.
REMEMBERED = 1_200_000

_NUL = "\0"
#: Characters that the library and Python do not both take for white space, and the mark above.
_UNUSUAL = "\0\x1c\x1d\x1e\x1f\x85"
#: Marks that both kinds of vocabulary keep apart from the letters and digits before them.
_PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def vocabulary(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (the environment's TOKENIZER_DIR if not given)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """``encode(text)``: the text's ids as little-endian unsigned 32-bit integers.

    Text that spells a special token is ordinary text.  The dictionary itself
    maps a unit to its ids.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        joined, apart = self._ids("an ox"), self._ids("an")
        self.blanks_dropped = joined == apart + self._ids("ox")
        self.blanks_lead = joined == apart + self._ids(" ox")
        self.case_dropped = self._ids("AN") == apart

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _learn(self, units: set[str]) -> None:
        """Remember the ids of all ``units``.  Punctuation after a word has ids of its own, and many
        words differ in it alone, so the library gets only what is left of them, all at once."""
        if len(self) > REMEMBERED:
            self.clear()
        unseen = {}
        for unit in units:
            if unit not in self:
                word = unit.rstrip(_PUNCTUATION)
                if not word[-1:].isalnum():
                    word = unit
                end = unit[len(word):]
                unseen[unit] = word.lower() if self.case_dropped and word.isascii() else word, end
        parts = [p for p in {p for both in unseen.values() for p in both} if p not in self]
        for part, found in zip(parts, self.tokenizer.encode_batch_fast(parts, add_special_tokens=False)):
            self[part] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        for unit, (word, end) in unseen.items():
            self[unit] = self[word] + self[end]

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        units = text.split()
        # a blank that does not stand alone between two words has ids of its own, unless blanks have none
        single = self.blanks_dropped or self.blanks_lead and sum(map(len, units)) + len(units) - 1 == len(text)
        if not single or any(c in text for c in _UNUSUAL):
            return np.array(self._ids(text), "<u4").tobytes()
        if not self.blanks_dropped:  # a blank belongs to the word after it, a line break stands alone
            units = text.replace(" ", _NUL + " ").replace("\n", "\0\n\0").split(_NUL)
        self._learn(set(units))
        return b"".join(map(self.__getitem__, units))


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker and vocabulary, kept between tasks; a task has one core, so the library gets one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(path)
