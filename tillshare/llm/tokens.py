"""Token ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

from array import array
from functools import lru_cache

import regex
from tokenizers import Tokenizer, pre_tokenizers

# Printable ASCII and Latin letters: for words of these, lower-casing and splitting by the
# pattern below are all that the tokenizer's own normalisation does.
_LATIN = regex.compile(r"[!-~À-ɏ]+")
_LAST_LATIN = "ɏ"
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
# Marks that often follow a word; together they make one piece.
_MARKS = ".,;:!?%&*$#|"
# Distinct words kept by a worker; beyond it the memory is emptied and filled anew.
_KEPT_WORDS = 1_000_000


class _Words(dict[bytes, bytes]):
    """Ids of words, encoded when they are first looked up."""

    def __init__(self, path: str) -> None:
        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.merges = self.whole.model
        self.special = any("<" not in t.content for t in self.whole.get_added_tokens_decoder().values())
        as_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_letters = {c: as_letters.pre_tokenize_str(chr(c))[0][0] for c in range(128, 0x308)}
        self.pieces: dict[str, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        lower = text.lower()
        letters = lower.rstrip(_MARKS)
        if letters.isalpha() and (text.isascii() or max(text) <= _LAST_LATIN):
            ids = self._piece(letters)
            if len(letters) < len(lower):
                ids += self._piece(lower[len(letters) :])
        elif "<" not in text and not self.special and _LATIN.fullmatch(text):
            ids = b"".join([self._piece(p) for p in _PIECES.findall(lower)])
        else:
            ids = array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _piece(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            letters = piece if piece.isascii() else piece.translate(self.byte_letters)
            ids = self.pieces[piece] = array("I", [t.id for t in self.merges.tokenize(letters)]).tobytes()
        return ids


class WordEncoder:
    """Ids of a lower-casing word tokenizer, as little-endian unsigned 32-bit integers.

    It drops white space, so it encodes a text as it encodes the text's words one after the other,
    and a word's ids are computed once and then looked up.  Words beyond Latin letters and ASCII, and
    those that may hold a special token, go through the whole tokenizer; for the others only the
    merges are left to do.
    """

    def __init__(self, path: str) -> None:
        self.words = _Words(path)

    def encode(self, text: str | None) -> bytes:
        """The ids of a text; NULL and empty texts have none."""
        if len(self.words) > _KEPT_WORDS:
            self.words.clear()
            self.words.pieces.clear()
        return b"".join(map(self.words.__getitem__, (text or "").encode("utf-8", "replace").split()))


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept for the tasks that a worker runs."""
    return WordEncoder(path)
