"""Fast encoding of whole texts with a byte-level BPE tokenizer.

Such a tokenizer never joins a word with the space before the next word, with the punctuation after it, or with the line break
before it. The pieces between these borders encode alone as they do in the text. Each distinct piece is encoded once
and then looked up. A piece that is one word goes to the merge rules directly.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

#: Letters that make up most words. Words with others are encoded by the whole tokenizer.
LETTERS = "A-Za-zÀ-ÖØ-öø-ɏ"
WORD = re.compile(f" ?[{LETTERS}]+")


def _cut_at(marks: str) -> re.Pattern:
    """A word up to a mark, a line break or the next word; marks; a line break with the marks before it; or anything else up to
    a single space between words. Joined, the matches are the text."""
    return re.compile(
        rf" ?[{LETTERS}]++(?=[{marks}\n]| \S|\Z)|[{marks}]++(?= \S|\Z)|[{marks}]*+\n(?=\S)|.(?:[^ ]++| (?!\S)|(?<=\s) )*+", re.DOTALL
    )


PIECE = _cut_at(".,;:!?")
#: Cuts at more marks, so that whole texts have fewer different pieces. Not among the marks: the apostrophe, which begins
#: endings like 's, and brackets that may begin a special token.
SMALL_PIECE = _cut_at(r"!-&)-/:;=>?@\\-`{-~")
CACHED_PIECES = 400_000


def pieces(text: str) -> list[str]:
    """The text cut where no token crosses."""
    return PIECE.findall(text)


class PieceEncoder(dict):
    """Encodes texts to the bytes of unsigned 32-bit ids, in the byte order of the machine. Holds the pieces met so far."""

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.merges = self.tokenizer.model
        letters = (chr(c) for c in range(ord("ɏ") + 1))
        #: How the merge rules spell a space and each letter.
        self.spelling = str.maketrans({c: self.tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters if c == " " or WORD.fullmatch(c)})
        self.space = self.spelling[ord(" ")]

    def __missing__(self, piece: str) -> bytes:
        """Encode a piece when it is first looked up."""
        word = piece[1:] if piece[0] == " " else piece
        if word.isascii() and word.isalpha():  # most words; such letters are spelled as they are
            ids = [t.id for t in self.merges.tokenize(word if word is piece else self.space + word)]
        elif WORD.fullmatch(piece):
            ids = [t.id for t in self.merges.tokenize(piece.translate(self.spelling))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        code = self[piece] = array("I", ids).tobytes()
        return code

    def encode_pieces(self, split: list[str]) -> list[bytes]:
        """The ids of each piece."""
        if len(self) > CACHED_PIECES:
            self.clear()
        return list(map(self.__getitem__, split))

    def encode(self, texts: Iterable[str]) -> Iterator[bytes]:
        """The ids of each text."""
        return (b"".join(self.encode_pieces(SMALL_PIECE.findall(t))) for t in texts)


@lru_cache(maxsize=2)
def encoder(definition: str) -> PieceEncoder:
    """One encoder for each Python worker and tokenizer definition."""
    return PieceEncoder(definition)
