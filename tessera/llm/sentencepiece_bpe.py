"""SentencePiece BPE encoding by a table of prefixes, and decoding.

Every prefix of a text has exactly one last token: the vocabulary piece that
ends there and does not merge differently next to the last token of the prefix
before it.  An automaton lists the pieces that end at each position, a pair
test picks the one that fits, and the ids are read backwards from the end.
This takes time in proportion to the text, however long a word is.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a space inside pieces
WORDS_KEPT = 1 << 17  # encoded words that a worker remembers
PAIRS_KEPT = 1 << 18


class _Neighbours(dict):
    """Whether ``right`` stays as it is next to each piece on its left; tested when first asked."""

    def __init__(self, right: str, coder: PrefixTableEncoder) -> None:
        self.right, self.coder = right, coder

    def __missing__(self, left: str) -> bool:
        fits = self.coder.fits(left, self.right)
        self.coder.remember_pair()
        self[left] = fits
        return fits


class _State(dict):
    """Automaton state after reading ``text``: maps a character to the next state and the pieces that end there.

    Those are (length, piece, its neighbours) for pieces of two characters or
    more, longest first.  States and steps are made when first needed.
    """

    def __init__(self, text: str, coder: PrefixTableEncoder) -> None:
        self.text, self.coder = text, coder

    def __missing__(self, char: str) -> tuple[_State, list[tuple[int, str, _Neighbours]]]:
        text, coder = self.text + char, self.coder
        while text not in coder.starts:
            text = text[1:]
        if text not in coder.states:
            coder.states[text] = _State(text, coder)
        ends = [(len(text) - i, text[i:], coder.neighbours[text[i:]]) for i in range(len(text) - 1) if text[i:] in coder.neighbours]
        self[char] = coder.states[text], ends
        return self[char]


class PrefixTableEncoder:
    """Encodes as the library does for BPE models with byte fallback that leave characters as they are."""

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        lib, size = self.library, self.library.get_piece_size()
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_byte(i) or lib.is_unused(i) for i in range(size)]
        self.ids = {lib.id_to_piece(i): i for i in range(size) if not special[i]}
        self.scores = {piece: lib.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [lib.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if lib.unk_id() in self.bytes:
            raise ValueError("the model has no byte fallback")
        self.end = lib.eos_id()
        self.halves: dict[str, tuple[str, str]] = {}  # what each piece was last merged from
        pieces = {piece for piece in self.ids if self._merged(piece, self.halves) == [piece]}  # no other can come out of an encoding
        self.unordered: set[str] = set()  # pieces with a merge that no better score comes before, such as runs of spaces
        for piece in sorted(self.halves, key=len):
            halves = [half for half in self.halves[piece] if len(half) > 1]
            if any(half in self.unordered or self.scores[half] <= self.scores[piece] for half in halves):
                self.unordered.add(piece)
        self.starts = {piece[:i] for piece in pieces for i in range(len(piece) + 1)} | {""}
        self.neighbours = {piece: _Neighbours(piece, self) for piece in pieces if len(piece) > 1}
        self.states = {"": _State("", self)}
        self.pairs = 0
        self.word = lru_cache(WORDS_KEPT)(self._word)
        letters = "".join(c for c in set().union(*self.ids) if c.isalpha())
        self.parts = re.compile(f"{SPACE}*[{letters}]+|{SPACE}*[^{letters}{SPACE}]+|{SPACE}+")
        if any(len(self.parts.findall(piece)) > 1 for piece in self.ids):  # pieces may span letters and other characters
            self.parts = re.compile(f"{SPACE}+[^{SPACE}]*")

    def _merged(self, text: str, halves: dict[str, tuple[str, str]] | None = None) -> list[str]:
        """The pieces of a short text by definition: merge the best pair, the leftmost of equals, until none is left.

        If all of it merges, ``halves`` gets the last two parts.
        """
        parts, never = list(text), float("-inf")
        while len(parts) > 1:
            scores = [self.scores.get(pair, never) for pair in map(str.__add__, parts, parts[1:])]
            best = max(scores)
            if best == never:
                break
            i = scores.index(best)
            if halves is not None and len(parts) == 2:
                halves[text] = parts[0], parts[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _stay(self, left: str, right: str) -> bool:
        """Whether two pieces stay as they are side by side, by definition."""
        return self._merged(left + right) == [left, right]

    def fits(self, left: str, right: str) -> bool:
        """As ``_stay``, but only the merges next to the seam are undone, the latest first.

        The two pieces fall apart if at any time a merge across the seam was
        better than the one that came next.  That takes merges in the order of
        their scores.
        """
        if left in self.unordered or right in self.unordered:
            return self._stay(left, right)
        scores, halves, never = self.scores, self.halves, float("-inf")
        after, ties = never, False  # score of the merge undone last; whether one across the seam goes before it at the same score
        while True:
            across = scores.get(left + right, never)
            if across > after or ties and across == after:
                return False
            a, b = (scores[left] if left in halves else 1.0), (scores[right] if right in halves else 1.0)
            if a == b == 1.0:
                return True
            if b <= a:
                after, ties, right = b, True, halves[right][0]
            else:
                after, ties, left = a, False, halves[left][1]

    def remember_pair(self) -> None:
        """Called for each pair that is kept; beyond PAIRS_KEPT all are forgotten."""
        self.pairs += 1
        if self.pairs > PAIRS_KEPT:
            self.pairs = 0
            for known in self.neighbours.values():
                known.clear()

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text whose spaces are already replaced."""
        state, last = self.states[""], []
        add = last.append
        for at, char in enumerate(text):
            state, ends = state[char]
            for length, piece, fits in ends:
                if at < length or fits[last[at - length]]:
                    add(piece)
                    break
            else:
                add(char)  # one piece always fits, so the shortest needs no test
        out, at = [], len(text) - 1
        while at >= 0:
            out.append(last[at])
            at -= len(last[at])
        return out[::-1]

    def _word(self, word: str) -> tuple[int, ...]:
        """Ids of one part of a text that no piece reaches beyond."""
        ids: list[int] = []
        for piece in self.pieces(word):
            ids += [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """All ids of a whole text, and the end id; null counts as empty."""
        if not text:
            return [self.end]
        words = self.parts.findall(SPACE + text.replace(" ", SPACE))
        known = self.word if max(map(len, words)) < 100 else self._word
        ids = list(chain.from_iterable(map(known, words)))
        ids.append(self.end)
        return ids


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PrefixTableEncoder:
    """The encoder of a model file's contents, made once in each worker."""
    return PrefixTableEncoder(model)


def encode_decode(model: bytes) -> Callable[[Column], Column]:
    """Column function: struct(ids, decoded) of whole texts, for a model file's contents."""

    @F.arrow_udf("ids array<int>, decoded string")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = encoder(model)
        for texts in batches:
            ids, decoded = [np.empty(0, dtype=np.int32)], []
            for text in texts:
                own = coder.encode(text.as_py())
                ids.append(np.array(own, dtype=np.int32))
                decoded.append(coder.library.decode(own))
            offsets = np.cumsum([len(i) for i in ids], dtype=np.int32)
            yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids))), pa.array(decoded, pa.string())], names=["ids", "decoded"])

    return run


def tokenized_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """(doc_id, ids, decoded): every whole text's ids, with an end id, and the text that they decode to.  Null texts count as empty."""
    return docs.select("doc_id", encode_decode(model)(F.col("text")).alias("t")).select("doc_id", "t.ids", "t.decoded")


def token_digests(tokenized: DataFrame) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of tokenized documents."""
    ids = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return tokenized.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
