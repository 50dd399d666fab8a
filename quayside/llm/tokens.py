"""Token ids of whole texts from a tokenizer file, word by word.

Both kinds of tokenizer used here (byte-level, and lower-cased with word ends)
cut a text into words before they merge anything, and no word crosses a blank
that stands between two other characters. So each piece between such blanks is
encoded once and remembered. Where many texts are at hand, their distinct pieces
are found first, and only those are looked up.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache, partial
from itertools import pairwise
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Pieces remembered by one encoder, in two generations, and the longest of them.
REMEMBERED = 400_000
LONGEST = 48
#: Bytes of text that are cut into pieces at once, at about.
AT_ONCE = 1 << 23

_SPACE = [chr(c) for c in range(0x3001) if chr(c).isspace()]
_LOOSE = [pair for c in _SPACE for pair in {c + " ", " " + c}]
_LOOSE_TEXT = r"\A | \z|[{0}] | [{0}]".format("".join(_SPACE))
_BLANK = re.compile(r"(?<=\S) (?=\S)")
_LINE_END = re.compile(r"(?<=\S)\n(?=\S)")


def pieces(text: str) -> list[str]:
    """The text cut at every single blank between two characters that are not white space."""
    loose = text[:1] == " " or text[-1:] == " " or any(pair in text for pair in _LOOSE)
    return _BLANK.split(text) if loose else text.split(" ")


def _all_pieces(texts: pa.Array) -> pa.Array:
    """The `pieces` of each text, as lists."""
    found, loose = pc.split_pattern(texts, " "), pc.match_substring_regex(texts, _LOOSE_TEXT)
    if loose.true_count:
        cut = pa.array(map(_BLANK.split, texts.filter(loose).to_pylist()), found.type)
        place = np.arange(len(texts))
        place[loose.to_numpy(zero_copy_only=False)] = len(texts) + np.arange(len(cut))
        found = pa.concat_arrays([found, cut]).take(pa.array(place))
    return found


def runs(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """The texts in runs of about `size` bytes; null is empty."""
    texts = pc.fill_null(texts, "")
    run = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // size
    for start, end in pairwise([0, *np.flatnonzero(np.diff(run)) + 1, len(texts)]):
        yield texts.slice(start, end - start)


def joined_ids(run: pa.Array, first: Callable[[np.ndarray], Iterable[bytes]],
               later: Callable[[np.ndarray], Iterable[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and where each text's begin, then the end of all.

    `later` gives the ids of distinct pieces behind a blank, `first` those of the
    pieces that begin the texts, as little-endian unsigned 32-bit integers.
    """
    cut = _all_pieces(run)
    every, starts = cut.flatten(), np.cumsum([0, *pc.list_value_length(cut).to_numpy()])
    behind = np.ones(len(every), dtype=bool)
    behind[starts[:-1]] = False  # no blank stands before these
    found = every.filter(pa.array(behind)).dictionary_encode()
    distinct = found.dictionary.to_numpy(zero_copy_only=False)
    firsts = every.filter(pa.array(~behind)).to_numpy(zero_copy_only=False)
    place = np.empty(len(every), dtype=np.int64)
    place[behind], place[~behind] = found.indices.to_numpy(), len(distinct) + np.arange(len(run))
    ids = pa.array([*later(distinct), *first(firsts)], pa.large_binary()).take(pa.array(place))
    _, ends, data = ids.buffers()
    return np.frombuffer(data or b"", "<u4"), np.frombuffer(ends, "<i8")[starts] // 4


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones
    stand for themselves, the others follow from U+0100 in ascending order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


_LETTERS = _byte_letters()


class _Pieces(dict):
    """Ids of a piece as little-endian 32-bit integers, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer, before: str, start: _Pieces | None = None):
        super().__init__()
        self.tokenizer, self.before, self.start = tokenizer, before, self if start is None else start
        self.older: dict[str, bytes] = {}
        self.merge = tokenizer.model.tokenize
        same = lambda a, b: self._whole(a) == self._whole(b)
        self.lowers = same("A", "a")
        size = tokenizer.get_vocab_size(with_added_tokens=True)
        self.bytes_of = [i.to_bytes(4, "little") for i in range(size)]
        self.prefix = "" if same(before + "a", "a") else _LETTERS[0x20]

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or (self._word(piece) if piece.isalpha() else self._parts(piece)) \
            or self._whole(self.before + piece)
        if len(piece) <= LONGEST:
            self[piece] = ids
        return ids

    def age(self) -> None:
        """Begin a new generation: pieces that it does not ask for again are forgotten with the next one."""
        self.older = dict(self)
        self.clear()

    def _parts(self, piece: str) -> bytes:
        """Ids of a piece cut at its line end or before its last marks; empty where neither is safe."""
        if "\n" in piece:
            first, *later = _LINE_END.split(piece)
            if later:
                return self._mark("\n").join([self[first], *map(self.start.__getitem__, later)])
        word = piece.rstrip(punctuation)
        if word and len(word) < len(piece) and word[-1].lower().isalpha():
            return self[word] + self._mark(piece[len(word):])
        return b""

    def _word(self, piece: str) -> bytes:
        """Ids of a word of Latin letters straight from the merges; empty for other letters."""
        word = piece.lower() if self.lowers else piece
        if not word.isascii():
            if not word.isalpha() or max(word) > "ɏ":
                return b""
            word = word.encode().decode("latin-1").translate(_LETTERS)
        return b"".join([self.bytes_of[x.id] for x in self.merge(self.prefix + word)])

    @lru_cache(maxsize=1024)
    def _mark(self, mark: str) -> bytes:
        return self._whole(mark)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    __hash__ = object.__hash__


class Encoder:
    """Encodes texts by one tokenizer file; equal to encoding each text in one go."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.first = _Pieces(tokenizer, "")
        self.later = _Pieces(tokenizer, " ", self.first)

    def ids(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        self._forget()
        first, *later = pieces(text)
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def all_ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as unsigned 32-bit integers."""
        for run in runs(texts, AT_ONCE):
            self._forget()
            flat, ends = joined_ids(run, partial(map, self.first.__getitem__),
                                    partial(map, self.later.__getitem__))
            yield from (flat[a:b] for a, b in pairwise(ends))

    def _forget(self) -> None:
        if len(self.first) + len(self.later) > self.remembered // 2:
            self.first.age()
            self.later.age()


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> Encoder:
    """One encoder for each file and process, which keeps its memory between tasks."""
    return Encoder(path, remembered)
