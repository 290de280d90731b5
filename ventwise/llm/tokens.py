"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them, but faster.

A byte-pair tokenizer never merges across the pieces its split pattern makes, so a piece
has the same ids wherever it stands.  Corpora repeat few distinct pieces: each worker
tokenizes a piece once and looks it up afterwards, by its 64-bit hash and for many texts at
a time.  Texts with characters outside the common range, for which other character classes
might differ from the library's, go to the library as a whole.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
from tokenizers import Tokenizer

from ventwise.llm.words import span_hashes

WORDS = r"'s|'t|'re|'ve|'m|'ll|'d"
# Split patterns of the two public byte-pair families, for texts that UNCOMMON does not match.
PLAIN_SPLIT = WORDS + r"|[^\W\d_]+|\d|(?:[^\s\w]|_)+"
SPACED_SPLIT = WORDS + r"| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"
UNCOMMON = re.compile("[^\t\n\r\x20-\x7eÀ-ÖØ-öø-įı-ňŊ-ž–—‘-„…€]")
BREAK = re.compile(r"\S(?= \S)")                          # both patterns split after such a character

# Kinds of the UTF-8 bytes of common texts; the bytes after a character's first are of its kind.
BLANK, LETTER, DIGIT, MARK, LATER = range(5)
KIND = np.full(256, MARK, np.uint8)
KIND[[0x20, 0x09, 0x0A, 0x0D]] = BLANK
KIND[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0xC3, 0xC6)]] = LETTER
KIND[ord("0"):ord("9") + 1] = DIGIT
KIND[0x80:0xC0] = LATER


def piece_spans(data: np.ndarray, offsets: np.ndarray, spaced: bool) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of the pieces of common texts that stand in a row: those of
    ``SPACED_SPLIT`` or, for lower-case text, of ``PLAIN_SPLIT``."""
    kind = KIND[data]
    for _ in range(2):                                    # characters have up to three bytes
        later = np.flatnonzero(kind == LATER)
        kind[later] = kind[later - 1]
    edge = np.ones(len(data) + 1, bool)
    edge[1:-1] = kind[1:] != kind[:-1]
    edge[offsets] = True
    first = np.zeros(len(data) + 3, bool)                 # of a text, or behind the last one
    first[offsets] = True
    first[len(data):] = True
    if spaced:                                            # the last blank before a piece joins it if it is a space
        at = np.flatnonzero((kind[1:] != BLANK) & (kind[:-1] == BLANK)) + 1
        at = at[~first[at]]
        edge[at - 1] = True
        edge[at] = data[at - 1] != 0x20
    else:
        edge[:-1] |= kind == DIGIT
    quote = np.flatnonzero((data == ord("'")) & edge[:-1])
    quote = quote[~first[quote + 1]]
    one = data[quote + 1]
    two = np.where(first[quote + 2], 0, data[np.minimum(quote + 2, len(data) - 1)])
    short, e, l = np.isin(one, list(b"stmd")), two == ord("e"), two == ord("l")
    long = (np.isin(one, list(b"rv")) & e) | ((one == ord("l")) & l)
    edge[quote[short | long] + 1] = False
    edge[quote[short] + 2] = True
    edge[quote[long] + 3] = True
    bounds = np.flatnonzero(edge)
    starts, ends = bounds[:-1], bounds[1:]
    keep = slice(None) if spaced else kind[starts] != BLANK
    return starts[keep], ends[keep]


def byte_symbols() -> dict[int, str]:
    """Byte-level alphabet: printable Latin-1 bytes stand for themselves, others follow from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


class Memo(dict):
    """Results of ``make`` by piece, up to ``most`` of them; a full table starts afresh."""

    def __init__(self, make: Callable[[object], object], most: int):
        self.make, self.most = make, most

    def __missing__(self, piece):
        self[piece] = made = self.make(piece)
        return made

    def look_up(self) -> Callable[[object], object]:
        if len(self) > self.most:
            self.clear()
        return self.__getitem__


class PieceTable:
    """Ids of pieces by hash: a slot keeps the piece seen there last, ``known`` gives what is missing."""

    def __init__(self, known: Memo, bits: int = 21, most_ids: int = 1 << 23):
        self.known, self.shift, self.most_ids = known, np.uint64(64 - bits), most_ids
        self.hashes, self.first, self.count = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int32)
        self.clear()

    def clear(self) -> None:
        self.hashes[:] = 0
        self.hashes[0] = ~np.uint64(0)                    # belongs to another slot, so no slot begins with a match
        self.ids, self.used = np.empty(self.most_ids, np.uint32), 0

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row and each piece's number of ids."""
        if self.used > self.most_ids // 2:
            self.clear()
        hashes = span_hashes(data, starts, ends)
        slot = (hashes >> self.shift).astype(np.int64)
        first, count = self.first[slot].astype(np.int64), self.count[slot].astype(np.int64)
        missing = np.flatnonzero(self.hashes[slot] != hashes)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            raw, make = data.tobytes(), self.known.look_up()
            made = [make(raw[a:b]) for a, b in zip(starts[missing[at]].tolist(), ends[missing[at]].tolist())]
            sizes, flat = np.fromiter(map(len, made), np.int64, len(made)) // 4, np.frombuffer(b"".join(made), "<u4")
            if self.used + len(flat) > len(self.ids):
                self.ids = np.concatenate([self.ids[:self.used], np.empty(len(flat), np.uint32)])
            places = self.used + np.cumsum(sizes) - sizes
            self.ids[self.used:self.used + len(flat)] = flat
            self.used += len(flat)
            first[missing], count[missing], slot = places[back], sizes[back], slot[missing[at]]
            slot, last = np.unique(slot, return_index=True)
            self.hashes[slot], self.first[slot], self.count[slot] = new[last], places[last], sizes[last]
        before = np.cumsum(count) - count
        return self.ids[np.repeat(first - before, count) + np.arange(count.sum())], count


class PieceTokenizer:
    """Encodes texts with one tokenizer file; ``most_pieces`` bounds the memory of its piece table."""

    def __init__(self, path: str, most_pieces: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            self.settings = json.load(f)
        self.special = [t["content"] for t in self.settings["added_tokens"]]
        self.drops_space = False                          # then any space separates what can be encoded alone
        self.pieces = self._splitter()
        self.symbols = byte_symbols()
        self.table = None                                 # made when ids are first asked for
        self.known = Memo(self._piece_ids, most_pieces)

    def _splitter(self):
        """The piece function for this file's settings, or None where only the library will do."""
        model, before = self.settings["model"], self.settings["pre_tokenizer"]
        norm = [n["type"] for n in (self.settings["normalizer"] or {}).get("normalizers", [])]
        if model["type"] != "BPE" or model["dropout"] or model["ignore_merges"]:
            return None
        if before == {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True} and self.settings["normalizer"] is None:
            return re.compile(SPACED_SPLIT).findall
        if norm == ["NFC", "Replace", "Lowercase"] and before["type"] == "Sequence" and \
                before["pretokenizers"][0].get("pattern", {}).get("Regex") == WORDS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+":
            find = re.compile(PLAIN_SPLIT).findall
            self.drops_space = True
            return lambda text: find(text.lower())
        return None

    def common(self, text: str) -> bool:
        """Whether the fast split is exact for this text."""
        return self.pieces is not None and not UNCOMMON.search(text) and not any(s in text for s in self.special)

    def symbol_text(self, piece: str) -> str:
        """A piece in the byte-level alphabet that the merges are written in."""
        return piece if piece.isascii() and piece.isalpha() else piece.encode().decode("latin-1").translate(self.symbols)

    def _piece_ids(self, piece: bytes) -> bytes:
        return array("I", [t.id for t in self.library.model.tokenize(self.symbol_text(piece.decode()))]).tobytes()

    def ids(self, text: str) -> bytes:
        """Ids of a whole text as little-endian unsigned 32-bit integers."""
        return next(self.each([text]))

    def each(self, texts: Iterable[str], most_chars: int = 1 << 17) -> Iterator[bytes]:
        """Ids of whole texts, one after the other; about ``most_chars`` characters are worked on at a time."""
        held, size = [], 0
        for text in texts:
            if len(text) <= most_chars or not self.common(text):
                held.append(text)
                size += len(text)
            else:
                yield from self._several(held)
                held, size = [], 0
                yield b"".join(next(self._several([part])) for part in stretches(text, most_chars))
            if size >= most_chars:
                yield from self._several(held)
                held, size = [], 0
        yield from self._several(held)

    def _several(self, texts: list[str]) -> Iterator[bytes]:
        fast = [self.common(t) for t in texts]
        raw = [(t.lower() if self.drops_space else t).encode() for t, f in zip(texts, fast) if f]
        data, offsets = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)])
        ids, bounds = b"", np.zeros(len(offsets), np.int64)
        if len(data):
            self.table = self.table or PieceTable(self.known)
            starts, ends = piece_spans(data, offsets, not self.drops_space)
            found, count = self.table.look_up(data, starts, ends)
            ids, bounds = found.astype("<u4").tobytes(), 4 * np.concatenate([[0], np.cumsum(count)])[np.searchsorted(starts, offsets)]
        spans = zip(bounds.tolist(), bounds[1:].tolist())
        for text, f in zip(texts, fast):
            if f:
                a, b = next(spans)
                yield ids[a:b]
            else:
                yield np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def stretches(text: str, most_chars: int) -> Iterator[str]:
    """A common text cut between pieces, every ``most_chars`` characters or at the first chance after."""
    at = 0
    while len(text) - at > most_chars and (cut := BREAK.search(text, at + most_chars)):
        yield text[at:cut.end()]
        at = cut.end()
    yield text[at:]


@cache
def tokenizer(path: str) -> PieceTokenizer:
    """One tokenizer per worker process and file."""
    return PieceTokenizer(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
