"""Token counts from a byte-pair tokenizer compiled to a finite-state transducer.

The last token of every prefix decides how a byte-pair encoding goes on, and only prefixes
that a vocabulary entry could still span matter.  Those form a state; a transition reads
one symbol and carries the change in the number of tokens.  States are made when first
reached and then only looked up.  Around it, a small automaton splits text into pieces, so the
two together read any text symbol by symbol.  A chunk of text is a map from the state before it
to the state after it and a count (:class:`ChunkMap`).  Maps compose associatively: the chunks
of a long text are mapped on their own and combined in a tree, as a prefix scan does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ventwise.llm.tokens import BLANK, DIGIT, LETTER, MARK, WORDS, Memo, PieceTokenizer

START = 0
CONTRACTIONS = frozenset(WORDS.split("|"))
OPENINGS = frozenset(c[:2] for c in CONTRACTIONS if len(c) == 3)


def kind(character: str) -> int:
    """Class of a common character; pieces are runs of one class, digits stand alone."""
    return BLANK if character.isspace() else LETTER if character.isalpha() else DIGIT if character.isdecimal() else MARK


class Transducer:
    """Deterministic transducer over the symbols of one piece; outputs are token-count changes."""

    def __init__(self, merges: list, suffix: str, most_states: int = 200_000):
        self.suffix, self.most_states = suffix, most_states
        self.rank = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(merges)}
        self.tokens = {a + b for a, b in self.rank}
        self.heads = {t[:i] for t in self.tokens for i in range(1, len(t.removesuffix(suffix) if suffix else t))}
        self._clear()

    def _clear(self) -> None:
        # A state lists, for each prefix still in play, (text since then, its last token, its count against now).
        self.states: list[tuple] = [(("", "", 0),)]
        self.number = {self.states[0]: START}
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.ends: list[dict[str, int]] = [{}]
        self.adjacent: dict[tuple[str, str], bool] = {}

    def merge(self, symbols: list[str]) -> list[str]:
        """Byte-pair encoding by repeated merging of the best-ranked pair."""
        while len(symbols) > 1:
            best = min(zip(symbols, symbols[1:]), key=lambda p: self.rank.get(p, len(self.rank)))
            if best not in self.rank:
                break
            out, i = [], 0
            while i < len(symbols):
                if tuple(symbols[i:i + 2]) == best:
                    out.append(symbols[i] + symbols[i + 1])
                    i += 2
                else:
                    out.append(symbols[i])
                    i += 1
            symbols = out
        return symbols

    def _split(self, token: str) -> list[str]:
        ended = self.suffix and token.endswith(self.suffix) and token != self.suffix
        bare = token.removesuffix(self.suffix) if ended else token
        return [*bare[:-1], bare[-1] + self.suffix] if ended else [*bare]

    def follows(self, left: str, right: str) -> bool:
        """Whether ``right`` can stand after ``left`` in an encoding without merging differently."""
        if (left, right) not in self.adjacent:
            self.adjacent[left, right] = self.merge(self._split(left) + self._split(right)) == ([left, right] if left else [right])
        return self.adjacent[left, right]

    def _last(self, state: tuple, symbol: str, end: bool) -> tuple[str, int]:
        """Last token and count change of the prefix that ``symbol`` completes."""
        for since, left, count in state:
            token = since + symbol + (self.suffix if end else "")
            if (not since or token in self.tokens) and self.follows(left, token):
                return token, count + 1
        raise ValueError("the merges do not form a byte-pair vocabulary")

    def _move(self, at: int, symbol: str) -> tuple[int, int]:
        state = self.states[at]
        token, change = self._last(state, symbol, False)
        after = tuple((since + symbol, left, count - change) for since, left, count in state if since + symbol in self.heads) + (("", token, 0),)
        if after not in self.number:
            self.number[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
            self.ends.append({})
        self.moves[at][symbol] = self.number[after], change
        return self.moves[at][symbol]

    def read(self, at: int, symbols: str) -> tuple[int, int]:
        """State and change of the count after symbols that do not end the piece."""
        total, moves = 0, self.moves
        for symbol in symbols:
            at, change = moves[at].get(symbol) or self._move(at, symbol)
            total += change
        return at, total

    def finish(self, at: int, symbols: str) -> int:
        """Change of the count by the last symbols of a piece; the very last takes the end-of-word transition."""
        at, total = self.read(at, symbols[:-1])
        last = symbols[-1]
        if last not in self.ends[at]:
            self.ends[at][last] = self._last(self.states[at], last, True)[1]
        return total + self.ends[at][last]

    def count(self, piece: str) -> int:
        """Tokens of a non-empty piece."""
        if len(self.states) > self.most_states:
            self._clear()
        return self.finish(START, piece)


class State(NamedTuple):
    """Where reading stands inside a text: a state of the transducer and the characters it has not taken yet.

    The last character of a piece is read differently, so one is always held back; after an
    apostrophe that may begin a contraction, up to two are.
    """

    at: tuple = (("", "", 0),)
    held: str = ""


BETWEEN = State()


class ChunkMap(NamedTuple):
    """A chunk as a map from the state before it to the state after it and the tokens completed.

    States before a chunk differ only up to its first space.  That ``head`` is read when the state
    is known; behind it, ``count`` tokens follow and ``after`` is reached whatever came before.  A
    chunk without a space is all head, and ``after`` is None.
    """

    head: str
    count: int = 0
    after: State | None = None


def between_words(text: str, most_chars: int) -> Iterator[str]:
    """A text cut at the first space after every ``most_chars`` characters."""
    at = 0
    while at < len(text):
        end = text.find(" ", at + most_chars)
        end = len(text) if end < 0 else end
        yield text[at:end]
        at = end


class TokenCounter:
    def __init__(self, path: str, most_words: int = 1_000_000):
        self.split = PieceTokenizer(path, most_words)
        model = self.split.settings["model"]
        usable = self.split.pieces is not None
        self.transducer = Transducer(model["merges"] if usable else [], model.get("end_of_word_suffix") or "")
        # A word's whole path through the transducer is looked up once it has been walked.
        self.known = Memo(lambda piece: self.transducer.count(self.split.symbol_text(piece)), most_words)

    def stretch(self, text: str) -> int:
        """Tokens of a text that begins and ends between words."""
        if self.split.common(text):
            return sum(map(self.known.look_up(), self.split.pieces(text)))
        if not self.split.drops_space:
            return self._library(text)
        # Spaces separate words for good, so only those with rare characters need the library.
        words = text.split(" ")
        common = [self.split.common(w) for w in words]
        return sum(map(self.known.look_up(), self.split.pieces(" ".join(compress(words, common))))) + sum(self._library(w) for w, c in zip(words, common) if not c)

    def _library(self, text: str) -> int:
        return len(self.split.library.encode(text, add_special_tokens=False))

    def _number(self, at: tuple) -> int:
        """Number of a transducer state; states outlive a table that started afresh."""
        t = self.transducer
        if at not in t.number:
            t.number[at] = len(t.states)
            t.states.append(at)
            t.moves.append({})
            t.ends.append({})
        return t.number[at]

    def read(self, state: State, text: str) -> tuple[State, int]:
        """State and completed tokens after common text."""
        t, symbols, total = self.transducer, self.split.symbol_text, 0
        at, held = self._number(state.at), state.held
        for c in text.lower():
            if at == START and held and held[0] == "'":
                both = held + c
                if both in CONTRACTIONS:
                    total, held = total + t.finish(START, symbols(both)), ""
                    continue
                if both in OPENINGS:
                    held = both
                    continue
                if len(held) == 2:                        # no contraction after all: the letter begins a word
                    total, held = total + t.finish(START, symbols("'")), held[1]
            if held and kind(c) == kind(held) != DIGIT:
                at, change = t.read(at, symbols(held))
                total, held = total + change, c
                continue
            if held:
                total, at = total + t.finish(at, symbols(held)), START
            held = "" if kind(c) == BLANK else c
        return State(t.states[at], held), total

    def end(self, state: State) -> int:
        """Tokens that the end of a text, or a space, completes."""
        return self.read(state, " ")[1]

    def chunk(self, text: str) -> ChunkMap:
        """The map of any cut of a common text."""
        first, last = text.find(" "), text.rfind(" ")
        if first < 0:
            return ChunkMap(text)
        after, count = self.read(BETWEEN, text[last + 1:])
        return ChunkMap(text[:first], self.stretch(text[first:last]) + count, after)

    def apply(self, chunk: ChunkMap, state: State) -> tuple[State, int]:
        """State after a chunk and the tokens completed in it, from the state before it."""
        within, count = self.read(state, chunk.head)
        if chunk.after is None:
            return within, count
        return chunk.after, count + self.end(within) + chunk.count

    def join(self, a: ChunkMap, b: ChunkMap) -> ChunkMap:
        """The map of two chunks in a row; associative, so chunks combine in any grouping."""
        if a.after is None:
            return ChunkMap(a.head + b.head, b.count, b.after)
        after, count = self.apply(b, a.after)
        return ChunkMap(a.head, a.count + count, after)

    def combine(self, maps: list[ChunkMap]) -> ChunkMap:
        """Neighbours are joined level by level."""
        while len(maps) > 1:
            maps = [self.join(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return maps[0]

    def count(self, text: str, chunk_chars: int = 1 << 16) -> int:
        if len(text) <= chunk_chars or not self.split.drops_space:
            return self.stretch(text)
        if not self.split.common(text):
            return sum(map(self.stretch, between_words(text, chunk_chars)))
        whole = self.combine([self.chunk(text[i:i + chunk_chars]) for i in range(0, len(text), chunk_chars)])
        state, count = self.apply(whole, BETWEEN)
        return count + self.end(state)


@cache
def counter(path: str) -> TokenCounter:
    """One compiled counter per worker process and file."""
    return TokenCounter(path)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens of every whole text under a byte-pair tokenizer that drops white space.

    Returns id, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.  Null and empty texts
    have 0 of each; repeated rows are counted row by row; an empty table gives no rows.
    Other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(tokenizer)
        for batch in batches:
            counts = [tokens.count(t or "") for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, "id long, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
