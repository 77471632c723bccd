"""Byte-level BPE: texts to token ids and back.

A text is first cut into pieces (letters, digits or symbols, each with at most one
leading blank; runs of white space; English contractions).  The cuts are found
without a regular expression.  Every code point has a class, every class is a
function on a few states ("a word is open", "a blank stands before", ...), and
functions compose associatively.  So all prefix compositions, and with them the
state at every position, come from a doubling scan over arrays.  Pieces are then
merged pair by pair in rank order, each distinct piece once as long as it stays cached.
"""

from __future__ import annotations

import base64
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pieces whose ids a worker remembers; the memory is emptied when it is full.
CACHED_PIECES = 100_000
# Bytes from which on a piece's pairs are kept in a heap.
LONG_PIECE = 200
# Documents whose results a worker holds at once.
RESULT_ROWS = 500

# Classes of code points.  An apostrophe that contraction letters follow has a class of its own.
LETTER, DIGIT, SYMBOL, BLANK, SPACE, SHORT, LONG = range(7)
# States: what is open after a character.  TAIL2 and TAIL1: so many letters of a contraction are to come; DONE: none.
_STATES = IN_LETTERS, IN_DIGITS, IN_SYMBOLS, AFTER_BLANK, IN_SPACE, TAIL2, TAIL1, DONE = range(8)

# Characters with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
SHORT_ENDINGS = ("s", "t", "m", "d")
LONG_ENDINGS = ("re", "ve", "ll")


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {TAIL2: TAIL1, TAIL1: DONE}.get(state, IN_LETTERS)
    if kind in (SHORT, LONG):
        return IN_SYMBOLS if state in (IN_SYMBOLS, AFTER_BLANK) else TAIL1 if kind == SHORT else TAIL2
    return {DIGIT: IN_DIGITS, SYMBOL: IN_SYMBOLS, BLANK: AFTER_BLANK, SPACE: IN_SPACE}[kind]


def _starts_piece(state: int, kind: int) -> bool:
    """Whether a character that is no white space starts a piece after ``state``."""
    goes_on = {LETTER: (IN_LETTERS, TAIL1, TAIL2), DIGIT: (IN_DIGITS,)}.get(kind, (IN_SYMBOLS,))
    return state != AFTER_BLANK and state not in goes_on


@lru_cache(1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Class of each code point; composition of functions; state a constant function gives (else -1); and piece starts."""
    kinds = np.full(sys.maxunicode + 1, SYMBOL, dtype=np.uint8)
    major = np.array([ord(unicodedata.category(chr(c))[0]) for c in range(sys.maxunicode + 1)], dtype=np.uint8)
    kinds[major == ord("L")], kinds[major == ord("N")] = LETTER, DIGIT
    kinds[WHITE_SPACE] = SPACE
    kinds[0x20] = BLANK

    functions = [tuple(_next_state(s, k) for s in _STATES) for k in range(7)]
    number = {f: i for i, f in enumerate(functions)}
    assert len(number) == 7
    for f in functions:  # grows: closed under composition
        for g in functions[:7]:
            h = tuple(g[s] for s in f)
            if h not in number:
                number[h] = len(functions)
                functions.append(h)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], dtype=np.uint8)
    constant = np.array([f[0] if len(set(f)) == 1 else 255 for f in functions], dtype=np.uint8)
    of_text_start = np.array([f[IN_SPACE] for f in functions], dtype=np.uint8)
    starts = np.array([[_starts_piece(s, k) for k in range(7)] for s in _STATES])
    return kinds, compose, constant, of_text_start, starts


def _mark_contractions(kinds: np.ndarray, codes: np.ndarray) -> None:
    at = np.flatnonzero(codes[:-1] == ord("'"))
    if not len(at):
        return
    first = codes[at + 1]
    second = np.where(at + 2 < len(codes), codes[np.minimum(at + 2, len(codes) - 1)], 0)
    kinds[at[np.isin(first, [ord(e) for e in SHORT_ENDINGS])]] = SHORT
    kinds[at[np.logical_or.reduce([(first == ord(a)) & (second == ord(b)) for a, b in LONG_ENDINGS])]] = LONG


def piece_starts(text: str) -> np.ndarray:
    """Positions, in code points, at which the text's pieces start."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    if not len(codes):
        return np.zeros(0, dtype=np.int64)
    table, compose, constant, of_text_start, starts = _tables()
    kinds = table[codes]
    _mark_contractions(kinds, codes)

    scanned, reach = kinds, 1
    while reach < len(codes) and (constant[scanned[reach:]] == 255).any():
        scanned = np.concatenate([scanned[:reach], compose[scanned[:-reach], scanned[reach:]]])
        reach *= 2
    states = constant[scanned]
    states[:reach] = of_text_start[scanned[:reach]]

    white = (kinds == BLANK) | (kinds == SPACE)
    start = np.ones(len(codes), dtype=bool)
    # white space: at the start of its run, and before its last character if anything follows
    before_text = np.append(~white[1:], False)[1:]
    start[1:] = np.where(white[1:], ~white[:-1] | before_text, starts[states[:-1], kinds[1:]])
    return np.flatnonzero(start)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes to ids, from lines of base64 text and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours whose union has the lowest rank are merged, leftmost first, until none can be."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG_PIECE:
        return _merge_long(piece, ranks)
    edges = list(range(len(piece) + 1))
    unknown = len(ranks) + 1
    pair = [ranks.get(piece[i : i + 2], unknown) for i in range(len(piece) - 1)]
    while pair and (low := min(pair)) < unknown:
        i = pair.index(low)
        del edges[i + 1], pair[i]
        if i < len(pair):
            pair[i] = ranks.get(piece[edges[i] : edges[i + 2]], unknown)
        if i:
            pair[i - 1] = ranks.get(piece[edges[i - 1] : edges[i + 1]], unknown)
    return [ranks[piece[a:b]] for a, b in zip(edges, edges[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """As :func:`merge_pairs`, with candidates in a heap, so that the time grows little faster than the piece."""
    size = len(piece)
    ends, before = list(range(1, size + 1)), list(range(-1, size))
    heap = [(ranks[pair], i, i + 1, i + 2) for i in range(size - 1) if (pair := piece[i : i + 2]) in ranks]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if ends[start] != middle or middle >= size or ends[middle] != end:
            continue  # one of the two has been merged since
        ends[start], ends[middle], before[end] = end, -1, start
        if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, end, ends[end]))
        if start and (rank := ranks.get(piece[before[start] : end])) is not None:
            heappush(heap, (rank, before[start], start, end))
    out, at = [], 0
    while at < size:
        out.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return out


class ByteBpe:
    """An encoder and decoder over one rank file."""

    def __init__(self, path: str):
        self.ranks = read_ranks(path)
        self.cache: dict[str, bytes] = {}
        tokens = sorted(self.ranks, key=self.ranks.get)
        self.lengths = np.zeros(max(self.ranks.values(), default=-1) + 1, dtype=np.int64)
        self.lengths[[self.ranks[t] for t in tokens]] = [len(t) for t in tokens]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, text: str) -> bytes:
        """The text's ids, as little-endian unsigned 32-bit integers."""
        at = piece_starts(text).tolist()
        cache, out = self.cache, []
        for a, b in zip(at, [*at[1:], len(text)]):
            piece = text[a:b]
            ids = cache.get(piece)
            if ids is None:
                if len(cache) >= CACHED_PIECES:
                    cache.clear()
                ids = np.array(merge_pairs(piece.encode("utf-8", "replace"), self.ranks), dtype="<u4").tobytes()
                if len(piece) < 100:
                    cache[piece] = ids
            out.append(ids)
        return b"".join(out)

    def ends(self, ids: bytes) -> bytes:
        """For each id the offset, in bytes of the text, at which its token ends, as little-endian 64-bit integers."""
        return np.cumsum(self.lengths[np.frombuffer(ids, dtype="<u4")]).astype("<i8").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The text's bytes.  With a slice of ids and of their ends, that part of the text."""
        numbers, stops = np.frombuffer(ids, dtype="<u4"), np.frombuffer(ends, dtype="<i8")
        if not len(numbers):
            return b""
        lengths = self.lengths[numbers]
        from_text = self.starts[numbers] - (stops - lengths)
        begin = stops[0] - lengths[0]
        return self.bytes[np.repeat(from_text, lengths) + np.arange(begin, stops[-1])].tobytes()


@lru_cache(2)
def load(path: str) -> ByteBpe:
    """The coder for a rank file, read once in each worker."""
    return ByteBpe(path)


def default_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded(text: Column, ranks_path: str) -> Column:
    """struct(ids, ends) of each text: its ids (32-bit) and the byte offsets at which their tokens end (64-bit)."""

    @F.pandas_udf("struct<ids: binary, ends: binary>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = load(ranks_path)
        for texts in batches:
            ids = [coder.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "ends": [coder.ends(i) for i in ids]})

    return encode(text)


def decoded(ids: Column, ends: Column, ranks_path: str) -> Column:
    """The UTF-8 bytes of each row's ids."""

    @F.pandas_udf("binary")
    def decode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        coder = load(ranks_path)
        for ids, ends in batches:
            yield pd.Series([coder.decode(i, e) for i, e in zip(ids, ends)], dtype=object)

    return decode(ids, ends)


def encode_documents(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """(row, ids, ends) for every document; ``row`` holds its columns as they were.

    Every piece is encoded by itself, without special tokens.  NULL and empty texts
    have no ids.  Repeated rows each get their own result.
    """
    rows = docs.select(F.struct("*").alias("row"), encoded(F.col(text_col), ranks_path).alias("coded"))
    return rows.select("row", "coded.ids", "coded.ends")


def decode_documents(coded: DataFrame, ranks_path: str) -> DataFrame:
    """Append ``decoded``, the bytes of the text that ``ids`` and ``ends`` stand for."""
    return coded.withColumn("decoded", decoded(F.col("ids"), F.col("ends"), ranks_path))


def round_trip_documents(docs: DataFrame, ranks_path: str, text_col: str = "text") -> DataFrame:
    """(row, ids, decoded) for every document: each text is decoded right after it is encoded, by the same worker.

    Results are those of :func:`encode_documents` and :func:`decode_documents`, without moving ids between workers.
    """

    @F.pandas_udf("struct<ids: binary, decoded: binary>")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = load(ranks_path)
        for texts in batches:
            for k in range(0, len(texts), RESULT_ROWS):
                ids = [coder.encode(t or "") for t in texts[k : k + RESULT_ROWS]]
                yield pd.DataFrame({"ids": ids, "decoded": [coder.decode(i, coder.ends(i)) for i in ids]})

    rows = docs.select(F.struct("*").alias("row"), both(F.col(text_col)).alias("coded"))
    return rows.select("row", "coded.ids", "coded.decoded")
