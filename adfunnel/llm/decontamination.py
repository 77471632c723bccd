"""Find passages of benchmark items in documents by multi-pattern search.

Every run of ``window`` consecutive item words is a pattern.  The search is
Wu-Manber's, with words for letters: a window of the document is judged by its
last two words, a shift table tells how far the next possible occurrence is, and
where the shift is zero the patterns with these last two words are looked up in
their bucket and compared word by word.

Words are numbered and the patterns lie in sorted arrays, so they take about five
bytes of memory per byte of benchmark text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.session import materialize

WINDOW = 10
# Item text searched for at once.  Each task holds the patterns of one block; a
# larger benchmark takes further passes over the documents.
BLOCK_BYTES = 64 << 20
# Documents are searched together until they hold about this many words.
BATCH_WORDS = 200_000

# ASCII letters and digits stay, A-Z in lower case; every other ASCII character ends a word.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it keeps different numbers different
_BUCKET_BITS = 24
_UNKNOWN = -1  # a word of no item, or the end of a document


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and all characters outside ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def _block_codes(words: np.ndarray, block: int) -> np.ndarray:
    """A number for each ``block`` (one or two) consecutive word numbers, different for different words."""
    codes = words.astype(np.uint32).astype(np.uint64)
    return (codes if block == 1 else (codes[:-1] << np.uint64(32)) | codes[1:]) * _MIX


def _keys(words: np.ndarray, starts: np.ndarray, length: int, suffixes: np.ndarray) -> np.ndarray:
    """Bucket (from the suffix) in the upper bits, a hash of the whole window below."""
    whole = np.zeros(len(starts), np.uint64)
    for i in range(length):
        whole = (whole + words[starts + i].astype(np.uint64)) * _MIX
        whole ^= whole >> np.uint64(29)
    low = np.uint64(64 - _BUCKET_BITS)
    return (suffixes >> low << low) | (whole >> np.uint64(_BUCKET_BITS))


def _same_words(a: np.ndarray, at: np.ndarray, b: np.ndarray, bt: np.ndarray, length: int) -> np.ndarray:
    same = np.ones(len(at), bool)
    for i in range(length):
        same &= a[at + i] == b[bt + i]
    return same


class WindowSearch:
    """Occurrences of equally long word windows in numbered words."""

    def __init__(self, length: int, text: np.ndarray, starts: np.ndarray, items: np.ndarray):
        """The windows begin at ``starts`` in ``text``; ``items`` says which item each belongs to."""
        self.length, self.text, self.block = length, text, min(2, length)
        codes = _block_codes(text, self.block)
        farthest = length - self.block + 1
        self.slot_bits = np.uint64(64 - max(8, int(2 * len(starts)).bit_length()))
        self.shift = np.full(1 << (64 - int(self.slot_bits)), farthest, np.min_scalar_type(farthest))
        for distance in range(farthest - 1, -1, -1):  # nearer ends overwrite farther ones
            self.shift[codes[starts + (farthest - 1 - distance)] >> self.slot_bits] = distance
        keys = _keys(text, starts, length, codes[starts + farthest - 1])
        del codes
        order = np.argsort(keys, kind="stable")
        keys, starts, self.items = keys[order], starts[order], items[order]
        fresh = np.ones(len(starts), bool)
        fresh[1:] = (keys[1:] != keys[:-1]) | ~_same_words(text, starts[1:], text, starts[:-1], length)
        self.keys, self.starts = keys[fresh], starts[fresh]
        # the items of window w are items[first[w] : first[w + 1]]
        self.first = np.append(np.flatnonzero(fresh), len(starts)).astype(np.int32)

    def find(self, words: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(first word, window) of every occurrence; ``codes`` are the block codes of ``words``."""
        steps = self.shift[codes >> self.slot_bits].tolist()
        end, last, ends = self.length - self.block, len(steps), []
        while end < last:
            step = steps[end]
            if step:
                end += step
            else:
                ends.append(end)
                end += 1
        at = np.array(ends, np.int64)
        begins = at - (self.length - self.block)
        keys = _keys(words, begins, self.length, codes[at])
        low, high = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        many = high - low  # more than one only where hashes collide
        begins = np.repeat(begins, many)
        windows = np.repeat(low - np.cumsum(many) + many, many) + np.arange(len(begins))
        same = _same_words(words, begins, self.text, self.starts[windows], self.length)
        return begins[same], windows[same]

    def items_of(self, window: int) -> np.ndarray:
        return self.items[self.first[window] : self.first[window + 1]]


class PassageSearch:
    """Searches for all windows of a list of item texts; an item shorter than ``window`` is one window."""

    def __init__(self, items: Sequence[str | None], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        numbered = [np.array([self.numbers.setdefault(w, len(self.numbers)) for w in words_of(text)], np.int32) for text in items]
        sizes = np.array([len(n) for n in numbered], np.int64)
        text = np.concatenate([*numbered, np.zeros(0, np.int32)])
        offsets = np.cumsum(sizes) - sizes
        lengths = np.minimum(sizes, window)
        self.searches = []
        for length in np.unique(lengths[lengths > 0]).tolist():
            own = np.flatnonzero(lengths == length)
            counts = sizes[own] - length + 1
            within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            starts = (np.repeat(offsets[own], counts) + within).astype(np.int32)
            self.searches.append(WindowSearch(length, text, starts, np.repeat(own, counts).astype(np.int32)))

    def find(self, docs: Sequence[list[bytes]]) -> list[tuple[list[tuple[int, int]], set[int]]]:
        """For each document's words: spans (first word, end) covered by occurrences, merged and in order, and the items found."""
        sizes = np.array([len(d) + 1 for d in docs], np.int64)
        offsets = np.cumsum(sizes) - sizes
        number = self.numbers.get
        words = np.fromiter((n for d in docs for n in (*(number(w, _UNKNOWN) for w in d), _UNKNOWN)), np.int32, int(sizes.sum()))
        codes = {block: _block_codes(words, block) for block in {s.block for s in self.searches}}
        spans: list[list[list[int]]] = [[] for _ in docs]
        items: list[set[int]] = [set() for _ in docs]
        hits = []
        for search in self.searches:
            begins, windows = search.find(words, codes[search.block])
            owners = np.searchsorted(offsets, begins, "right") - 1
            hits += zip(owners.tolist(), (begins - offsets[owners]).tolist(), [search.length] * len(begins))
            for owner, window in set(zip(owners.tolist(), windows.tolist())):
                items[owner].update(search.items_of(window).tolist())
        for owner, start, length in sorted(hits):
            own = spans[owner]
            if own and start <= own[-1][1]:
                own[-1][1] = max(own[-1][1], start + length)
            else:
                own.append([start, start + length])
        return [([(a, b) for a, b in own], found) for own, found in zip(spans, items)]


_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("spans", T.ArrayType(_SPAN)), T.StructField("items", T.ArrayType(T.StringType()))])


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """The texts' words, some documents at a time."""
    batch: list[list[bytes]] = []
    held = 0
    for text in texts:
        batch.append(words_of(text))
        held += len(batch[-1])
        if held >= BATCH_WORDS:
            yield batch
            batch, held = [], 0
    yield batch


def _search_block(docs: DataFrame, items: list[tuple[str | None, str | None]], window: int) -> DataFrame:
    """Append what this block of (item id, text) finds in column ``text``, as a struct ``found``."""
    shared = docs.sparkSession.sparkContext.broadcast(([i for i, _ in items], PassageSearch([t for _, t in items], window)))

    @F.pandas_udf(_FOUND)
    def search(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        ids, passages = shared.value
        for series in texts:
            rows = []
            for batch in _batches(series):
                for words, (spans, numbers) in zip(batch, passages.find(batch)):
                    rows.append((len(words), [{"start": a, "end": b} for a, b in spans], sorted({ids[n] for n in numbers if ids[n] is not None})))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return docs.withColumn("found", search("text"))


def _item_blocks(items: DataFrame, id_col: str, text_col: str, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    named = items.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    size = named.agg(F.sum(F.octet_length("text") + F.lit(16))).first()[0] or 0
    blocks = -(-size // block_bytes) or 1
    for k in range(blocks):
        yield [tuple(r) for r in named.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).collect()]


def find_benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                            item_text_col: str = "text", window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, n_words, spans, items) for every document; ``row`` holds its columns as they were.

    ``spans`` are the word ranges [start, end) inside any occurrence of an item's
    window; touching ranges are one.  ``items`` are the ids, as sorted distinct
    strings, of the items with an occurring window.  NULL and empty texts have no
    words and no hits; items without words are never found; an item with a NULL id
    marks words but isn't listed.  Repeated rows each get their own result.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    none = F.lit(None)
    result = rows.select("row", "text", none.cast("long").alias("n_words"), F.array().cast(T.ArrayType(_SPAN)).alias("spans"), F.array().cast("array<string>").alias("items"))
    for k, block in enumerate(_item_blocks(items, item_id_col, item_text_col, block_bytes)):
        if k:
            result = materialize(result, "benchmark_passages")
        both = _search_block(result, block, window)
        spans = F.array_sort(F.concat("spans", "found.spans")) if k else F.col("found.spans")
        ids = F.array_sort(F.array_union("items", "found.items")) if k else F.col("found.items")
        result = both.select("row", "text", F.col("found.n_words").alias("n_words"), spans.alias("spans"), ids.alias("items"))
    return result.select("row", "n_words", _merged("spans").alias("spans"), "items")


def _merged(spans: str) -> F.Column:
    """Sorted spans with those that touch or overlap made one."""

    def add(done, span):
        last = F.element_at(done, -1)
        joins = (F.size(done) > 0) & (span["start"] <= F.get(done, F.size(done) - 1)["end"])
        grown = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))))
        return F.when(joins, grown).otherwise(F.concat(done, F.array(span)))

    folded = F.aggregate(spans, F.array().cast(T.ArrayType(_SPAN)), add)
    return F.when(F.size(spans) < 2, F.col(spans)).otherwise(folded)


def hit_words(spans: str = "spans") -> F.Column:
    """Number of words inside the spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def drop_contaminated(docs: DataFrame, items: DataFrame, **settings) -> DataFrame:
    """The documents that hold no window of any benchmark item, all columns as they were."""
    return find_benchmark_passages(docs, items, **settings).where(F.size("spans") == 0).select("row.*")
