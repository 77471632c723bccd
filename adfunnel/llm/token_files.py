"""Token ids of a corpus as one long array in files, with compact document boundaries.

The array is cut into blocks in ascending document order.  A block is a row of a
Parquet table: its ids as little-endian numbers of the narrowest sufficient width,
the documents' ids, and the ends of the documents within the block as an Elias-Fano
sequence.  Spark writes and commits the table, so a lost task is simply repeated and
any file system that Spark knows will do.
"""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A block is closed at this many ids; a longer document is a block of its own.
BLOCK_IDS = 1 << 20
# Distinct blank-separated chunks whose ids a worker remembers.  When so many are new, those not met since the last time are forgotten.
CACHED_CHUNKS = 400_000
# Marks that the tokenizer separates from a letter or digit before them.
MARKS = ",.!?:;#$%&*"


class EliasFano:
    """A non-decreasing sequence of whole numbers in about 2 + log2(largest / count) bits each.

    The low bits of every value stand side by side.  The high parts are a bit array:
    value ``i`` sets bit ``high + i``, so the ``i``-th set bit gives its high part.
    ``select`` finds that bit from a sample of positions and the set bits per byte.
    """

    HEADER = struct.Struct("<QQB")
    SAMPLE = 256  # every so many set bits a position is kept

    def __init__(self, data: bytes):
        self.count, top, self.width = self.HEADER.unpack_from(data)
        low_bytes = (self.count * self.width + 7) // 8
        self.low = np.frombuffer(data, np.uint8, low_bytes, self.HEADER.size)
        self.high = np.frombuffer(data, np.uint8, (self.count + (top >> self.width) + 8) // 8, self.HEADER.size + low_bytes)
        self.sample = np.frombuffer(data, "<u8", -1, self.HEADER.size + low_bytes + len(self.high))

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = np.asarray(values, dtype=np.uint64)
        top = int(values[-1]) if len(values) else 0
        width = max(0, (top // max(len(values), 1)).bit_length() - 1)
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
        high = np.zeros((len(values) + (top >> width) + 8) // 8 * 8, dtype=np.uint8)
        high[ones] = 1
        packed = [np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low, high)]
        return cls.HEADER.pack(len(values), top, width) + b"".join(packed) + ones[:: cls.SAMPLE].astype("<u8").tobytes()

    def select(self, i: int) -> int:
        """The ``i``-th value."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        byte = int(self.sample[i // self.SAMPLE]) // 8
        before = i // self.SAMPLE * self.SAMPLE - int(self.high[byte] & ((1 << int(self.sample[i // self.SAMPLE]) % 8) - 1)).bit_count()
        while before + (ones := int(self.high[byte]).bit_count()) <= i:
            before += ones
            byte += 1
        bit = np.flatnonzero(np.unpackbits(self.high[byte : byte + 1], bitorder="little"))[i - before]
        first = i * self.width
        chunk = int.from_bytes(self.low[first // 8 : (first + self.width + 7) // 8].tobytes(), "little")
        return (8 * byte + int(bit) - i << self.width) | (chunk >> first % 8 & ((1 << self.width) - 1))

    def values(self) -> np.ndarray:
        """The whole sequence."""
        high = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.count)
        bits = np.unpackbits(self.low, count=self.count * self.width, bitorder="little").reshape(self.count, self.width)
        return (high << self.width) + bits.astype(np.int64) @ (1 << np.arange(self.width, dtype=np.int64))


class ChunkTokenizer:
    """Ids from a tokenizer that drops case and never joins text across a blank, a line feed or a word's end; each distinct word is encoded once."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # a control token's name in a text is ordinary text
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, text: str, dtype: str) -> bytes:
        chunks = text.replace("\n", " ").split(" ")
        if len(self.recent) >= CACHED_CHUNKS:
            self.recent, self.older = {}, self.recent
        known = self.recent
        parts = {chunk: self._parts(chunk) for chunk in set(chunks).difference(known)}
        new = []
        for part in {p for pair in parts.values() for p in pair}.difference(known):
            if part in self.older:
                known[part] = self.older[part]
            else:
                new.append(part)
        number = {"<u2": "H", "<u4": "I"}[dtype]
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = found.ids
            known[part] = struct.pack(f"<{len(ids)}{number}", *ids)
        for chunk, (word, marks) in parts.items():
            known[chunk] = known[word] + known[marks]
        return b"".join([known[c] for c in chunks])

    @staticmethod
    def _parts(chunk: str) -> tuple[str, str]:
        """A chunk's word and the marks after it, which are encoded apart; case is dropped where only ASCII has it."""
        word = chunk.rstrip(MARKS)
        if not unicodedata.normalize("NFC", word[-1:]).lower()[-1:].isalnum():  # a few letters turn into a letter and an accent
            word = chunk
        return word.lower() if word.isascii() else word, chunk[len(word) :]


@lru_cache(2)
def load(path: str) -> ChunkTokenizer:
    return ChunkTokenizer(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


BLOCKS = "shard int, block int, first_id long, width int, doc_ids array<bigint>, ids binary, ends binary"


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text",
                      block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id``, and write all ids to the new table ``path`` in ascending document order.

    NULL and empty texts hold the end id alone.  Rows with a NULL id come first; rows
    that repeat an id stand side by side.  An empty table gives a table without blocks.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = load(tokenizer_path)
        dtype = "<u2" if max(tokenizer.size, end_id + 1) <= 1 << 16 else "<u4"
        width = np.dtype(dtype).itemsize
        shard, block, first = TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, size = [], [], 0
        end = np.array([end_id], dtype=dtype).tobytes()

        def closed() -> pd.DataFrame:
            ends = np.cumsum([len(p) // width for p in parts])
            return pd.DataFrame([(shard, block, first, width, doc_ids, b"".join(parts), EliasFano.encode(ends))], columns=names)

        for batch in batches:
            for doc_id, text in zip(batch["id"].astype(object), batch["text"]):
                doc_ids.append(None if pd.isna(doc_id) else int(doc_id))
                parts.append(tokenizer.encode(text or "", dtype) + end)
                size += len(parts[-1]) // width
                if size >= block_ids:
                    yield closed()
                    block, first, doc_ids, parts, size = block + 1, first + size, [], [], 0
        if parts:
            yield closed()

    names = [field.split()[0] for field in BLOCKS.split(", ")]
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInPandas(write, BLOCKS).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, ids) of every document: its place in the whole array, and its ids as little-endian 32-bit numbers."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.frombuffer(row.ids, dtype=f"<u{row.width}").astype("<u4")
                ends = EliasFano(row.ends).values()
                starts = np.concatenate([[0], ends[:-1]])
                yield pd.DataFrame({"doc_id": pd.array(row.doc_ids, dtype="Int64"), "start": starts + row.before + row.first_id,
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    blocks = spark.read.schema(BLOCKS).parquet(path)
    # one row per shard: its length, summed over the shards before it
    lengths = blocks.groupBy("shard").agg(F.sum(F.octet_length("ids") / F.col("width")).cast("long").alias("length"))
    before = lengths.select("shard", (F.sum("length").over(Window.orderBy("shard")) - F.col("length")).alias("before"))
    return blocks.join(F.broadcast(before), "shard").mapInPandas(split, "doc_id long, start long, ids binary")
