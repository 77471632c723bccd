import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from adfunnel.llm.token_files import EliasFano, default_tokenizer, load, read_token_files, write_token_files
from adfunnel.session import work_dir


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [1, 1, 2, 900_000], list(range(0, 9000, 3)), [10**12] * 600])
def test_boundaries_come_back(values):
    coded = EliasFano(EliasFano.encode(np.array(values, dtype=np.int64)))
    assert coded.values().tolist() == values
    assert [coded.select(i) for i in range(len(values))] == values
    with pytest.raises(IndexError):
        coded.select(len(values))


def test_random_boundaries_take_little_space():
    values = np.sort(np.random.default_rng(1).integers(0, 1 << 40, 5000))
    data = EliasFano.encode(values)
    coded = EliasFano(data)
    assert coded.values().tolist() == values.tolist() == [coded.select(i) for i in range(5000)]
    assert len(data) * 8 < 5000 * (2 + 40 - 12 + 1.5)


def test_chunks_encode_as_the_whole_text():
    rng = random.Random(3)
    whole = Tokenizer.from_file(default_tokenizer())
    whole.encode_special_tokens = True
    parts = ["It's", " ", "\n", "  ", "\t", "ÉÀ", "é", "́", "12", "<|endoftext|>", "'ll", "\x1c", "ΟΔΟΣ", "　", "...", "word", "WORD", "!?", "$", ".'", "½", "İ", "\u0958"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        got = np.frombuffer(load(default_tokenizer()).encode(text, "<u2"), "<u2").tolist()
        assert got == whole.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("block_ids", [1, 50, 1 << 20])
def test_files_round_trip_in_document_order(spark, docs_of, block_ids):
    whole = Tokenizer.from_file(default_tokenizer())
    texts = {i: f"document {i} " * (i % 7) for i in range(40)} | {90: None, 91: "", 92: "long text " * 30_000, 17: "Ünï"}
    rows = [*texts.items(), (17, "Ünï"), (None, "no id")]
    random.Random(1).shuffle(rows)
    path = work_dir(spark, "token_files")
    write_token_files(docs_of(rows).repartition(5), path, default_tokenizer(), end_id=1, block_ids=block_ids)
    got = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        text = "no id" if r.doc_id is None else texts[r.doc_id]
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == start and ids == [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        start += len(ids)


def test_empty_table(spark, docs_of):
    path = work_dir(spark, "token_files")
    write_token_files(docs_of([]), path, default_tokenizer(), end_id=1)
    assert read_token_files(spark, path).count() == 0
