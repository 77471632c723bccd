import random
import sys
import time

import numpy as np
import pytest
import tiktoken

from adfunnel.llm.byte_bpe import decode_documents, default_ranks, encode_documents, load, merge_pairs, round_trip_documents

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def coder():
    return load(default_ranks())


@pytest.fixture(scope="module")
def known(coder):
    return tiktoken.Encoding("known", pat_str=PATTERN, mergeable_ranks=coder.ranks, special_tokens={})


def ids(data):
    return np.frombuffer(data, dtype="<u4").tolist()


def test_equals_the_public_library_on_random_texts(coder, known):
    rng = random.Random(5)
    parts = ["'", "'s", "'re", "'ll", "'v", "'S", " ", "  ", "\n", "\r\n", "\t", " ", "　", "a", "re", "Öl", "中文", "7", "½", "!", "—", "é", "😀", "\x1c", "the", "ly"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert ids(coder.encode(text)) == known.encode_ordinary(text), repr(text)


def test_equals_the_public_library_on_every_character(coder, known):
    chars = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} " for c in chars[i : i + 50]) for i in range(0, len(chars), 50)]
    unlike = [t for t, want in zip(texts, known.encode_ordinary_batch(texts)) if ids(coder.encode(t)) != want]
    # the two Unicode tables may differ in the newest letters
    assert len(unlike) < 0.01 * len(texts)


def test_merging_takes_the_lowest_rank_first():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"abc": 5, b"aa": 6}
    assert merge_pairs(b"abca", ranks) == [5, 0]
    assert merge_pairs(b"aaa", ranks) == [6, 0]
    assert merge_pairs(b"abb", ranks) == [4, 1]


def test_long_pieces_equal_the_public_library_and_end_soon(coder, known):
    rng = random.Random(8)
    for _ in range(50):
        piece = "".join(rng.choice("aabcdeéth") for _ in range(rng.randrange(200, 900)))
        assert ids(coder.encode(piece)) == known.encode_ordinary(piece)
    start = time.time()
    assert sum(coder.lengths[ids(coder.encode("x" * 1_000_000))]) == 1_000_000
    assert time.time() - start < 30


def test_documents_round_trip(spark, docs_of, known):
    texts = [None, "", "It's a test.", "x" * 5000, "word " * 60_000, " \n\n  y ", "It's a test."]
    out = decode_documents(encode_documents(docs_of(list(enumerate(texts))), default_ranks()), default_ranks()).collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[r.row.doc_id] or ""
        assert r.decoded.decode() == text and ids(r.ids) == known.encode_ordinary(text)
    assert encode_documents(docs_of([]), default_ranks()).count() == 0

    at_once = round_trip_documents(docs_of(list(enumerate(texts))), default_ranks()).collect()
    assert sorted((r.row.doc_id, r.ids, r.decoded) for r in at_once) == sorted((r.row.doc_id, r.ids, r.decoded) for r in out)
    assert round_trip_documents(docs_of([]), default_ranks()).count() == 0


def test_a_slice_of_ids_decodes_to_its_part(coder):
    data = coder.encode("Größe and more words")
    ends = coder.ends(data)
    assert coder.decode(data[:12], ends[:24]) + coder.decode(data[12:], ends[24:]) == "Größe and more words".encode()


def test_clashing_columns(spark):
    df = spark.createDataFrame([("hi", "x", "y")], "text string, ids string, row string")
    assert decode_documents(encode_documents(df, default_ranks()), default_ranks()).first().decoded == b"hi"
