import random
import re

import pytest

from adfunnel.llm.decontamination import PassageSearch, drop_contaminated, find_benchmark_passages, words_of


def slow_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_hits(text, items, window):
    words, hit, found = slow_words(text), set(), set()
    for number, item in enumerate(items):
        own = slow_words(item)
        n = min(window, len(own))
        for i in range(len(own) - n + 1 if own else 0):
            for j in range(len(words) - n + 1):
                if words[j : j + n] == own[i : i + n]:
                    hit.update(range(j, j + n))
                    found.add(number)
    return hit, found


@pytest.mark.parametrize("window", [1, 2, 3, 5])
def test_search_equals_comparison_of_all_positions(window):
    rng = random.Random(window)
    text = lambda n, of="abc": " ".join(rng.choice(of) for _ in range(n))
    for _ in range(200):
        items = [text(rng.randrange(9)) for _ in range(4)] + [None, "..", "A"]
        docs = [text(rng.randrange(40), "abcdé") for _ in range(rng.randrange(4))]
        results = PassageSearch(items, window).find([words_of(d) for d in docs])
        assert len(results) == len(docs)
        for doc, (spans, found) in zip(docs, results):
            assert ({i for a, b in spans for i in range(a, b)}, found) == slow_hits(doc, items, window)
            assert all(end < start for (_, end), (start, _) in zip(spans, spans[1:]))


def test_words_are_as_defined():
    for text in [None, "", "É-Ü x_y 9Z\x85q r", "K!K", "a\x7fb"]:
        assert [w.decode() for w in words_of(text)] == slow_words(text)


@pytest.mark.parametrize("block_bytes", [1 << 20, 60])
def test_documents_with_passages(spark, docs_of, block_bytes):
    item = "one two three four five six seven eight nine ten eleven twelve"
    items = spark.createDataFrame([(1, item), (2, "Short!"), (3, None), (4, ""), (None, "zero " + item), (1, item)], "item_id long, text string")
    docs = docs_of([(1, "x " + item.upper() + " y"), (2, "a short text"), (3, item[:40]), (4, None), (5, ""), (2, "a short text"), (None, "zero " + item[:60])])
    result = find_benchmark_passages(docs, items, block_bytes=block_bytes).collect()
    got = sorted((str(r.row.doc_id), r.n_words, [tuple(s) for s in r["spans"]], r["items"]) for r in result)
    assert got == sorted([("1", 14, [(1, 13)], ["1"]), ("2", 3, [(1, 2)], ["2"]), ("2", 3, [(1, 2)], ["2"]), ("3", 8, [], []), ("4", 0, [], []),
                          ("5", 0, [], []), ("None", 13, [(0, 12)], ["1"])])
    kept = drop_contaminated(docs, items, block_bytes=block_bytes)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5}


def test_empty_tables_and_clashing_columns(spark, docs_of):
    none = spark.createDataFrame([], "item_id long, text string")
    assert drop_contaminated(docs_of([]), none).count() == 0
    clash = spark.createDataFrame([(1, "a b", "s", 5)], "doc_id long, text string, spans string, row int")
    assert [tuple(r) for r in drop_contaminated(clash, none).collect()] == [(1, "a b", "s", 5)]
