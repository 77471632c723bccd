"""Spelling variants against a comparison of all words, and word counts against a plain loop."""

import random
import re
import time
from collections import Counter

from adfunnel.llm.spelling import count_words, spelling_variants


def _near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _slow(counts):
    near = {w: [v for v in counts if _near(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    out = {}
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        out[w] = (form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] is not None else None)
    return out


def test_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    words = {"".join(rng.choice("aabé") for _ in range(rng.randrange(1, 7))) for _ in range(500)} | {"", "aaaa$", "ß" * 70, "ß" * 71}
    counts = {w: rng.choice([1, 2, 3, 20, 30, 200, 300, 2000, 20_000, 200_000]) for w in sorted(words)}
    table = spark.createDataFrame([*counts.items(), (None, 9)], "word string, n long").repartition(6)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert got == _slow({w: n for w, n in counts.items() if n >= 2})


def test_very_long_words(spark):
    word = "ab" * 100_000
    table = spark.createDataFrame([(word, 50), (word + "b", 5), ("c" + word[1:], 5)], "word string, n long")
    start = time.time()
    got = {r.word: (r.form, r.n_near) for r in spelling_variants(table).collect()}
    assert got == {word: (None, 2), word + "b": (word, 1), "c" + word[1:]: (word, 1)}
    assert time.time() - start < 60


def test_counts_equal_a_plain_loop(spark, docs_of):
    rows = [(1, "Straße STRASSE strasse Éclair éclair don't x"), (2, None), (3, ""), (4, "strasse-strasse 7strasse " * 50), (5, "mots × mots÷mots ÀÉ ключ")]
    want = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    got = {r.word: r.n for r in count_words(docs_of(rows), 1).collect()}
    assert got == want
    changed = {r.word: r.n for r in count_words(docs_of(rows), 4, change=lambda number, w: w[1:]).collect()}
    assert changed["trasse"] == want["strasse"] and "ots" not in changed


def test_no_words(spark, docs_of):
    assert spelling_variants(count_words(docs_of([(1, None), (2, "..")]), 1)).count() == 0
