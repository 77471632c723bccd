"""The audit of filters against a loop over documents, with copies, odd texts and odd ids."""

import random
from collections import Counter
from itertools import permutations

from adfunnel.llm import filter_audit
from adfunnel.llm.filter_audit import audit_filters, failed_filters


def _slow(docs, labels):
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    out = Counter()
    for i, text, lang in docs:
        words, t = (text or "").split(), text or ""
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * sum("A" <= c <= "Z" for c in t) > 10 * len(t),
                 "D": any(c in "#$%&*|" for c in t), "E": first[t] < i}
        good, bad = labels.get(i, (None, None))
        for order in map("".join, permutations("ABCDE")):
            gone = False
            for step, f in enumerate(order, 1):
                key = (lang or "", order, step)
                out[key, "removed"] += fails[f] and not gone
                out[key, "redundant"] += fails[f] and gone
                out[key, "unique_fails"] += fails[f] and sum(fails.values()) == 1
                out[key, "good_lost"] += fails[f] and not gone and good == 1
                out[key, "toxic_lost"] += fails[f] and not gone and bad == 1
                out[lang or "", f] += fails[f] and not gone
                gone |= fails[f]
                out[key, "kept"] += not gone
    return out


def test_audit_equals_a_loop(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "GROUP_ROWS", 3)
    rng = random.Random(5)
    texts = [None, "", "a b", "SHOUT " * 120, "x" * 300_000, "tab\tand\x0bmore #1 " * 40, *(" ".join(f"w{rng.randrange(200)}" for _ in range(n)) for n in (99, 100, 101, 150))]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(90)]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(*d, "other") for d in docs], "doc_id long, text string, lang string, part string").repartition(5)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    want, rows = _slow(docs, labels), audit_filters(table, marks).collect()
    assert len(rows) == 3 * 120 * 5
    for r in rows:
        key = (r.part, r.filter_order, r.step)
        for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"):
            assert r[c] == want[key, c], (key, c)
        assert r.shapley == want[r.part, r.filter_order[r.step - 1]]


def test_no_documents_and_shared_ids(spark):
    docs = spark.createDataFrame([(1, "a", "en"), (1, "a #", "en"), (None, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(docs.limit(0), labels).count() == 0
    first = audit_filters(docs, labels).where("filter_order = 'DABCE' and step = 1").first()
    assert (first.removed, first.kept) == (1, 0)


def test_white_space_is_ascii_only():
    assert failed_filters("a b " * 100) & 1 == 0
    assert failed_filters(" ".join("ab" for _ in range(99)) + " ab") & 1 == 1
