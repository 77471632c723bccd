import random

import pytest
import xxhash

from adfunnel.llm.components import connected_components
from adfunnel.llm.simhash import drop_near_duplicates, fingerprint_of, near_duplicate_groups, near_links


def slow_fingerprint(text, shingle=3):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in " \t\n\v\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    parts = [" ".join(words[i : i + shingle]) for i in range(len(words) - shingle + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def slow_components(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def apart(a, b):
    return ((a ^ b) & (2**64 - 1)).bit_count()


ODD_TEXTS = [None, "", " \n\t ", "one", "One TWO", "É é x   y", "a b c a b c a b c", "wörd " * 50_000, "\x0b\x1c x y z w"]


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_fingerprint_equals_bit_by_bit_count(text):
    assert fingerprint_of(text) == slow_fingerprint(text)


@pytest.mark.parametrize(("max_bits", "paired_bucket"), [(1, 64), (2, 0), (2, 3), (3, 1)])
def test_links_give_the_components_of_all_pairs(spark, max_bits, paired_bucket):
    rng = random.Random(max_bits)
    fps = {0, -1, -(2**63)}
    for _ in range(12):
        centre = rng.getrandbits(64)
        for _ in range(12):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(5)):
                value ^= 1 << bit
            fps.add(value - (1 << 64) if value >> 63 else value)
    fps = sorted(fps)
    found = near_links(spark.createDataFrame([(f,) for f in fps], "fp long"), max_bits, paired_bucket=paired_bucket).collect()
    assert all(apart(r.a, r.b) <= max_bits for r in found)
    true = [(a, b) for a in fps for b in fps if a < b and apart(a, b) <= max_bits]
    assert slow_components(found, fps) == slow_components(true, fps)


def test_components_of_chains_stars_loops_and_no_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (300, 200), (200, 300), (None, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{100 + i: 100 for i in range(30)}, 200: 200, 300: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_and_kept_documents(spark, docs_of):
    words = [f"w{i}" for i in range(400)]
    near = " ".join(words[:-1] + ["changed"])
    docs = docs_of([(9, " ".join(words)), (4, near), (6, "other words stand in this text"), (1, None), (2, ""), (None, near),
                    (6, "other words stand in this text"), (None, None)])
    got = sorted(((r.id, r.component_id) for r in near_duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(9, 4), (4, 4), (6, 6), (6, 6), (1, 1), (2, 1), (None, 4), (None, 1)], key=str)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == sorted([4, 6, 1, None, None], key=str)


def test_empty_table_and_clashing_columns(spark, docs_of):
    assert near_duplicate_groups(docs_of([])).count() == 0
    clash = spark.createDataFrame([(1, "a b c", "x", "y"), (2, "a b c", "x", "y")], "doc_id long, text string, id string, fp string")
    kept = drop_near_duplicates(clash)
    assert [tuple(r) for r in kept.collect()] == [(1, "a b c", "x", "y")]
