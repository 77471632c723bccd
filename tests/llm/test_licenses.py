import random
import re

from adfunnel.llm.licenses import PHRASES, TEMPLATES, scan_licenses


# Passages that can be edited; the others are names of a few words.
PASSAGES = {label: text for label, text in TEMPLATES.items() if len(text.split()) > 20}


def slow_scan(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    at, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        found = [i for i in range(len(words)) if words[i : i + len(parts)] == parts]
        at += found
        labels |= {label} if found else set()
    return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted(labels))


def test_names_equal_a_plain_scan(spark, docs_of):
    rng = random.Random(1)
    parts = ["MIT", "license", "License.", "apache", "general", "PUBLIC", "é", "-", "mİt", "xK", "\n", "the"]
    texts = [None, "", "license", "MIT License " * 3000, *(" ".join(rng.choice(parts) for _ in range(rng.randrange(14))) for _ in range(300))]
    for r in scan_licenses(docs_of(list(enumerate(texts)))).collect():
        assert (r.n_words, r.n_places, r.first_word, r.last_word, r.named) == slow_scan(texts[r.id]), repr(texts[r.id])
        assert r.score == float(r.n_places > 0) and r.labels == r.named


def test_license_texts_are_found_despite_edits(spark, docs_of):
    rng = random.Random(2)
    filler = lambda n: " ".join(rng.choice(["some", "other", "words", "are", "the", "of", "this"]) for _ in range(n))
    rows, labels = [], list(PASSAGES)
    for i, label in enumerate(labels):
        words = TEMPLATES[label].replace("General Public", "Common").split()
        words[9:10] = ["new", "words", "here"]
        del words[20]
        rows.append((i, f"{filler(50)} {' '.join(words)} {filler(80)}"))
    rows += [(50, filler(500)), (51, " ".join(rng.sample(TEMPLATES["mit"].split(), 40))), (52, TEMPLATES["bsd"][:60]), (None, rows[0][1]), (0, rows[0][1])]
    got = sorted(((r.id, r.labels, r.score > 0.7, r.named) for r in scan_licenses(docs_of(rows)).collect()), key=str)
    want = [(i, label, True, "") for i, label in enumerate(labels)] + [(i, "", False, "") for i in (50, 51, 52)]
    assert got == sorted([*want, (None, labels[0], True, ""), (0, labels[0], True, "")], key=str)


def test_an_insertion_does_not_hide_a_license_text(docs_of):
    rows = []
    for label, text in PASSAGES.items():
        words = text.replace("General Public", "Common").split()
        half = len(words) // 2
        rows.append((len(rows), " ".join(words[:half] + ["page", "footer"] * 10 + words[half:])))
        rows.append((len(rows), " ".join(words[half:] + ["page", "footer"] * 10)))
    got = {r.id: r.labels for r in scan_licenses(docs_of(rows)).collect()}
    assert [got[i] for i in range(len(rows))] == [x for label in PASSAGES for x in (label, "")]


def test_short_notices(docs_of):
    texts = ["Foto: licensed under CC BY-NC 4.0.", "under the GNU Lesser General Public License", "licensed under a by-law"]
    got = {r.id: (r.labels, r.named) for r in scan_licenses(docs_of(list(enumerate(texts)))).collect()}
    assert got == {0: ("cc", ""), 1: ("gpl,lgpl", "gpl"), 2: ("", "")}


def test_empty_table_and_clashing_columns(spark, docs_of):
    assert scan_licenses(docs_of([])).count() == 0
    clash = spark.createDataFrame([(1, "The MIT license", "x", "y")], "doc_id long, text string, key string, words string")
    assert scan_licenses(clash).first().labels == "mit"
