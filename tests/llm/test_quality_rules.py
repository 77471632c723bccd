import random
import re

import pytest

from adfunnel.llm.quality_rules import judge, learn_rules, passes, text_statistics


def slow_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {w for w in windows if windows.count(w) > 1}
    covered = {i + k for i, w in enumerate(windows) if w in twice for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_counts(spark, docs_of):
    rng = random.Random(2)
    texts = [None, "", " \n ", "a", "x " * 30, "one two three four five " * 3 + "one two", "é#\n\né#\n | \n", "a\x0bb\x85c\x1cd\r\ne", "😀 <b>"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "d# ", "\n"]) for _ in range(rng.randrange(60))) for _ in range(60)]
    got = text_statistics(docs_of(list(enumerate(texts)))).collect()
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == slow_statistics(texts[r.id]), repr(texts[r.id])


@pytest.fixture(scope="module")
def labelled(spark):
    """Texts made up for the test: noise is full of symbols or of capitals, some labels are wrong."""
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(900):
        words = ["".join(rng.choice("aeioulnrst") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
        bad = i % 5 == 0
        if bad:
            words = [w + "##" for w in words] if i % 2 else [w.upper() for w in words]
        rows.append((i, " ".join(words)))
        labels.append((i, int(bad) if i % 97 == 0 else int(not bad)))
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int")


def test_learned_rules_hold_on_texts_not_used_for_learning(labelled):
    docs, labels = labelled
    out = judge(docs, labels.where("doc_id < 600")).where("id >= 600").select("id", "kept", "base_failed").collect()
    assert len(out) == 300 and not any(r.base_failed for r in out)
    assert sum(r.kept == (r.id % 5 != 0) for r in out) >= 295


def test_without_labels_only_the_limits_hold(spark, docs_of):
    none = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, quality int")
    docs = docs_of([(1, "a b c d e f g h i j k"), (2, "few words"), (3, None), (3, None), (None, "a b c d e " * 4)])
    assert learn_rules(text_statistics(docs), none) == []
    assert sorted(((r.id, r.kept) for r in judge(docs, none).collect()), key=str) == sorted([(1, True), (2, False), (3, False), (3, False), (None, False)], key=str)
    assert judge(docs_of([]), none).count() == 0


def test_no_rules_pass_everything(spark):
    assert spark.range(1).select(passes([]).alias("p")).first().p is True
