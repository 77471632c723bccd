"""Group spellings: find each word's neighbours one edit away and the common form that it varies.

A word with an end mark can be rotated at every place.  Two words that differ in one
character have rotations that agree up to their last character; if one word has a
character more, its rotation without that character is a whole rotation of the other.
So with all rotations sorted, neighbours lie in one range that skips the edited
character.  A rotation is named by hashes of its two parts, and a word of any length
costs a few numbers a character.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.session import materialize

# Letters of words: ASCII, and the Latin-1 characters from U+00C0.
LETTERS = "A-Za-zÀ-ÿ"
# Words that a task counts, and rotations that it holds, before it passes them on.
COUNTED_WORDS = 200_000
HELD_ROTATIONS = 200_000
# Words to a task that rotates them.
ROTATED_WORDS = 40_000

ROTATIONS_SCHEMA = "before long, after long, id long, n long, skipped boolean, first boolean"


def count_words(docs: DataFrame, min_length: int, id_col: str = "doc_id", text_col: str = "text",
                change: Callable[[int, str], str] | None = None) -> DataFrame:
    """(word, n): how often each lower-cased word of at least ``min_length`` letters occurs in all texts.

    Only A-Z are lower-cased.  ``change`` may replace a document's word, given a
    number made from its id and the word, before lengths are checked.
    """
    runs = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                seed = zlib.crc32(f"{doc}:".encode())
                for word, n in Counter(runs.findall(text.encode().lower().decode())).items():
                    word = change(zlib.crc32(word.encode(), seed), word) if change else word
                    if len(word) >= min_length:
                        counts[word] += n
                if len(counts) > COUNTED_WORDS:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        if counts:
            yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    texts = docs.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    return texts.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hashes(characters: str) -> list[int]:
    """Signed 64-bit hashes of all beginnings of ``characters``, the empty one first."""
    state = xxhash.xxh64()
    out = [state.intdigest()]
    for character in characters:
        state.update(character.encode())
        out.append(state.intdigest())
    return [h - (1 << 64) if h >= 1 << 63 else h for h in out]


def _rotations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every rotation of every word, whole and without the character that would stand last."""
    names = [field.split()[0] for field in ROTATIONS_SCHEMA.split(", ")]
    rows = []
    for batch in batches:
        for key, word, n in zip(batch["id"], batch["word"], batch["n"]):
            before, after = _hashes(word), _hashes(word[::-1])[::-1]
            for i in range(len(word) + 1):
                rows.append((before[i], after[i], key, n, False, False))
                if i < len(word):
                    rows.append((before[i], after[i + 1], key, n, True, i == 0 or word[i] != word[i - 1]))
                if len(rows) >= HELD_ROTATIONS:
                    yield pd.DataFrame(rows, columns=names)
                    rows = []
    if rows:
        yield pd.DataFrame(rows, columns=names)


def near_words(words: DataFrame) -> DataFrame:
    """(id, n_near, best) for words (id, word, n) with neighbours; best has the largest ``n``, then the smallest id.

    A range of rotations holds at most one word per letter and one word without
    it, so no group grows with the data.  If equal letters stand side by side,
    only the first counts as the one left out, so no neighbour counts twice.
    """
    # a short word becomes some twenty rotations, so few words already are a task's work
    dealt = words.select("id", "word", "n").repartition(words.count() // ROTATED_WORDS + 1, "id")
    rotations = dealt.mapInPandas(_rotations, ROTATIONS_SCHEMA)
    group = Window.partitionBy("before", "after").orderBy(F.desc("n"), "id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct("n", (-F.col("id")).alias("minus_id"))
    ranges = rotations.select(
        "id", "skipped", "first", F.count("*").over(group).alias("all"), F.count_if("skipped").over(group).alias("skips"), F.count_if("first").over(group).alias("firsts"),
        F.first(entry).over(group).alias("top"), F.nth_value(entry, 2).over(group).alias("second")).where("all > 1")
    near = F.when(F.col("skipped"), F.col("skips") - 1 + F.when(F.col("first"), F.col("all") - F.col("skips")).otherwise(0)).otherwise(F.col("firsts"))
    other = F.when(F.col("top.minus_id") == -F.col("id"), F.col("second")).otherwise(F.col("top"))
    found = ranges.groupBy("id").agg(F.sum(near).alias("n_near"), F.max(other).alias("best"))
    return found.select("id", "n_near", F.struct((-F.col("best.minus_id")).alias("id"), F.col("best.n").alias("n")).alias("best"))


def _ends(forms: DataFrame) -> DataFrame:
    """(id, root): where the chains of ``forms`` (id, form) end.  Each turn doubles how far every word sees."""
    roots = forms.select("id", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("id").alias("root"), F.col("root").alias("next"))
        joined = materialize(roots.join(ahead, "root", "left"), "spelling_roots")
        roots = joined.select("id", F.coalesce("next", "root").alias("root"))
        if joined.where("next is not null").isEmpty():
            return roots


def spelling_variants(counts: DataFrame, min_count: int = 2, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of ``counts`` (word, n) with ``n`` of at least ``min_count``.

    ``n_near`` counts the words one inserted, deleted or replaced character away.
    The most frequent of them (of several, the first in code-point order) is the
    word's ``form`` if it occurs at least ``times`` as often, and ``root`` is
    where following the forms ends.  Words must differ; NULL words are left out.
    """
    ordered = counts.where(F.col("word").isNotNull() & (F.col("n") >= min_count)).orderBy("word")
    # ids grow in code-point order; they are written, so that every later step sees the same
    words = materialize(ordered.select(F.monotonically_increasing_id().alias("id"), "word", "n"), "spelling_words")
    near = words.join(near_words(words), "id", "left").withColumn("is_variant", F.col("best.n") >= times * F.col("n"))
    near = materialize(near, "spelling_neighbours")
    forms = near.where("is_variant").select("id", F.col("best.id").alias("form"))
    names = words.select("id", "word")
    linked = forms.join(_ends(forms), "id").join(names.toDF("form", "form_word"), "form").join(names.toDF("root", "root_word"), "root")
    return near.join(linked.select("id", "form_word", "root_word"), "id", "left").select(
        "word", F.col("form_word").alias("form"), F.coalesce("root_word", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(F.col("is_variant"), F.col("best.n")).alias("form_n"))
