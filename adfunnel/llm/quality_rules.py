"""Quality rules for texts: fixed limits, and an ordered list of rules learned from labelled texts.

Learning is sequential covering.  A rule is a conjunction of thresholds on text
statistics.  It grows on part of the labelled rows by the condition that gains most,
is cut back as far as that helps on the other part, and takes the rows it covers out
of the search for the next rule.  Everything is counted by Spark; the driver sees one
count per statistic and bin.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adfunnel.llm.expressions import let, rolling, split_words
from adfunnel.session import materialize

BLANKS = r"\x20\x09-\x0D"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5

# Statistics that rules may use, as shares so that they don't depend on a text's length.
MEASURES: dict[str, Callable[[], Column]] = {
    "words": lambda: F.col("n_words").cast("double"),
    "word_length": lambda: _share("word_chars"),
    "symbols_per_word": lambda: _share("n_symbols"),
    "repeated_share": lambda: _share("n_repeat_words"),
    "distinct_share": lambda: _share("n_distinct_words"),
    "capitals_per_word": lambda: _share("n_capitals"),
    "marks_per_word": lambda: _share("n_marks"),
    "repeated_lines": lambda: F.col("n_dup_lines").cast("double"),
}


def _share(count: str) -> Column:
    return F.col(count) / F.greatest(F.col("n_words"), F.lit(1))


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """Number of words inside windows of neighbouring words that occur at least twice in the text."""

    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        same = lambda e, other: F.coalesce(e["h"] == other["h"], F.lit(False))
        twice = lambda s: F.filter(s, lambda e, i: same(e, F.get(s, i - 1)) | same(e, F.get(s, i + 1)))
        starts = let(placed, lambda s: F.array_sort(F.transform(twice(s), lambda e: e["at"])))
        steps = let(starts, lambda s: F.transform(s, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(s, i + 1) - at, F.lit(window)))))
        total = F.aggregate(steps, F.lit(0).cast("long"), lambda n, step: n + step)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(total)

    return let(rolling(words, window, F.xxhash64, "bigint"), covered)


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, ...) of every text; all 0 for NULL and empty ones."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), split_words(text, BLANKS).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANKS}]"))
    count = lambda c: c.cast("long")
    return rows.select(
        "id",
        count(F.size("words")).alias("n_words"),
        count(F.char_length(F.array_join("words", ""))).alias("word_chars"),
        count(F.regexp_count("text", F.lit(SYMBOLS))).alias("n_symbols"),
        count(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))).alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        count(F.size(F.array_distinct("words"))).alias("n_distinct_words"),
        count(F.regexp_count("text", F.lit("[A-Z]"))).alias("n_capitals"),
        count(F.regexp_count("text", F.lit("[!?]"))).alias("n_marks"),
    )


def fails_limits(min_words: int = 10, max_repeated_percent: int = 20) -> Column:
    """The fixed limits: too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = MEASURES[self.measure]()
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleSettings:
    bins: int = 32
    max_rules: int = 8
    max_conditions: int = 3
    min_covered: int = 5  # labelled rows
    min_precision: float = 0.8


def covers(rule: Rule) -> Column:
    return reduce(lambda a, b: a & b, [c.column() for c in rule], F.lit(True))


def _counts(rows: DataFrame, within: Column) -> tuple[int, int]:
    bad, all_rows = rows.where(within).agg(F.coalesce(F.sum("bad"), F.lit(0)), F.count("*")).first()
    return int(bad), all_rows


def _bin(value: Column, edges: list[float]) -> Column:
    """How many of the edges lie below a value."""
    return F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: value > edge))


def _best_condition(rows: DataFrame, rule: Rule, edges: dict[str, list[float]], before: tuple[int, int], least: int) -> tuple[Condition, tuple[int, int]] | None:
    """The condition with the largest gain in information about bad rows, weighted by how many it keeps."""
    measures = [m for m in edges if edges[m]]
    bins = F.array(*[_bin(MEASURES[m](), edges[m]) for m in measures])
    table: dict[tuple[int, int], tuple[int, int]] = {}
    binned = rows.where(covers(rule)).select("bad", F.posexplode(bins).alias("measure", "bin"))
    for m, b, bad, n in binned.groupBy("measure", "bin").agg(F.sum("bad"), F.count("*")).collect():
        table[m, b] = (int(bad), n)
    start = log2(before[0] / before[1])
    best = None
    for m, name in enumerate(measures):
        low_bad = low = 0
        for b, edge in enumerate(edges[name]):
            low_bad, low = (low_bad + table.get((m, b), (0, 0))[0], low + table.get((m, b), (0, 0))[1])
            for above, bad, n in ((False, low_bad, low), (True, before[0] - low_bad, before[1] - low)):
                if bad and least <= n < before[1]:
                    found = bad * (log2(bad / n) - start), Condition(name, above, edge), (bad, n)
                    best = max(best or found, found, key=lambda f: f[0])
    return best[1:] if best and best[0] > 0 else None


def learn_rules(statistics: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality", settings: RuleSettings = RuleSettings()) -> list[Rule]:
    """Rules that pick out texts labelled 0, best found first.

    Rows with a NULL id or label take no part.  Without texts of both labels there are no rules.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).where("id is not null and label in (0, 1)")
    joined = statistics.join(known, "id").withColumn("bad", 1 - F.col("label")).withColumn("grows", F.pmod(F.xxhash64("id"), F.lit(3)) > 0)
    rows = materialize(joined, "labelled_statistics")
    cuts = [i / settings.bins for i in range(1, settings.bins)]
    quantiles = rows.agg(*[F.percentile_approx(measure(), cuts, 1000).alias(name) for name, measure in MEASURES.items()]).first()
    tails = rows.where("bad = 1").agg(*[F.percentile_approx(measure(), cuts, 1000).alias(name) for name, measure in MEASURES.items()]).first()
    seen = {name: sorted({*(quantiles[name] or ()), *(tails[name] or ())}) for name in MEASURES}
    edges = {name: [(a + b) / 2 for a, b in zip(values, values[1:])] for name, values in seen.items()}  # midway, for a margin
    rules: list[Rule] = []
    while len(rules) < settings.max_rules:
        left = rows.where(~reduce(lambda a, b: a | b, map(covers, rules), F.lit(False)))
        growing, checking = left.where("grows"), left.where("not grows")
        rule, counts = (), _counts(growing, F.lit(True))
        while 0 < counts[0] < counts[1] and len(rule) < settings.max_conditions:
            found = _best_condition(growing, rule, edges, counts, settings.min_covered)
            if not found:
                break
            rule, counts = (*rule, found[0]), found[1]
        if not rule:
            break
        tried = [(rule[:n], *_counts(checking, covers(rule[:n]))) for n in range(1, len(rule) + 1)]
        rule, bad, n = max(tried, key=lambda t: (2 * t[1] - t[2]) / max(t[2], 1))  # the shortest among equals
        if n == 0 or bad / n < settings.min_precision:
            break
        rules.append(rule)
    return rules


def passes(rules: list[Rule]) -> Column:
    """An ordered conditional expression: False from the first rule that covers a text, else True."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(covers(rule), False).otherwise(verdict)
    return verdict


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", settings: RuleSettings = RuleSettings()) -> DataFrame:
    """The statistics of every text with ``base_failed`` (the fixed limits) and ``kept`` (those and the learned rules).

    Repeated rows each get their own result; NULL and empty texts fail for lack of words.
    """
    statistics = materialize(text_statistics(docs, id_col, text_col), "text_statistics")
    rules = learn_rules(statistics.where(~fails_limits()), labels, id_col, settings=settings)
    return statistics.withColumn("base_failed", fails_limits()).withColumn("kept", ~F.col("base_failed") & passes(rules))
