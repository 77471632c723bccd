"""Score texts for toxicity with a factorization machine over hashed words.

A text is the set of its words, hashed.  The factorization machine gives each hashed
word a weight and a small vector; products of vectors add what two words mean together
and not apart, such as an insult beside a group's name.  Every word takes part.  A word
counts for more the more its presence says about the label, but never for nothing, and
all words of a text together have length 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.session import materialize

# Labels are joined by broadcast up to this many rows of two numbers, about 100 MB.
BROADCAST_LABELS = 2_000_000

MODEL_SCHEMA = "strength binary, weight binary, factors binary, intercept double"


@dataclass(frozen=True)
class ToxicitySettings:
    """``max_fit_rows`` bounds the labelled texts that are learned from; of more, a hash of the id picks about so many."""

    max_fit_rows: int = 30_000
    hash_bits: int = 18
    factors: int = 4
    epochs: int = 10
    batch: int = 128
    step_size: float = 0.3
    least_strength: float = 0.1
    prior_rows: float = 20.0
    threshold: float = 0.3
    seed: int = 11


@dataclass(frozen=True)
class ToxicityModel:
    """What every hashed word counts and means.  Without words every text has the score ``base``."""

    base: float
    intercept: float = 0.0
    strength: np.ndarray | None = None
    weight: np.ndarray | None = None
    factors: np.ndarray | None = None

    def margins(self, texts: list[np.ndarray]) -> np.ndarray:
        term, text, value = _flat(texts, self.strength)
        out = self.intercept + np.bincount(text, self.weight[term] * value, minlength=len(texts))
        for f in range(self.factors.shape[1]):
            part = self.factors[term, f] * value
            out += (np.bincount(text, part, minlength=len(texts)) ** 2 - np.bincount(text, part**2, minlength=len(texts))) / 2
        return out


def _flat(texts: list[np.ndarray], strength: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words of some texts in a row: the word, its text's number and its value."""
    sizes = [len(t) for t in texts]
    term = np.concatenate([*texts, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)
    value = strength[term]
    return term, text, value / np.sqrt(np.bincount(text, value**2, minlength=len(texts)))[text]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _calibration(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """The slope and shift of the logistic curve that fits held-out margins best (Newton's method, slightly regularized)."""
    x, beta = np.stack([margin, np.ones_like(margin)]), np.array([1.0, 0.0])
    for _ in range(30):
        p = _sigmoid(beta @ x)
        curvature = (x * (p * (1 - p) + 1e-6)) @ x.T + 0.1 * np.eye(2)
        beta = beta - np.clip(np.linalg.solve(curvature, x @ (p - label) + 0.1 * (beta - [1.0, 0.0])), -1, 1)
    return float(beta[0]), float(beta[1])


def train_machine(texts: list[np.ndarray], label: np.ndarray, settings: ToxicitySettings) -> ToxicityModel:
    """Learn from four fifths of the texts, and calibrate the probabilities on the rest.

    Steps shrink per number with its past gradients (AdaGrad).
    """
    terms, rate = 1 << settings.hash_bits, label.mean()
    term = np.concatenate([*texts, np.zeros(0, dtype=np.int64)]).astype(np.int64)
    toxic = np.repeat(label, [len(t) for t in texts])
    seen, bad = np.bincount(term, minlength=terms), np.bincount(term, toxic, minlength=terms)
    odds = (bad + settings.prior_rows * rate) / (seen - bad + settings.prior_rows * (1 - rate))
    strength = settings.least_strength + np.abs(np.log(odds * (1 - rate) / rate))
    rng = np.random.default_rng(settings.seed)
    start = float(np.log(rate / (1 - rate)))
    numbers = np.zeros((terms, 1 + settings.factors))  # the weight, then the vector
    numbers[:, 1:] = rng.normal(0, 0.05, (terms, settings.factors))
    past = np.ones_like(numbers)
    folds = rng.permutation(len(texts)) % 5
    train = np.flatnonzero(folds > 0) if len(texts) >= 50 else np.arange(len(texts))
    for _ in range(settings.epochs):
        order = rng.permutation(train)
        for at in range(0, len(order), settings.batch):
            rows = order[at : at + settings.batch]
            term, text, value = _flat([texts[i] for i in rows], strength)
            used, place = np.unique(term, return_inverse=True)
            own = numbers[used]
            scaled = own[place] * value[:, None]
            sums = np.stack([np.bincount(text, scaled[:, f], minlength=len(rows)) for f in range(scaled.shape[1])], axis=1)
            squares = np.bincount(text, (scaled[:, 1:] ** 2).sum(axis=1), minlength=len(rows))
            margin = start + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2
            slope = (_sigmoid(margin) - label[rows])[text] * value
            each = slope[:, None] * np.column_stack([np.ones(len(text)), sums[text, 1:] - scaled[:, 1:]])
            step = np.stack([np.bincount(place, each[:, f], minlength=len(used)) for f in range(each.shape[1])], axis=1)
            past[used] += step**2
            numbers[used] = own - settings.step_size * step / np.sqrt(past[used])
    model = ToxicityModel(rate, start, strength, numbers[:, 0], numbers[:, 1:])
    test = np.setdiff1d(np.arange(len(texts)), train)
    if len(np.unique(label[test])) < 2:
        return model
    slope, shift = _calibration(model.margins([texts[i] for i in test]), label[test])
    slope = max(slope, 1e-3)
    return ToxicityModel(rate, start * slope + shift, strength, model.weight * slope, model.factors * np.sqrt(slope))


def _terms(text_col: str, bits: int) -> F.Column:
    """The hashes of a text's distinct lower-cased words: runs of ASCII letters and of characters outside ASCII."""
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[\x00-\x60\x7B-\x7F]+"), "")
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(1 << bits)).cast("int")))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                 settings: ToxicitySettings = ToxicitySettings()) -> ToxicityModel:
    """Learn from the texts whose id has a label 0 or 1.

    Rows with a NULL id or label are left out, and repeated rows count each time.
    Without any label the score is 0, and with labels of one kind it is that label.
    The machine is trained in one task on a bounded number of texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label")).where("id is not null and label in (0, 1)")
    count = known.count()
    luck = F.pmod(F.xxhash64("id"), F.lit(1_000_003))
    known = known.where(luck <= int(1_000_003 * min(1.0, settings.max_fit_rows / max(count, 1))))
    known = F.broadcast(known) if min(count, 2 * settings.max_fit_rows) <= BROADCAST_LABELS else known
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = materialize(texts.join(known, "id").select("id", "label", _terms("text", settings.hash_bits).alias("terms")), "toxicity_words")
    rows, base = labelled.agg(F.count("*"), F.avg("label")).first()
    if not rows or base in (0.0, 1.0):
        return ToxicityModel(base or 0.0)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(b["terms"].tolist(), b["label"].to_numpy()) for b in batches]
        model = train_machine([t for terms, _ in parts for t in terms], np.concatenate([y for _, y in parts]), settings)
        # whole arrays as bytes: an object for each word would take many times their size on the driver
        yield pd.DataFrame({**{c: [getattr(model, c).astype(float).tobytes()] for c in ("strength", "weight", "factors")}, "intercept": model.intercept})

    ordered = labelled.repartition(1).sortWithinPartitions("id", F.hash("terms"), "label").select("terms", "label")
    fitted = ordered.mapInPandas(fit, MODEL_SCHEMA).first()
    strength, weight, factors = (np.frombuffer(fitted[c]) for c in ("strength", "weight", "factors"))
    return ToxicityModel(base, fitted["intercept"], strength, weight, factors.reshape(len(weight), -1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", settings: ToxicitySettings = ToxicitySettings()) -> DataFrame:
    """(row, score, toxic) for every document: its columns as they were, a probability, and whether that reaches the threshold.

    NULL and empty texts are scored as texts without words.
    """

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(_sigmoid(model.margins(texts.tolist())), dtype=float)

    score = F.lit(model.base) if model.weight is None else probability(_terms(text_col, settings.hash_bits))
    rows = docs.select(F.struct("*").alias("row"), score.alias("score"))
    return rows.select("row", "score", (F.col("score") >= settings.threshold).alias("toxic"))
