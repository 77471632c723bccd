"""The feature dataset: prepared rows, target encodings, global group features and the day split.

``prepare_rows`` adds 29 columns to each impression: the day of week, the two
crossed codes and the thirteen group features of the two per-file pairs.
``build_dataset`` then fits the Beta encoder on labelled rows (optionally only
the training days), encodes labelled and scoring rows, adds the global group
features over both together and labels the split.  Everything is one lazy plan
of scans, partial aggregations and lookup joins; the result is checkpointed
before training so that the model's many passes do not recompute it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.config import PRESET, Preset
from adfunnel.operators.beta import BetaEncoderModel, BetaTargetEncoder
from adfunnel.operators.crosses import add_cross_keys, dictionary_entries, dictionary_lookup, encode_cross
from adfunnel.operators.joins import Lookup, attach_once
from adfunnel.operators.groups import PairStats, feature_names, pair_median_method
from adfunnel.operators.rows import add_day_cycle, fill_missing, quantize, split_by_day, stack
from adfunnel.session import materialize


def _medians(preset: Preset, pairs) -> dict[str, str]:
    continuous = [c for c in preset.measure_cols if preset.continuous(c)]
    return {v: pair_median_method(v, continuous) for _, v in pairs}


def cross_lookups(dictionaries: DataFrame, preset: Preset = PRESET) -> dict[str, Lookup]:
    """One measured lookup per preset cross, to share between the frames of one dataset."""
    return {name: dictionary_lookup(dictionary_entries(dictionaries, name), f"{name}_key", name, preset.max_broadcast_rows) for name in preset.crosses}


def clean_rows(df: DataFrame, preset: Preset = PRESET) -> DataFrame:
    """Zero fill and quantize."""
    filled = fill_missing(df, [preset.id_col, *preset.feature_cols, *[c for c in preset.labels if c in df.columns]])
    return quantize(filled, preset.steps)


def row_features(df: DataFrame, dictionaries: DataFrame, preset: Preset = PRESET,
                 lookups: dict[str, Lookup] | None = None) -> DataFrame:
    """Zero fill, quantize, day of week and crossed codes (-1 when the dictionary lacks the key)."""
    return with_crosses(clean_rows(df, preset), lookups or cross_lookups(dictionaries, preset), preset)


def with_crosses(rows: DataFrame, lookups: dict[str, Lookup], preset: Preset = PRESET) -> DataFrame:
    """Append the day of week and the crossed codes to clean rows."""
    out = add_day_cycle(rows, preset.day_col, preset.cycle_col, preset.cycle_period)
    out = add_cross_keys(out, preset.crosses)
    for name in preset.crosses:
        out = encode_cross(out, f"{name}_key", lookups[name], name)
    return out.drop(*[f"{name}_key" for name in preset.crosses])


def fit_shard_stats(rows: DataFrame, preset: Preset = PRESET) -> PairStats:
    """Statistics of the per-file pairs, grouped by (delivery file, key); clean rows are enough."""
    return PairStats.fit(rows, preset.shard_pairs, scope=[preset.shard_col], medians=_medians(preset, preset.shard_pairs),
                         max_broadcast_rows=preset.max_broadcast_rows)


def prepare_rows(df: DataFrame, dictionaries: DataFrame, preset: Preset = PRESET,
                 lookups: dict[str, Lookup] | None = None) -> DataFrame:
    """Zero fill, quantize, day of week, crossed codes and per-file group features.

    Appends ``date_mod``, one code column per cross (-1 when the dictionary
    lacks the key) and the thirteen features of each per-file pair, grouped by
    (delivery file, key).
    """
    rows = clean_rows(df, preset)
    return add_prepared(rows, lookups or cross_lookups(dictionaries, preset), fit_shard_stats(rows, preset), preset)


def add_prepared(rows: DataFrame, lookups: dict[str, Lookup], shard_stats: PairStats, preset: Preset = PRESET) -> DataFrame:
    """Append the prepared columns to clean rows.

    Where a lookup is too large to broadcast, the joins run on the columns they
    need, and the full-width rows are joined once.
    """

    def add(df: DataFrame) -> DataFrame:
        return shard_stats.apply(with_crosses(df, lookups, preset))

    if shard_stats.broadcastable and all(lookup.broadcastable for lookup in lookups.values()):
        return add(rows)
    sources = {preset.day_col, preset.shard_col, *[c for pair in (*preset.shard_pairs, *preset.crosses.values()) for c in pair]}
    return attach_once(rows, preset.id_col, sorted(sources - {preset.cycle_col}), add)


def prepared_columns(preset: Preset = PRESET) -> list[str]:
    """The 29 columns :func:`prepare_rows` appends."""
    return [preset.cycle_col, *preset.crosses, *[c for k, v in preset.shard_pairs for c in feature_names(k, v)]]


@dataclass
class FittedFeatures:
    """Everything needed to compute a scoring row's features later, e.g. as it arrives in a stream."""

    dictionaries: DataFrame
    scoring_shard_stats: PairStats
    encoder: BetaEncoderModel
    scoring_fills: dict[str, float]
    global_stats: PairStats
    features: list[str]
    preset: Preset

    def transform(self, scoring: DataFrame) -> DataFrame:
        """Features of scoring rows from the fitted state: id plus the model's feature columns."""
        p = self.preset
        rows = self.scoring_shard_stats.apply(row_features(scoring, self.dictionaries, p))
        rows = self.encoder.transform(rows, p.beta_stats, fills=self.scoring_fills)
        rows = self.global_stats.apply(rows)
        return rows.select(p.id_col, *self.features)


@dataclass
class Dataset:
    """Training, validation and scoring rows with their feature columns."""

    rows: DataFrame  # every row: id, split, label (NULL on scoring rows), features
    features: list[str]
    label: str
    encoder: BetaEncoderModel
    state: FittedFeatures | None = None

    def split(self, name: str) -> DataFrame:
        return self.rows.where(F.col("split") == name)


def feature_list(columns: Sequence[str], preset: Preset, extra_excluded: Sequence[str] = ()) -> list[str]:
    """Model inputs among ``columns``: everything but ids, labels, delivery metadata and excluded columns."""
    drop = {*preset.excluded, *preset.labels, preset.shard_col, preset.arrival_col, "split", "engaged", *extra_excluded}
    return [c for c in columns if c not in drop]


@dataclass
class PreparedRows:
    """Labelled and scoring rows with their prepared columns, written once; several models can share them."""

    labelled: DataFrame
    scoring: DataFrame
    dictionaries: DataFrame
    scoring_shard_stats: PairStats


def write_prepared(labelled: DataFrame, scoring: DataFrame, dictionaries: DataFrame, preset: Preset = PRESET) -> PreparedRows:
    """:func:`prepare_rows` for both inputs, written to the shared work folder."""
    lookups = cross_lookups(dictionaries, preset)
    lab = materialize(prepare_rows(labelled, dictionaries, preset, lookups), "prepared_labelled")
    clean = clean_rows(scoring, preset)
    sco_shard = fit_shard_stats(clean, preset)
    sco = materialize(add_prepared(clean, lookups, sco_shard, preset), "prepared_scoring")
    return PreparedRows(lab, sco, dictionaries, sco_shard)


def build_dataset(
    labelled: DataFrame,
    scoring: DataFrame,
    dictionaries: DataFrame,
    preset: Preset = PRESET,
    target: str | None = None,
    hook: Callable[[DataFrame], DataFrame] | None = None,
    fit_on: str = "all",
) -> Dataset:
    """Prepared rows, Beta encodings, global group features, split and column selection; see :func:`encode_prepared`."""
    return encode_prepared(write_prepared(labelled, scoring, dictionaries, preset), preset, target, hook, fit_on)


def encode_prepared(
    prepared: PreparedRows,
    preset: Preset = PRESET,
    target: str | None = None,
    hook: Callable[[DataFrame], DataFrame] | None = None,
    fit_on: str = "all",
    evaluate: bool = False,
) -> Dataset:
    """Beta encodings, global group features, split and column selection over prepared rows.

    ``target`` is the encoder's and model's label (``is_installed`` by
    default; it may be a column the hook adds).  ``hook`` is applied to the
    prepared labelled rows only, before encoding.  ``fit_on="train"`` fits the
    encoder on training days only (neither validation nor scoring day) and
    encodes a training row from the other training days, so no label shapes
    its own row's features; ``"all"`` fits on every labelled row.  With
    ``evaluate``, every validation-day row, also one that the hook drops, appears
    once more in the split ``evaluation``; nothing is fitted on these.
    """
    target = target or preset.install_col
    if fit_on not in ("all", "train"):
        raise ValueError("fit_on must be 'all' or 'train'")
    lab, sco, sco_shard = prepared.labelled, prepared.scoring, prepared.scoring_shard_stats
    if hook is not None:
        lab = hook(lab)
    fit_rows = lab
    if fit_on == "train":
        day = F.col(preset.day_col)
        fit_rows = lab.where((day != preset.validation_day) & (day != preset.scoring_day))
    encoder = BetaTargetEncoder(preset.beta_keys, target, preset.min_count, preset.max_broadcast_rows).fit(fit_rows)
    lab_fills = encoder.imputation_medians(lab, encoder.keys, preset.beta_stats)
    sco_fills = encoder.imputation_medians(sco, encoder.keys, preset.beta_stats)
    # the global statistics need only keys and measures, read from the written prepared rows
    global_stats = PairStats.fit(stack(lab, sco), preset.global_pairs, medians=_medians(preset, preset.global_pairs),
                                 max_broadcast_rows=preset.max_broadcast_rows)
    small = encoder.broadcastable and global_stats.broadcastable
    sources = sorted({preset.day_col, *encoder.keys, *[c for pair in preset.global_pairs for c in pair]})

    def encoded(rows: DataFrame, fills: dict[str, float], fitted: bool = False) -> DataFrame:
        """Append the Beta encodings and the global group features; wide rows move once at most."""

        def add(df: DataFrame) -> DataFrame:
            if fitted:
                return global_stats.apply(encoder.transform_fitted(df, target, preset.day_col, preset.beta_stats, fills))
            return global_stats.apply(encoder.transform(df, preset.beta_stats, fills=fills))

        return add(rows) if small else attach_once(rows, preset.id_col, [*sources, target] if fitted else sources, add)

    if fit_on == "train":
        held_out = lab.where(day.isin(preset.validation_day, preset.scoring_day))
        lab_enc = stack(encoded(fit_rows, lab_fills, fitted=True), encoded(held_out, lab_fills))
    else:
        lab_enc = encoded(lab, lab_fills)
    both = stack(lab_enc, encoded(sco, sco_fills))
    both = split_by_day(both, preset.day_col, preset.validation_day, preset.scoring_day)
    if evaluate:
        day_rows = prepared.labelled.where(F.col(preset.day_col) == preset.validation_day)
        fills = encoder.imputation_medians(day_rows, encoder.keys, preset.beta_stats)
        extra = encoded(day_rows, fills)
        both = both.unionByName(extra.withColumn("split", F.lit("evaluation")), allowMissingColumns=True)
    features = feature_list(both.columns, preset, extra_excluded=[target])
    rows = both.select(preset.id_col, "split", F.col(target).cast("double").alias("label"), *features)
    state = FittedFeatures(prepared.dictionaries, sco_shard, encoder, sco_fills, global_stats, features, preset)
    return Dataset(rows, features, "label", encoder, state)
