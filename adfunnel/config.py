"""Column roles and constants of the impression data set.

Everything an operator needs to know about column names or numeric settings is
passed in explicitly; :data:`PRESET` holds the values used for the delivered
impression tables so that jobs and tests share one source of truth.
"""

from __future__ import annotations

from dataclasses import dataclass, field


def _cols(lo: int, hi: int) -> tuple[str, ...]:
    return tuple(f"f_{i}" for i in range(lo, hi + 1))


# Quantization steps of the measure columns: each listed column is divided by
# its step and rounded half to even.  These are the 27 values of the delivered
# data set, stated column by column.
QUANTIZE_STEPS: dict[str, float] = {
    "f_42": 0.03856407,
    **{c: 0.57112147 for c in _cols(44, 50)},
    **{c: 0.03856407 for c in _cols(52, 57)},
    "f_60": 8.07946039,
    "f_61": 0.147850899,
    "f_62": 0.129299709,
    "f_63": 0.355221093,
    "f_71": 0.57112147,
    "f_72": 0.57112147,
    "f_73": 0.57112147,
    "f_74": 0.03856407,
    "f_75": 0.03856407,
    "f_76": 0.03856407,
    "f_77": 37.38457512,
    "f_78": 37.38457512,
    "f_79": 37.38457512,
}

# Columns never used as model features (f_0 is the row id).
EXCLUDED_FEATURES: tuple[str, ...] = ("f_0", "f_7", "f_9", "f_23", "f_24", "f_47", "f_49")


@dataclass(frozen=True)
class LearnerSettings:
    """Boosted-tree settings.

    ``max_rounds``/``step_size``/``patience`` describe the boosting budget: the
    model is grown until ``patience`` rounds pass without a lower validation log
    loss, or until ``max_rounds``.  Training learns from at most about
    ``max_fit_rows`` labelled rows and stops by as many held-out ones.
    """

    max_rounds: int = 20000
    step_size: float = 0.01
    patience: int = 500  # rounds without a lower validation log loss before stopping
    max_leaves: int = 31
    min_leaf_rows: int = 20
    max_bins: int = 64
    feature_fraction: float = 0.8
    max_fit_rows: int = 200_000
    seed: int = 605


@dataclass(frozen=True)
class Preset:
    """Column roles and constants for one impression data set."""

    id_col: str = "f_0"
    day_col: str = "f_1"
    category_cols: tuple[str, ...] = _cols(2, 32)
    flag_cols: tuple[str, ...] = _cols(33, 41)
    measure_cols: tuple[str, ...] = _cols(42, 79)
    click_col: str = "is_clicked"
    install_col: str = "is_installed"
    shard_col: str = "source_file"
    arrival_col: str = "arrived_at"
    steps: dict[str, float] = field(default_factory=lambda: dict(QUANTIZE_STEPS))
    cycle_period: int = 7
    cycle_col: str = "date_mod"
    # crossed categories: output column -> the two source columns
    crosses: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"f_4_6": ("f_4", "f_6"), "date_mod_f_11": ("date_mod", "f_11")}
    )
    shard_pairs: tuple[tuple[str, str], ...] = (("f_11", "f_71"), ("f_13", "f_74"))
    global_pairs: tuple[tuple[str, str], ...] = (
        ("f_2", "f_42"),
        ("f_4", "f_54"),
        ("f_6", "f_68"),
        ("f_8", "f_71"),
    )
    beta_keys: tuple[str, ...] = ("f_4", "f_6", "f_13", "f_15")
    beta_stats: tuple[str, ...] = ("mean", "mode", "median", "var", "skewness", "kurtosis")
    min_count: int = 1000
    validation_day: int = 66
    scoring_day: int = 67
    first_labelled_day: int = 45
    excluded: tuple[str, ...] = EXCLUDED_FEATURES
    calibration_w: float = 0.958
    max_broadcast_rows: int = 2_000_000  # lookups with more rows are shuffle-joined
    learner: LearnerSettings = field(default_factory=LearnerSettings)

    @property
    def feature_cols(self) -> tuple[str, ...]:
        return (self.day_col, *self.category_cols, *self.flag_cols, *self.measure_cols)

    @property
    def raw_cols(self) -> tuple[str, ...]:
        return (self.id_col, *self.feature_cols)

    @property
    def labels(self) -> tuple[str, str]:
        return (self.click_col, self.install_col)

    def continuous(self, col: str) -> bool:
        """True for a measure that is not quantized (its values need not repeat)."""
        return col in self.measure_cols and col not in self.steps


PRESET = Preset()
