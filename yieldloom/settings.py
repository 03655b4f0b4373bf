"""Study configuration: growing calendar, municipalities and model hyperparameters."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal

DAILY, MONTHLY, SEASON = GRAINS = ("daily", "monthly", "season")


@dataclass(frozen=True)
class EncoderSettings:
    """Architecture and training hyperparameters for the season sequence encoder.

    Weights are averaged once per epoch across shards of about ``shard_sequences`` sequences.
    """

    kind: Literal["recurrent", "bidirectional", "dense"]
    steps: int
    units: int
    dropout: float = 0.0
    epochs: int = 100
    batch_size: int = 16
    patience: int = 15
    embedding_size: int = 32
    learning_rate: float = 0.001
    shard_sequences: int = 400


@dataclass(frozen=True)
class TreeGrowthSettings:
    """Training settings for boosted trees, independent of dataset size.

    Each feature is discretized into ``bins`` quantile bins (at most 256). Each tree level considers at least
    ``cuts`` bin edges as split candidates, spread evenly across features. Trees are trained in ``waves`` rounds;
    more rounds need more passes, and one round per tree is fully sequential. A shard has about ``shard_rows`` rows.
    """

    bins: int = 256
    cuts: int = 32
    waves: int = 12
    shard_rows: int = 50_000

    def __post_init__(self) -> None:
        if not 2 <= self.bins <= 256 or min(self.cuts, self.waves, self.shard_rows) < 1:
            raise ValueError(f"Trees cannot be grown with {self}")


@dataclass(frozen=True)
class SearchSettings:
    """Random search settings for boosted trees: trial count, cross-validation folds and search space."""

    draws: int
    folds: int
    n_trees: tuple[int, ...]
    learning_rate: tuple[float, ...]
    max_depth: tuple[int, ...]
    row_share: tuple[float, ...] = (1.0,)
    column_share: tuple[float, ...] = (1.0,)
    min_leaf_rows: tuple[int, ...] = (1,)
    l1: tuple[float, ...] = (0.0,)
    l2: tuple[float, ...] = (1.0,)
    growth: TreeGrowthSettings = TreeGrowthSettings()


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings: tree count, depth, feature fraction per split and bins per feature."""

    n_trees: int
    max_depth: int
    input_share: float = 1.0
    bins: int = 32


# Encoder settings for the hybrid and ensemble forecasts, keyed by grain.
HYBRID_ENCODERS = {
    DAILY: EncoderSettings("recurrent", steps=210, units=64, dropout=0.2),
    MONTHLY: EncoderSettings("bidirectional", steps=7, units=32, dropout=0.1),
    SEASON: EncoderSettings("dense", steps=1, units=64),
}
ENSEMBLE_ENCODERS = {
    DAILY: EncoderSettings(
        "recurrent", steps=180, units=64, dropout=0.2, epochs=50, batch_size=32
    ),
    MONTHLY: EncoderSettings(
        "bidirectional", steps=12, units=64, dropout=0.1, epochs=50, batch_size=32
    ),
    SEASON: EncoderSettings(
        "dense", steps=1, units=32, dropout=0.1, epochs=50, batch_size=32
    ),
}

# Hyperparameter search spaces for the hybrid, tabular and ensemble forecasts.
HYBRID_SEARCH = SearchSettings(
    draws=25,
    folds=5,
    n_trees=(100, 200, 300, 500),
    learning_rate=(0.01, 0.05, 0.1),
    max_depth=(3, 5, 7, 10),
    row_share=(0.7, 0.8, 0.9, 1.0),
    column_share=(0.7, 0.8, 0.9, 1.0),
    min_leaf_rows=(1, 3, 5),
    l1=(0.0, 0.01, 0.1, 0.5),
    l2=(1.0, 1.5, 2.0),
)
TABULAR_SEARCH = SearchSettings(
    draws=5,
    folds=3,
    n_trees=(100, 300, 500),
    learning_rate=(0.01, 0.05, 0.1),
    max_depth=(3, 5, 7),
    row_share=(0.7, 0.8, 0.9),
    column_share=(0.7, 0.8, 0.9),
)
ENSEMBLE_SEARCH = SearchSettings(
    draws=25,
    folds=5,
    n_trees=(200, 500, 800, 1000),
    learning_rate=(0.005, 0.01, 0.03, 0.05, 0.1),
    max_depth=(3, 5, 7, 10, 12),
    row_share=(0.6, 0.7, 0.8, 0.9),
    column_share=(0.5, 0.7, 0.8, 0.9),
    min_leaf_rows=(1, 3, 5),
    l1=(0.0, 0.1, 0.5),
    l2=(1.0, 2.0, 5.0),
)


@dataclass(frozen=True)
class Settings:
    """Top-level study settings. The defaults describe soybean grown from September to March.

    ``municipalities`` overrides the ``study_municipalities`` table when set.
    ``yield_floor`` is in sacks per hectare; lower yields are excluded from the tabular models.
    Streams hash each season into ``municipality_buckets`` and the run logs into ``log_buckets``, and a micro-batch
    rewrites only the affected buckets. Set both before the first run, targeting about 100 MB per bucket.
    """

    growing_months: tuple[int, ...] = (9, 10, 11, 12, 1, 2, 3)
    municipalities: tuple[str, ...] | None = None
    test_season_start: int = 2023
    yield_floor: float = 10.0
    seed: int = 42
    explained_rows: int = 1000
    municipality_buckets: int = 8
    log_buckets: int = 64
    hybrid_encoders: Mapping[str, EncoderSettings] = field(
        default_factory=HYBRID_ENCODERS.copy
    )
    hybrid_search: SearchSettings = HYBRID_SEARCH
    tabular_search: SearchSettings = TABULAR_SEARCH
    tabular_forest: ForestSettings = ForestSettings(n_trees=100, max_depth=10)
    ensemble_encoders: Mapping[str, EncoderSettings] = field(
        default_factory=ENSEMBLE_ENCODERS.copy
    )
    ensemble_search: SearchSettings = ENSEMBLE_SEARCH
    ensemble_forest: ForestSettings = ForestSettings(n_trees=300, max_depth=10)
