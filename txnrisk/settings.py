"""Business thresholds and training parameters."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

# A payment is flagged when its fraud probability is strictly above this value.
FLAG_THRESHOLD = 0.5


@dataclass(frozen=True)
class FeatureRules:
    """Thresholds for feature engineering and KPI segmentation."""

    small_amount: float = 10
    large_amount: float = 1000

    # Night covers hour 0 through this hour, inclusive.
    last_night_hour: int = 5
    night_label: str = "Night (12AM-5AM)"
    day_label: str = "Day (6AM-11PM)"

    # Exclusive upper bound and report label of each amount band. All other amounts use top_band.
    amount_bands: tuple[tuple[float, str], ...] = (
        (10, "1. Under $10"),
        (50, "2. $10 - $50"),
        (100, "3. $50 - $100"),
        (500, "4. $100 - $500"),
        (1000, "5. $500 - $1000"),
    )
    top_band: str = "6. Over $1000"

    def __post_init__(self) -> None:
        edges = [edge for edge, _ in self.amount_bands]
        if edges != sorted(set(edges)):
            raise ValueError(f"the edges of the amount bands must rise, got {edges}")

    @classmethod
    def from_json(cls, config: Mapping[str, Any]) -> "FeatureRules":
        """Build rules from parsed JSON, converting bands to tuples. Missing fields use defaults."""
        bands = tuple(
            tuple(band) for band in config.get("amount_bands", cls.amount_bands)
        )
        return cls(**{**config, "amount_bands": bands})


@dataclass(frozen=True)
class TrainingSettings:
    """Train/test split settings and hyperparameters for the two classifiers."""

    test_share: float = 0.2
    seed: int = 42
    l2_strength: float = 0.01
    max_iterations: int = 20
    trees: int = 100
    max_depth: int = 10

    # The random forest needs about 1.5 kB per row, so above this limit it trains on a weighted
    # sample that preserves the minority class. Scaling, logistic regression, scoring and
    # evaluation always use all rows.
    max_training_rows: int = 2_000_000
    # Number of tasks used to train the forest. Like the seed, it affects the resulting trees.
    forest_tasks: int = 8

    # By default the scaler is also fitted on test rows. It uses no labels, so leakage is minimal.
    scale_on_train_only: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise ValueError(
                f"test_share must lie between 0 and 1, got {self.test_share}"
            )
        if self.max_training_rows < 2 or self.forest_tasks < 1:
            raise ValueError("a forest needs at least two training rows and one task")


DEFAULT_RULES = FeatureRules()
DEFAULT_TRAINING = TrainingSettings()
