"""Defaults and settings for a training run."""

from dataclasses import dataclass

SEED = 42
SAMPLE_FRACTION = 0.3
TRAIN_FRACTION = 0.8
NUM_BUCKETS = 10_000
NUM_BIGRAM_BUCKETS = 2**15
REG_PARAM = 0.01


def check_fraction(name: str, value: float) -> None:
    """Raise ``ValueError`` unless ``value`` lies in (0, 1]."""
    if not 0 < value <= 1:
        raise ValueError(f"{name} must lie in (0, 1], got {value}")


@dataclass(frozen=True)
class TrainingSettings:
    """Configuration for a training run.

    Attributes:
        seed: Random seed for sampling, the train/test split and the random forest.
        sample_fraction: Fraction of the valid reviews to sample.
        train_share: Fraction of the sample used for training; the rest is the test set.
        buckets: Number of buckets for feature hashing.
        bigrams: Whether to hash bigrams in addition to unigrams.
        penalty: L2 regularisation strength of the logistic model, on standardised features.
        balance: Whether the logistic model uses inverse-frequency class weights.
    """

    seed: int = SEED
    sample_fraction: float = SAMPLE_FRACTION
    train_share: float = TRAIN_FRACTION
    buckets: int = NUM_BUCKETS
    bigrams: bool = False
    penalty: float = REG_PARAM
    balance: bool = False

    def __post_init__(self) -> None:
        check_fraction("sample_fraction", self.sample_fraction)
        check_fraction("train_share", self.train_share)
        if self.buckets < 1:
            raise ValueError(f"buckets must be positive, got {self.buckets}")


WITHOUT_SAMPLING = TrainingSettings(sample_fraction=1.0)
