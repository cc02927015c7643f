"""Job settings. Every value has a default; invalid values fail before any Spark work starts."""

from __future__ import annotations

from dataclasses import dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

LINEAR_MODEL_TYPES = ("ridge", "lasso", "elasticnet")
EMBEDDING_REGRESSORS = ("elasticnet", "trees")
MAX_LEAVES = 255

Section = TypeVar("Section")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class ColumnMapping:
    """Source column name for each post field. Readers rename these columns to the attribute names."""

    id: str = "id"
    subreddit: str = "subreddit"
    author: str = "author"
    created_utc: str = "created_utc"
    body: str = "body"
    ups: str = "ups"


@dataclass(frozen=True)
class CrawlTime:
    """How to extract crawl time from a dump file's path: parse ``pattern``'s first group as UTC using ``format``.

    Without a pattern, the file's modification time is used, which may change when the file is copied.
    """

    pattern: str | None = None
    format: str = "yyyy-MM-dd"


@dataclass(frozen=True)
class SplitSettings:
    """Test fraction and random seed for the train/test split."""

    test_size: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            0 < self.test_size < 1,
            f"test_size must lie between 0 and 1, got {self.test_size}",
        )


@dataclass(frozen=True)
class VocabularySettings:
    """Word and character n-gram settings for TF-IDF features. A maximum of None means no limit."""

    word_ngrams: tuple[int, int] = (1, 2)
    max_words: int | None = 5000
    min_word_posts: int = 2
    use_chars: bool = True
    char_ngrams: tuple[int, int] = (3, 5)
    max_chars: int | None = None

    def __post_init__(self) -> None:
        for min_n, max_n in (self.word_ngrams, self.char_ngrams):
            _require(1 <= min_n <= max_n, f"Invalid n-gram range ({min_n}, {max_n})")


@dataclass(frozen=True)
class LinearSettings:
    """Hyperparameters for regularised linear regression.

    ridge minimises ``sum(error^2) + alpha * |w|^2``. elasticnet minimises
    ``mean(error^2) / 2 + alpha * (l1_ratio * |w|_1 + (1 - l1_ratio) * |w|^2 / 2)``,
    and lasso is the same with an ``l1_ratio`` of 1. The solver targets an objective within a relative ``tolerance``
    of the minimum. If it does not converge in ``max_iterations``, the fit fails unless ``allow_unconverged`` is set.
    """

    kind: str = "ridge"
    alpha: float = 1.0
    l1_ratio: float = 0.5
    fit_intercept: bool = True
    max_iterations: int = 1000
    tolerance: float = 5e-4
    allow_unconverged: bool = False

    def __post_init__(self) -> None:
        _require(
            self.kind in LINEAR_MODEL_TYPES,
            f"Unknown linear model {self.kind!r}; use one of {LINEAR_MODEL_TYPES}",
        )
        _require(self.alpha >= 0, "alpha must not be negative")
        _require(0 <= self.l1_ratio <= 1, "l1_ratio must lie between 0 and 1")

    def penalties(self, n_rows: int) -> tuple[float, float]:
        """Return ``(l1, l2)`` for the equivalent objective ``mean(error^2) / 2 + l1 * |w|_1 + l2 * |w|^2 / 2``."""
        if self.kind == "ridge":
            return 0.0, self.alpha / n_rows
        l1_ratio = 1.0 if self.kind == "lasso" else self.l1_ratio
        return self.alpha * l1_ratio, self.alpha * (1 - l1_ratio)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters for gradient-boosted regression trees with leaf-wise (best-first) growth.

    A node with n rows and residual sum S scores ``S^2 / (n + leaf_penalty)``, and a split must improve the score by
    more than ``min_gain``. Each tree level takes one pass over the data; a ``max_depth`` of None means no limit.
    """

    n_trees: int = 300
    learning_rate: float = 0.05
    max_leaves: int = 31
    max_depth: int | None = 5
    min_leaf_rows: int = 20
    leaf_penalty: float = 0.0
    min_gain: float = 0.0
    feature_share: float = 0.9
    max_bins: int = 255
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            self.n_trees >= 1 and self.min_leaf_rows >= 1,
            "n_trees and min_leaf_rows must be at least 1",
        )
        _require(
            self.leaf_penalty >= 0 and self.min_gain >= 0,
            "leaf_penalty and min_gain must not be negative",
        )
        _require(
            0 < self.learning_rate <= 1,
            "learning_rate must lie above 0 and be at most 1",
        )
        _require(
            0 < self.feature_share <= 1,
            "feature_share must lie above 0 and be at most 1",
        )
        _require(
            self.max_depth is None or self.max_depth >= 1,
            "max_depth must be at least 1",
        )
        _require(2 <= self.max_bins <= 255, "max_bins must lie between 2 and 255")
        _require(
            2 <= self.max_leaves <= MAX_LEAVES,
            f"max_leaves must lie between 2 and {MAX_LEAVES}",
        )


@dataclass(frozen=True)
class Settings:
    """All configurable settings, grouped by job."""

    columns: ColumnMapping = ColumnMapping()
    crawl_time: CrawlTime = CrawlTime()
    split: SplitSettings = SplitSettings()
    log1p_target: bool = True

    vocabulary: VocabularySettings = VocabularySettings()
    baseline: LinearSettings = LinearSettings()

    # Vectors of any other length are treated as missing. If None, the most common length is used.
    embedding_size: int | None = None
    embedding_regressor: str = "elasticnet"
    embedding_linear: LinearSettings = LinearSettings(
        "elasticnet", alpha=0.1, l1_ratio=0.1, tolerance=1e-6
    )
    embedding_trees: TreeSettings = TreeSettings(
        n_trees=100, learning_rate=0.1, feature_share=1.0
    )

    trees: TreeSettings = TreeSettings()
    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9)
    quantile_trees: int = 200

    hash_slots: int = 2**15
    hashed_trees: TreeSettings = TreeSettings(
        n_trees=80,
        learning_rate=0.1,
        max_leaves=64,
        max_depth=6,
        min_leaf_rows=1,
        feature_share=1.0,
    )

    def __post_init__(self) -> None:
        _require(
            self.embedding_regressor in EMBEDDING_REGRESSORS,
            f"Unknown embedding regressor {self.embedding_regressor!r}; use one of {EMBEDDING_REGRESSORS}",
        )
        _require(
            all(0 < quantile < 1 for quantile in self.quantiles),
            "Quantiles must lie between 0 and 1",
        )
        _require(
            len(set(self.quantiles)) == len(self.quantiles),
            "Quantiles must differ from each other",
        )
        _require(self.hash_slots >= 2, "hash_slots must be at least 2")


def override_setting(settings: Section, name: str, value: Any) -> Section:
    """Return a copy of ``settings`` with the dotted ``name``, such as ``trees.n_trees``, set to ``value``.

    Passing a dict for a section overrides only the fields in that dict.
    """
    field_name, _, nested_name = name.partition(".")
    valid_fields = (
        [field.name for field in fields(settings)] if is_dataclass(settings) else []
    )
    _require(
        field_name in valid_fields,
        f"Unknown setting {field_name!r}; expected one of {valid_fields}",
    )
    current = getattr(settings, field_name)
    if nested_name:
        value = override_setting(current, nested_name, value)
    elif is_dataclass(current):
        _require(
            isinstance(value, dict),
            f"{field_name!r} is a section; name one of its members",
        )
        for member, member_value in value.items():
            current = override_setting(current, member, member_value)
        value = current
    return replace(
        settings, **{field_name: tuple(value) if isinstance(value, list) else value}
    )
