"""Estimator base class and shared utilities."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, ClassVar, NamedTuple, Self

import numpy as np

from gaugeloom.domain import DEFAULT_SEED, CONSTANT_RANGE_TOLERANCE


class FitTask(NamedTuple):
    """A model and its training data."""

    model: Estimator
    x: np.ndarray
    y: np.ndarray


@dataclass
class Estimator(ABC):
    """Base estimator with hyperparameters as dataclass fields. `x` has one row per day; class labels are zero-based."""

    classify: bool = False
    seed: int = DEFAULT_SEED

    # Hyperparameters for which the model fitted with the largest value contains the models for all smaller values.
    NESTED: ClassVar[tuple[str, ...]] = ()

    @abstractmethod
    def fit(self, x: np.ndarray, y: np.ndarray) -> Self:
        """Fit the model and return self."""

    @abstractmethod
    def predict(self, x: np.ndarray) -> np.ndarray:
        """Predict a value or class label for each row."""

    @classmethod
    def fit_each(cls, tasks: Iterable[FitTask]) -> Iterator[Self]:
        """Fit several models of the same type and yield them in order. Subclasses may batch the fits for speed."""
        return (model.fit(x, y) for model, x, y in tasks)

    def predict_nested(
        self, x: np.ndarray, param_sets: Sequence[Mapping[str, Any]]
    ) -> list[np.ndarray]:
        """Return predictions for each set of NESTED hyperparameters, so a search can reuse a single fit."""
        return [self.predict(x)] * len(param_sets)

    def cross_predict(
        self, x: np.ndarray, y: np.ndarray, folds: Sequence[np.ndarray]
    ) -> Iterator[np.ndarray]:
        """Yield out-of-fold predictions for each consecutive fold, fitting a clone of this model on all other rows."""
        tasks = (
            FitTask(replace(self), np.delete(x, fold, axis=0), np.delete(y, fold))
            for fold in folds
        )
        for fold, model in zip(folds, self.fit_each(tasks)):
            yield model.predict(x[fold])

    def importances(self) -> np.ndarray | None:
        """Return each feature's share of the total gain, or None if the estimator has no feature importances."""
        return None


def min_max_scale(x: np.ndarray, reference: np.ndarray | None = None) -> np.ndarray:
    """Min-max scale each column using the range of `reference` (default: `x`). Constant columns become 0."""
    reference = x if reference is None else reference
    data_range = np.ptp(reference, axis=0)
    return (x - reference.min(axis=0)) / np.where(
        data_range < CONSTANT_RANGE_TOLERANCE, np.inf, data_range
    )


def add_intercept(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x), x.dtype)])


def split_contiguous_blocks(n_rows: int, n_blocks: int) -> list[np.ndarray]:
    """Split row indices into contiguous blocks. The first (n_rows mod n_blocks) blocks get one extra row."""
    return np.array_split(np.arange(n_rows), n_blocks)
