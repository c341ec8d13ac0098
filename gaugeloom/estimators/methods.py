"""Registry of learning methods with their default hyperparameters and search grids."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from functools import cache, partial
from typing import Any, Literal, NamedTuple, get_args, get_origin, get_type_hints

import numpy as np

from gaugeloom.domain import DEFAULT_SEED
from gaugeloom.estimators.base import Estimator
from gaugeloom.estimators.hoeffding import HoeffdingTree, OnlineBagging
from gaugeloom.estimators.kernel_machines import (
    SupportVectorClassifier,
    SupportVectorRegression,
)
from gaugeloom.estimators.linear import (
    GaussianNaiveBayes,
    LeastSquares,
    Logistic,
    MultinomialNaiveBayes,
    PartialLeastSquares,
    Perceptron,
)
from gaugeloom.estimators.neighbors import NearestNeighbors
from gaugeloom.estimators.neural import NeuralNetwork
from gaugeloom.estimators.trees import GradientBoosting, Forest

Settings = Mapping[str, Any]
Grid = Mapping[str, Sequence]


class RegistryEntry(NamedTuple):
    make: partial
    grid: Grid = {}
    scaled: bool = False


_ENSEMBLE_SIZES = np.linspace(10, 200, 10).astype(int).tolist()
_DEPTHS = [2, 3, 5, 7, None]
_TREE_GRID = {"splitter": ["random", "best"], "max_depth": _DEPTHS}
_ENSEMBLE_GRID = {"max_depth": _DEPTHS, "n_trees": _ENSEMBLE_SIZES}
_HOEFFDING_GRID = {
    "grace_period": [10, 25, 50, 100, 200, 500],
    "binary_split": [True, False],
    "no_preprune": [True, False],
    "nb_threshold": list(range(6)),
}
_KNN = RegistryEntry(
    partial(NearestNeighbors), {"n_neighbors": [3, 5, 7, 13]}, scaled=True
)

# "reg" methods predict the daily level change; "cls" methods predict its class.
REGISTRY: dict[str, dict[str, RegistryEntry]] = {
    "reg": {
        "linear": RegistryEntry(partial(LeastSquares)),
        "pls": RegistryEntry(partial(PartialLeastSquares)),
        "knn": _KNN,
        "tree": RegistryEntry(partial(Forest), _TREE_GRID),
        "extra_tree": RegistryEntry(partial(Forest, splitter="random"), _TREE_GRID),
        "forest": RegistryEntry(
            partial(Forest, n_trees=10, bootstrap=True), _ENSEMBLE_GRID
        ),
        "boosting": RegistryEntry(partial(GradientBoosting), _ENSEMBLE_GRID),
        "svr": RegistryEntry(partial(SupportVectorRegression), scaled=True),
        "mlp": RegistryEntry(
            partial(NeuralNetwork), {"n_hidden": _ENSEMBLE_SIZES}, scaled=True
        ),
        "hoeffding": RegistryEntry(partial(HoeffdingTree), _HOEFFDING_GRID),
        "adaptive": RegistryEntry(
            partial(HoeffdingTree, adaptive=True), _HOEFFDING_GRID
        ),
        "bagging": RegistryEntry(partial(OnlineBagging)),
        "bagging:hoeffding": RegistryEntry(partial(OnlineBagging)),
        "bagging:adaptive": RegistryEntry(partial(OnlineBagging, adaptive=True)),
    },
    "cls": {
        "logistic": RegistryEntry(partial(Logistic)),
        "knn": _KNN,
        "gaussian_nb": RegistryEntry(partial(GaussianNaiveBayes)),
        "multinomial_nb": RegistryEntry(partial(MultinomialNaiveBayes), scaled=True),
        "tree": RegistryEntry(partial(Forest), _TREE_GRID),
        "extra_tree": RegistryEntry(
            partial(Forest, splitter="random", max_features="sqrt"), _TREE_GRID
        ),
        "forest": RegistryEntry(
            partial(Forest, n_trees=10, bootstrap=True, max_features="sqrt"),
            _ENSEMBLE_GRID,
        ),
        "svc": RegistryEntry(partial(SupportVectorClassifier), scaled=True),
        "perceptron": RegistryEntry(partial(Perceptron), scaled=True),
        "hoeffding": RegistryEntry(partial(HoeffdingTree), _HOEFFDING_GRID),
        "adaptive": RegistryEntry(
            partial(HoeffdingTree, adaptive=True), _HOEFFDING_GRID
        ),
    },
}
_QUICK_METHODS = {"linear", "pls", "knn", "logistic", "gaussian_nb", "multinomial_nb"}
# Numeric hyperparameters must be positive, except for these, which may also be zero.
_ZERO_ALLOWED_SETTINGS = {
    "seed",
    "nb_threshold",
    "tie_threshold",
    "epsilon",
    "penalty",
    "patience",
}
_UPPER_BOUNDS = {"split_confidence": 1}
# Valid `leaf_prediction` values for incremental trees.
_LEAF_RULES = {"reg": (None, "perceptron", "mean"), "cls": (None, "mc", "nb", "nba")}


@dataclass(frozen=True)
class Method:
    """A registered method with hyperparameter overrides. `grid` and `scaled` default to the registry values."""

    name: str
    ml_type: str = "reg"
    params: Settings = field(default_factory=dict)
    grid: Grid | None = None
    scaled: bool | None = None

    def __post_init__(self) -> None:
        entry = REGISTRY.get(self.ml_type, {}).get(self.name)
        if entry is None:
            raise ValueError(f"unknown {self.ml_type} method {self.name!r}")
        for option in ("grid", "scaled"):
            if getattr(self, option) is None:
                object.__setattr__(self, option, getattr(entry, option))
        setting_types = _get_setting_types(entry.make.func)
        if unknown := sorted({*self.params, *self.grid} - set(setting_types)):
            raise ValueError(
                f"{self.name} has no settings {unknown}; it has {sorted(setting_types)}"
            )
        for name, values in self.grid.items():
            if (
                isinstance(values, str)
                or not isinstance(values, Sequence)
                or not values
            ):
                raise ValueError(
                    f"the grid of {self.name} needs a list of values for {name}, not {values!r}"
                )
        grid_items = [
            (name, value) for name, values in self.grid.items() for value in values
        ]
        for name, value in [*self.params.items(), *grid_items]:
            if not (
                _matches_type(value, setting_types[name])
                and self._is_in_range(name, value)
            ):
                raise ValueError(f"{name} of {self.name} cannot be {value!r}")

    def _is_in_range(self, name: str, value: Any) -> bool:
        if type(value) in (int, float):
            return (
                0 < value < _UPPER_BOUNDS.get(name, math.inf)
                or value == 0
                and name in _ZERO_ALLOWED_SETTINGS
            )
        return name != "leaf_prediction" or value in _LEAF_RULES[self.ml_type]

    @property
    def is_costly(self) -> bool:
        """Whether a single fit is expensive enough to justify a separate task."""
        return self.name not in _QUICK_METHODS

    def factory(self, seed: int = DEFAULT_SEED) -> Callable[..., Estimator]:
        """Return a factory for unfitted estimators. Its keyword arguments override the method's hyperparameters."""
        settings = {"classify": self.ml_type == "cls", "seed": seed, **self.params}
        return partial(REGISTRY[self.ml_type][self.name].make, **settings)

    def candidates(
        self, n_candidates: int | None = None, seed: int = DEFAULT_SEED
    ) -> list[dict[str, Any]]:
        """Return all hyperparameter combinations, or `n_candidates` sampled without replacement, in grid order."""
        combinations = [
            dict(zip(self.grid, values))
            for values in itertools.product(*self.grid.values())
        ]
        sampled_indices = np.random.default_rng(seed).permutation(len(combinations))[
            :n_candidates
        ]
        return [combinations[idx] for idx in sorted(sampled_indices)]


@cache
def _get_setting_types(estimator: type[Estimator]) -> dict[str, Any]:
    """Return the type annotation of each user-configurable hyperparameter."""
    hints = get_type_hints(estimator)
    return {
        setting.name: hints[setting.name]
        for setting in fields(estimator)
        if setting.name != "classify"
    }


def _matches_type(value: Any, expected_type: Any) -> bool:
    """Check a value against a type annotation. An int is accepted as a float, but a bool is not a valid number."""
    if get_origin(expected_type) is Literal:
        return value in get_args(expected_type)
    if member_types := get_args(expected_type):
        return any(_matches_type(value, member_type) for member_type in member_types)
    return type(value) is expected_type or expected_type is float and type(value) is int


def format_method_label(name: str, occurrence: int) -> str:
    """Return the method label used in results, adding a suffix after the first occurrence (e.g. knn#2)."""
    return name if occurrence == 1 else f"{name}#{occurrence}"


def parse_method_name(label: str) -> str:
    return label.partition("#")[0]
