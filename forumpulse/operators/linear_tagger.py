"""A tagger that scores each tag with a linear model over one token's word vector."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
from pyspark import cloudpickle

# Ship the class with the function that uses it, so Python workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class LinearTagger:
    """Gives each token the tag with the greatest bias + weights * vector; ties go to the first tag by code point.

    ``models`` maps each tag to (bias, weights).  Missing values count as 0.
    """

    def __init__(self, models: dict[str, tuple[float | None, Sequence[float | None] | None]]):
        self.tags = sorted(models)
        self.bias = np.array([models[tag][0] or 0.0 for tag in self.tags])
        width = max((len(weights or []) for _, weights in models.values()), default=0)
        self.weights = np.zeros((len(self.tags), width))
        for row, tag in zip(self.weights, self.tags):
            given = models[tag][1] or []
            row[:len(given)] = [value or 0.0 for value in given]

    def __call__(self, tokens: Sequence[str], vectors: np.ndarray) -> list[str]:
        if not len(tokens):
            return []
        width = min(vectors.shape[1], self.weights.shape[1])
        known = np.nan_to_num(vectors[:, :width].astype(float))
        best = (known @ self.weights[:, :width].T + self.bias).argmax(axis=1)
        return [self.tags[i] for i in best]
