"""Connected components of a link table, and of the links found inside one task."""

from __future__ import annotations

import numpy as np

from stardeck.operators.components import connected_components

__all__ = ["connected_components", "lowest_labels"]


def lowest_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` after joining the components that the links ``left``-``right`` connect.

    ``labels[i]`` is the position of the smallest known member of i's component.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
