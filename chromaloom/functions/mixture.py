"""Three-component Gaussian mixture model fitted to a histogram of log fragment lengths."""

from __future__ import annotations

import numpy as np
import pandas as pd

COMPONENT_FIELDS = (
    "component int, n_fragments bigint, weight double, log_mean double, log_sd double, "
    "mean_loglik double"
)

_MIN_SD = 0.02
_MIN_GAIN = 1e-6


def fit_length_mixture(histogram: pd.DataFrame, min_per_class: int) -> pd.DataFrame:
    """Fit the mixture by expectation-maximisation, initialised from each row's `fixed_class`.

    Returns no rows if any class has fewer than `min_per_class` fragments.
    """
    x = np.log(histogram["fragment_length"].to_numpy(float))
    counts = histogram["n_fragments"].to_numpy(float)
    soft_counts = (
        histogram["fixed_class"].to_numpy() == np.arange(3)[:, None]
    ) * counts
    if soft_counts.sum(axis=1).min() < min_per_class:
        return pd.DataFrame(
            columns=[field.split()[0] for field in COMPONENT_FIELDS.split(", ")]
        )

    loglik, gain = -np.inf, np.inf
    while gain >= _MIN_GAIN:
        component_counts = soft_counts.sum(axis=1, keepdims=True)
        mean = (soft_counts * x).sum(axis=1, keepdims=True) / component_counts
        sd = np.sqrt(
            (soft_counts * (x - mean) ** 2).sum(axis=1, keepdims=True)
            / component_counts
        ).clip(_MIN_SD)
        weight = component_counts / component_counts.sum()
        log_joint = (
            np.log(weight / (sd * np.sqrt(2 * np.pi))) - ((x - mean) / sd) ** 2 / 2
        )
        log_density = np.logaddexp.reduce(log_joint, axis=0)
        soft_counts = np.exp(log_joint - log_density) * counts
        previous_loglik = loglik
        loglik = np.average(log_density, weights=counts)
        gain = loglik - previous_loglik

    components = pd.DataFrame(
        {"weight": weight[:, 0], "log_mean": mean[:, 0], "log_sd": sd[:, 0]}
    )
    return components.sort_values("log_mean").assign(
        component=[1, 2, 3],
        n_fragments=histogram["n_fragments"].sum(),
        mean_loglik=loglik,
    )
