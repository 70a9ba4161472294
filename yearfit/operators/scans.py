"""Multi-pass model fitting in which several fits can share each scan.

Each fit is a generator. It yields a function that summarises a batch of features and labels, receives the sum
of those summaries over its rows, and finally returns the fitted model.
"""

from collections.abc import Callable, Generator, Hashable, Mapping
from typing import Any

import numpy as np
from pyspark.sql import DataFrame

from yearfit.operators.blocks import sum_blocks

FitSteps = Generator[Callable[[np.ndarray, np.ndarray], Any], Any, Any]


def run_fit_steps(df: DataFrame, steps: FitSteps) -> Any:
    """Run one fit on labelled rows and return the model."""
    total = None
    try:
        while True:
            total = sum_blocks(df.select("features", "label"), steps.send(total))
    except StopIteration as stop:
        return stop.value


def run_fits_with_shared_scans(
    folds_df: DataFrame, fits: Mapping[tuple[int, Hashable], FitSteps]
) -> dict:
    """Run fits on ``fold, features, label`` rows, each holding out the fold given by the first element of its key.

    This takes as many scans as the longest fit. If a fit raises ``ValueError`` or ``ArithmeticError``,
    the exception is returned as its result.
    """
    results, totals = {}, {}
    while True:
        summarizers = {}
        for key in fits.keys() - results.keys():
            try:
                summarizers[key] = fits[key].send(totals.get(key))
            except StopIteration as stop:
                results[key] = stop.value
            except (ValueError, ArithmeticError) as error:
                results[key] = error
        if not summarizers:
            return results
        totals = sum_blocks(folds_df, _combine_summarizers(summarizers)) or {}


def _combine_summarizers(summarizers: dict) -> Callable[..., dict]:
    def summarize(folds: np.ndarray, features: np.ndarray, labels: np.ndarray) -> dict:
        train_masks = ((key, folds != key[0]) for key in summarizers)
        return {
            key: summarizers[key](features[mask], labels[mask])
            for key, mask in train_masks
            if mask.any()
        }

    return summarize
