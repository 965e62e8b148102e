"""Long-run plan shares of a small Markov chain, for ``applyInPandas``.

This module is shipped to Python workers by value, so a grouped-map task can
run it even where the package is not installed on the executors.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATIONARY_SCHEMA = "platform string, plan string, share double"


def long_run_share(group: pd.DataFrame) -> pd.DataFrame:
    """Cesaro limit of s0 * M^t for one platform's plan-transition counts.

    The limit equals that of the lazy chain ((I + M) / 2)^t, which converges
    even for periodic chains; 48 squarings reach t = 2^48, renormalising the
    rows after each so rounding errors cannot grow.
    """
    plans = sorted(set(group["from_plan"]) | set(group["to_plan"]))
    index = {p: i for i, p in enumerate(plans)}
    counts = np.zeros((len(plans), len(plans)))
    for f, t, c in zip(group["from_plan"], group["to_plan"], group["n"], strict=True):
        counts[index[f], index[t]] += c
    out_rows = counts.sum(axis=1)
    start = out_rows / out_rows.sum() if out_rows.sum() > 0 else np.zeros(len(plans))
    matrix = np.eye(len(plans))
    moving = out_rows > 0
    matrix[moving] = counts[moving] / out_rows[moving, None]
    lazy = (np.eye(len(plans)) + matrix) / 2
    for _ in range(48):
        lazy = lazy @ lazy
        lazy /= lazy.sum(axis=1, keepdims=True)
    share = start @ lazy
    return pd.DataFrame({"platform": group["platform"].iloc[0], "plan": plans, "share": share})
