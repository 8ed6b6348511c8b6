"""How far averages may be chance: bootstrap ranges of a report's groups."""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DRAWS = 4_000
CHUNK = 250  # draws held at once
LOW, HIGH = 0.025, 0.975


def average_range(values: np.ndarray, counts: np.ndarray, seed: int) -> tuple[float, float, float]:
    """(average, low, high) of values that occur ``counts`` times, from as many draws with replacement, repeated."""
    total, draw = int(counts.sum()), np.random.default_rng(seed)
    average = float(counts @ values / total)
    means = np.concatenate([draw.multinomial(total, counts / total, CHUNK) @ values / total for _ in range(DRAWS // CHUNK)])
    low, high = np.quantile(means, [LOW, HIGH])
    return average, min(float(low), average), max(float(high), average)


def sentiment_ranges(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The confidence averages of ``report.sentiment_aggregate`` with 95 % ranges, and the number of posts behind them.

    Equal values of a group are counted first, so its draws depend on how many
    different confidences it has, not on its posts.  The draws are seeded by
    the group's keys, so the same rows give the same ranges in any order.
    """
    labels = ("positive", "negative")
    value = {label: F.when(F.col("sentiment") == label, F.col("confidence")).otherwise(0.0).alias(label) for label in labels}
    counted = rows.select(*keys, *value.values()).groupBy(*keys, *labels).agg(F.count("*").alias("posts"))

    def ranges(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group, found = group.sort_values(list(labels)), {}
        for label in labels:
            found |= zip((f"{label}_confidence_avg", f"{label}_low", f"{label}_high"),
                         average_range(group[label].to_numpy(), group["posts"].to_numpy(), crc32(repr((label, *key)).encode())))
        return pd.DataFrame([{**dict(zip(keys, key)), "posts": group["posts"].sum(), **found}])

    columns = ", ".join(f"{label}_confidence_avg double, {label}_low double, {label}_high double" for label in labels)
    return counted.groupBy(*keys).applyInPandas(ranges, f"{', '.join(f'{key} string' for key in keys)}, posts long, {columns}")
