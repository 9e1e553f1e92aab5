"""Days on which a category's daily revenue moved lastingly to a new level."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import line_revenue
from orderlens.model import ShopTables
from orderlens.operators.relations import product_lines, with_single_row

_SHIFTS = "category string, shift_day date, level_before double, level_after double"


def find_shifts(values: np.ndarray, chance: float = 1e-5, least_days: int = 28) -> list[int]:
    """Where a series moves to a new level, by Pettitt's test on each part in turn.

    The test compares ranks, so a single extreme day weighs no more than any
    other.  ``chance`` is how often it may find a shift in a steady series; a
    level lasts ``least_days`` at least.
    """
    found, parts = [], [(0, len(values))]
    while parts:
        first, last = parts.pop()
        size = last - first
        if size < 2 * least_days:
            continue
        ranks = pd.Series(values[first:last]).rank().to_numpy()
        # How much more often a later value is larger than an earlier one, for a split after each value.
        after = np.arange(1, size + 1)
        balance = np.abs(2 * np.cumsum(ranks) - after * (size + 1))[least_days - 1 : size - least_days]
        if 2 * math.exp(-6.0 * float(balance.max()) ** 2 / (size**3 + size**2)) < chance:
            # The split itself is where the two sides differ most for their sizes.
            spread = np.sqrt(after * (size - after))[least_days - 1 : size - least_days]
            split = first + int(np.argmax(balance / spread)) + least_days
            found.append(split)
            parts += [(first, split), (split, last)]
    return sorted(found)


def revenue_level_shifts(t: ShopTables) -> DataFrame:
    """One row per lasting shift of a category's daily delivered revenue, with the mean levels before and after.

    The series covers every day from the shop's first to its last delivered
    sale, with 0 where nothing was sold.  Spark adds up the days; a task then
    looks at one category's days, of which there is one row each.
    """
    sold = product_lines(t).where(F.col("order_date").isNotNull()).groupBy("category", "order_date")
    sold = sold.agg(F.coalesce(F.sum(line_revenue()), F.lit(0)).cast("double").alias("revenue"))
    days = with_single_row(sold, sold.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")))

    def shifts(days: pd.DataFrame) -> pd.DataFrame:
        span = pd.date_range(days["first"].iloc[0], days["last"].iloc[0])
        series = pd.Series(days["revenue"].to_numpy(), pd.to_datetime(days["order_date"])).reindex(span, fill_value=0.0).to_numpy()
        edges = [0, *find_shifts(series), len(series)]
        levels = [float(series[a:b].mean()) for a, b in zip(edges, edges[1:], strict=False)]
        return pd.DataFrame(
            {
                "category": pd.Series([days["category"].iloc[0]] * (len(edges) - 2), dtype=object),
                "shift_day": pd.Series([span[e].date() for e in edges[1:-1]], dtype=object),
                "level_before": levels[:-1],
                "level_after": levels[1:],
            }
        )

    return days.groupBy("category").applyInPandas(shifts, _SHIFTS)
