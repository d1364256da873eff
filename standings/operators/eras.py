"""Eras of steady performance: where a team became lastingly stronger or weaker."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame

ERA_SCHEMA = "constructor_id bigint, era int, first_m date, last_m date, months bigint, mean_share double"


def _era_finder(penalty: float):
    """The split of one team's history, built as a closure so workers need only pandas to run it."""

    def split(values) -> list[int]:
        """Where each era of ``values`` begins, and their number at the end, at the lowest cost.

        The best split of what follows each position is found from the back. Costs that differ
        by rounding only count as equal; then fewer eras win, then earlier borders.
        """
        import numpy as np

        n = len(values)
        steps = np.diff(values)
        price = penalty * np.log(n) * (steps @ steps) / max(2 * len(steps), 1)
        centred = values - values.mean()
        sums, squares = (np.concatenate(([0.0], np.cumsum(v))) for v in (centred, centred * centred))
        rounding = 1e-12 * (squares[-1] + price)
        cost, eras, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
        for start in range(n - 1, -1, -1):
            ends = np.arange(start + 1, n + 1)
            total = sums[ends] - sums[start]
            spread = np.maximum(squares[ends] - squares[start] - total * total / (ends - start), 0.0)
            costs = spread + price + cost[ends]
            equal = ends[costs <= costs.min() + rounding]
            following[start] = equal[np.argmin(eras[equal])]
            cost[start], eras[start] = costs[following[start] - start - 1], eras[following[start]] + 1
        borders = [0]
        while borders[-1] < n:
            borders.append(int(following[borders[-1]]))
        return borders

    def eras_of_team(history: pd.DataFrame) -> pd.DataFrame:
        history = history.sort_values(["m", "share"])
        months, shares = history["m"].tolist(), history["share"].to_numpy(dtype=float)
        borders = split(shares)
        team = history["constructor_id"].iloc[0]
        rows = [(k + 1, months[a], months[b - 1], b - a, shares[a:b].mean()) for k, (a, b) in enumerate(zip(borders, borders[1:]))]
        found = pd.DataFrame(rows, columns=["era", "first_m", "last_m", "months", "mean_share"])
        found.insert(0, "constructor_id", pd.array([None if pd.isna(team) else int(team)] * len(rows), dtype="Int64"))
        return found

    return eras_of_team


def performance_eras(shares: DataFrame, penalty: float = 3.0) -> DataFrame:
    """Split each team's monthly shares into eras, in the way that costs least.

    ``shares`` has constructor_id, m and share; rows without a share don't count, and a NULL id
    is a team of its own. The cost of a split is the sum of squared differences from each era's
    mean, plus ``penalty`` * ln(months) * v for each era, where v is half the mean squared
    difference between neighbouring shares. So a team whose results vary much from month to month
    needs a larger change for a new era. One task holds one team's months, which the calendar bounds.
    """
    rows = shares.where("share is not null").select("constructor_id", "m", "share")
    return rows.groupBy("constructor_id").applyInPandas(_era_finder(penalty), ERA_SCHEMA)
