"""Eras against every possible split, strengths against the equations they solve; histories made up for the test."""

import datetime as dt
import math
from itertools import combinations

import pytest

from standings.operators.eras import performance_eras
from standings.operators.ratings import team_strengths
from standings.plans import comparisons

HISTORIES = {
    1: [0.1, 0.12, 0.11, 0.5, 0.52, 0.49, 0.1, 0.09],
    2: [0.2],
    3: [0.25] * 6,
    4: [0.0, 1.0],
    5: [0.1, 0.1, 0.9, 0.9, 0.1, 0.1, 0.9, 0.9, 0.9],
    None: [0.3, 0.31, 0.3, 0.05, 0.05, 0.06, 0.05],
}


def cheapest(values):
    """Borders of the best split, by trying them all."""
    n = len(values)
    v = sum((b - a) ** 2 for a, b in zip(values, values[1:])) / max(2 * (n - 1), 1)
    found = []
    for count in range(n):
        for cuts in combinations(range(1, n), count):
            runs = [values[a:b] for a, b in zip((0, *cuts), (*cuts, n))]
            spread = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs)
            found.append((round(spread + 3 * math.log(n) * v * len(runs), 12), len(runs), cuts))
    return (0, *min(found)[2], n)


def test_eras_are_the_cheapest_split(spark):
    month = lambda k: dt.date(2000 + k // 6, 1 + 2 * (k % 6), 1)  # every other month
    rows = [(team, month(k), share) for team, shares in HISTORIES.items() for k, share in enumerate(shares)]
    shares = spark.createDataFrame([*rows, (1, dt.date(1999, 1, 1), None), (6, month(0), None)], "constructor_id long, m date, share double")
    got = {}
    for r in performance_eras(shares).orderBy("era").collect():
        got.setdefault(r.constructor_id, []).append((r.era, r.first_m, r.last_m, r.months, round(r.mean_share, 9)))
    want = {}
    for team, values in HISTORIES.items():
        borders = cheapest(values)
        want[team] = [(k + 1, month(a), month(b - 1), b - a, round(sum(values[a:b]) / (b - a), 9)) for k, (a, b) in enumerate(zip(borders, borders[1:]))]
    assert got == want
    assert len(got[1]) > 1 and len(got[3]) == 1
    assert performance_eras(shares.limit(0)).count() == 0


def residual(rated, pairs):
    """The largest difference between a team's expected and actual wins."""
    strength = {r.constructor_id: r.strength for r in rated}
    expected = {team: s / (s + 1) for team, s in strength.items()}
    for p in pairs:
        a, b = strength[p.team_a], strength[p.team_b]
        expected[p.team_a] += p.meetings * a / (a + b)
        expected[p.team_b] += p.meetings * b / (a + b)
    return max(abs(expected[r.constructor_id] - r.wins - 0.5) for r in rated)


def test_strengths_explain_all_wins(spark):
    # Teams 1 to 3 met each other; 8 and 9 met nobody else, and 8 never lost.
    rows = [(1, 2, 10, 7, 2, 1), (1, 3, 4, 1, 3, 0), (2, 3, 6, 3, 3, 0), (8, 9, 5, 5, 0, 0)]
    pairs = spark.createDataFrame(rows, "team_a long, team_b long, meetings long, wins_a long, wins_b long, draws long")
    rated = team_strengths(pairs).collect()
    assert {r.constructor_id: (r.meetings, r.wins) for r in rated} == {1: (14, 8.5), 2: (16, 5.5), 3: (10, 6.0), 8: (5, 5.0), 9: (5, 0.0)}
    assert residual(rated, pairs.collect()) < 1e-6
    assert team_strengths(pairs.limit(0)).count() == 0


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_ratings_of_all_teams(spark, data_dir, dataset):
    folder = f"{data_dir}/{dataset}"
    rated = comparisons.team_strength_ratings(spark, folder).collect()
    pairs = comparisons.head_to_head(spark, folder).collect()
    assert len(rated) == len({p.team_a for p in pairs} | {p.team_b for p in pairs})
    assert residual(rated, pairs) < 1e-6
    assert sum(r.strength / (r.strength + 1) for r in rated) == pytest.approx(len(rated) / 2, abs=1e-6)
