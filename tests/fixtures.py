"""Small raw tables made up for the tests, with known standings, written as CSV."""

import os

RACES_CSV = """raceId,venue,date
1,"Northfield, East",2021-03-07
2,Lakeside,2021-03-28
3,Hilltop,2021-04-18
4,Harbour,2021-05-09
5,Ridge,2021-07-04
6,Dunes,2022-01-16
"""

CONSTRUCTORS_CSV = """constructorId,constructorRef,name
10,alder,Alder
20,birch,Birch
30,cedar,Cedar
"""

RESULTS_CSV = """raceId,constructorId,points
1,10,10
2,10,15
3,10,50
4,10,0
5,10,8
6,10,4
1,20,25
3,20,\\N
4,20,6
5,20,-3
1,30,0.5
3,30,dnf
3,40,50
"""

# (constructor_id, constructor_name, m, points_m, mom_growth) expected in gold.
EXPECTED_GOLD = [
    (10, "Alder", "2021-03-01", 25.0, None),
    (10, "Alder", "2021-04-01", 50.0, 1.0),
    (10, "Alder", "2021-05-01", 0.0, -1.0),
    (10, "Alder", "2021-07-01", 8.0, None),
    (10, "Alder", "2022-01-01", 4.0, -0.5),
    (20, "Birch", "2021-03-01", 25.0, None),
    (20, "Birch", "2021-04-01", None, None),
    (20, "Birch", "2021-05-01", 6.0, None),
    (20, "Birch", "2021-07-01", None, None),
    (30, "Cedar", "2021-03-01", 0.5, None),
    (30, "Cedar", "2021-04-01", None, None),
    (40, None, "2021-04-01", 50.0, None),
]


def write_raw_csv(folder, races=RACES_CSV, constructors=CONSTRUCTORS_CSV, results=RESULTS_CSV):
    """Write the three raw CSV files into ``folder`` and return it."""
    for name, text in (("races", races), ("constructors", constructors), ("constructor_results", results)):
        with open(os.path.join(folder, f"{name}.csv"), "w", encoding="utf-8") as fh:
            fh.write(text)
    return folder
