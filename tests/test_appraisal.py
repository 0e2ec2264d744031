import random
from statistics import median

from quarry.plans.appraisal import appraise


def test_equal_areas_and_single_listings(spark):
    """Made-up listings: one location with most rows and few areas, and one listing alone."""
    rng = random.Random(3)
    rows = [(i, 1, 2.0, float(rng.choice([500, 510, 520, 900])), rng.uniform(1, 9), 1000.0) for i in range(300)]
    rows += [(300 + i, 2, 1.0, 100.0 * i, 5.0 + i, 10.0) for i in range(4)] + [(400, 3, 1.0, 70.0, 2.0, 140.0)]
    table = spark.createDataFrame(rows, "ID long, location long, size double, total_sqft double, price_per_sqft double, total_price double")
    got = {r.ID: r for r in appraise(table).collect()}
    assert len(got) == len(rows)
    for i, location, size, area, _, total in rows:
        near = sorted((abs(r[3] - area), r[0], r[4]) for r in rows if r[1:3] == (location, size) and r[0] != i)[:5]
        assert got[i].comparables == len(near)
        fair = median(p for _, _, p in near) * area if near else None
        assert got[i].fair_price == fair or abs(got[i].fair_price - fair) < 1e-6
        assert (got[i].ratio is None) == (not fair) and (not fair or abs(got[i].ratio - total / fair) < 1e-9)
