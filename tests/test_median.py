import random

import numpy as np
import pytest

from receiptlens.operators.median import amount_stats


def exact(values):
    vals = [v for v in values if v is not None]
    if not vals:
        return None, None
    return float(np.mean(vals)), float(np.median(vals))


@pytest.mark.parametrize("slices", [0, 1, 16, 400])
def test_grouped_median_matches_numpy(spark, slices):
    rnd = random.Random(3)
    data = []
    for i in range(3000):
        g = rnd.choice(["a", "a", "a", "b", "c", None])  # 'a' is a hot group, NULL is a group
        v = rnd.choice([None, 1.0, 1.0, 2.5]) if g == "c" else (None if rnd.random() < 0.05 else round(rnd.gauss(20, 40), 2))
        data.append((g, v))
    data.append(("empty", None))
    df = spark.createDataFrame(data, "g string, v double")
    got = {r["g"]: r for r in amount_stats(df, "v", ["g"], slices_per_e=slices).collect()}
    for g in {d[0] for d in data}:
        vals = [d[1] for d in data if d[0] == g]
        mean, med = exact(vals)
        r = got[g]
        assert r["rows"] == len(vals) and r["amounts"] == sum(v is not None for v in vals)
        if mean is None:
            assert r["avg"] is None and r["median"] is None
        else:
            assert r["avg"] == pytest.approx(mean) and r["median"] == pytest.approx(med)


def test_global_median_even_and_empty(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (10.0,), (20.0,)], "v double")
    r = amount_stats(df, "v", slices_per_e=3).collect()[0]
    assert r["median"] == 6.0 and r["avg"] == 8.25
    empty = spark.createDataFrame([], "v double")
    r = amount_stats(empty, "v").collect()[0]
    assert (r["rows"], r["amounts"], r["avg"], r["median"]) == (0, 0, None, None)
