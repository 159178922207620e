"""Exact quantiles equal numpy's linear interpolation, on both the small-group
path and the sketch-bracket path, including a value repeated many times."""

import numpy as np

from loanbook.operators.stats import exact_quantiles


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(50, 10, 3000).round(2), np.full(2000, 7.0), rng.integers(0, 9, 500)])
    groups = rng.integers(0, 3, len(values))
    rows = [(int(g), float(v)) for g, v in zip(groups, values)] + [(7, 1.0), (7, 4.0), (8, 2.5), (9, None)]
    df = spark.createDataFrame(rows, "g int, v double")
    probs = [0.25, 0.5, 0.75]
    got = {r.g: (r.n, r.q0, r.q1, r.q2) for r in exact_quantiles(df, ["g"], "v", probs, accuracy=50).collect()}
    for g in set(r[0] for r in rows):
        vals = [v for k, v in rows if k == g and v is not None]
        if not vals:
            assert g not in got
            continue
        n, *qs = got[g]
        assert n == len(vals)
        assert np.allclose(qs, np.percentile(vals, [25, 50, 75]), rtol=0, atol=1e-9)
    total = exact_quantiles(df, [], "v", probs, accuracy=50).first()
    allv = [v for _, v in rows if v is not None]
    assert np.allclose(list(total)[1:], np.percentile(allv, [25, 50, 75]), rtol=0, atol=1e-9)
