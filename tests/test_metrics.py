"""Confusion counts, reports and log loss on a small made-up scored table."""

import math

from revlens.constants import AD_CLASSES, SCORE_CUTOFFS
from revlens.operators.metrics import cutoff_sweep

ROWS = [(0.6, 0.9), (0.6, 0.4), (0.6, 0.35), (0.6, 0.55), (0.6, 0.15), (0.2, 0.45), (0.2, 0.2),
        (0.1, 0.05)]


def test_cutoff_sweep(spark):
    df = spark.createDataFrame(ROWS, "target double, score double")
    rep = cutoff_sweep(df, "target", "score", SCORE_CUTOFFS, 0.6, AD_CLASSES).collect()
    acc = {r.cutoff: r.accuracy for r in rep}
    assert acc == {0.1: 0.75, 0.2: 0.625, 0.3: 0.75, 0.4: 0.625, 0.5: 0.625}
    at = {r.report_row: r for r in rep if r.cutoff == 0.4}
    want = {"Fake": (0.5, 0.666667, 0.571429, 3), "Real": (0.75, 0.6, 0.666667, 5),
            "micro": (0.625, 0.625, 0.625, 8), "macro": (0.625, 0.633333, 0.619048, 8),
            "weighted": (0.65625, 0.625, 0.630952, 8)}
    for name, (p, r, f, s) in want.items():
        row = at[name]
        assert math.isclose(row.precision, p, abs_tol=1e-6)
        assert math.isclose(row.recall, r, abs_tol=1e-6)
        assert math.isclose(row.f1, f, abs_tol=1e-6)
        assert row.support == s
    assert all(math.isclose(r.constant_baseline, 0.625) for r in rep)
    assert all(math.isclose(r.log_loss, 0.738257, abs_tol=1e-6) for r in rep)
    recall = [at_c.recall for at_c in sorted((r for r in rep if r.report_row == "Real"),
                                             key=lambda r: r.cutoff)]
    assert recall == sorted(recall, reverse=True)


def test_zero_denominator_gives_zero(spark):
    df = spark.createDataFrame([(0.6, 0.9), (0.6, 0.8)], "target double, score double")
    rep = {r.report_row: r for r in cutoff_sweep(df, "target", "score", [0.5], 0.6, AD_CLASSES).collect()}
    assert rep["Fake"].precision == 0.0 and rep["Fake"].recall == 0.0 and rep["Fake"].f1 == 0.0
