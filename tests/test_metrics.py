"""Evaluation metrics on built score tables, against brute-force versions."""

from __future__ import annotations

import random

import pytest

from candlepath.operators import metrics as mt

# (label, p_up) pairs of a worked example.
PAIRS = [(1, 0.9), (1, 0.8), (0, 0.8), (1, 0.5), (0, 0.3), (0, 0.1)]


def _scored(spark, pairs):
    rows = [(i, lab, p, 1 if p > 0.5 else 0) for i, (lab, p) in enumerate(pairs)]
    return spark.createDataFrame(rows, "id BIGINT, label INT, p_up DOUBLE, prediction INT")


def test_counting_metrics_of_worked_example(spark):
    df = _scored(spark, PAIRS)
    acc = mt.accuracy(df).collect()[0]
    assert acc.rows == 6 and acc.accuracy == pytest.approx(2 / 3)
    cells = {(r.label, r.prediction): r["count"] for r in mt.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 2, (0, 1): 1, (1, 0): 1, (1, 1): 2}
    for r in mt.classification_report(df).collect():
        assert (r.precision, r.recall, r.f1) == pytest.approx((2 / 3, 2 / 3, 2 / 3))
    assert mt.roc_auc(df).collect()[0].auc == pytest.approx(5 / 6)


def test_confusion_matrix_shows_only_observed_classes(spark):
    df = _scored(spark, [(1, 0.9), (1, 0.7)])
    cells = {(r.label, r.prediction): r["count"] for r in mt.confusion_matrix(df).collect()}
    assert cells == {(1, 1): 2}
    report = {r.row: r for r in mt.classification_report(df).collect()}
    assert report["0"].precision == 0.0 and report["0"].support == 0


def _brute_roc(pairs):
    scores = sorted({p for _, p in pairs}, reverse=True)
    P = sum(1 for lab, _ in pairs if lab == 1)
    N = len(pairs) - P
    fps, tps = [], []
    for s in scores:
        fps.append(sum(1 for lab, p in pairs if p >= s and lab == 0))
        tps.append(sum(1 for lab, p in pairs if p >= s and lab == 1))
    keep = [0] + [i for i in range(1, len(scores) - 1)
                  if fps[i + 1] - 2 * fps[i] + fps[i - 1] != 0 or tps[i + 1] - 2 * tps[i] + tps[i - 1] != 0]
    keep += [len(scores) - 1] if len(scores) > 1 else []
    pts = [(float("inf"), 0.0, 0.0)] + [(scores[i], fps[i] / N, tps[i] / P) for i in keep]
    auc = sum((1.0 if a > b else 0.5 if a == b else 0.0)
              for la, a in pairs if la == 1 for lb, b in pairs if lb == 0) / (P * N)
    return pts, auc


@pytest.mark.parametrize("buckets", [1, 3, 64])
def test_roc_matches_brute_force_across_bucket_edges(spark, buckets):
    rng = random.Random(7)
    pairs = [(rng.randint(0, 1), rng.randint(0, 40) / 40) for _ in range(300)]
    pts, auc = _brute_roc(pairs)
    df = _scored(spark, pairs)
    got = sorted(mt.roc_curve(df, buckets=buckets).collect(), key=lambda r: r.point)
    assert [r.point for r in got] == list(range(len(pts)))
    for r, (t, fpr, tpr) in zip(got, pts):
        assert (r.threshold, r.fpr, r.tpr) == pytest.approx((t, fpr, tpr))
    assert mt.roc_auc(df, buckets=buckets).collect()[0].auc == pytest.approx(auc)
    assert abs(mt.roc_auc_binned(df).collect()[0].auc - auc) <= 0.01


def test_auc_is_null_without_both_classes(spark):
    df = _scored(spark, [(1, 0.2), (1, 0.4)])
    assert mt.roc_auc(df).collect()[0].auc is None
    assert mt.roc_auc_binned(df).collect()[0].auc is None


def test_percentages_round_before_formatting(spark):
    df = _scored(spark, [(1, 0.5), (0, 0.12345), (1, 0.99999)])
    got = {r.id: (r.verdict, r.up_pct, r.down_pct) for r in mt.forecast_report(df, ["id"]).collect()}
    assert got[0] == ("down", "50.00%", "50.00%")
    # Half up on the shortest decimal form of the double: 87.655 gives 87.66.
    assert got[1] == ("down", "12.35%", "87.66%")
    assert got[2] == ("up", "100.00%", "0.00%")


def test_top_features_ties_by_name(spark):
    imp = spark.createDataFrame([("b", 0.3), ("a", 0.3), ("c", 0.4), ("B", 0.3)], "feature STRING, importance DOUBLE")
    got = [(r.rank, r.feature) for r in mt.top_features(imp, k=3).collect()]
    assert got == [(1, "c"), (2, "B"), (3, "a")]
