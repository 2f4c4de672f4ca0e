"""Evaluation of scored rows: accuracy, confusion counts, class report, ROC.

Every metric takes a table with a 0/1 ``label``, a 0/1 ``prediction`` and a
score ``p_up``.  Counting metrics are one aggregate pass.  The ROC curve
needs running totals over scores in descending order; instead of one
global window (which would put every distinct score in one task) the
distinct scores are cut into quantile buckets, totals run within each
bucket, and per-bucket offsets from a table of one row per bucket are added.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROC_BUCKETS = 64
AUC_BINS = 1000


def accuracy(scored: DataFrame) -> DataFrame:
    """rows and the share of rows whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
    )


def _pair_counts(scored: DataFrame) -> DataFrame:
    lab, pred = F.col("label"), F.col("prediction")
    aggs = [F.count_if((lab == a) & (pred == p)).alias(f"n{a}{p}") for a in (0, 1) for p in (0, 1)]
    aggs += [F.max(((lab == c) | (pred == c)).cast("int")).alias(f"seen{c}") for c in (0, 1)]
    return scored.agg(*aggs)


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count per (label, prediction) over the observed classes, zero cells included."""
    counts = _pair_counts(scored)
    cells = [
        F.struct(F.lit(a).alias("label"), F.lit(p).alias("prediction"), F.col(f"n{a}{p}").alias("count"),
                 ((F.col(f"seen{a}") == 1) & (F.col(f"seen{p}") == 1)).alias("observed"))
        for a in (0, 1) for p in (0, 1)
    ]
    out = counts.select(F.inline(F.array(*cells)))
    return out.where("observed").select("label", "prediction", "count")


def _ratio(a: Column, b: Column) -> Column:
    """a / b, 0 when b is 0."""
    return F.when(b != 0, a / b).otherwise(F.lit(0.0))


def classification_report(scored: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted means."""
    c = _pair_counts(scored)
    n = {k: F.col(k).cast("double") for k in ("n00", "n01", "n10", "n11")}
    total = n["n00"] + n["n01"] + n["n10"] + n["n11"]
    rows = []
    per_class = {}
    for k in (0, 1):
        other = 1 - k
        tp = n[f"n{k}{k}"]
        predicted = tp + n[f"n{other}{k}"]
        actual = tp + n[f"n{k}{other}"]
        p = _ratio(tp, predicted)
        r = _ratio(tp, actual)
        f1 = _ratio(F.lit(2.0) * p * r, p + r)
        per_class[k] = (p, r, f1, actual)
        rows.append((F.lit(str(k)), p, r, f1, actual))
    acc = _ratio(n["n00"] + n["n11"], total)
    rows.append((F.lit("accuracy"), acc, acc, acc, total))
    macro = [(per_class[0][i] + per_class[1][i]) / F.lit(2.0) for i in range(3)]
    rows.append((F.lit("macro avg"), *macro, total))
    w0, w1 = per_class[0][3], per_class[1][3]
    weighted = [_ratio(per_class[0][i] * w0 + per_class[1][i] * w1, total) for i in range(3)]
    rows.append((F.lit("weighted avg"), *weighted, total))
    structs = [
        F.struct(name.alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                 s.cast("bigint").alias("support"))
        for name, p, r, f, s in rows
    ]
    return c.select(F.inline(F.array(*structs)))


def _score_counts(scored: DataFrame, score: str) -> DataFrame:
    """One row per distinct score: positives and negatives at exactly that score."""
    return scored.groupBy(F.col(score).alias("score")).agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"),
    )


def _bucketed(counts: DataFrame, buckets: int) -> DataFrame:
    """Adds ``bucket``: higher buckets hold higher scores; edges are approximate quantiles.

    The edges are ``buckets - 1`` numbers, so they are bounded whatever the
    number of distinct scores.
    """
    probs = [i / buckets for i in range(1, buckets)]
    edges = sorted(set(counts.approxQuantile("score", probs, 1.0 / (4 * buckets)))) if probs else []
    bucket = F.lit(0)
    for e in edges:
        bucket = bucket + F.when(F.col("score") >= F.lit(e), 1).otherwise(0)
    return counts.withColumn("bucket", bucket)


def _running_desc(df: DataFrame, cols: list[str]) -> DataFrame:
    """Inclusive running sums ``cum_{c}`` over score descending, bucket by bucket.

    Also adds ``next_{c}`` and ``prev_{c}``: the neighbouring distinct score's
    values, across bucket edges too, ``idx`` (0-based rank of the score),
    and the grand totals ``t_{c}`` and ``t_n``.
    """
    inner = Window.partitionBy("bucket").orderBy(F.desc("score"))
    inner_all = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    per_bucket = df.groupBy("bucket").agg(
        *[F.sum(c).alias(f"b_{c}") for c in cols],
        F.count(F.lit(1)).alias("b_n"),
        F.max_by(F.struct(*cols), F.col("score")).alias("b_first"),
        F.min_by(F.struct(*cols), F.col("score")).alias("b_last"),
    )
    # One row per bucket: a global window here is small and bounded.
    over = Window.orderBy(F.desc("bucket"))
    before = over.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    offsets = per_bucket.select(
        "bucket",
        *[F.coalesce(F.sum(f"b_{c}").over(before), F.lit(0)).alias(f"o_{c}") for c in cols],
        *[F.sum(f"b_{c}").over(everything).alias(f"t_{c}") for c in cols],
        F.coalesce(F.sum("b_n").over(before), F.lit(0)).alias("o_n"),
        F.sum("b_n").over(everything).alias("t_n"),
        F.lead("b_first").over(over).alias("after_first"),
        F.lag("b_last").over(over).alias("before_last"),
    )
    out = df.join(F.broadcast(offsets), "bucket")
    new = {"idx": F.col("o_n") + F.row_number().over(inner) - 1}
    for c in cols:
        new[f"cum_{c}"] = F.col(f"o_{c}") + F.sum(c).over(inner_all)
        new[f"next_{c}"] = F.coalesce(F.lead(c).over(inner), F.col(f"after_first.{c}"))
        new[f"prev_{c}"] = F.coalesce(F.lag(c).over(inner), F.col(f"before_last.{c}"))
    return out.withColumns(new)


def roc_curve(scored: DataFrame, score: str = "p_up", drop_intermediate: bool = True,
              buckets: int = ROC_BUCKETS) -> DataFrame:
    """(point, threshold, fpr, tpr): one point per distinct score, after a (0, 0) start.

    With ``drop_intermediate`` a point is dropped when it is collinear with
    its neighbours: the second differences of both running counts are 0.
    The first and last points always stay.
    """
    counts = _bucketed(_score_counts(scored, score), buckets)
    run = _running_desc(counts, ["pos", "neg"]).withColumnsRenamed({"t_pos": "P", "t_neg": "N"})
    last = F.col("idx") == F.col("t_n") - 1
    first = F.col("idx") == 0
    bend = (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg"))
    keep = first | last | bend if drop_intermediate else F.lit(True)
    kept = run.where(keep)
    # Number the kept points with the same bucket offsets.
    kept = kept.withColumn("one", F.lit(1))
    numbered = _running_desc(kept.select("score", "bucket", "one", "cum_pos", "cum_neg", "P", "N"), ["one"])
    points = numbered.select(
        F.col("cum_one").cast("int").alias("point"),
        F.col("score").cast("double").alias("threshold"),
        _ratio_or_null(F.col("cum_neg"), F.col("N")).alias("fpr"),
        _ratio_or_null(F.col("cum_pos"), F.col("P")).alias("tpr"),
    )
    totals = counts.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    start = totals.select(
        F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"), F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr"),
    )
    return start.unionByName(points)


def _ratio_or_null(a: Column, b: Column) -> Column:
    return F.when(b > 0, a.cast("double") / b)


def roc_auc(scored: DataFrame, score: str = "p_up", buckets: int = ROC_BUCKETS) -> DataFrame:
    """Exact trapezoid area under the ROC curve; ties count one half; NULL if a class is absent."""
    counts = _bucketed(_score_counts(scored, score), buckets)
    run = _running_desc(counts, ["pos"])
    area = run.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))).alias("a"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                              F.col("a") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def roc_auc_binned(scored: DataFrame, score: str = "p_up", bins: int = AUC_BINS) -> DataFrame:
    """Area under the ROC curve with scores in ``bins`` equal-width bins on [0, 1].

    Scores within a bin count as tied.  The binned table has at most
    ``bins`` rows, so its running sum is a small global window.
    """
    b = F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1))
    binned = scored.groupBy(b.alias("bin")).agg(
        F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg"))
    w = Window.orderBy(F.desc("bin")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = binned.withColumn("cum_pos", F.sum("pos").over(w))
    area = run.agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / F.lit(2.0))).alias("a"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"),
    )
    return area.select(F.when((F.col("P") > 0) & (F.col("N") > 0),
                              F.col("a") / (F.col("P").cast("double") * F.col("N"))).alias("auc"))


def percent_text(p: Column) -> Column:
    """100 p rounded half up to two decimals, written with two decimals and '%'."""
    return F.format_string("%.2f%%", F.round(F.lit(100.0) * p, 2))


def forecast_report(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Up or down verdict with both probabilities as percentages."""
    return scored.select(
        *keys,
        F.when(F.col("prediction") == 1, F.lit("up")).otherwise(F.lit("down")).alias("verdict"),
        percent_text(F.col("p_up")).alias("up_pct"),
        percent_text(F.lit(1.0) - F.col("p_up")).alias("down_pct"),
    )


def top_features(importances: DataFrame, k: int = 10) -> DataFrame:
    """The k most important features, ties by name in binary order, ranked from 1."""
    top = importances.orderBy(F.desc("importance"), F.asc("feature")).limit(k)
    # At most k rows remain, so a global window is small.
    rank = F.row_number().over(Window.orderBy(F.desc("importance"), F.asc("feature")))
    return top.select(rank.cast("int").alias("rank"), "feature", "importance")
