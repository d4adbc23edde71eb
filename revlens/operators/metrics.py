"""Classification metrics as aggregations that return tables.

One pass over the scored rows yields confusion counts for every cut-off and
group; precision, recall, F1 and the micro, macro and support-weighted
averages are then computed on those few count rows.  A zero denominator
gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import PROB_EPSILON
from .aggregates import count_if

REPORT_COLUMNS = ("report_row", "precision", "recall", "f1", "support", "accuracy")


def _safe(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))


def clipped(p: Column) -> Column:
    return F.least(F.greatest(p, F.lit(PROB_EPSILON)), F.lit(1 - PROB_EPSILON))


def binary_log_loss(target: Column, p: Column) -> Column:
    """Per-row cross-entropy of probability ``p`` against a (soft) target in [0, 1]."""
    pc = clipped(p)
    return -(target * F.ln(pc) + (1 - target) * F.ln(1 - pc))


def class_log_loss(label: Column, p1: Column) -> Column:
    """Per-row ``-ln p[label]`` of a two-class model given the class-1 probability."""
    return -F.ln(clipped(F.when(label == 1, p1).otherwise(1 - p1)))


def confusion_counts(df: DataFrame, truth: Column, pred_at: dict[float | None, Column],
                     by: Sequence[str] = (), extra: Sequence[Column] = ()) -> DataFrame:
    """Confusion counts of a binary ``truth`` (0/1) against predictions made at
    each key of ``pred_at`` (a cut-off, or None for a fixed prediction): one row
    per group and key with ``cutoff, tp, fp, fn, tn`` and any ``extra`` aggregates."""
    aggs: list[Column] = list(extra)
    keys = list(pred_at)
    for i, k in enumerate(keys):
        p = pred_at[k]
        aggs += [count_if((truth == 1) & (p == 1)).alias(f"tp{i}"),
                 count_if((truth == 0) & (p == 1)).alias(f"fp{i}"),
                 count_if((truth == 1) & (p == 0)).alias(f"fn{i}"),
                 count_if((truth == 0) & (p == 0)).alias(f"tn{i}")]
    wide = df.groupBy(*by).agg(*aggs)
    extra_names = [c for c in wide.columns if c not in by and not c[:2] in ("tp", "fp", "fn", "tn")]
    rows = [F.struct(F.lit(k).cast("double").alias("cutoff"),
                     *[F.col(f"{m}{i}").alias(m) for m in ("tp", "fp", "fn", "tn")])
            for i, k in enumerate(keys)]
    return wide.select(*by, *extra_names, F.explode(F.array(*rows)).alias("_c")) \
               .select(*by, *extra_names, "_c.*")


def report_rows(counts: DataFrame, names: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Per-class and averaged precision, recall, F1 and support from confusion counts.

    ``names`` are the names of class 0 and class 1.  Rows: the two classes,
    then ``micro`` (equal to accuracy), ``macro`` and ``weighted``; ``accuracy``
    repeats on every row.  Columns in ``keep`` are carried.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    p0, r0 = _safe(tn, tn + fn), _safe(tn, tn + fp)
    p1, r1 = _safe(tp, tp + fp), _safe(tp, tp + fn)
    f0, f1 = _f1(p0, r0), _f1(p1, r1)
    s0, s1 = tn + fp, tp + fn
    acc = _safe(tp + tn, n)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("report_row"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("long").alias("support"))

    rows = F.array(
        row(names[0], p0, r0, f0, s0),
        row(names[1], p1, r1, f1, s1),
        row("micro", acc, acc, acc, n),
        row("macro", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n),
        row("weighted", _safe(p0 * s0 + p1 * s1, n), _safe(r0 * s0 + r1 * s1, n),
            _safe(f0 * s0 + f1 * s1, n), n))
    return counts.select(*keep, acc.alias("accuracy"), F.explode(rows).alias("_r")) \
                 .select(*keep, "_r.*", "accuracy")


def cutoff_sweep(scored: DataFrame, target: str, score: str, cutoffs: Sequence[float],
                 truth_cutoff: float, names: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Ad-task report at each score cut-off: truth is ``target >= truth_cutoff``,
    prediction ``score >= cutoff``; adds ``constant_baseline`` (share of class 1)
    and ``log_loss`` (cross-entropy of the score against the soft target)."""
    truth = (F.col(target) >= truth_cutoff).cast("int")
    s = F.col(score)
    preds = {c: (s >= F.lit(c)).cast("int") for c in cutoffs}
    extra = [count_if(truth == 1).alias("_real"), F.count(F.lit(1)).alias("_n"),
             F.avg(binary_log_loss(F.col(target), s)).alias("log_loss")]
    counts = confusion_counts(scored, truth, preds, by, extra)
    counts = counts.withColumn("constant_baseline", _safe(F.col("_real"), F.col("_n")))
    out = report_rows(counts, names, keep=[*by, "cutoff", "constant_baseline", "log_loss"])
    return out.select(*by, "cutoff", *REPORT_COLUMNS[:5], "accuracy", "constant_baseline", "log_loss")


def class_report(scored: DataFrame, label: str, p1: str, names: Sequence[str],
                 by: Sequence[str] = ()) -> DataFrame:
    """Two-class report where the prediction is the more probable class (a tie is
    class 0); adds ``constant_baseline`` (share of class 0) and ``log_loss``."""
    y = F.col(label)
    pred = (F.col(p1) > 0.5).cast("int")
    extra = [count_if(y == 0).alias("_neg"), F.count(F.lit(1)).alias("_n"),
             F.avg(class_log_loss(y, F.col(p1))).alias("log_loss")]
    counts = confusion_counts(scored, y, {None: pred}, by, extra)
    counts = counts.withColumn("constant_baseline", _safe(F.col("_neg"), F.col("_n")))
    out = report_rows(counts, names, keep=[*by, "constant_baseline", "log_loss"])
    return out.select(*by, *REPORT_COLUMNS[:5], "accuracy", "constant_baseline", "log_loss")


def accuracy(df: DataFrame, truth: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """Share of rows where ``pred`` equals ``truth``."""
    return df.groupBy(*by).agg(F.avg((F.col(truth) == F.col(pred)).cast("double")).alias("accuracy"))
