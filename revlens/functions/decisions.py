"""Turning scores and probabilities into classes and verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import AD_VERDICTS, SARCASM_CLASSES, VERDICT_CUTOFF


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def binarize(value: Column | str, cutoff: Column | float) -> Column:
    """1 when ``value`` is at or above ``cutoff``, else 0; null for null or NaN."""
    v = _col(value)
    return F.when(v.isNull() | F.isnan(v), F.lit(None)).otherwise((v >= cutoff).cast("int"))


def argmax_label(probs: Column | str, names: Sequence[str] = SARCASM_CLASSES) -> Column:
    """Name of the most probable class; ties go to the earliest class."""
    p = _col(probs)
    names_arr = F.array(*[F.lit(n) for n in names])
    return F.element_at(names_arr, F.array_position(p, F.array_max(p)).cast("int"))


def ad_verdict(score: Column | str, cutoff: float = VERDICT_CUTOFF,
               names: Sequence[str] = AD_VERDICTS) -> Column:
    """``False_Advertisement`` for a score below ``cutoff``, else ``True_Advertisement``;
    null for a null or NaN score."""
    s = _col(score)
    return (F.when(s.isNull() | F.isnan(s), F.lit(None).cast("string"))
            .when(s < cutoff, F.lit(names[0]))
            .otherwise(F.lit(names[1])))


def sarcasm_verdict(p_sarcasm: Column | str, names: Sequence[str] = SARCASM_CLASSES) -> Column:
    """The more probable of two classes given the class-1 probability; a tie is class 0."""
    p = _col(p_sarcasm)
    return (F.when(p.isNull() | F.isnan(p), F.lit(None).cast("string"))
            .when(p > 0.5, F.lit(names[1]))
            .otherwise(F.lit(names[0])))
