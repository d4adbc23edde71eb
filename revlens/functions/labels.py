"""Weak labels of the ad task and their soft targets."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..constants import HARD_NEGATIVE, SOFT_NEGATIVE, SOFT_TARGETS, TRUE_SAMPLING


def weak_label(review_stars: str = "review_stars", business_stars: str = "business_stars",
               average_stars: str = "average_stars") -> Column:
    """Star rule: a review rated above its business is ``True_Sampling``; otherwise one
    rated below its author's average is ``Hard_Negative_Sampling``; else ``Soft_Negative_Sampling``."""
    return (F.when(F.col(review_stars) > F.col(business_stars), F.lit(TRUE_SAMPLING))
            .when(F.col(review_stars) < F.col(average_stars), F.lit(HARD_NEGATIVE))
            .otherwise(F.lit(SOFT_NEGATIVE)))


def soft_target(label: Column | str, mapping: Mapping[str, float] = SOFT_TARGETS) -> Column:
    """Soft target of a label by whole-string match, or the label itself if it is a
    number, rounded to one decimal; anything else is null."""
    label = F.col(label) if isinstance(label, str) else label
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    value = F.coalesce(F.try_element_at(lookup, label), label.try_cast("double"))
    return F.round(value, 1)
