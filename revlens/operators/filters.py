"""Row filters and projections of the labelling and training jobs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import OVERLAP_THRESHOLD
from ..functions.text import jaccard, jaccard_of_sets, word_set

# Columns a joined review must carry to be labelled.
REQUIRED_FOR_LABEL = ("text", "categories", "user_id", "business_id",
                      "review_stars", "business_stars", "average_stars")


def all_present(cols: Sequence[str]) -> Column:
    """True when every named column is non-null."""
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])


def require_columns(df: DataFrame, cols: Sequence[str] = REQUIRED_FOR_LABEL) -> DataFrame:
    """Keep rows whose named columns are all non-null.

    Written as ``isNotNull`` predicates (not ``na.drop``) so Catalyst can push
    them into the scans and turn the outer joins beneath into inner joins.
    """
    return df.filter(all_present(cols))


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or NaN) in any column, or in ``subset`` when given."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def filter_overlap(df: DataFrame, a: str, b: str, threshold: float = OVERLAP_THRESHOLD,
                   b_is_word_set: bool = False) -> DataFrame:
    """Keep rows whose word-set Jaccard overlap of ``a`` and ``b`` is strictly above
    ``threshold``. With ``b_is_word_set`` column ``b`` already holds distinct words."""
    score = jaccard_of_sets(word_set(a), F.col(b)) if b_is_word_set else jaccard(a, b)
    return df.filter(score > threshold)


def select_pairs(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Narrow labelled rows to ``(text, categories, label)`` plus any ``keep`` columns."""
    return df.select("text", "categories", "label", *keep)
