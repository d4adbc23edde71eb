"""Word-level text functions: normalised words, shared words and Jaccard overlap.

All are built-in Column expressions, so they stay inside whole-stage code
generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters, digits and underscores. Java's
# plain \w is ASCII-only, so the classes are spelled out.
WORD_PATTERN = r"[\p{L}\p{N}_]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(values: list[Column], body: Callable[..., Column]) -> Column:
    """Evaluate each of ``values`` once and pass them to ``body``.

    Catalyst inlines projected expressions into filters and join conditions;
    binding them to lambda variables keeps one copy of each costly expression.
    """
    packed = F.struct(*[_col(v).alias(f"v{i}") for i, v in enumerate(values)])
    return F.transform(F.array(packed), lambda s: body(*[s[f"v{i}"] for i in range(len(values))]))[0]


def words(text: Column | str) -> Column:
    """Words of ``text`` in order, repeats kept, after Unicode lower-casing."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 0)


def word_set(text: Column | str) -> Column:
    """Distinct words of ``text`` in order of first appearance."""
    return F.array_distinct(words(text))


def shared_words(a_words: Column | str, b_words: Column | str) -> Column:
    """Sorted (by code point) distinct words present in both word arrays."""
    return F.array_sort(F.array_intersect(_col(a_words), _col(b_words)))


def jaccard_of_sets(a_set: Column | str, b_set: Column | str) -> Column:
    """|A ∩ B| / |A ∪ B| of two distinct-word arrays; null when both are empty."""

    def formula(a: Column, b: Column) -> Column:
        return let([F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)], ratio)

    def ratio(shared: Column, total: Column) -> Column:
        return F.when(total > shared, shared.cast("double") / (total - shared))

    return let([a_set, b_set], formula)


def jaccard(a_text: Column | str, b_text: Column | str) -> Column:
    """Jaccard overlap of the word sets of two texts (null if neither has a word)."""
    return jaccard_of_sets(word_set(a_text), word_set(b_text))


# Unicode white space as Python's str.strip() sees it: Java's \s, the Z
# categories, the separators U+001C to U+001F and NEL (U+0085).
_OUTER_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def strip_space(text: Column | str) -> Column:
    """``text`` without leading and trailing Unicode white space (tabs and
    newlines included); plain ``trim`` removes only the space character."""
    return F.regexp_replace(_col(text), f"^{_OUTER_SPACE}+|{_OUTER_SPACE}+$", "")


def category_names(categories: Column | str) -> Column:
    """Distinct, trimmed, non-empty names of a comma-separated category string."""
    names = F.transform(F.split(_col(categories), ","), lambda n: strip_space(n))
    return F.array_distinct(F.filter(names, lambda n: n != F.lit("")))
