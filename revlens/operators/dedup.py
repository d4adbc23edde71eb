"""Collapsing repeated rows of tables whose copies are identical."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def distinct_by_key(df: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """One row per key of a table whose rows equal in the key are exact copies.

    ``key`` must be among ``df``'s columns.  Because copies are whole-row
    equal, a plain ``distinct`` over the projected columns is the same result
    and runs as a hash aggregate with map-side pre-aggregation (a keyed
    ``dropDuplicates`` needs ``first()`` over strings, which falls back to a
    sort).  Project to the columns a job needs first so the shuffle carries
    only those.
    """
    keys = [key] if isinstance(key, str) else list(key)
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the projection")
    return df.distinct()
