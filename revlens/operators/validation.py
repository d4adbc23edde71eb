"""Which scoring requests may be written to the prediction logs, and why not.

Checks run in a fixed order and the first failure is the reason: a body
that is not a JSON object; then for each required field in turn, missing
(absent or null), blank (nothing but white space) or carrying a NUL
character.  Stored text is stripped of outer white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..constants import AD_ENDPOINT, SARCASM_ENDPOINT
from ..functions.text import strip_space
from ..sources.requests import REQUIRED_FIELDS

MAX_LABEL_CHARS = 100


def _field_checks(field: str) -> list[tuple[Column, str]]:
    c = F.col(field)
    return [(c.isNull(), f"missing_{field}"),
            (strip_space(c) == F.lit(""), f"blank_{field}"),
            (F.instr(c, "\u0000") > 0, f"nul_in_{field}")]


def reject_reason(endpoint: str = "endpoint") -> Column:
    """The first failing check of a parsed request, or null when it is valid."""
    ep = F.col(endpoint)
    per_endpoint = None
    for name, fields in ((SARCASM_ENDPOINT, REQUIRED_FIELDS[SARCASM_ENDPOINT]),
                         (AD_ENDPOINT, REQUIRED_FIELDS[AD_ENDPOINT])):
        checks = [chk for f in fields for chk in _field_checks(f)]
        expr = F.lit(None).cast("string")
        for cond, reason in reversed(checks):
            expr = F.when(cond, F.lit(reason)).otherwise(expr)
        per_endpoint = (F.when(ep == name, expr) if per_endpoint is None
                        else per_endpoint.when(ep == name, expr))
    per_endpoint = per_endpoint.otherwise(F.lit("unknown_endpoint"))
    return F.when(~F.col("parse_ok"), F.lit("bad_payload")).otherwise(per_endpoint)


def validate(df: DataFrame, endpoint: str = "endpoint") -> DataFrame:
    """Add ``reject_reason``, ``review_stored`` and ``description_stored``."""
    return (df.withColumn("reject_reason", reject_reason(endpoint))
              .withColumn("review_stored", strip_space("review"))
              .withColumn("description_stored",
                          F.when(F.col(endpoint) == AD_ENDPOINT, strip_space("description"))))


def label_fits(label: Column | str) -> Column:
    """A verdict label fits the log when it is non-null and at most 100 characters."""
    c = F.col(label) if isinstance(label, str) else label
    return c.isNotNull() & (F.length(c) <= MAX_LABEL_CHARS)
