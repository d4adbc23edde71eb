"""Scoring requests: extracting the review and description of each payload."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..constants import AD_ENDPOINT, SARCASM_ENDPOINT

# Fields a payload may carry; any others are ignored.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("review", T.StringType()),
    T.StructField("description", T.StringType()),
])

# Text fields each endpoint needs, in checking order.
REQUIRED_FIELDS = {SARCASM_ENDPOINT: ("review",), AD_ENDPOINT: ("review", "description")}


def parse_payload(payload: Column | str) -> Column:
    """Struct ``(parse_ok, review, description)`` of a JSON payload text.

    ``from_json`` ignores what follows a complete value, so the body is parsed
    as the only element of an array, and again with one more element after it.
    It is a JSON object exactly if the first gives one element that is not null
    and the second gives two: a body that closes the array itself hides what
    follows it.  Any other body gives ``parse_ok`` false and null fields.  Values
    are decoded (escapes resolved) and not trimmed.
    """
    p = F.col(payload) if isinstance(payload, str) else payload

    def elements(after: str) -> Column:
        return F.from_json(F.concat(F.lit("["), p, F.lit(after)), T.ArrayType(PAYLOAD_SCHEMA),
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})

    alone = elements("]")
    parsed = F.get(alone, 0)
    ok = F.coalesce((F.size(alone) == 1) & parsed.isNotNull() & (F.size(elements(",{}]")) == 2), F.lit(False))
    return F.struct(ok.alias("parse_ok"),
                    F.when(ok, parsed["review"]).alias("review"),
                    F.when(ok, parsed["description"]).alias("description"))


def parse_requests(df: DataFrame, payload: str = "payload", endpoint: str = "endpoint") -> DataFrame:
    """Add ``parse_ok``, ``review`` and ``description`` (kept only for the ad endpoint)."""
    parsed = df.withColumn("_p", parse_payload(payload))
    return (parsed.withColumn("parse_ok", F.col("_p.parse_ok"))
            .withColumn("review", F.col("_p.review"))
            .withColumn("description",
                        F.when(F.col(endpoint) == AD_ENDPOINT, F.col("_p.description")))
            .drop("_p"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id; retried deliveries are identical copies."""
    return requests.distinct()
