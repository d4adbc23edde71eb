"""Batch jobs over the scoring-request feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import seconds_between
from ..operators.validation import validate
from ..sources.logs import response_body
from ..sources.requests import distinct_requests, parse_requests
from ..sources.tables import Tables
from ..streaming.scoring import score_requests
from .training import trained_bundle

DELAY_QUANTILES = (0.5, 0.95, 0.99, 0.999)



def request_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review and description of each distinct request, tolerating malformed bodies."""
    r = distinct_requests(Tables(spark, data_dir).score_requests)
    return parse_requests(r).select("request_id", "endpoint", "sent_at", "received_at", "parse_ok",
                                    "review", "description")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each distinct request may be logged, with the first reason it may not."""
    r = distinct_requests(Tables(spark, data_dir).score_requests)
    return validate(parse_requests(r)).select("request_id", "endpoint", "review_stored",
                                              "description_stored", "reject_reason")


def approx_request_delay_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 100_000) -> DataFrame:
    """Approximate delivery-delay quantiles per endpoint with exact request counts."""
    r = distinct_requests(Tables(spark, data_dir).score_requests.select(
        "request_id", "endpoint", "sent_at", "received_at"))
    r = r.withColumn("delay", seconds_between("sent_at", "received_at"))
    agg = r.groupBy("endpoint").agg(F.percentile_approx("delay", list(DELAY_QUANTILES), accuracy).alias("v"),
                                    F.count(F.lit(1)).alias("requests"))
    qs = F.array(*[F.lit(float(q)) for q in DELAY_QUANTILES])
    z = agg.select("endpoint", "requests", F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("d"))).alias("z"))
    return z.select("endpoint", F.col("z.q").alias("q"), F.col("z.d").alias("delay_s"), "requests")


def scoring_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply body of every request of either endpoint."""
    r = distinct_requests(Tables(spark, data_dir).score_requests)
    s = score_requests(r, trained_bundle(spark, data_dir, "sarcasm"), "sarcasm")
    a = score_requests(r, trained_bundle(spark, data_dir, "ad"), "ad")
    both = s.unionByName(a)
    return both.select("request_id", "endpoint", response_body().alias("response"))


_VALIDATED_CTE = r"""
WITH r AS (SELECT DISTINCT * FROM score_requests),
v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
p AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM v),
f AS (
  SELECT request_id, endpoint, sent_at, received_at, ok,
         CASE WHEN ok THEN json_extract_string(j, '$.review') END AS review,
         CASE WHEN ok AND endpoint = '/application/fead/'
              THEN json_extract_string(j, '$.description') END AS description
  FROM p
),
s AS (
  SELECT *, regexp_replace(review, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS rs,
         regexp_replace(description, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g') AS ds
  FROM f
),
val AS (
  SELECT request_id, endpoint, sent_at, received_at, rs AS review_stored, ds AS description_stored,
    CASE WHEN NOT ok THEN 'bad_payload'
         WHEN review IS NULL THEN 'missing_review'
         WHEN rs = '' THEN 'blank_review'
         WHEN strpos(review, chr(0)) > 0 THEN 'nul_in_review'
         WHEN endpoint = '/application/fead/' AND description IS NULL THEN 'missing_description'
         WHEN endpoint = '/application/fead/' AND ds = '' THEN 'blank_description'
         WHEN endpoint = '/application/fead/' AND strpos(description, chr(0)) > 0 THEN 'nul_in_description'
    END AS reject_reason
  FROM s
)
"""

# Request validation in DuckDB SQL over a view named score_requests.
REQUEST_VALIDATION_SQL = _VALIDATED_CTE + """
SELECT request_id, endpoint, review_stored, description_stored, reject_reason FROM val
"""

# Hourly request volume in DuckDB SQL over a view named score_requests.
REQUEST_VOLUME_HOURLY_SQL = _VALIDATED_CTE + """,
deliveries AS (
  SELECT endpoint, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour, count(*) AS n
  FROM score_requests GROUP BY 1, 2
)
SELECT v.endpoint, date_trunc('hour', v.sent_at AT TIME ZONE 'UTC') AS hour, count(*) AS requests,
       count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       any_value(d.n) - count(*) AS retries,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_s
FROM val v JOIN deliveries d
  ON d.endpoint = v.endpoint AND d.hour = date_trunc('hour', v.sent_at AT TIME ZONE 'UTC')
GROUP BY 1, 2
"""


# Parsed requests in DuckDB SQL over a view named score_requests.
REQUEST_PARSING_SQL = """
WITH r AS (SELECT DISTINCT * FROM score_requests),
v AS (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS j FROM r),
p AS (SELECT *, coalesce(json_type(j) = 'OBJECT', false) AS ok FROM v)
SELECT request_id, endpoint, sent_at, received_at, ok AS parse_ok,
       CASE WHEN ok THEN json_extract_string(j, '$.review') END AS review,
       CASE WHEN ok AND endpoint = '/application/fead/'
            THEN json_extract_string(j, '$.description') END AS description
FROM p
"""


# The model-independent columns of the sarcasm scoring results, in DuckDB SQL:
# the review as received, the reject reason, whether it is logged and whether
# it gets a verdict.
SARCASM_RESULT_FIXED_SQL = _VALIDATED_CTE + """
SELECT val.request_id, f.review, val.reject_reason, val.reject_reason IS NULL AS logged,
       coalesce(val.reject_reason, '') NOT IN ('bad_payload', 'missing_review') AS has_verdict
FROM val JOIN f USING (request_id) WHERE val.endpoint = '/application/srd/'
"""

# The model-independent columns of the ad scoring results, in DuckDB SQL.
AD_RESULT_FIXED_SQL = _VALIDATED_CTE + """
SELECT val.request_id, f.review, f.description, val.reject_reason,
       val.reject_reason IS NULL AS logged,
       coalesce(val.reject_reason, '') NOT IN ('bad_payload', 'missing_review', 'missing_description')
         AS has_verdict
FROM val JOIN f USING (request_id) WHERE val.endpoint = '/application/fead/'
"""

# The model-independent counts of the hourly verdict monitor, in DuckDB SQL.
VERDICT_HOURLY_FIXED_SQL = _VALIDATED_CTE + """
SELECT endpoint, date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour, count(*) AS requests,
       count(*) FILTER (WHERE reject_reason IS NULL) AS logged,
       count(*) FILTER (WHERE reject_reason IN ('bad_payload', 'missing_review', 'missing_description'))
         AS unlabelled
FROM val GROUP BY 1, 2
"""
