"""Each batch report equals an independent DuckDB query over the same tables."""

import pytest

from oracle import assert_same
from revlens.plans import (claims, configs, drift, encoding, files, label_reports, labelling, logs, overlap,
                           quality, requests, words)
from revlens.sources import vocabulary
from revlens.streaming import hourly

CASES = [
    (labelling.labelled_pairs, labelling.LABELLED_PAIRS_SQL),
    (labelling.overlap_threshold_sweep, labelling.OVERLAP_THRESHOLD_SWEEP_SQL),
    (overlap.overlap_scores, overlap.OVERLAP_SCORES_SQL),
    (overlap.overlap_histogram, overlap.OVERLAP_HISTOGRAM_SQL),
    (overlap.overlap_by_category, overlap.OVERLAP_BY_CATEGORY_SQL),
    (label_reports.ad_label_balance, label_reports.AD_LABEL_BALANCE_SQL),
    (label_reports.ad_constant_baseline, label_reports.AD_CONSTANT_BASELINE_SQL),
    (label_reports.weak_label_by_business, label_reports.WEAK_LABEL_BY_BUSINESS_SQL),
    (label_reports.weak_label_by_category, label_reports.WEAK_LABEL_BY_CATEGORY_SQL),
    (label_reports.weak_label_by_month, label_reports.WEAK_LABEL_BY_MONTH_SQL),
    (quality.null_filter_report, quality.NULL_FILTER_REPORT_SQL),
    (quality.comment_null_report, quality.COMMENT_NULL_REPORT_SQL),
    (quality.review_dedup, quality.REVIEW_DEDUP_SQL),
    (quality.orphan_reviews, quality.ORPHAN_REVIEWS_SQL),
    (quality.duplicate_businesses, quality.DUPLICATE_BUSINESSES_SQL),
    (quality.comment_label_by_subreddit, quality.COMMENT_LABEL_BY_SUBREDDIT_SQL),
    (quality.sarcasm_constant_baseline, quality.SARCASM_CONSTANT_BASELINE_SQL),
    (logs.log_verdict_share, logs.LOG_VERDICT_SHARE_SQL),
    (logs.log_repeated_reviews, logs.LOG_REPEATED_REVIEWS_SQL),
    (words.review_words, words.REVIEW_WORDS_SQL),
    (words.top_review_words, words.TOP_REVIEW_WORDS_SQL),
    (words.category_counts, words.CATEGORY_COUNTS_SQL),
    (claims.description_claim_support, claims.DESCRIPTION_CLAIM_SUPPORT_SQL),
    (drift.user_star_drift, drift.USER_STAR_DRIFT_SQL),
    (configs.train_config_check, configs.TRAIN_CONFIG_CHECK_SQL),
    (requests.request_parsing, requests.REQUEST_PARSING_SQL),
    (requests.request_validation, requests.REQUEST_VALIDATION_SQL),
    (hourly.request_volume_hourly, requests.REQUEST_VOLUME_HOURLY_SQL),
    (encoding.vocabulary_table, vocabulary.VOCABULARY_TABLE_SQL),
    (files.csv_roundtrip, files.CSV_ROUNDTRIP_SQL),
    (files.table_directory_load, files.TABLE_DIRECTORY_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    import os
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, sql)
