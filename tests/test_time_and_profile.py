"""UTC truncation independent of the session time zone, and the piece-length
profile against an independent count."""

import os

from pyspark.sql import functions as F

from revlens.functions.time import hour_utc, month_utc, seconds_between
from revlens.plans.encoding import encoded_length_profile, vocabulary
from revlens.sources.tables import Tables


def test_truncation_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2026-07-01 02:30:15.5 UTC' AS ts, "
                       "TIMESTAMP '2026-07-01 02:00:00 UTC' AS h, TIMESTAMP '2026-07-01 00:00:00 UTC' AS m, "
                       "TIMESTAMP '2026-06-30 23:59:59 UTC' AS before")
        r = df.select((hour_utc("ts") == F.col("h")).alias("h_ok"), (month_utc("ts") == F.col("m")).alias("m_ok"),
                      (month_utc("before") < F.col("m")).alias("b_ok"),
                      seconds_between("before", "ts").alias("d")).first()
        assert r.h_ok and r.m_ok and r.b_ok and abs(r.d - (2 * 3600 + 30 * 60 + 16.5)) < 1e-9
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_length_profile_of_comments(spark):
    from test_wordpiece import independent_tokenizer
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.kind: r for r in encoded_length_profile(spark, folder).collect()}["comment"]
    texts = [r.comment for r in Tables(spark, folder).forum_comments.select("comment").collect()
             if r.comment is not None]
    tok = independent_tokenizer(vocabulary(spark, folder).mapping.value)
    counts = [len(e.ids) for e in tok.encode_batch([t.lower() for t in texts], add_special_tokens=False)]
    assert got.texts == len(texts) and got.max_pieces == max(counts)
    assert abs(got.mean_pieces - sum(counts) / len(counts)) < 0.05
    assert abs(got.cut_64 - sum(c > 62 for c in counts)) <= 2


def test_unknown_rate_of_reviews(spark):
    from test_wordpiece import independent_tokenizer
    from revlens.plans.encoding import wordpiece_unknown_rate
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = {r.source: r for r in wordpiece_unknown_rate(spark, folder).collect()}["review"]
    texts = [r.text for r in Tables(spark, folder).reviews.select("review_id", "text").distinct().collect()
             if r.text is not None]
    vocab = vocabulary(spark, folder).mapping.value
    tok = independent_tokenizer(vocab)
    ids = [e.ids for e in tok.encode_batch([t.lower() for t in texts], add_special_tokens=False)]
    unk = vocab["[UNK]"]
    assert got.texts == len(texts)
    assert abs(got.pieces - sum(map(len, ids))) <= len(texts) // 100
    assert abs(got.unknown - sum(i.count(unk) for i in ids)) <= len(texts) // 100
    assert abs(got.texts_with_unknown - sum(unk in i for i in ids)) <= len(texts) // 100
