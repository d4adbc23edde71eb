"""Word-piece encoding jobs over the corpus and the review base."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import DEFAULT_SEQ_LEN
from ..functions.labels import soft_target
from ..functions.wordpiece import encode, pack, pieces
from ..operators.dedup import distinct_by_key
from ..operators.filters import drop_incomplete
from ..sources.tables import Tables
from ..sources.vocabulary import Vocabulary, broadcast_vocabulary
from ..sources.vocabulary import vocabulary_table as build_vocabulary_table
from ..workspace import materialize
from .labelling import build_labelled_pairs


def vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """The broadcast vocabulary of the ``vocab_lines`` table in ``data_dir``."""
    return broadcast_vocabulary(spark, build_vocabulary_table(Tables(spark, data_dir).vocab_lines))


def vocabulary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-to-id table of the vocabulary file, with how many lines carry each token."""
    return build_vocabulary_table(Tables(spark, data_dir).vocab_lines)


def review_category_rows(reviews: DataFrame, businesses: DataFrame, **per_business: Column) -> DataFrame:
    """Distinct reviews with text joined to business rows with categories.

    ``per_business`` columns are computed on the business rows before the join,
    so once for each business and not once for each review.
    """
    r = distinct_by_key(reviews.select("review_id", "business_id", "text")
                        .filter(F.col("text").isNotNull() & F.col("business_id").isNotNull()),
                        "review_id")
    b = businesses.select("business_id", "categories").filter(F.col("categories").isNotNull())
    return r.join(b.withColumns(per_business) if per_business else b, "business_id")


def encode_single(df: DataFrame, col: str, vocab: Vocabulary, max_len: int) -> DataFrame:
    """Add ``indices`` and ``segments`` encoding ``col`` alone."""
    out = encode(df, [col], vocab.mapping, vocab.specials, max_len, "_enc")
    return out.withColumn("indices", F.col("_enc.indices")) \
              .withColumn("segments", F.col("_enc.segments")).drop("_enc")


def encode_pairs(df: DataFrame, first: str, second: str, vocab: Vocabulary, max_len: int) -> DataFrame:
    """Add ``indices`` and ``segments`` encoding ``first`` and ``second`` as a pair."""
    out = encode(df, [first, second], vocab.mapping, vocab.specials, max_len, "_enc")
    return out.withColumn("indices", F.col("_enc.indices")) \
              .withColumn("segments", F.col("_enc.segments")).drop("_enc")


def encode_comments(spark: SparkSession, data_dir: str, max_len: int = DEFAULT_SEQ_LEN) -> DataFrame:
    """Every non-null corpus comment as fixed-length piece ids."""
    t = Tables(spark, data_dir)
    c = t.forum_comments.select("comment_id", "comment").filter(F.col("comment").isNotNull())
    return encode_single(c, "comment", vocabulary(spark, data_dir), max_len) \
        .select("comment_id", "indices", "segments")


def encode_review_pairs(spark: SparkSession, data_dir: str, max_len: int = DEFAULT_SEQ_LEN) -> DataFrame:
    """Every review with its business categories as one fixed-length piece pair."""
    t = Tables(spark, data_dir)
    vocab = vocabulary(spark, data_dir)
    rows = review_category_rows(t.reviews, t.businesses, _pb=pieces("categories", vocab.mapping, max_len))
    out = pack(rows.withColumn("_pa", pieces("text", vocab.mapping, max_len)), ["_pa", "_pb"], vocab.specials, max_len, "_enc")
    return out.select("review_id", "business_id", "categories", F.col("_enc.indices").alias("indices"),
                      F.col("_enc.segments").alias("segments"))


def encoded_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece counts of comments and review pairs, and how many 64 or 128 would cut."""
    t = Tables(spark, data_dir)
    vocab = vocabulary(spark, data_dir)
    c = (t.forum_comments.select("comment").filter(F.col("comment").isNotNull())
         .select(F.lit("comment").alias("kind"), pieces("comment", vocab.mapping, 0)["n"].alias("n"),
                 F.lit(2).alias("framing")))
    rows = review_category_rows(t.reviews, t.businesses, _nb=pieces("categories", vocab.mapping, 0)["n"])
    p = rows.select(F.lit("review_pair").alias("kind"),
                    (pieces("text", vocab.mapping, 0)["n"] + F.col("_nb")).alias("n"), F.lit(3).alias("framing"))
    both = c.unionByName(p)
    return both.groupBy("kind").agg(
        F.count(F.lit(1)).alias("texts"),
        F.avg("n").alias("mean_pieces"),
        F.max("n").cast("long").alias("max_pieces"),
        F.count(F.when(F.col("n") > 64 - F.col("framing"), 1)).alias("cut_64"),
        F.count(F.when(F.col("n") > 128 - F.col("framing"), 1)).alias("cut_128"))


def wordpiece_unknown_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pieces the vocabulary cannot represent, for comments and reviews."""
    t = Tables(spark, data_dir)
    vocab = vocabulary(spark, data_dir)
    c = t.forum_comments.select("comment").filter(F.col("comment").isNotNull()) \
        .select(F.lit("comment").alias("source"), pieces("comment", vocab.mapping, 0).alias("p"))
    r = distinct_by_key(t.reviews.select("review_id", "text").filter(F.col("text").isNotNull()),
                        "review_id")
    r = r.select(F.lit("review").alias("source"), pieces("text", vocab.mapping, 0).alias("p"))
    both = c.unionByName(r)
    out = both.groupBy("source").agg(
        F.count(F.lit(1)).alias("texts"),
        F.coalesce(F.sum("p.n"), F.lit(0)).cast("long").alias("pieces"),
        F.coalesce(F.sum("p.unknown"), F.lit(0)).cast("long").alias("unknown"),
        F.count(F.when(F.col("p.unknown") > 0, 1)).alias("texts_with_unknown"))
    return out.select("source", "texts", "pieces", "unknown",
                      F.try_divide(F.col("unknown").cast("double"), F.col("pieces")).alias("unknown_share"),
                      "texts_with_unknown")


def ad_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete labelled pairs with their soft targets: ``text, categories, label, target``."""
    t = Tables(spark, data_dir)
    pairs = drop_incomplete(build_labelled_pairs(t.reviews, t.businesses, t.users))
    return pairs.withColumn("target", soft_target("label").cast("double"))


def stored_ad_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """``ad_input_rows``, written once, for jobs that encode them at several lengths.

    Comparing the words of all reviews with their categories costs more than
    encoding the pairs that it leaves, so it should not run again for every length.
    """
    return materialize(spark, ad_input_rows(spark, data_dir), "ad_input_rows")


def sarcasm_input_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus rows with no null in any column."""
    return drop_incomplete(Tables(spark, data_dir).forum_comments)


def ad_model_inputs(spark: SparkSession, data_dir: str, max_len: int = DEFAULT_SEQ_LEN) -> DataFrame:
    """Labelled pairs as fixed-length pair encodings with soft targets."""
    rows = ad_input_rows(spark, data_dir)
    lowered = rows.withColumn("_t", F.lower("text")).withColumn("_c", F.lower("categories"))
    out = encode_pairs(lowered, "_t", "_c", vocabulary(spark, data_dir), max_len)
    return out.select("text", "categories", "indices", "segments", "target")


def sarcasm_model_inputs(spark: SparkSession, data_dir: str, max_len: int = DEFAULT_SEQ_LEN) -> DataFrame:
    """Complete corpus comments as fixed-length single-text encodings with labels."""
    rows = sarcasm_input_rows(spark, data_dir).select("comment_id", "comment", "label")
    out = encode_single(rows.withColumn("_c", F.lower("comment")), "_c", vocabulary(spark, data_dir), max_len)
    return out.select("comment_id", "indices", "segments", "label")
