"""Jobs over the text and vector tables of a data folder, one function each.

Every job takes ``(spark, data_dir)``, reads whole tables and returns short
digests of its operator's output, so that large results can be compared.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm import (byte_dedup, langid, mixing, near_dedup, packing, passage_dedup, resampling,
                         secret_scan, sentence_pieces, vector_codes, vector_dedup, vptree, wavelet)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vector table of a data folder."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as wavelet-matrix shards, read them back, and give a checksum of each."""
    path = workspace.new_run_dir(spark, "token_shards")
    wavelet.write_token_shards(documents(spark, data_dir), path, tokenizer_file(WORD_TOKENIZER))
    return wavelet.read_token_shards(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def repeated_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove byte strings of 400 bytes or more that occur twice, and give a digest of the rest."""
    found = byte_dedup.remove_repeated_bytes(documents(spark, data_dir))
    return found.select("doc_id", "n_bytes", "n_removed", F.size("starts").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 35 words or more that occur twice, and give a digest of the rest."""
    found = passage_dedup.remove_repeated_passages(documents(spark, data_dir))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, searched exactly."""
    return vptree.nearest(spark, embeddings(spark, data_dir), F.col("vec_id") % 100 == 0).select(
        "query_id", "rank", "vec_id", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens and give a checksum of each piece."""
    return packing.pack_documents(documents(spark, data_dir), tokenizer_file(BYTE_TOKENIZER)).select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors of one label with a cosine of 0.98 or more and keep one of each group."""
    return vector_dedup.near_duplicate_vectors(spark, embeddings(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken of every document so that sources weigh 5, 2 and 1 in turn."""
    return mixing.mix_sources(spark, documents(spark, data_dir), mixing.word_count(F.col("text"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model that has not seen a third of them."""
    docs = documents(spark, data_dir).withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = langid.fit_language_model(docs.where("not held_out"))
    return langid.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with a weighted shingle similarity of 0.8 or more and keep one of each group."""
    return near_dedup.near_duplicates(spark, documents(spark, data_dir))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every possible credential in the documents; values are given as digests."""
    docs = documents(spark, data_dir)
    model = secret_scan.fit_forest(secret_scan.starter_findings(spark), secret_scan.common_words(docs))
    return secret_scan.scan_secrets(docs, model).select(
        "doc_id", "start", F.length("value").alias("length"), F.sha2("value", 256).alias("value_sha256"),
        "score", "is_secret")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents as sentencepiece ids, decode them again, and give a digest of both."""
    found = sentence_pieces.encode_texts(documents(spark, data_dir), tokenizer_file(PIECE_TOKENIZER))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code all vectors in 16 bytes each, with the error of every vector and of all with its label."""
    coded = vector_codes.encode_vectors(embeddings(spark, data_dir), keep=("label",))
    digest = hashlib.sha256(",".join(map(str, coded.codebooks.ravel().tolist())).encode()).hexdigest()
    by_label = coded.rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.rows.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weigh all documents by their likeness to the benchmark texts, and draw a quarter of the longer ones."""
    return resampling.resample(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
