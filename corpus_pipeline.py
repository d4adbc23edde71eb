"""A corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame.  ``run``
writes every stage's result below the shared checkpoint folder and reads it
again, so a lost executor never repeats more than one stage.

Stages judge rows, not ids: rows that share an id, or have none, are kept,
dropped and repeated one by one.  An empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import workspace
from revlens.llm import langid, mixing, near_dedup, packing, queries, secret_scan


ROW = "_row"


def tell_rows_apart(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Add ``_row``, a value of its own for each row: the id, or a stored number if ids repeat or are null."""
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    if unclear.isEmpty():
        return docs.withColumn(ROW, F.col("doc_id"))
    return workspace.materialize(spark, docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered_documents")


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no recognisable language, and fill in missing languages.

    If no document names its language, there is none to recognise, and only
    texts without a letter are dropped.
    """
    model = langid.fit_language_model(docs)
    if not model.languages:
        return docs.where(langid.has_letter(F.col("text")))
    found = langid.identify(docs, model)
    return (found.where(F.col("lang_pred") != langid.UNKNOWN)
            .withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    rows = tell_rows_apart(spark, docs)
    dropped = near_dedup.near_duplicates(spark, rows, id_col=ROW).where("not kept").select(ROW)
    return rows.join(dropped, ROW, "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask credentials in the texts."""
    model = secret_scan.fit_forest(secret_scan.starter_findings(spark), secret_scan.common_words(docs))
    return secret_scan.mask_secrets(docs, model)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out whole documents so that sources reach their target weights."""
    rows = tell_rows_apart(spark, docs)
    mix = mixing.mix_sources(spark, rows, mixing.word_count(F.col("text")), id_col=ROW)
    copies = F.round(F.try_divide("taken", "size")).cast("int")
    chosen = mix.select(ROW, copies.alias("copies")).where("copies > 0")
    return (rows.join(chosen, ROW)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into token sequences, related ones side by side."""
    return packing.pack_documents(docs, queries.tokenizer_file(queries.BYTE_TOKENIZER))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder."""
    docs = queries.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = workspace.materialize(spark, stage(spark, docs, data_dir), name)
    return docs
