"""Judging the models on texts from sources, and by training rows, they were not meant for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import (AD_CLASSES, SARCASM_CLASSES, SPLIT_SEED, TRUTH_CUTOFF, VERDICT_CUTOFF)
from ..functions.decisions import sarcasm_verdict
from ..models import registry
from ..models.bundle import save_vocabulary
from ..models.scoring import score
from ..models.training import TrainConfig, class1_probability, finish, fit_task, task_features
from ..operators.aggregates import count_if, ratio
from ..operators.metrics import class_report, cutoff_sweep
from ..operators.split import split_fraction
from ..workspace import new_run_dir
from .encoding import ad_input_rows, sarcasm_input_rows
from .training import trained_bundle, vocabulary_rows

FOLDS = 5


def source_fold(source: Column | str, folds: int = FOLDS, seed: int = SPLIT_SEED) -> Column:
    """Fold 1 to ``folds`` of a source, which depends on the seed and the source only."""
    source = F.col(source) if isinstance(source, str) else source
    return (F.floor(split_fraction(source, seed) * folds) + 1).cast("int")


def task_report(scored: DataFrame, task: str, by: list[str]) -> DataFrame:
    """Accuracy, macro F1, log loss and constant baseline of scored rows, one row per group of ``by``."""
    if task == "ad":
        report = cutoff_sweep(scored, "target", "p1", [VERDICT_CUTOFF], TRUTH_CUTOFF, AD_CLASSES, by=by)
    else:
        report = class_report(scored, "label", "p1", SARCASM_CLASSES, by=by)
    return report.filter(F.col("report_row") == "macro").select(
        *by, "accuracy", F.col("f1").alias("macro_f1"), "log_loss", "constant_baseline")


def validate_by_source(spark: SparkSession, task: str, rows: DataFrame, source: str, vocabulary: DataFrame,
                       config: TrainConfig) -> DataFrame:
    """Cross-validate ``task``'s model so that no source helps to judge itself.

    Every source falls into one fold with all its rows; each fold is judged by a
    model trained on the others.  Returns one row per non-empty fold: ``task, fold,
    sources, train_rows, test_rows, accuracy, macro_f1, constant_baseline``.  With
    one non-empty fold there is nothing to train on, and the two measures are null.

    Rows are encoded once and stored; only the number of rows in each fold comes
    to the driver, which starts one distributed fit per fold.
    """
    run = new_run_dir(spark, f"{task}_validation")
    keyed = rows.withColumns({"fold": source_fold(source), "source": F.col(source)})
    _, feats = task_features(spark, task, keyed, config, save_vocabulary(vocabulary, run), f"{run}/features",
                             keep=["fold", "source"], by="fold")
    # Class 1 is Real for ads and class 0 is Not_Sarcasm for comments: what a constant guess would say.
    usual = F.col("target") >= TRUTH_CUTOFF if task == "ad" else F.col("label") == 0
    per_source = feats.groupBy("fold", "source").agg(F.count(F.lit(1)).alias("rows"), count_if(usual).alias("usual"))
    folds = per_source.groupBy("fold").agg(F.count(F.lit(1)).alias("sources"), F.sum("rows").alias("test_rows"),
                                           F.sum("usual").alias("usual")).collect()
    total = sum(fold.test_rows for fold in folds)
    table = spark.createDataFrame(
        [(task, fold.fold, fold.sources, total - fold.test_rows, fold.test_rows, fold.usual / fold.test_rows)
         for fold in folds],
        "task string, fold int, sources long, train_rows long, test_rows long, constant_baseline double")
    judged = None
    for fold in folds if len(folds) > 1 else ():
        side = F.when(F.col("fold") == fold.fold, F.lit("test")).otherwise(F.lit("train"))
        sides = feats.withColumn("split", side)
        model = fit_task(task, sides, config.epoch, config.reg_param)
        tested = class1_probability(model.transform(sides.filter(F.col("split") == "test")))
        tested = tested.select("fold", "target" if task == "ad" else "label", "p1")
        judged = tested if judged is None else judged.unionByName(tested)
    if judged is None:
        quality = spark.createDataFrame([], "fold int, accuracy double, macro_f1 double")
    else:
        quality = task_report(judged, task, ["fold"]).select("fold", "accuracy", "macro_f1")
    return table.join(quality, "fold", "left").select(
        "task", "fold", "sources", "train_rows", "test_rows", "accuracy", "macro_f1", "constant_baseline")


def unseen_source_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of both models on business descriptions and forums kept out of their training."""
    vocabulary = vocabulary_rows(spark, data_dir)
    ads = validate_by_source(spark, "ad", ad_input_rows(spark, data_dir), "categories", vocabulary,
                             TrainConfig(task="ad"))
    comments = validate_by_source(spark, "sarcasm", sarcasm_input_rows(spark, data_dir), "subreddit", vocabulary,
                                  TrainConfig(task="sarcasm"))
    return ads.unionByName(comments)


def ad_training_without_sarcasm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ad model trained on all pairs with one trained without sarcastic reviews.

    The sarcasm bundle marks the reviews; both models are tested on the same test
    pairs, those not marked.  The second model is saved as a bundle of its own,
    under its own configuration, so scoring jobs keep using the usual one.
    """
    sarcasm = trained_bundle(spark, data_dir, "sarcasm")
    rows = ad_input_rows(spark, data_dir).withColumn("_lower", F.lower("text"))
    marked = score(rows, sarcasm, review="_lower", out="_p").withColumn(
        "sarcastic", F.coalesce(sarcasm_verdict("_p") == SARCASM_CLASSES[1], F.lit(False)))
    config = TrainConfig(task="ad", extra={"training_set": "without_sarcasm"})
    path = registry.new_bundle_path(spark, data_dir, "ad", config.seq_len, config.epoch, config)
    encoder, feats = task_features(spark, "ad", marked, config, save_vocabulary(vocabulary_rows(spark, data_dir), path),
                                   f"{path}/training_features", keep=["sarcastic"])
    in_train, plain = F.col("split") == "train", ~F.col("sarcastic")
    pairs = feats.agg(count_if(in_train).alias("all"), count_if(in_train & plain).alias("without_sarcasm"),
                      count_if(~in_train & plain).alias("test"),
                      count_if(~in_train & plain & (F.col("target") >= TRUTH_CUTOFF)).alias("real"))
    n = pairs.first()
    tested, reports = feats.filter(~in_train & plain), None
    for name, used in (("all", feats), ("without_sarcasm", feats.filter(plain))):
        if not n[name]:
            continue
        model = fit_task("ad", used, config.epoch, config.reg_param)
        if name == "without_sarcasm":
            finish(spark, "ad", encoder, model, used, config, path)
            registry.announce(spark, path)
        found = task_report(class1_probability(model.transform(tested)).withColumn("training_set", F.lit(name)),
                            "ad", ["training_set"])
        reports = found if reports is None else reports.unionByName(found)
    sizes = spark.createDataFrame([(name, n[name], n["test"]) for name in ("all", "without_sarcasm")],
                                  "training_set string, train_pairs long, test_pairs long")
    sizes = sizes.withColumn("constant_baseline", ratio(F.lit(n["real"]), F.lit(n["test"])))
    if reports is None:
        reports = spark.createDataFrame([], "training_set string, accuracy double, macro_f1 double, log_loss double")
    return sizes.join(reports.drop("constant_baseline"), "training_set", "left").select(
        "training_set", "train_pairs", "test_pairs", "accuracy", "macro_f1", "log_loss", "constant_baseline")
