"""Choosing a model and score cut-off for the service, and judging the choice on rows it never saw."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import AD_CLASSES, SARCASM_CLASSES, SCORE_CUTOFFS, SPLIT_SEED, TRUTH_CUTOFF
from ..models import registry
from ..models.bundle import save_bundle, save_vocabulary
from ..models.training import TrainConfig, class1_probability, fit_task, task_features
from ..operators.encoder import SequenceVectors
from ..operators.metrics import class_report, cutoff_sweep
from ..operators.split import assign_split
from ..sources.tables import Tables
from ..workspace import new_run_dir
from .configs import check_configs
from .encoding import sarcasm_input_rows, stored_ad_input_rows
from .training import vocabulary_rows

PARTS = ("train", "choice", "final")
PART_WEIGHTS = {"ad": (0.8, 0.1, 0.1), "sarcasm": (0.33, 0.335, 0.335)}
TEXTS = {"ad": ("text", "categories"), "sarcasm": ("comment",)}

SCHEMA = ("task string, config_id long, cutoff double, train_rows long, choice_rows long, final_rows long, "
          "choice_macro_f1 double, released boolean, final_accuracy double, final_macro_f1 double, "
          "final_baseline double")


def in_parts(rows: DataFrame, task: str) -> DataFrame:
    """Add ``part``: train, choice or final.  Rows with equal texts share one, so none is judged by a copy."""
    key = F.to_json(F.struct(*TEXTS[task]))
    return assign_split(rows.withColumn("_text_key", key), PART_WEIGHTS[task], SPLIT_SEED, key="_text_key",
                        names=PARTS, col="part").drop("_text_key")


def quality(scored: DataFrame, task: str) -> dict[float | None, tuple[float, float, float]]:
    """Accuracy, macro F1 and constant baseline at each cut-off (None for sarcasm); empty without rows."""
    if task == "ad":
        report = cutoff_sweep(scored.withColumn("_all", F.lit(1)), "target", "p1", SCORE_CUTOFFS, TRUTH_CUTOFF,
                              AD_CLASSES, by=["_all"])
    else:
        report = class_report(scored.withColumn("_all", F.lit(1)), "label", "p1", SARCASM_CLASSES, by=["_all"]) \
            .withColumn("cutoff", F.lit(None).cast("double"))
    return {row.cutoff: (row.accuracy, row.f1, row.constant_baseline)
            for row in report.filter(F.col("report_row") == "macro").collect()}


def best_choice(candidates: list[dict]) -> dict | None:
    """The candidate with the highest macro F1; ties go to the smaller id, then cut-off."""
    return min(candidates, default=None, key=lambda c: (
        c["choice_macro_f1"] is None, -(c["choice_macro_f1"] or 0), c["config_id"], c["cutoff"] or 0))


def release_task(spark: SparkSession, data_dir: str, task: str, configs: list, rows: DataFrame,
                 vocabulary: DataFrame) -> list[dict]:
    """Train every configuration of a task, choose one with its cut-off, judge it and save its bundle.

    Configurations of one sequence length share one stored feature table.  The
    final part is read only after the choice is made.  The bundle's configuration
    names the cut-off and the training configuration it comes from.
    """
    run = new_run_dir(spark, f"{task}_release")
    vocab_path = save_vocabulary(vocabulary, run)
    parts, features, models, found = in_parts(rows, task), {}, {}, []
    for entry in configs:
        config = TrainConfig(task=task, seq_len=entry["seq_len"], epoch=entry["epoch"], lr=entry["lr"],
                             batch_size=entry["batch_size"])
        if config.seq_len not in features:
            _, table = task_features(spark, task, parts, config, vocab_path, f"{run}/features-{config.seq_len}",
                                     keep=["part"], by="part")
            features[config.seq_len] = table.withColumn("split", F.col("part"))
            sizes = dict(table.groupBy("part").count().collect())
        feats, choice = features[config.seq_len], {}
        if sizes.get("train"):
            models[entry["config_id"]] = model = fit_task(task, feats, config.epoch, config.reg_param)
            choice = quality(class1_probability(model.transform(feats.filter(F.col("part") == "choice"))), task)
        for cutoff in SCORE_CUTOFFS if task == "ad" else (None,):
            found.append({"task": task, "config_id": entry["config_id"], "cutoff": cutoff, "config": config,
                          **{f"{part}_rows": sizes.get(part, 0) for part in PARTS},
                          "choice_macro_f1": choice.get(cutoff, (None, None))[1], "released": False})
    chosen = best_choice(found)
    if chosen is None:
        return found
    chosen["released"] = True
    model, config = models.get(chosen["config_id"]), chosen["config"]
    if model is not None:
        last = features[config.seq_len].filter(F.col("part") == "final")
        judged = quality(class1_probability(model.transform(last)), task).get(chosen["cutoff"], (None,) * 3)
        chosen.update(zip(("final_accuracy", "final_macro_f1", "final_baseline"), judged))
        config.extra = {"release": {"config_id": chosen["config_id"], "cutoff": chosen["cutoff"]}}
        path = registry.new_bundle_path(spark, data_dir, task, config.seq_len, config.epoch, config)
        inputs = ["review", "description"] if task == "ad" else ["review"]
        encoder = SequenceVectors(inputCols=inputs, maxLen=config.seq_len, vocabularyPath=vocab_path, width=config.width)
        save_bundle(spark, PipelineModel([encoder, model]), config.as_dict(), path, vocabulary)
        registry.announce(spark, path)
    return found


def model_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose, judge and publish one bundle per task among the valid training configurations."""
    valid = check_configs(Tables(spark, data_dir).train_configs).filter("status = 'valid'").orderBy("config_id").collect()
    vocabulary, names = vocabulary_rows(spark, data_dir), [part.split()[0] for part in SCHEMA.split(", ")]
    found = []
    for task, rows in (("ad", stored_ad_input_rows(spark, data_dir)), ("sarcasm", sarcasm_input_rows(spark, data_dir))):
        found += release_task(spark, data_dir, task, [c for c in valid if c["task"] == task], rows, vocabulary)
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in found], SCHEMA)
