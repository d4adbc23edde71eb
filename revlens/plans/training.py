"""Training, evaluation and reload jobs of the two tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import (AD_CLASSES, DEFAULT_EPOCHS, DEFAULT_SEQ_LEN, SARCASM_CLASSES,
                         SARCASM_SPLIT, SCORE_CUTOFFS, SPLIT_SEED, TRUTH_CUTOFF)
from ..operators.split import assign_split
from ..models import registry
from ..models.bundle import Bundle, load_bundle
from ..models.features import featurize
from ..models.scoring import score
from ..models.bundle import save_vocabulary
from ..models.training import (TrainConfig, TrainResult, ad_features, finish, fit_task, history,
                               sarcasm_features, stored_features, task_features, train)
from ..operators.encoder import SequenceEncoder
from ..workspace import new_run_dir
from ..operators.metrics import class_report, cutoff_sweep
from ..sources.tables import Tables
from ..sources.vocabulary import vocabulary_table as build_vocabulary_table
from .configs import check_configs
from .encoding import ad_input_rows, review_category_rows, sarcasm_input_rows, stored_ad_input_rows


def vocabulary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary of ``data_dir`` as a table of tokens and ids."""
    return build_vocabulary_table(Tables(spark, data_dir).vocab_lines)


def train_task(spark: SparkSession, data_dir: str, config: TrainConfig) -> TrainResult:
    """Train ``config.task`` on the tables of ``data_dir`` and announce its bundle."""
    path = registry.new_bundle_path(spark, data_dir, config.task, config.seq_len, config.epoch, config)
    rows = ad_input_rows(spark, data_dir) if config.task == "ad" else sarcasm_input_rows(spark, data_dir)
    result = train(spark, config.task, rows, vocabulary_rows(spark, data_dir), config, path)
    registry.announce(spark, path)
    return result


def trained_bundle(spark: SparkSession, data_dir: str, task: str, seq_len: int = DEFAULT_SEQ_LEN,
                   epoch: int = DEFAULT_EPOCHS) -> Bundle:
    """The newest bundle trained on ``data_dir`` with these options, training one if none."""
    found = registry.latest(spark, data_dir, task, seq_len, epoch)
    if found is None:
        train_task(spark, data_dir, TrainConfig(task=task, seq_len=seq_len, epoch=epoch))
        found = registry.latest(spark, data_dir, task, seq_len, epoch)
    return found


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible train / test side of each complete corpus comment (0.33 / 0.67)."""
    rows = sarcasm_input_rows(spark, data_dir).select("comment_id")
    return assign_split(rows, SARCASM_SPLIT, SPLIT_SEED, key="comment_id")


def ad_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ad model and report precision, recall and F1 at five cut-offs on both splits."""
    return train_task(spark, data_dir, TrainConfig(task="ad")).report


def sarcasm_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the sarcasm model and report held-out quality beside the constant baseline."""
    return train_task(spark, data_dir, TrainConfig(task="sarcasm")).report


def training_history(spark: SparkSession, data_dir: str, rounds: int = DEFAULT_EPOCHS) -> DataFrame:
    """Metrics after every training round, for both tasks."""
    vocab_path = trained_bundle(spark, data_dir, "sarcasm").path + "/vocabulary"
    cfg_ad, cfg_s = TrainConfig(task="ad"), TrainConfig(task="sarcasm")
    _, ad_feats = ad_features(ad_input_rows(spark, data_dir), cfg_ad, vocab_path)
    _, s_feats = sarcasm_features(sarcasm_input_rows(spark, data_dir), cfg_s, vocab_path)
    run = new_run_dir(spark, "training_history")
    ad_feats = stored_features(spark, ad_feats, f"{run}/ad")
    s_feats = stored_features(spark, s_feats, f"{run}/sarcasm")
    return (history(ad_feats, "ad", rounds, cfg_ad.reg_param)
            .unionByName(history(s_feats, "sarcasm", rounds, cfg_s.reg_param)))


def model_bundle_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the in-memory and the reloaded sarcasm bundle on every model input row."""
    result = train_task(spark, data_dir, TrainConfig(task="sarcasm"))
    reloaded = load_bundle(spark, result.bundle.path)
    rows = sarcasm_input_rows(spark, data_dir).select("comment_id", F.lower("comment").alias("review"))
    before = score(rows, result.bundle).select("comment_id", F.col("p1").alias("p_saved"))
    after = score(rows, reloaded).select("comment_id", F.col("p1").alias("p_reloaded"))
    return before.join(after, "comment_id").withColumn("seq_len", F.lit(reloaded.seq_len).cast("int"))


def bundle_evaluation(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Report of a saved sarcasm bundle on the whole complete corpus."""
    bundle = load_bundle(spark, bundle_path) if bundle_path else trained_bundle(spark, data_dir, "sarcasm")
    rows = sarcasm_input_rows(spark, data_dir).select("label", F.lower("comment").alias("review"))
    rep = class_report(score(rows, bundle), "label", "p1", SARCASM_CLASSES)
    return rep.drop("constant_baseline")


def _scored_ad_inputs(spark: SparkSession, data_dir: str, bundle: Bundle) -> DataFrame:
    rows = ad_input_rows(spark, data_dir).select(
        "label", "target", F.lower("text").alias("review"), F.lower("categories").alias("description"))
    return score(rows, bundle, description="description")


def ad_bundle_evaluation(spark: SparkSession, data_dir: str, bundle_path: str | None = None) -> DataFrame:
    """Report of a saved ad bundle on all labelled pairs at the five cut-offs."""
    bundle = load_bundle(spark, bundle_path) if bundle_path else trained_bundle(spark, data_dir, "ad")
    scored = _scored_ad_inputs(spark, data_dir, bundle)
    return cutoff_sweep(scored, "target", "p1", SCORE_CUTOFFS, TRUTH_CUTOFF, AD_CLASSES)


def ad_score_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean ad score per weak label beside its soft target."""
    scored = _scored_ad_inputs(spark, data_dir, trained_bundle(spark, data_dir, "ad"))
    return scored.groupBy("label").agg(
        F.first("target").alias("target"), F.count(F.lit(1)).alias("pairs"),
        F.avg("p1").alias("mean_score"), F.count(F.when(F.col("p1") < 0.4, 1)).alias("below_cutoff"))


def config_grid_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """One model per valid training configuration with its held-out quality.

    The configurations are a small control table, so the loop over them runs
    on the driver; each fit is a distributed job.  Configurations sharing a
    task and sequence length share one encoded, stored feature table, since
    encoding the corpus is the costly part; each still gets its own bundle.
    """
    checked = check_configs(Tables(spark, data_dir).train_configs).orderBy("config_id").collect()
    vocab = vocabulary_rows(spark, data_dir)
    inputs: dict[str, DataFrame] = {}
    shared: dict[tuple[str, int], tuple] = {}
    rows = []
    for c in checked:
        acc = f1 = None
        status = "trained" if c["status"] == "valid" else c["status"]
        if status == "trained":
            task = c["task"]
            cfg = TrainConfig(task=task, seq_len=c["seq_len"], epoch=c["epoch"], lr=c["lr"],
                              batch_size=c["batch_size"])
            path = registry.new_bundle_path(spark, data_dir, task, cfg.seq_len, cfg.epoch, cfg)
            vocab_path = save_vocabulary(vocab, path)
            key = (task, cfg.seq_len)
            if key not in shared:
                if task not in inputs:
                    inputs[task] = (stored_ad_input_rows if task == "ad" else sarcasm_input_rows)(spark, data_dir)
                shared[key] = task_features(spark, task, inputs[task], cfg, vocab_path, f"{path}/training_features")
            encoder, feats = shared[key]
            encoder = encoder.copy().setVocabularyPath(vocab_path)
            lr_model = fit_task(task, feats, cfg.epoch, cfg.reg_param)
            rep = finish(spark, task, encoder, lr_model, feats, cfg, path).report
            registry.announce(spark, path)
            if task == "ad":
                rep = rep.filter((F.col("split") == "test") & (F.col("cutoff") == 0.4))
            got = {r["report_row"]: r for r in rep.filter(F.col("report_row").isin("micro", "macro")).collect()}
            if "micro" in got and got["micro"]["accuracy"] is not None:  # else the test split is empty
                acc, f1 = float(got["micro"]["accuracy"]), float(got["macro"]["f1"])
        rows.append((c["config_id"], c["task"], c["seq_len"], c["epoch"], status, acc, f1))
    return spark.createDataFrame(rows, "config_id long, task string, seq_len int, epoch int, "
                                       "status string, test_accuracy double, test_macro_f1 double")


def sequence_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded comments and review pairs as hashed feature vectors."""
    bundle_s = trained_bundle(spark, data_dir, "sarcasm")
    t = Tables(spark, data_dir)
    c = (t.forum_comments.filter(F.col("comment").isNotNull())
         .select(F.lit("comment").alias("kind"), F.col("comment_id").cast("string").alias("id"),
                 F.lower("comment").alias("review"), F.lit(None).cast("string").alias("description")))
    p = (review_category_rows(t.reviews, t.businesses)
         .select(F.lit("review_pair").alias("kind"), F.col("review_id").alias("id"),
                 F.lower("text").alias("review"), F.lower("categories").alias("description")))
    vocab_path = bundle_s.path + "/vocabulary"
    single = SequenceEncoder(inputCols=["review"], maxLen=DEFAULT_SEQ_LEN, vocabularyPath=vocab_path)
    pair = SequenceEncoder(inputCols=["review", "description"], maxLen=DEFAULT_SEQ_LEN,
                           vocabularyPath=vocab_path)
    enc = single.transform(c).unionByName(pair.transform(p))
    return featurize(enc).select("kind", "id", "terms", "vector")
