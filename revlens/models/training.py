"""Training and evaluation of the two stand-in classifiers with MLlib.

Both tasks encode their texts as word pieces, hash the pieces into sparse
features and fit a logistic regression for a number of rounds (L-BFGS
iterations).  The ad model fits soft targets by binary cross-entropy: each
example becomes two weighted rows, label 1 with weight ``y`` and label 0
with weight ``1 - y``, whose weighted log-likelihood is exactly the
cross-entropy.  Only coefficients and metric rows reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..constants import (AD_CLASSES, AD_SPLIT, DEFAULT_BATCH_SIZE, DEFAULT_EPOCHS, DEFAULT_LR,
                         DEFAULT_SEQ_LEN, DEFAULT_WIDTH, SARCASM_CLASSES, SARCASM_SPLIT, SCORE_CUTOFFS,
                         SPLIT_SEED, TRUTH_CUTOFF)
from ..operators.encoder import SequenceVectors
from ..operators.metrics import class_report, cutoff_sweep
from ..operators.split import assign_split, row_key
from .bundle import Bundle, save_bundle, save_vocabulary

REG_PARAM = 1e-2


@dataclass
class TrainConfig:
    """Options of one training run; ``lr`` and ``batch_size`` are recorded only."""

    task: str
    seq_len: int = DEFAULT_SEQ_LEN
    epoch: int = DEFAULT_EPOCHS
    lr: float = DEFAULT_LR
    batch_size: int = DEFAULT_BATCH_SIZE
    width: int = DEFAULT_WIDTH
    reg_param: float = REG_PARAM
    seed: int = SPLIT_SEED
    extra: dict = field(default_factory=dict)

    def as_dict(self) -> dict:
        return asdict(self)


@dataclass
class TrainResult:
    bundle: Bundle
    scored: DataFrame
    report: DataFrame


def _encoder(cols: list[str], config: TrainConfig, vocab_path: str) -> SequenceVectors:
    return SequenceVectors(inputCols=cols, maxLen=config.seq_len, vocabularyPath=vocab_path,
                           width=config.width)


def _features(df: DataFrame, encoder: SequenceVectors, keep: list[str]) -> DataFrame:
    return encoder.transform(df).select(*keep, "vector")


def class1_probability(scored: DataFrame, out: str = "p1") -> DataFrame:
    """Add ``out`` = probability of class 1 from MLlib's ``probability`` vector."""
    return scored.withColumn(out, vector_to_array("probability")[1])


def weighted_soft_rows(df: DataFrame, target: str = "target") -> DataFrame:
    """Two rows per example: label 1 weighted ``target`` and label 0 weighted ``1 - target``."""
    both = F.array(F.struct(F.lit(1.0).alias("label"), F.col(target).alias("weight")),
                   F.struct(F.lit(0.0).alias("label"), (1 - F.col(target)).alias("weight")))
    return df.select("*", F.explode(both).alias("_lw")).select("*", "_lw.label", "_lw.weight").drop("_lw")


def fit_soft_target_lr(train: DataFrame, rounds: int, reg_param: float,
                       features: str = "vector", target: str = "target") -> LogisticRegressionModel:
    """Logistic regression fitted to soft targets by cross-entropy."""
    lr = LogisticRegression(featuresCol=features, labelCol="label", weightCol="weight",
                            maxIter=rounds, regParam=reg_param, elasticNetParam=0.0,
                            standardization=False, family="binomial", tol=1e-9)
    return lr.fit(weighted_soft_rows(train, target))


def fit_label_lr(train: DataFrame, rounds: int, reg_param: float, features: str = "vector",
                 label: str = "label") -> LogisticRegressionModel:
    """Binomial logistic regression on 0/1 labels (a two-way softmax)."""
    lr = LogisticRegression(featuresCol=features, labelCol="_y", maxIter=rounds, regParam=reg_param,
                            elasticNetParam=0.0, standardization=False, family="binomial", tol=1e-9)
    return lr.fit(train.withColumn("_y", F.col(label).cast("double")))


def ad_features(rows: DataFrame, config: TrainConfig, vocab_path: str,
                keep: Sequence[str] = ()) -> tuple[SequenceVectors, DataFrame]:
    """Split and featurize complete labelled pairs (``text, categories, target``), with any ``keep`` columns."""
    keyed = rows.withColumn("_key", row_key(["text", "categories", "label"]))
    split = assign_split(keyed, AD_SPLIT, config.seed, key="_key")
    src = split.withColumnRenamed("text", "review").withColumnRenamed("categories", "description")
    encoder = _encoder(["review", "description"], config, vocab_path)
    return encoder, _features(src, encoder, ["split", "target", *keep])


def sarcasm_features(rows: DataFrame, config: TrainConfig, vocab_path: str,
                     keep: Sequence[str] = ()) -> tuple[SequenceVectors, DataFrame]:
    """Split and featurize complete corpus rows (``comment_id, comment, label``), with any ``keep`` columns."""
    split = assign_split(rows.select("comment_id", "comment", "label", *keep), SARCASM_SPLIT, config.seed,
                         key="comment_id")
    src = split.withColumnRenamed("comment", "review")
    encoder = _encoder(["review"], config, vocab_path)
    return encoder, _features(src, encoder, ["comment_id", "split", "label", *keep])


def ad_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report of the ad model on both splits at the five cut-offs, per group of ``by``."""
    return cutoff_sweep(scored, "target", "p1", SCORE_CUTOFFS, TRUTH_CUTOFF, AD_CLASSES, by=[*by, "split"])


def sarcasm_report(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Report of the sarcasm model on its test split, per group of ``by``."""
    test = scored.filter(F.col("split") == "test")
    return class_report(test, "label", "p1", SARCASM_CLASSES, by=by)


def stored_features(spark: SparkSession, feats: DataFrame, path: str, by: str = "split") -> DataFrame:
    """Write featurized rows once below ``path``, one folder per value of ``by``, and read them back.

    Every fit and report scans the features again; reading a written table
    means a lost executor costs a re-read, not a re-run of the encoder.  MLlib
    caches its own copy for the length of a fit.  A filter on ``by`` reads only
    the folders it needs, so a fit does not decode the vectors of the test rows.
    """
    feats.write.partitionBy(by).parquet(path)
    return spark.read.schema(feats.schema).parquet(path)


def task_features(spark: SparkSession, task: str, rows: DataFrame, config: TrainConfig,
                  vocab_path: str, store: str, keep: Sequence[str] = (),
                  by: str = "split") -> tuple[SequenceVectors, DataFrame]:
    """Split, encode and featurize the training rows of ``task`` once, stored at ``store`` in folders by ``by``."""
    maker = ad_features if task == "ad" else sarcasm_features
    encoder, feats = maker(rows, config, vocab_path, keep)
    return encoder, stored_features(spark, feats, store, by)


def fit_task(task: str, feats: DataFrame, rounds: int, reg_param: float) -> LogisticRegressionModel:
    """Fit the task's model on the train split of featurized rows."""
    train = feats.filter(F.col("split") == "train")
    if task == "ad":
        return fit_soft_target_lr(train, rounds, reg_param)
    return fit_label_lr(train, rounds, reg_param)


def finish(spark: SparkSession, task: str, encoder: SequenceVectors, lr_model: LogisticRegressionModel,
           feats: DataFrame, config: TrainConfig, path: str) -> TrainResult:
    """Assemble, save and evaluate a fitted model as a bundle at ``path``."""
    model = PipelineModel([encoder, lr_model])
    cfg = {**config.as_dict(), "task": task}
    save_bundle(spark, model, cfg, path)
    scored = class1_probability(lr_model.transform(feats))
    report = ad_report(scored) if task == "ad" else sarcasm_report(scored)
    return TrainResult(Bundle(model, cfg, path), scored, report)


def train(spark: SparkSession, task: str, rows: DataFrame, vocabulary: DataFrame, config: TrainConfig,
          path: str) -> TrainResult:
    """Fit ``task``'s model on the train split of ``rows``, save its bundle at ``path``
    and report (both splits at five cut-offs for ads, the test split for sarcasm)."""
    vocab_path = save_vocabulary(vocabulary, path)
    encoder, feats = task_features(spark, task, rows, config, vocab_path, f"{path}/training_features")
    lr_model = fit_task(task, feats, config.epoch, config.reg_param)
    return finish(spark, task, encoder, lr_model, feats, config, path)


def train_ad(spark: SparkSession, rows: DataFrame, vocabulary: DataFrame, config: TrainConfig,
             path: str) -> TrainResult:
    """Fit and save the ad model; ``rows`` are complete labelled pairs with targets."""
    return train(spark, "ad", rows, vocabulary, config, path)


def train_sarcasm(spark: SparkSession, rows: DataFrame, vocabulary: DataFrame, config: TrainConfig,
                  path: str) -> TrainResult:
    """Fit and save the sarcasm model; ``rows`` are complete corpus rows."""
    return train(spark, "sarcasm", rows, vocabulary, config, path)


def history(feats: DataFrame, task: str, rounds: int, reg_param: float) -> DataFrame:
    """Metrics after each of ``rounds`` training rounds.

    MLlib has no per-iteration callback, so round ``r`` is a fit with
    ``maxIter = r``; this costs one fit per round and is meant for choosing
    the number of rounds, not for routine training.  All fitted models score
    the rows in one pass.
    """
    scored = feats
    for r in range(1, rounds + 1):
        model = fit_task(task, feats, r, reg_param)
        scored = class1_probability(model.transform(scored), f"_p{r}").drop(
            "rawPrediction", "probability", "prediction")
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("round"), F.col(f"_p{r}").alias("p1"))
                               for r in range(1, rounds + 1)])).alias("_scored")
    scored = scored.select("split", "target" if task == "ad" else "label", each).select("*", "_scored.*")
    if task == "ad":
        report = ad_report(scored, by=["round"])
    else:
        report = sarcasm_report(scored, by=["round"]).withColumns(
            {"split": F.lit("test"), "cutoff": F.lit(None).cast("double")})
    return report.select(F.lit(task).alias("task"), "round", "split", "cutoff", "report_row", "precision",
                         "recall", "f1", "support", "accuracy", "log_loss")
