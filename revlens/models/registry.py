"""Bundles trained from a data folder, kept in the shared folder and reused.

Scoring jobs need the bundle their training job produced.  A bundle is
written into a fresh folder and only then announced by a marker entry, so a
crash mid-write never yields a half bundle; the newest announced bundle wins.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid

from pyspark.sql import SparkSession

from .. import __version__
from ..sources.directory import exists, file_states, list_entries
from ..sources.tables import table_path
from ..workspace import stable_dir
from .bundle import Bundle, load_bundle
from .training import TrainConfig

TRAINING_TABLES = {"ad": ("reviews", "businesses", "users", "vocab_lines"),
                   "sarcasm": ("forum_comments", "vocab_lines")}

_CACHE: dict[str, Bundle] = {}


def registry_dir(spark: SparkSession, data_dir: str, task: str, seq_len: int, epoch: int,
                 config: TrainConfig | None = None) -> str:
    """Folder of the bundles for these options.  The key covers the data folder,
    names, sizes and times of the files trained on, the full training configuration and the package version, so a change to
    any training default leads to a fresh bundle rather than a stale one.  A
    change to the training or featurizing code should bump the package version."""
    options = (config or TrainConfig(task=task, seq_len=seq_len, epoch=epoch)).as_dict()
    files = {name: file_states(spark, table_path(data_dir, name)) for name in TRAINING_TABLES[task]}
    text = json.dumps({"data": data_dir.rstrip("/"), "files": files, "config": options,
                       "version": __version__},
                      sort_keys=True)
    key = hashlib.sha1(text.encode()).hexdigest()[:16]
    return stable_dir(spark, "bundles", task, key)


def new_bundle_path(spark: SparkSession, data_dir: str, task: str, seq_len: int, epoch: int,
                    config: TrainConfig | None = None) -> str:
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{registry_dir(spark, data_dir, task, seq_len, epoch, config)}/{name}"


def announce(spark: SparkSession, bundle_path: str) -> None:
    """Mark the bundle at ``bundle_path`` complete."""
    folder, name = bundle_path.rsplit("/", 1)
    spark.createDataFrame([(name,)], "name string").write.text(f"{folder}/_complete/{name}")


def latest(spark: SparkSession, data_dir: str, task: str, seq_len: int, epoch: int) -> Bundle | None:
    """The newest complete bundle for these options, or None."""
    folder = registry_dir(spark, data_dir, task, seq_len, epoch)
    if not exists(spark, f"{folder}/_complete"):
        return None
    done = list_entries(spark, f"{folder}/_complete")
    if not done:
        return None
    path = f"{folder}/{max(done)}"
    if path not in _CACHE:
        _CACHE[path] = load_bundle(spark, path)
    return _CACHE[path]
