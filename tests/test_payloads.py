"""Payloads that are almost JSON objects, and texts that look like null markers."""

import pytest
from pyspark.sql import functions as F

from revlens.sources.csv import read_csv, write_csv
from revlens.sources.logs import next_log_id
from revlens.sources.requests import parse_payload
from revlens.workspace import new_run_dir

# All payloads are made up for the test.
PAYLOADS = {
    '{"review": "a"}': True, ' {"review": "a"} ': True, '\n{"review": "a"}': True, '\t{"review": "a"}': True,
    '{}': True, '{"review": "a"} trailing': False, "{'review': 'a'}": False, '{"review": "a"': False,
    '{"review": "a"}]': False, '{"review": "a"}] junk': False, '{"review": "a"},{}]': False,
    '{"review": "a"}, ': False, '{"review": "]"}': True, '{"review": NaN}': False, '{}, {}] [{}': False,
    'null': False, '': False, '{"review": "a"}, {"review": "b"}': False, '[{"review": "a"}]': False, '5': False}


def test_only_one_json_object_is_a_payload(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS] + [(None,)], "p string")
    got = {r["p"]: r["ok"] for r in df.select("p", parse_payload("p")["parse_ok"].alias("ok")).collect()}
    assert got == {**PAYLOADS, None: False}


def test_null_markers_survive_csv(spark):
    texts = [None, "", "\\N", "\\\\N", "N", "\\n", " \\N"]
    path = new_run_dir(spark, "test-null-markers")
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    write_csv(df, path)
    assert [r["text"] for r in read_csv(spark, path, df.schema).orderBy("id").collect()] == texts


def test_unreadable_log_is_an_error(spark):
    path = new_run_dir(spark, "test-log")
    assert next_log_id(spark, path, "sarcasm") == 1
    spark.range(1).select(F.lit("x").alias("id")).write.parquet(f"{path}/batch_id=0")
    with pytest.raises(Exception):
        next_log_id(spark, path, "sarcasm")
