"""CSV round trips of awkward text, folder loading and write safety."""

import datetime as dt

import pytest

from revlens.sources.csv import read_csv, write_csv
from revlens.sources.directory import read_tables, table_name
from revlens.workspace import new_run_dir

SCHEMA = "id int, text string, x double, ts timestamp"
ROWS = [  # made-up values covering the awkward cases
    (1, 'line one\nline "two"\r\nthree, with comma', 0.1, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
    (2, "  outer spaces \t", 1e-300, dt.datetime(2008, 1, 1)),
    (3, "", None, None),
    (4, None, 2.5, dt.datetime(2026, 6, 30, 23, 59, 59, 999999)),
    (5, "back\\slash and \\N and \\\\N", -0.0, dt.datetime(2015, 5, 5, 5, 5, 5, 1)),
    (6, "ünïcödé 日本語 😀 &amp; it's", 3.141592653589793, dt.datetime(2019, 12, 31)),
]


def test_round_trip(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = new_run_dir(spark, "test-csv") + "/t"
    write_csv(df, path)
    back = read_csv(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_fails_when_exists(spark):
    df = spark.createDataFrame(ROWS[:1], SCHEMA)
    path = new_run_dir(spark, "test-csv") + "/t"
    write_csv(df, path)
    with pytest.raises(Exception):
        write_csv(df, path)


def test_table_folder(spark):
    folder = new_run_dir(spark, "test-folder")
    write_csv(spark.createDataFrame(ROWS, SCHEMA), f"{folder}/reviews.2019.csv")
    write_csv(spark.createDataFrame(ROWS[:2], SCHEMA), f"{folder}/users.csv")
    tables = read_tables(spark, folder)
    assert sorted(tables) == ["reviews", "users"]
    assert tables["reviews"].count() == len(ROWS)
    assert spark.sql("SELECT count(*) FROM users").first()[0] == 2
    assert table_name("reviews.2019.csv") == "reviews"


def test_inferred_types(spark):
    df = spark.createDataFrame([(1, "a, \"b\"\nc", 2.5), (2, None, None)], "n int, t string, x double")
    path = new_run_dir(spark, "test-csv") + "/t"
    write_csv(df, path)
    back = read_csv(spark, path)
    types = dict(back.dtypes)
    assert types["n"] == "int" and types["x"] == "double" and types["t"] == "string"
    assert sorted(back.collect()) == sorted(df.collect())
