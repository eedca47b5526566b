"""Jobs that write files or tables and read them back, and fits over written features."""

import os

import pytest
from pyspark.sql import functions as F
from tessera.plans import  passengers, ratings, weather


def test_malformed_passenger_records_are_set_aside(spark, scratch):
    path = os.path.join(scratch, "list.csv")
    header = ",".join(passengers.SCHEMAS["passengers"].names)
    with open(path, "w", newline="") as f:  # made up for the test
        f.write(header + '\n1,1,3,"Low, ""Al""\r\nMr"" ",male,,0,0,0042,,,S\n2,0,1,Short\n3,,2, Ann ,female,n/a,0,0,A 7,8.5,C1,\n')
    good = passengers.load_passenger_file(spark, path, f"{scratch}/out").collect()
    bad = spark.read.parquet(f"{scratch}/out/quarantine").collect()
    counts = {r["reason"]: r["records"] for r in spark.read.parquet(f"{scratch}/out/counts").collect()}
    assert counts == {"good": 1, "short": 1, "bad_number": 1}
    assert [(r["name"], r["ticket_number"], r["fare"], r["age"]) for r in good] == [('Low, "Al"\r\nMr" ', 42, 0.0, None)]
    assert {(r["_record"].strip(), r["reason"]) for r in bad} == {("2,0,1,Short", "short"), ("3,,2, Ann ,female,n/a,0,0,A 7,8.5,C1,", "bad_number")}


def test_genre_taste_counts_each_genre_once(spark, scratch):
    # ratings, people and films are made up for the test
    with open(os.path.join(scratch, "ratings.txt"), "w") as f:
        f.write("1::10::4::5\n1::10::2::9\n1::11::5::5\n2::10::3::5\n9::10::1::5\n2::99::1::5\n")
    given = ratings.load_rating_file(spark, os.path.join(scratch, "ratings.txt"))
    people = spark.createDataFrame([(1, 25), (2, 25)], "user_id long, age int")
    films = spark.createDataFrame([(10, "A", "Noir|Noir||War"), (11, "B", "War"), (12, "C", "(no genres listed)")],
                                  "movie_id long, title string, genres string")
    got = {tuple(r) for r in ratings.genre_taste(given, people, films).collect()}
    assert got == {("Noir", 25, 2, 2, 2.5), ("War", 25, 3, 2, 10 / 3)}


def test_temperature_model_without_a_unique_fit_is_null(spark, scratch):
    rows = [(f"S{i}", "20050101", e, v) for i in range(3) for e, v in (("TMAX", 10 * i), ("TMIN", i), ("PRCP", 2 * i))]  # made up for the test
    table = spark.createDataFrame(rows, "station string, obs_date string, element string, value int")
    table.withColumns({c: F.lit(None).cast("string") for c in ("m_flag", "q_flag", "s_flag", "obs_time")}).write.parquet(f"{scratch}/weather.parquet")
    got = {tuple(r) for r in weather.temperature_model_holdout(spark, scratch).collect()}
    assert got == {("train", 3, None, None, None, None), ("test", 0, None, None, None, None)}
