"""Document word statistics, weather extremes and event JSON against DuckDB reference SQL."""

import pytest

from tessera.plans import events, weather
from tessera.functions.json import json_int_field, json_minify
from tests.conftest import assert_matches_sql


def test_weather_ingest(spark, small_dir, scratch):
    got = weather.weather_readings_ingest(spark, small_dir, scratch)
    assert_matches_sql(got, weather.WEATHER_READINGS_INGEST_SQL, small_dir)


def test_json_helpers(spark):
    # Made-up property documents for the test.
    rows = [('{"k": 7, "x": [1, 2]}',), ('{"k": 7.5}',), ('{"k": "7"}',), ('[1, 2]',), ('{bad',), (None,),
            ('{ "a" : "x  y", "k" : -3 }',), ('{"p": 1.50}',)]
    df = spark.createDataFrame(rows, "props string")
    got = df.select(json_int_field(df.props, "k").alias("k"), json_minify(df.props).alias("m")).collect()
    assert [r["k"] for r in got] == [7, None, None, None, None, None, -3, None]
    assert [r["m"] for r in got] == ['{"k":7,"x":[1,2]}', '{"k":7.5}', '{"k":"7"}', '[1,2]', None, None,
                                     '{"a":"x  y","k":-3}', '{"p":1.50}']


def test_json_with_text_after_the_value_does_not_parse(spark):
    bad = ['{"k":1} x', '{"k":1}] [2', '{"k":1}} {"k":2', '{"k":1}, {"k":2}', '{"k":1}, "a":2', "", " "]
    df = spark.createDataFrame([(b,) for b in bad] + [(' {"k": 1} ',)], "props string")
    got = df.select(json_int_field(df.props, "k"), json_minify(df.props)).collect()
    assert [tuple(r) for r in got] == [(None, None)] * len(bad) + [(1, '{"k":1}')]


def test_properties_with_a_repeated_key_parse(spark, scratch):
    # made-up properties for the test
    spark.createDataFrame([(1, '{"k": 1, "k": 2}'), (2, '{"k": 1, "k"}')], "event_id long, props string").write.parquet(f"{scratch}/events.parquet")
    got = {r["event_id"]: (r["k"], r["props_min"]) for r in events.event_props_extract(spark, scratch).collect()}
    assert got == {1: (2, '{"k":1,"k":2}'), 2: (None, None)}
