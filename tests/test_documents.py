"""JSON document handling on made-up weather lines covering the dirty forms."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from stardeck.plans import weather
from stardeck.sources import documents as D

# Made up for the test: observation lines in every shape the loader meets.
OBS = {"time": 1780000000, "city": {"id": "42", "name": "Testville", "coord": {"lat": 1.5}},
       "main": {"temp": 300.15}, "weather": [{"main": "Rain"}, {"main": "Mist", "icon": "50d"}],
       "alerts": [{"event": "Wind", "zones": ["Z1", "Z2"]}, {"event": "Heat", "zones": []}]}
TEXT = json.dumps(OBS)
LINES = [
    ("f", 1, TEXT),
    ("f", 2, f"[{TEXT}, {TEXT}]"),
    ("f", 3, f"[{TEXT},  ]"),
    ("f", 4, TEXT[:40]),
    ("f", 5, TEXT.replace('"time"', "time").replace('"city"', "city")),
    ("f", 6, TEXT + " trailing"),
    ("f", 7, '{"a": 1,}'),
]


def docs(spark):
    return spark.createDataFrame(LINES, "file_path string, line_no bigint, doc string")


def test_classify_strict_json(spark):
    got = {r.line_no: (r.valid, r.doc_type) for r in weather.classify(docs(spark)).collect()}
    assert got == {
        1: (True, "OBJECT"), 2: (True, "ARRAY"), 3: (False, None), 4: (False, None),
        5: (False, None), 6: (False, None), 7: (False, None),
    }


def test_observations_repair_one_trailing_comma(spark):
    obs = weather.observations(docs(spark))
    assert sorted((r.line_no, r.elem) for r in obs.collect()) == [(1, 0), (2, 0), (2, 1), (3, 0)]
    typed = weather.shred(obs).collect()
    assert all(r.city_id == 42 and abs(r.temp_avg - 27.0) < 1e-9 and r.weather == "Rain" for r in typed)


def test_flatten_nested_and_lenient(spark):
    obs = weather.observations(docs(spark)).where("line_no = 1")
    zones = obs.select(
        F.posexplode(D.elements(D.path(F.col("obs"), "$.alerts", "variant"))).alias("i", "a")
    ).select("i", F.posexplode(D.elements(D.path(F.col("a"), "$.zones", "variant"))).alias("j", "z"))
    assert sorted((r.i, r.j) for r in zones.collect()) == [(0, 0), (0, 1)]
    lenient = docs(spark).select("line_no", D.lenient_json(F.col("doc")).alias("v")).where("v IS NOT NULL")
    assert 5 in {r.line_no for r in lenient.collect()}
    assert 4 not in {r.line_no for r in lenient.collect()}


def test_object_without_null_keys(spark):
    df = spark.createDataFrame([(1, None, "Zürich")], "id bigint, name string, city string")
    text = df.select(D.to_json_object(F.struct("id", "name", "city")).alias("j")).first().j
    assert json.loads(text) == {"id": 1, "city": "Zürich"}


def test_read_documents_from_files(spark, tmp_path):
    lines_dir = tmp_path / "lines"
    lines_dir.mkdir()
    (lines_dir / "a.json").write_text('{"id": 1, "tags": ["x"]}\n{"id": 2}\n')
    arrays_dir = tmp_path / "arrays"
    arrays_dir.mkdir()
    # Made up for the test: an outer-array file with a trailing comma, as exported by some tools.
    (arrays_dir / "b.json").write_text('[\n  {"id": 3},\n  {"id": 4},\n]\n')
    rows = D.read_documents(spark, str(lines_dir)).select(D.path(F.col("doc"), "$.id", "int").alias("id"))
    assert sorted(r.id for r in rows.collect()) == [1, 2]
    rows = D.read_documents(spark, str(arrays_dir), outer_array=True).select(
        D.path(F.col("doc"), "$.id", "int").alias("id")
    )
    assert sorted(r.id for r in rows.collect()) == [3, 4]


def test_only_one_whole_value_is_json(spark):
    from stardeck.sources.documents import lenient_json, strict_json, top_level_type

    # Broken texts are made up for the test: (text, strict, lenient, type).
    cases = [
        ('{"a":1}', True, True, "OBJECT"),
        ('\t {"a":1} ', True, True, "OBJECT"),
        ("{a:1}", False, True, "OBJECT"),
        ('{"a":1}]', False, False, "OBJECT"),
        ('{"a":1}}', False, False, "OBJECT"),
        ('{"a":1} x', False, False, "OBJECT"),
        ('{"a":1},{"a":2}', False, False, "OBJECT"),
        ("{'a':1}", False, False, "OBJECT"),
        ('{"a":NaN}', False, False, "OBJECT"),
        ("[1,2]", True, True, "ARRAY"),
        ("", False, False, None),
    ]
    rows = spark.createDataFrame([(i, case[0]) for i, case in enumerate(cases)], "i int, t string")
    t = F.col("t")
    got = rows.select("i", strict_json(t).isNotNull().alias("s"), lenient_json(t).isNotNull().alias("l"), top_level_type(t).alias("k"))
    assert [(r.s, r.l, r.k) for r in got.orderBy("i").collect()] == [case[1:] for case in cases]
