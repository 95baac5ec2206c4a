"""Array files parsed in parts against a parser that reads them whole."""

from __future__ import annotations

import json
import re

import pytest
from pyspark.sql import functions as F

from stardeck.sources.json_arrays import read_array_files

# Documents made up for the test; some are damaged on purpose.
TRICKY = [{"a": "}]{[,\\\"", "b": {"c": [{"d": "\"}"}, {}]}}, {}, 5, [{"x": 1}, [2]], "}", None, {"é": "ü}\n"}, [], {"last": {}}]
FILES = {
    "long": json.dumps(TRICKY * 40),
    "lines": json.dumps(TRICKY * 3, indent=2, ensure_ascii=False) + "\n",
    "comma": '[{"a": 1}, {"b": 2}\n ,\n]\n',
    "plain": "[1, 2]",
    "none": " [ ] ",
    "object": json.dumps({"a": TRICKY}),
    "object_line": '{"a": {"b": 1}}\n',
    "cut": '[{"a": 1}, {"b": ',
    "cut_object": '{"a": {"b": 1}',
    "no_end": '[{"a": 1}',
    "no_comma": '[{"a": 1} {"b": 2}]',
    "two_commas": '[{"a": 1},, {"b": 2}]',
    "more": '[{"a": 1}]]',
    "after": '[{"a": 1}] {"b": 2}',
    "first_comma": '[,{"a": 1}]',
    "number": "5",
}


def plain(text: str) -> list | None:
    try:
        value = json.loads(re.sub(r",\s*\]\s*\Z", "]", text))
    except ValueError:
        return None
    return value if isinstance(value, list) else [value] if isinstance(value, dict) else None


@pytest.mark.parametrize("range_size", ["128m", "300b"])
def test_array_files(spark, tmp_path, range_size):
    for name, text in FILES.items():
        (tmp_path / f"{name}.json").write_text(text, encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", range_size)
        pieces = read_array_files(spark, str(tmp_path), tmp_path.name, "*.json")
        rows = pieces.select("file_path", F.transform("docs", lambda doc: F.coalesce(F.to_json(doc), F.lit("null"))).alias("docs")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in FILES.items():
        docs = [row.docs for row in rows if row.file_path.endswith(f"/{name}.json")]
        got = None if None in docs else sorted(json.dumps(json.loads(doc)) for part in docs for doc in part)
        want = plain(text)
        assert got == (want if want is None else sorted(map(json.dumps, want))), name
