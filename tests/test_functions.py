"""Scalar expressions: keys, hour boundaries, instants with offsets, flags and splitting."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from stardeck.functions import hour_boundaries_between, parse_flag, parse_instant, split_delimited


def test_hour_boundaries_count_crossings(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2026, 1, 1, 0, 59), dt.datetime(2026, 1, 1, 1, 1)),
         (dt.datetime(2026, 1, 1, 1, 0), dt.datetime(2026, 1, 1, 1, 59)),
         (dt.datetime(2026, 1, 2, 1, 30), dt.datetime(2026, 1, 1, 1, 30))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    assert [r.h for r in df.select(hour_boundaries_between(F.col("a"), F.col("b")).alias("h")).collect()] == [1, 0, -24]


def test_parse_instant_uses_its_offset(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    got = spark.range(1).select(parse_instant("2026-06-20 01:28:32.776 -0530").cast("string").alias("t")).first().t
    assert got == "2026-06-20 06:58:32.776"


def test_split_keeps_empty_and_quoted_fields(spark):
    # Made up for the test: a line with an empty first field, a quoted delimiter and a trailing empty field.
    line = '\t"a\tb"\t"say ""hi"""\t'
    got = spark.createDataFrame([(line,)], "l string").select(split_delimited(F.col("l"), "\t").alias("f")).first().f
    assert got == ["", '"a\tb"', '"say ""hi"""', ""]


def _quote(value: str, delim: str) -> str:
    if value == "" or delim in value or '"' in value or value in ("NULL", "null"):
        return '"' + value.replace('"', '""') + '"'
    return value


def test_split_and_clean_round_trip_random_rows(spark):
    import random

    from stardeck.functions.text import clean_field

    rng = random.Random(7)
    # Made up for the test: random field texts built from awkward characters.
    alphabet = ['a', 'Z', '0', ' ', '|', '\t', '"', "'", ',', 'é', '�', 'ß', '-', '.']
    rows = []
    for _ in range(500):
        n = rng.randint(1, 6)
        fields = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 8))) for _ in range(n)]
        fields = [f for f in fields if f not in ("NULL", "null")]
        if not fields:
            continue
        delim = rng.choice(["|", "\t"])
        rows.append((delim, [_quote(f, delim) for f in fields], fields))
    df = spark.createDataFrame([(d, d.join(quoted)) for d, quoted, _ in rows], "d string, line string")

    def parse(delim: str):
        fields = F.transform(split_delimited(F.col("line"), delim), lambda x: clean_field(x))
        return sorted(tuple(r.f) for r in df.where(F.col("d") == delim).select(fields.alias("f")).collect())

    got = parse("|") + parse("\t")
    want = sorted(tuple(f) for d, _, f in rows if d == "|") + sorted(tuple(f) for d, _, f in rows if d == "\t")
    assert got == want


def test_field_length_is_not_limited(spark):
    from stardeck.functions.text import split_delimited

    # Made up for the test: a field of a million characters, plain and quoted.
    long = "x" * 1_000_000
    rows = spark.createDataFrame([(f'1|{long}|"{long}|""q"|2',)], "line string")
    assert [len(f) for f in rows.select(split_delimited(F.col("line"), "|")).first()[0]] == [1, 1_000_000, 1_000_006, 1]


def test_values_before_a_carriage_return_are_rejected(spark):
    from stardeck.functions import text

    row = spark.createDataFrame([("12\r", "2026-01-02\n")], "n string, d string")
    got = row.select(text.parse_bigint(F.col("n")), text.parse_decimal_8_2(F.col("n")), text.parse_date(F.col("d"))).first()
    assert tuple(got) == (None, None, None)
