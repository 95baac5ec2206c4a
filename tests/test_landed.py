"""Landed-file loading against a brute-force line parser written in plain Python."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import re

from pyspark.sql import functions as F

from stardeck.sources import delimited
from stardeck.plans import tickets
from stardeck.plans.loading import load_new_sales_files, record_loaded_files
from stardeck.sources import landed

from .conftest import rows_of


def split_line(line: str, delim: str) -> list[str]:
    """Split at delimiters outside double quotes, keeping the quotes."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if quoted and i + 1 < len(line) and line[i + 1] == '"':
                cur.append('""')
                i += 2
                continue
            if not quoted and line.find('"', i + 1) == -1:
                cur.append(ch)
                i += 1
                continue
            quoted = not quoted
            cur.append(ch)
        elif ch == delim and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def clean(raw: str | None) -> str | None:
    if raw is None:
        return None
    if len(raw) >= 2 and raw.startswith('"') and raw.endswith('"'):
        raw = raw[1:-1].replace('""', '"')
    return None if raw in ("", "NULL", "null") else raw


TRUE = {"true", "t", "yes", "y", "on", "1"}
FALSE = {"false", "f", "no", "n", "off", "0"}


def typed(field: landed.Field, text: str | None):
    """(value, ok) for one field text."""
    if text is None:
        return None, not field.required
    if field.kind == "bigint":
        if not re.fullmatch(r"-?[0-9]+", text) or not -(2**63) <= int(text) < 2**63:
            return None, False
        return int(text), True
    if field.kind == "decimal":
        if not re.fullmatch(r"-?[0-9]{1,6}(\.[0-9]{1,2})?", text):
            return None, False
        return decimal.Decimal(text).quantize(decimal.Decimal("0.01")), True
    if field.kind == "timestamp":
        try:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", text):
                raise ValueError
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S"), True
        except ValueError:
            return None, False
    if field.kind == "date":
        try:
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
                raise ValueError
            return dt.datetime.strptime(text, "%Y-%m-%d").date(), True
        except ValueError:
            return None, False
    if field.kind == "flag":
        low = text.lower()
        if low in TRUE:
            return True, True
        if low in FALSE:
            return False, True
        return None, False
    return text, field.max_len is None or len(text) <= field.max_len


def brute_force(lines, ds: landed.LandedDataset):
    """Loaded rows of one dataset, computed line by line."""
    good, bad_files = [], set()
    for path, no, line in lines:
        if not (path.startswith(ds.prefix) and path.endswith(ds.suffix)) or no <= 1:
            continue
        raw = split_line(line, ds.delimiter)
        values, ok = [], True
        for i, f in enumerate(ds.fields):
            v, fine = typed(f, clean(raw[i] if i < len(raw) else None))
            values.append(v)
            ok = ok and fine
        if ok:
            good.append((path, no, *values))
        else:
            bad_files.add(path)
    if ds.skip_file_on_error:
        good = [r for r in good if r[0] not in bad_files]
    return good


# Made up for the test: lines with quoting, NULL tokens, ragged rows and bad values.
ODD_LINES = [
    ("stage/tickets/venue/20260101/a.csv.gz", 1, "venueid|venuename|venuecity|venuestate|venueseats"),
    ("stage/tickets/venue/20260101/a.csv.gz", 2, '1|"Hall | One"|Town|NY|100'),
    ("stage/tickets/venue/20260101/a.csv.gz", 3, '2|"The ""Big"" Room"|NULL|""|'),
    ("stage/tickets/venue/20260101/a.csv.gz", 4, "3|Short"),
    ("stage/tickets/venue/20260101/a.csv.gz", 5, "4|Extra|City|CA|5|x|y"),
    ("stage/tickets/venue/20260101/a.csv.gz", 6, "5|Name|City|N.Y.|10"),
    ("stage/tickets/venue/20260101/a.csv.gz", 7, " 6|Name|City|NY|10"),
    ("stage/tickets/venue/20260101/a.csv.gz", 8, "7|Qu�bec|City|QC|1,200"),
    ("stage/tickets/venue/20260101/a.csv.gz", 9, "null|Name|City|NY|1"),
    ("stage/tickets/venue/20260101/a.csv.gz", 10, '8|O"Brien|City|NY|99999999999999999999'),
    ("stage/tickets/venue/20260101/b.csv", 2, "9|Not selected|City|NY|1"),
    ("stage/tickets/events/20260101/e.csv.gz", 1, "header"),
    ("stage/tickets/events/20260101/e.csv.gz", 2, "1|2|3|4|Show|2026-01-01 10:00:00"),
    ("stage/tickets/events/20260101/e.csv.gz", 3, "2|2|3|4|Show|2026-02-30 10:00:00"),
    ("stage/tickets/events/20260101/f.csv.gz", 2, "3|2|3|4|Other|2026-01-01 10:00:00"),
]


def test_odd_lines_match_brute_force(spark):
    df = spark.createDataFrame(ODD_LINES, "file_path string, line_no bigint, line string")
    for ds in (tickets.VENUE, tickets.EVENTS):
        got = rows_of(landed.load(df, ds).loaded.collect())
        assert got == rows_of(brute_force(ODD_LINES, ds)), ds.name
    venues = {r.venueid: r for r in landed.load(df, tickets.VENUE).loaded.collect()}
    assert venues[1].venuename == "Hall | One"
    assert venues[2].venuename == 'The "Big" Room' and venues[2].venuecity is None
    assert venues[3].venuecity is None and 4 in venues and 5 not in venues and 6 not in venues
    events = landed.load(df, tickets.EVENTS)
    assert [r.eventid for r in events.loaded.collect()] == [3]
    reasons = {r.line_no: r.reason for r in events.rejected.collect()}
    assert reasons[2] == landed.FILE_SKIPPED and reasons[3].startswith("starttime")


def test_all_datasets_match_brute_force(spark, sf001):
    lines_df = spark.read.parquet(os.path.join(sf001, "ticket_lines.parquet"))
    lines = [tuple(r) for r in lines_df.collect()]
    for ds in tickets.DATASETS:
        got = rows_of(landed.load(lines_df, ds).loaded.collect())
        assert got == rows_of(brute_force(lines, ds)), ds.name


def test_loaded_plus_rejected_equals_lines_read(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "ticket_lines.parquet"))
    for ds in tickets.DATASETS:
        result = landed.load(lines, ds)
        read = landed.select_files(lines, ds).where("line_no > 1").count()
        assert result.loaded.count() + result.rejected.count() == read, ds.name


def test_new_files_only_skips_recorded_files(spark):
    # Made up for the test: two small sales files.
    rows = [
        ("stage/tickets/sales/20260101/a.csv.gz", 1, "h"),
        ("stage/tickets/sales/20260101/a.csv.gz", 2, "1\t1\t1\t1\t1\t1\t1\t1.00\t0.10\t2026-01-01 00:00:00"),
        ("stage/tickets/sales/20260102/b.csv.gz", 1, "h"),
        ("stage/tickets/sales/20260102/b.csv.gz", 2, "2\t1\t1\t1\t1\t1\t1\t1.00\t0.10\t2026-01-01 00:00:00"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    registry = record_loaded_files(None, lines.where(F.col("file_path").contains("20260101")))
    first = load_new_sales_files(spark, lines, registry)
    assert [r.salesid for r in first.collect()] == [2]
    registry = record_loaded_files(registry, first)
    assert load_new_sales_files(spark, lines, registry).count() == 0
    assert load_new_sales_files(spark, lines, registry, force=True).count() == 2


def test_loader_options_quote_tokens_strict_and_pattern(spark):
    # Made up for the test: single-quoted fields, a custom NULL token, ragged rows.
    rows = [
        ("stage/tickets/venue/20260101/keep_1.csv.gz", 2, "1|'A|B'|N/A|NY|5"),
        ("stage/tickets/venue/20260101/keep_1.csv.gz", 3, "2|'It''s'|City|NY|5|extra"),
        ("stage/tickets/venue/20260101/keep_1.csv.gz", 4, "3|Short"),
        ("stage/tickets/venue/20260101/skip_1.csv.gz", 2, "4|Other|City|NY|5"),
    ]
    lines = spark.createDataFrame(rows, "file_path string, line_no bigint, line string")
    import dataclasses

    ds = dataclasses.replace(tickets.VENUE, quote="'", null_tokens=("N/A",), name_pattern=r"^\d{8}/keep_")
    loaded = {r.venueid: r for r in landed.load(lines, ds).loaded.collect()}
    assert set(loaded) == {1, 2, 3}
    assert loaded[1].venuename == "A|B" and loaded[1].venuecity is None
    assert loaded[2].venuename == "It's"
    strict = dataclasses.replace(ds, strict_field_count=True)
    result = landed.load(lines, strict)
    assert [r.venueid for r in result.loaded.collect()] == [1]
    assert sorted(r.line_no for r in result.rejected.collect()) == [3, 4]


def test_list_files_and_query_in_place(spark, tmp_path):
    from stardeck.sources.files import list_files, query_files

    folder = str(tmp_path / "landed")
    spark.range(5).write.json(folder)
    listed = list_files(spark, folder, "*.json")
    assert listed.count() >= 1 and set(listed.columns) == {"path", "length", "modificationTime"}
    assert query_files(spark, folder, "json").count() == 5


def test_a_large_table_is_written_as_several_gzip_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "ROWS_PER_FILE", 10)
    delimited.write_delimited(spark.range(35).coalesce(1), str(tmp_path / "t"), "|")
    assert len(list((tmp_path / "t").glob("*.csv.gz"))) == 4
    assert spark.read.option("header", True).csv(str(tmp_path / "t")).count() == 35
