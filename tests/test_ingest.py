import datetime as dt
import os
import re

import pytest

from cabweather.plans import ingest
from cabweather.schemas import EXTRACT_FIELDS
from cabweather.sources.export_lines import column_types, good_rows, named_fields, parse_lines, rejected_rows, typed_table
from cabweather.sources.tables import EXPORT_LINE_SCHEMA

LONGS = {n for n, t in EXTRACT_FIELDS if t.typeName() in ("long", "integer")}
DOUBLES = {n for n, t in EXTRACT_FIELDS if t.typeName() == "double"}
STAMPS = {n for n, t in EXTRACT_FIELDS if t.typeName() == "timestamp_ntz"}
NAMES = [n for n, _ in EXTRACT_FIELDS]


def split_line(line):
    """Plain-Python tokenizer: a character-by-character state machine."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == "\\" and i + 1 < len(line):
                cur.append(line[i:i + 2])
                i += 2
                continue
            if ch == '"':
                quoted = False
            cur.append(ch)
        elif ch == '"':
            quoted = True
            cur.append(ch)
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def value_of(raw):
    if raw == "":
        return None
    if raw.startswith('"'):
        m = re.fullmatch(r'"((?:[^"\\]|\\.)*)"', raw, re.S)
        inner = m.group(1) if m else raw[1:]
        return re.sub(r"\\(.)", r"\1", inner, flags=re.S)
    return raw


def convert(name, text):
    if text is None:
        return True, None
    if name in LONGS:
        ok = re.fullmatch(r"[+-]?[0-9]+", text) is not None
        return ok, int(text) if ok else None
    if name in DOUBLES:
        try:
            return True, float(text)
        except ValueError:
            return False, None
    if name in STAMPS:
        m = re.fullmatch(r"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}) UTC", text)
        if not m:
            return False, None
        try:
            return True, dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return False, None
    return True, text


def plain_parse(rows):
    headers = {}
    for f, n, line in rows:
        if n == 1:
            headers[f] = [value_of(h).strip() for h in split_line(line.lstrip("﻿"))]
    good, bad = {}, {}
    for f, n, line in rows:
        if n <= 1 or line == "":
            continue
        fields, head = split_line(line), headers.get(f)
        if head is None or len(fields) != len(head):
            bad[(f, n)] = "field_count"
            continue
        values, ok = {}, True
        for name in NAMES:
            text = value_of(fields[head.index(name)]) if name in head else None
            fine, v = convert(name, text)
            ok &= fine
            values[name] = v
        if ok:
            good[(f, n)] = values
        else:
            bad[(f, n)] = "bad_value"
    return good, bad


# Made-up export lines covering each parsing rule.
HEADER_A = "﻿" + ",".join(NAMES)
HEADER_B = ",".join(["taxi_id", "unique_key", "batch_label"] + NAMES[2:-1])
ROW = ["k1", "t1", "2023-01-05 07:00:00 UTC", "2023-01-05 07:15:00 UTC", "900", "1.5", "",
       "17031000001", "8", "", "10.0", "1.0", "0.0", "0.0", "11.0", "Cash", '"Cab, \\"A\\" Inc."',
       "41.9", "-87.6", '"POINT (-87.6 41.9)"', "", "", "", "2023"]
HAND_LINES = [
    ("a.csv", 1, HEADER_A),
    ("a.csv", 2, ",".join(ROW)),
    ("a.csv", 3, ""),
    ("a.csv", 4, ",".join(ROW[:-1])),
    ("a.csv", 5, ",".join(ROW[:4] + ["9x"] + ROW[5:])),
    ("a.csv", 6, ",".join(ROW[:2] + ["2023-02-30 07:00:00 UTC"] + ROW[3:])),
    ("a.csv", 7, "ERROR: export interrupted"),
    ("a.csv", 8, ",".join(ROW[:16] + ['"unclosed, quote'])),
    ("b.csv", 1, HEADER_B),
    ("b.csv", 2, ",".join(["t2", "k2", "batch-7"] + ROW[2:-1])),
]


def run_both(spark, rows):
    lines = spark.createDataFrame(rows, EXPORT_LINE_SCHEMA)
    parsed = parse_lines(lines).cache()
    got_good = {(r.file_name, r.line_no): {n: r[n] for n in NAMES}
                for r in good_rows(parsed).collect()}
    got_bad = {(r.file_name, r.line_no): r.reason for r in rejected_rows(parsed).collect()}
    return (got_good, got_bad), plain_parse(rows)


def test_hand_made_lines(spark):
    (good, bad), (ref_good, ref_bad) = run_both(spark, HAND_LINES)
    assert good == ref_good and bad == ref_bad
    assert good[("a.csv", 2)]["company"] == 'Cab, "A" Inc.'
    assert good[("b.csv", 2)]["unique_key"] == "k2" and good[("b.csv", 2)]["yr"] is None
    assert bad == {("a.csv", 4): "field_count", ("a.csv", 5): "bad_value",
                   ("a.csv", 6): "bad_value", ("a.csv", 7): "field_count",
                   ("a.csv", 8): "field_count"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_lines_match_plain_parser(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    lines = spark.read.parquet(os.path.join(tables, "trip_export_lines.parquet"))
    rows = [tuple(r) for r in lines.select("file_name", "line_no", "line").collect()]
    good, bad = plain_parse(rows)
    got_good = {(r.file_name, r.line_no): {n: r[n] for n in NAMES}
                for r in ingest.ingest_trip_export_lines(spark, tables).collect()}
    got_bad = {(r.file_name, r.line_no): r.reason
               for r in ingest.export_line_rejects(spark, tables).collect()}
    assert got_bad == bad
    assert got_good == good


def test_empty_first_field_and_number_forms(spark):
    from pyspark.sql import functions as F

    from cabweather.sources.export_lines import _convert, split_fields
    from pyspark.sql import types as T

    lines = spark.createDataFrame([(",a,b",), ("",), ('"x,y",',), ("a",)], "line string")
    got = [r[0] for r in lines.select(split_fields(F.col("line"))).collect()]
    assert got == [["", "a", "b"], [""], ['"x,y"', ""], ["a"]]
    texts = ["1.5", "-2", ".5e3", "2f", "1.5d", "0x1p3", "NaN", "Infinity", None]
    typed, ok = _convert(F.col("t"), T.DoubleType())
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(typed, ok).collect()
    assert [r[0] for r in rows] == [1.5, -2.0, 500.0] + [None] * 6
    assert [r[1] for r in rows] == [True] * 3 + [False] * 5 + [True]


def plain_types(rows):
    """Column types by a plain walk over all lines."""
    headers = {f: [value_of(v) or "" for v in split_line(line.removeprefix("\ufeff"))] for f, n, line in rows if n == 1}
    files, values = {}, {}
    for file, names in headers.items():
        for name in names:
            files.setdefault(name, set()).add(file)
            values.setdefault(name, [])
    for file, n, line in rows:
        found = split_line(line)
        if n > 1 and line and len(found) == len(headers[file]):
            for name, v in zip(headers[file], map(value_of, found)):
                if v:
                    values[name].append(v)
    whole = lambda v: re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63
    number = lambda v: re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v)
    kind = lambda vs: None if not vs else "bigint" if all(map(whole, vs)) else "double" if all(map(number, vs)) else "string"
    return {(name, len(files[name]), len(vs), kind(vs)) for name, vs in values.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_import_equals_a_plain_walk(spark, data_root, scratch, folder):
    tables = os.path.join(data_root, folder)
    rows = [tuple(r) for r in spark.read.parquet(os.path.join(tables, "trip_export_lines.parquet")).collect()]
    assert {tuple(r) for r in ingest.export_typed_import(spark, tables, scratch).collect()} == plain_types(rows)
    stored = dict(spark.read.parquet(os.path.join(scratch, "table")).dtypes)
    assert stored["trip_seconds"] == "bigint" and stored["fare"] == "double" and stored["trip_start_timestamp"] == "string"


def test_types_of_made_up_columns(spark):
    rows = [("a", 1, '\ufeffn,"x ",Fare,none'), ("a", 2, "1,9223372036854775808,1.5,"), ("a", 3, "-2,7,.5e3,"),
            ("a", 4, "too,few"), ("a", 5, ""), ("b", 1, "fare,n"), ("b", 2, ' 1,"3"'), ("b", 3, '"",')]
    fields = named_fields(spark.createDataFrame(rows, EXPORT_LINE_SCHEMA))
    types = column_types(fields)
    found = {tuple(r) for r in types.collect()}
    assert found == plain_types(rows) == {
        ("n", 2, 3, "bigint"), ("x ", 1, 2, "double"), ("Fare", 1, 2, "double"), ("none", 1, 0, None), ("fare", 1, 1, "string")}
    table = typed_table(fields, types)
    assert dict(table.dtypes) == {"source_file": "string", "Fare": "double", "fare_2": "string", "n": "bigint",
                                  "none": "string", "x ": "double"}
    assert table.count() == 4
