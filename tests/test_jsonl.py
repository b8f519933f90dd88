"""JSON Lines parsing against a plain-Python reading of the same lines."""

import datetime
import json
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from wordtally.sources import jsonl

# Made-up lines for the test, covering the dirty cases of landed files.
ODD_LINES = [
    '{"title": "a", "description": "The president", "label": 1}',
    '﻿{"description": "bom first", "label": 2}',
    '{"description": "trailing cr", "label": 3}\r',
    "",
    "   ",
    '[1, 2]',
    '"loose text"',
    "null",
    "{}",
    '{"title": "t", "description":',
    '{"description": 60.80, "label": 2.0}',
    '{"description": -1.5e3, "label": "3"}',
    '{"description": 42, "label": 4, "extra": {"k": [1, 2]}}',
    '{"description": ["a", 1, {"b": null}], "label": null}',
    '{"description": {"x": "caf\\u00e9"}, "title": null}',
    '{"description": true}',
    '{"description": null, "label": 12345678901234567890}',
    '{"Description": "case matters", "label": 1}',
    '{"description": "caf\\u00e9 \\"quoted\\"\\ttab"}',
]


class _Num(str):
    pass


def _dump(v):
    if isinstance(v, _Num):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if v is None:
        return "null"
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False)
    if isinstance(v, list):
        return "[" + ",".join(_dump(x) for x in v) + "]"
    return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + _dump(x) for k, x in v.items()) + "}"


def _text(obj, name):
    if name not in obj or obj[name] is None:
        return None
    v = obj[name]
    return v if isinstance(v, str) and not isinstance(v, _Num) else _dump(v)


def expected_record(line):
    s = line[1:] if line.startswith("﻿") else line
    s = s.rstrip(" \t\n\x0b\f\r")
    if not s:
        return None
    try:
        obj = json.loads(s, parse_float=_Num, parse_int=lambda t: _Num(t))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None, None, None, True)
    lab = obj.get("label")
    is_int = isinstance(lab, _Num) and lab.lstrip("-").isdigit() and -2**63 <= int(lab) < 2**63
    return (_text(obj, "title"), _text(obj, "description"), int(lab) if is_int else None, False)


def _compare(spark, rows, skip_nested_numbers=False):
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): (r.title, r.description, r.label, r.malformed)
           for r in jsonl.scan(df).collect()}
    want = {}
    for f, n, line in rows:
        e = expected_record(line)
        if e is not None:
            want[(f, n)] = e
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], (k, got[k], want[k])


def test_odd_lines(spark):
    rows = [("f.jsonl", i + 1, line) for i, line in enumerate(ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in jsonl.scan(df).collect()}
    assert 4 not in got and 5 not in got
    assert got[11].description == "60.80" and got[11].label is None
    assert got[12].description == "-1.5e3" and got[12].label is None
    assert got[13].description == "42" and got[13].label == 4
    assert got[14].description == '["a",1,{"b":null}]'
    assert got[15].description == '{"x":"café"}'
    assert got[16].description == "true"
    assert got[17].label is None
    assert got[18].description is None and got[18].malformed is False
    for n in (6, 7, 8, 10):
        assert got[n].malformed and got[n].description is None
    assert got[9].malformed is False
    _compare(spark, rows)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_landed_lines(spark, folder, sf001, odd_dir):
    base = {"sf0.001": sf001, "odd": odd_dir}.get(folder) or os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = pq.read_table(os.path.join(base, "raw_lines.parquet")).to_pylist()
    rows = [(r["file_name"], r["line_no"], r["line"]) for r in t]
    _compare(spark, rows)


def test_only_one_whole_object_is_a_record(spark):
    # Made-up lines for the test: text after the object, two objects, key order, a large integer, many spaces.
    lines = ['{"description":"a b"} trailing', '{"description":"a"}{"description":"b"}', '{"description":"a"},{"description":"b"}',
             '{"description":{"b":1,"a":"x"}}', '{"description":12345678901234567890}', '{"description":"a' + " " * 100_000 + 'b"}']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: r for r in jsonl.scan(df).collect()}
    assert [got[i].malformed for i in range(6)] == [True, True, True, False, False, False]
    assert got[3].description == '{"b":1,"a":"x"}' and got[4].description == "12345678901234567890"
    assert [r.types for r in jsonl.input_profile(df.where("line_no = 4")).collect()] == [["integer"]]


def test_the_last_value_of_a_repeated_key_counts(spark):
    # Made-up lines for the test.
    lines = ['{"description":"x","description":"y","label":1,"label":2}', '{"description":{"b":1,"a":2},"description":{"d":3,"c":4}}', '{"description":"z","extra":{"k":1,"k":2}}']
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no bigint, line string")
    got = {r.line_no: (r.description, r.label, r.malformed) for r in jsonl.scan(df).collect()}
    assert got == {0: ("y", 2, False), 1: ('{"c":4,"d":3}', None, False), 2: ("z", None, False)}
    assert {r.field: r.n_present for r in jsonl.input_profile(df).collect()} == {"description": 3, "label": 1, "extra": 1}


def test_quarantine_reasons(spark):
    rows = [("f.jsonl", i + 1, line) for i, line in enumerate(ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.line_no: r.reason for r in jsonl.quarantine(df).collect()}
    assert got[6] == got[7] == got[8] == got[10] == "malformed"
    assert got[9] == "description_missing" and got[18] == "description_missing"
    assert got[17] == "description_null"
    assert got[11] == got[13] == got[14] == got[15] == got[16] == "description_not_string"
    assert 1 not in got and 2 not in got and 4 not in got
    lines = {r.line_no: r.line for r in jsonl.quarantine(df).collect()}
    assert lines[10] == ODD_LINES[9]


def test_input_profile_types(spark):
    rows = [("f.jsonl", i + 1, line) for i, line in enumerate(ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    got = {r.field: r for r in jsonl.input_profile(df).collect()}
    n_records = sum(1 for line in ODD_LINES if expected_record(line) is not None)
    assert all(r.n_records == n_records for r in got.values())
    assert got["description"].types == ["array", "boolean", "integer", "number", "object", "string"]
    assert got["label"].n_null == 1
    assert got["Description"].n_present == 1


def test_landing_file_stats(spark):
    rows = [("f.jsonl", i + 1, line, datetime.datetime(2026, 1, 1)) for i, line in enumerate(ODD_LINES)]
    df = spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp")
    r = jsonl.landing_file_stats(df).collect()[0]
    assert r.n_lines == len(ODD_LINES) and r.n_records == len(ODD_LINES) - 2
    assert r.n_malformed == 4


def test_line_numbers_across_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="wordtally-lines-")
    # Made-up file large enough to be read as several splits.
    with open(os.path.join(folder, "big.jsonl"), "w", encoding="utf-8", newline="") as f:
        for i in range(1, 200001):
            f.write('{"n": %d, "description": "line %d"}\n' % (i, i))
    with open(os.path.join(folder, "small.jsonl"), "w", encoding="utf-8", newline="") as f:
        f.write('one\n\nthree\r\nfour')
    with open(os.path.join(folder, "bom.jsonl"), "w", encoding="utf-8", newline="") as f:
        f.write('\ufeff{"description": "x"}\nsecond\n')
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(1 << 20))
    try:
        text = spark.read.option("lineSep", "\n").text(folder)
        positions = jsonl.split_positions(jsonl.split_lines(text)).persist()
        assert positions.select("_block").distinct().count() > 2
        got = jsonl.number_lines(positions).collect()
        positions.unpersist()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = {r.line_no: r.line for r in got if r.file_name.endswith("big.jsonl")}
    assert len(big) == 200000 and all(big[n] == '{"n": %d, "description": "line %d"}' % (n, n) for n in big)
    small = sorted((r.line_no, r.line) for r in got if r.file_name.endswith("small.jsonl"))
    assert small == [(1, "one"), (2, ""), (3, "three\r"), (4, "four")]
    bom = sorted((r.line_no, r.line) for r in got if r.file_name.endswith("bom.jsonl"))
    assert bom == [(1, '\ufeff{"description": "x"}'), (2, "second")]


def _json_type(v):
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, _Num):
        return "integer" if v.lstrip("-").isdigit() else "number"
    if isinstance(v, str):
        return "string"
    if isinstance(v, list):
        return "array"
    if isinstance(v, dict):
        return "object"
    return None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_input_profile_against_python(spark, folder, sf001, odd_dir):
    base = sf001 if folder == "sf0.001" else odd_dir
    t = pq.read_table(os.path.join(base, "raw_lines.parquet")).to_pylist()
    n_records, fields = 0, {}
    for r in t:
        s = r["line"][1:] if r["line"].startswith("﻿") else r["line"]
        s = s.rstrip(" \t\n\x0b\f\r")
        if not s:
            continue
        n_records += 1
        try:
            obj = json.loads(s, parse_float=_Num, parse_int=lambda x: _Num(x))
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for k, v in obj.items():
            f = fields.setdefault(k, [0, 0, set()])
            f[0] += 1
            if v is None:
                f[1] += 1
            else:
                f[2].add(_json_type(v))
    lines = spark.createDataFrame([(r["file_name"], r["line_no"], r["line"]) for r in t],
                                  "file_name string, line_no bigint, line string")
    got = {r.field: (r.n_records, r.n_present, r.n_null, r.types) for r in jsonl.input_profile(lines).collect()}
    want = {k: (n_records, v[0], v[1], sorted(v[2])) for k, v in fields.items()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landing_file_stats_against_python(spark, folder, sf001, odd_dir):
    from tests.test_tokenizer_properties import python_words
    base = sf001 if folder == "sf0.001" else odd_dir
    t = pq.read_table(os.path.join(base, "raw_lines.parquet")).to_pylist()
    want = {}
    for r in t:
        w = want.setdefault(r["file_name"], [0, 0, 0, 0, 0])
        w[0] += 1
        rec = expected_record(r["line"])
        if rec is None:
            continue
        n = len(python_words(rec[1] or ""))
        w[1] += 1
        w[2] += rec[3]
        w[3] += n == 0
        w[4] += n
    lines = spark.createDataFrame([(r["file_name"], r["line_no"], r["line"], r["landed_at"]) for r in t],
                                  "file_name string, line_no bigint, line string, landed_at timestamp")
    got = {r.file_name: [r.n_lines, r.n_records, r.n_malformed, r.n_no_words, r.n_tokens]
           for r in jsonl.landing_file_stats(lines).collect()}
    assert got == want


def expected_reason(line):
    s = line[1:] if line.startswith("﻿") else line
    s = s.rstrip(" \t\n\x0b\f\r")
    if not s:
        return None
    try:
        obj = json.loads(s, parse_float=_Num, parse_int=lambda x: _Num(x))
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    if "description" not in obj:
        return "description_missing"
    if obj["description"] is None:
        return "description_null"
    v = obj["description"]
    return None if isinstance(v, str) and not isinstance(v, _Num) else "description_not_string"


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_quarantine_against_python(spark, folder, sf001, odd_dir):
    base = {"sf0.001": sf001, "odd": odd_dir}.get(folder) or os.path.join(os.environ["TEST_DATA_DIR"], folder)
    t = pq.read_table(os.path.join(base, "raw_lines.parquet")).to_pylist()
    want = {(r["file_name"], r["line_no"]): (expected_reason(r["line"]), r["line"]) for r in t}
    want = {k: v for k, v in want.items() if v[0] is not None}
    lines = spark.createDataFrame([(r["file_name"], r["line_no"], r["line"]) for r in t],
                                  "file_name string, line_no bigint, line string")
    got = {(r.file_name, r.line_no): (r.reason, r.line) for r in jsonl.quarantine(lines).collect()}
    assert got == want


def test_schema_changes_follow_the_landing_order(spark):
    # Made-up files; b and c land at the same time, the day after a.
    first, second = datetime.datetime(2026, 1, 1, 9), datetime.datetime(2026, 1, 2, 9)
    rows = [("a", first, '{"x": 1, "y": "s"}'), ("a", first, '{"x": 2.5, "y": null}'), ("a", first, "not json"),
            ("c", second, '{"X": 1, "y": []}'), ("b", second, '{"y": "t", "x": null}'), ("b", second, "")]
    lines = spark.createDataFrame(rows, "file_name string, landed_at timestamp, line string")
    found = {(r.file_name, r.field): (r.types, r.prev_types, r.change) for r in jsonl.schema_changes(lines).collect()}
    assert found == {
        ("a", "x"): (["integer", "number"], None, "added"), ("a", "y"): (["string"], None, "added"),
        ("b", "x"): ([], ["integer", "number"], "retyped"), ("b", "y"): (["string"], ["string"], "same"),
        ("c", "x"): (None, [], "removed"), ("c", "X"): (["integer"], None, "added"), ("c", "y"): (["array"], ["string"], "retyped")}


def test_only_plain_files_get_their_byte_order_mark_back(spark):
    # Made-up sizes: both files are three bytes longer than their only line.
    rows = [("plain.jsonl", 0, 5, "{}", 0), ("packed.jsonl.gz", 0, 5, "{}", 1)]
    positions = spark.createDataFrame(rows, "file_name string, _block long, _size long, line string, _row long")
    assert {r.file_name: r.line for r in jsonl.number_lines(positions).collect()} == {"plain.jsonl": "﻿{}", "packed.jsonl.gz": "{}"}
