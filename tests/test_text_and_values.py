"""Header names, canonical cell text and JSON encoding against Python's own rules."""

import json

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from gridmill.functions.cells import canonical_cell
from gridmill.functions.jsonenc import json_string
from gridmill.functions.text import py_strip, snake_case
from gridmill.spec import KNOWN_HEADERS, PY_WHITESPACE


def test_python_whitespace_set_matches_str_strip():
    stripped_by_python = {chr(c) for c in range(0x110000) if (" " + chr(c) + " ").strip() == ""}
    assert stripped_by_python == set(PY_WHITESPACE)


def _names(spark, headers):
    df = spark.createDataFrame([(h,) for h in headers], "h string")
    return [r.n for r in df.select(snake_case(F.col("h"), KNOWN_HEADERS).alias("n")).collect()]


def test_known_and_generic_headers(spark):
    assert _names(spark, ["Order Name", "Lineitem ID", "Discount Codes (Code)", "備考", None, "  Created At", "Order Name ", "A", "a 2", "__x__y__"]) == [
        "order_name", "lineitem_id", "discount_codes_code", "unnamed", "unnamed", "created_at", "order_name", "a", "a_2", "x_y",
    ]


def test_known_map_equals_generic_rule(spark):
    generic = _names(spark, [k + "　" for k in KNOWN_HEADERS])
    assert generic == list(KNOWN_HEADERS.values())


def _canon(spark, cells):
    df = spark.createDataFrame([(t, v, r) for t, v, r in cells], "type string, value string, raw string")
    out = df.select(canonical_cell(F.struct("type", "value", "raw")).alias("c")).collect()
    return [(r.c.canonical, r.c.is_bool, r.c.unsupported) for r in out]


def test_canonical_values(spark):
    cells = [
        ("datetime", "2026-06-01T18:02:20", None),
        ("datetime", "2026-06-01T18:02:20.184668", None),
        ("date", "2026-06-02", None),
        ("float", "16729635193057.0", None),
        ("float", "0.1", None),
        ("float", "1e-05", None),
        ("float", "1e+16", None),
        ("float", "-0.0", None),
        ("string", "　x　", None),
        ("string", "\t", None),
        ("string", "007", None),
        ("bool", "true", None),
        ("int", "42", None),
        ("time", "12:00:00", None),
        ("none", None, None),
        ("error", "#VALUE!", "16729635193057"),
        ("error", "#VALUE!", None),
    ]
    assert _canon(spark, cells) == [
        ("2026-06-01 18:02:20", False, False),
        ("2026-06-01 18:02:20", False, False),
        ("2026-06-02", False, False),
        ("16729635193057", False, False),
        ("0.1", False, False),
        ("1e-05", False, False),
        ("10000000000000000", False, False),
        ("0", False, False),
        ("x", False, False),
        (None, False, False),
        ("007", False, False),
        ("true", True, False),
        ("42", False, False),
        (None, False, True),
        (None, False, False),
        ("16729635193057", False, False),
        ("#VALUE!", False, False),
    ]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=8))
def test_json_string_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.j for r in df.select(json_string(F.col("s")).alias("j")).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) for t in texts]


def test_json_string_control_characters(spark):
    # Made-up strings covering every control character and escaped backslashes.
    texts = [chr(c) for c in range(0x20)] + ["\\u001F", "a\\\x1fb", "\x1f\x1f", "\"q\"", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.j for r in df.select(json_string(F.col("s")).alias("j")).collect()]
    assert got == [json.dumps(t, ensure_ascii=False) if t is not None else "null" for t in texts]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list(PY_WHITESPACE) + list("ab 　")), max_size=6), min_size=1, max_size=6))
def test_strip_matches_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.s for r in df.select(py_strip(F.col("s")).alias("s")).collect()]
    assert got == [t.strip() for t in texts]


def test_nonblank_test_agrees_with_canonical(spark):
    from gridmill.functions.cells import nonblank_cell

    cells = [("string", " ", None), ("string", "x", None), ("none", None, None), ("time", "01:00:00", None),
             ("float", "0.0", None), ("bool", "false", None), ("error", "#VALUE!", " "), ("error", "#VALUE!", None),
             ("int", None, None), ("date", "2026-01-01", None), ("string", "　", None), ("weird", " y ", None)]
    df = spark.createDataFrame(cells, "type string, value string, raw string").select(F.struct("type", "value", "raw").alias("c"))
    rows = df.select(canonical_cell(F.col("c")).alias("k"), nonblank_cell(F.col("c")).alias("n")).collect()
    assert [r.n for r in rows] == [r.k.canonical is not None or r.k.unsupported for r in rows]


def test_large_integral_floats_keep_every_digit(spark):
    from gridmill.functions.cells import float_text

    values = [1e16, 1e23, -1e23, 2.0**63, 123456789e20, 8e37]
    rows = spark.createDataFrame([(repr(v),) for v in values], "v string").select(float_text(F.col("v"))).collect()
    assert [r[0] for r in rows] == [str(int(v)) for v in values]


def test_text_exports_read_as_csv(spark):
    import csv
    import io

    from gridmill.sources.textgrid import text_grid

    # Made-up exports: quotes, line breaks in cells, CRLF, a byte-order mark, empty cells, stray and unclosed quotes, lone CR.
    texts = ['size 5" pipe,1\n"a"b,"c""d" e,"f\n"', "a,b\rc\r\r\n\n,", 'x,"never closed, ""so\nit goes on\n', '"",""""\n"" ,"\r"', 'a,"b,1","say ""hi"""\r\n,,\r\n"x\ny",2,\r\n', "\ufeffone,two\n\n3,4", '"' + "long, " * 5000 + '",end\n', ""]
    exports = spark.createDataFrame([(str(i), None, "t", t) for i, t in enumerate(texts)], "file_id string, modified_time timestamp, tab_title string, content string")
    got = {(r.file_id, r.row_number): r["values"] for r in text_grid(exports.union(exports)).collect()}
    want = {(str(i), n): row for i, t in enumerate(texts) for n, row in enumerate(csv.reader(io.StringIO(t.removeprefix("\ufeff"), newline="")), 1)}
    assert got == want


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list('",,ab\r\n ')), max_size=25), min_size=1, max_size=30))
def test_any_text_reads_as_csv(spark, texts):
    import csv
    import io

    from gridmill.sources.textgrid import text_grid

    exports = spark.createDataFrame([(str(i), None, "t", t) for i, t in enumerate(texts)], "file_id string, modified_time timestamp, tab_title string, content string")
    got = {(r.file_id, r.row_number): r["values"] for r in text_grid(exports).collect()}
    assert got == {(str(i), n): row for i, t in enumerate(texts) for n, row in enumerate(csv.reader(io.StringIO(t, newline="")), 1)}
