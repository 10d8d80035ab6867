"""Generated text: the Spark parsers agree with plain-Python readings line by line."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from test_parsing import python_request, python_sale
from tallyline.operators import parsing

SEPARATORS = st.sampled_from([" ", "  ", "\t", " \t", "\r", "\x0b", "\x0c", " "])
WORD = st.text(alphabet="abcXYZéÉ-_/?=.0123456789\"[]", min_size=0, max_size=8)
NUMBER = st.one_of(
    st.from_regex(r"[+-]?[0-9]{1,16}(\.[0-9]{0,6})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["NaN", "Infinity", "12d", "0x1A", "12,5", ".5", "5.", "-0", "1e15", "99999999999999.99995"]),
)


@st.composite
def sales_line(draw):
    tokens = [
        draw(st.one_of(st.from_regex(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", fullmatch=True), WORD)),
        draw(WORD),
        draw(WORD),
        draw(NUMBER),
    ]
    tokens = tokens[: draw(st.integers(min_value=0, max_value=4))] + draw(st.lists(WORD, max_size=2))
    line = draw(st.one_of(st.just(""), SEPARATORS))
    for t in tokens:
        line += t + draw(SEPARATORS)
    if draw(st.booleans()):
        line = line.rstrip(" ")
    return line


@st.composite
def log_line(draw):
    ip = draw(st.sampled_from(["10.0.0.1", "::1", "2001:DB8::1", "h.example", "", "a b"]))
    ident = draw(st.sampled_from(["-", "u[1", "x"]))
    time = draw(st.sampled_from(["01/Jan/2025:00:00:01 +0100", "soon", "", "a]b", "x y z"]))
    method = draw(st.sampled_from(["GET", "get", "-", ""]))
    target = draw(st.sampled_from(["/a", "/a?x=1", "/a b", "/\"q\"", ""]))
    proto = draw(st.sampled_from(["HTTP/1.1", "HT\"TP", "", "x y"]))
    status = draw(st.sampled_from(["200", "099", "2000", "20", "404", "abc"]))
    size = draw(st.sampled_from(["5", "-", "12abc", "99999999999999999999", "", "-5"]))
    tail = draw(st.sampled_from(["", ' "-" "agent"', "\r", "\tx", "  "]))
    sep = draw(st.sampled_from([" ", " ", " ", "  "]))
    return f'{ip}{sep}{ident} - [{time}] "{method} {target} {proto}" {status} {size}{tail}'


def _frame(spark, values):
    rows = [("g.txt", i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, value string")


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(sales_line(), min_size=50, max_size=150))
def test_generated_sales_lines(spark, lines):
    df = parsing.sales_classify(_frame(spark, lines))
    for r in df.select("value", "date_text", "city", "product", "price", "reason").collect():
        fields, reason = python_sale(r.value)
        assert r.reason == reason, r.value
        if fields:
            assert (r.date_text, r.city, r.product, r.price) == fields, r.value


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(log_line(), min_size=50, max_size=150))
def test_generated_log_lines(spark, lines):
    parsed = {r.line_no: tuple(r)[1:] for r in parsing.log_parse(_frame(spark, lines), keep=["line_no"]).collect()}
    for i, value in enumerate(lines, start=1):
        assert parsed.get(i) == python_request(value), value
