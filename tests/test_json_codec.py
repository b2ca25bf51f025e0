"""Strict decoding rules, case by case, against the brute-force decoder."""

from __future__ import annotations

import decimal
import random
import struct

import pytest

import strict_json_oracle as oracle
from keyline.functions.json_codec import ITEM, ORDER, decode

# Messages made up for the test: well-formed, malformed and mistyped variants.
ORDER_CASES = [
    '{"orderNo":"a","price":12,"timeStamp":1}',
    '{"orderNo":"a"}',
    '{"orderNo":"a","price":null}',
    '{"orderNo":""}',
    "{}",
    '{"orderNo":null}',
    '{"orderNo":7}',
    '{"orderNo":"a","price":"12.5","timeStamp":"10"}',
    '{"orderNo":"a","timeStamp":10.9}',
    '{"timeStamp":-10.9}',
    '{"orderNo":"a","x":1}',
    '{"orderNo":{"a":1}}',
    '{"storeCode":["x"]}',
    '{"orderNo":',
    '[{"orderNo":"a"}]',
    "{'orderNo':'a'}",
    "null",
    "",
    None,
    '{"orderNo":"a"} x',
    '{"orderNo":"a"}]',
    '{"orderNo":"a"}}',
    '{"orderNo":"a"},{}',
    '{"orderNo":"a"}/*c*/',
    '{"orderNo":"a","orderNo":"b"}',
    '{"orderNo":true}',
    '{"price":true}',
    '{"price":"abc"}',
    '{"price":" 12"}',
    '{"timeStamp":1e30}',
    '{"orderNo":"a]b"}',
    ' {"orderNo":"x"} ',
    '{"orderNo":"\\u00e9\\n"}',
    '{"price":1e3}',
    '{"timeStamp":"1e3"}',
    "[]",
    '"s"',
    "12",
    '{"price":NaN}',
    '{"price":01}',
    '{"orderNo":"a","orderNo":{"b":1}}',
    '{"orderNo":["a"],"orderNo":"b"}',
    '{"price":"x","price":1}',
    '{"price":1,"price":null}',
    '{"price":"12","orderNo":7,"price":3,"orderNo":1.50}',
    '{"x":{"price":1,"price":2},"price":1}',
    '[{"price":1,"price":2}]',
    '{"price":"Infinity"}',
    '{"price":"-Infinity"}',
    '{"price":"+Infinity"}',
    '{"price":Infinity}',
    '{"price":"NaN"}',
    '{"price":1e400}',
    '{"price":"-1e400"}',
    '{"orderNo":-0,"storeCode":1.50}',
    '{"orderNo":1E+2,"storeCode":-0.0}',
    '{"order\\u004eo":2.50}',
    '{"orderNo":"1.50","storeCode":"{1.50}"}',
    '{"storeCode":"0","orderNo":"a\\"b: 7.0"}',
    '{"timeStamp":9.9999999999999999999999e0}',
    '{"timeStamp":0.99999999999999999999999}',
    '{"timeStamp":-1234.5e-2}',
    '{"timeStamp":"12.5e3"}',
    '{"timeStamp":".5"}',
    '{"timeStamp":0.000001e8}',
    '{"timeStamp":9223372036854775807}',
    '{"timeStamp":9223372036854775808}',
    '{"timeStamp":-9223372036854775808.5}',
    '{"timeStamp":9.223372036854775807e18}',
    '{"timeStamp":0e30}',
    '{"timeStamp":"Infinity"}',
    '{"orderNo":"' + 'x\\"' * 5000 + '","storeCode":1.0}',
]

ITEM_CASES = [
    '{"orderNo":"s000","itemCode":"i000","name":"banana","timeStamp":1704067200000}',
    '{"orderNo":400,"itemCode":"i1","name":7,"timeStamp":1}',
    '{"orderNo":"s0","itemCode":{"c":"i1"},"name":"x","timeStamp":1}',
    '{"orderNo":"s0","itemCode":"i1","name":null,"timeStamp":1709265819459.5}',
    '{"orderNo":"s0","itemCode":"i1","name":"Banana ","timeStamp":1,"qty":2}',
    '{"orderNo":"s0","itemCode":"i1","na',
    '{"orderNo":"s0","name":"\\u30d0\\u30ca\\u30ca"}',
]


def _check(spark, cases, record, fields):
    df = spark.createDataFrame(list(enumerate(cases)), "msg_id long, value string")
    rows = {r.msg_id: r for r in decode(df, record).collect()}
    for i, value in enumerate(cases):
        exp_vals, exp_err = oracle.decode(value, fields)
        r = rows[i]
        got_vals = tuple(r[c] for c in record.columns) if r.error is None else None
        assert (got_vals, r.error) == (exp_vals, exp_err), value


def test_order_cases(spark):
    _check(spark, ORDER_CASES, ORDER, oracle.ORDER_FIELDS)


def test_item_cases(spark):
    _check(spark, ITEM_CASES, ITEM, oracle.ITEM_FIELDS)


@pytest.mark.parametrize(
    "value,expected",
    [
        ('{"orderNo":"a","price":12,"timeStamp":1}', (("a", None, 12.0, 1), None)),
        ('{"orderNo":"a"}', (("a", None, 0.0, 0), None)),
        ('{"orderNo":7}', (("7", None, 0.0, 0), None)),
        ('{"orderNo":"a","price":"12.5","timeStamp":"10"}', (("a", None, 12.5, 10), None)),
        ('{"orderNo":"a","timeStamp":10.9}', (("a", None, 0.0, 10), None)),
        ('{"orderNo":"a","x":1}', (None, "unknown_field")),
        ('{"orderNo":{"a":1}}', (None, "bad_type")),
        ("null", (None, "not_object")),
        ("[{\"orderNo\":\"a\"}]", (None, "not_object")),
        ("{'orderNo':'a'}", (None, "unreadable")),
        ("", (None, "unreadable")),
    ],
)
def test_documented_order_rules(spark, value, expected):
    df = spark.createDataFrame([(0, value)], "msg_id long, value string")
    r = decode(df, ORDER).first()
    got = (tuple(r[c] for c in ORDER.columns) if r.error is None else None, r.error)
    assert got == expected


from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from keyline.functions.json_codec import encode, json_double

text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=12))
prices = st.floats(allow_nan=False, allow_infinity=False, width=64)
stamps = st.integers(-(2**62), 2**62)


@settings(max_examples=6, deadline=None, phases=[Phase.explicit, Phase.generate],
          suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(text, text, prices, stamps), min_size=1, max_size=25))
def test_decode_inverts_encode(spark, rows):
    rows = rows + [(None, '"\\\n\u00e9', 1.0524259994813469e-237, 0), ("s0", "x", 1e7, -1), ("", None, -0.5, 2**62)]
    data = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, "msg_id long, order_no string, store_code string, price double, ts_ms long")
    enc = df.select("msg_id", encode(ORDER).alias("value"))
    back = {r.msg_id: (r.order_no, r.store_code, r.price, r.ts_ms, r.error) for r in decode(enc, ORDER).collect()}
    for i, order_no, store_code, price, ts in data:
        assert back[i] == (order_no, store_code, price, ts, None)


def _expected(x):
    """The text of a double from Python's shortest digits."""
    if x != x or x in (float("inf"), float("-inf")):
        return {"inf": '"Infinity"', "-inf": '"-Infinity"', "nan": '"NaN"'}[repr(x)]
    if x == 0 or 1e-3 <= abs(x) < 1e7:
        return format(decimal.Decimal(repr(x)), "f")
    sign, digits, exponent = decimal.Decimal(repr(x)).normalize().as_tuple()
    text = "".join(map(str, digits))
    return f"{'-' * sign}{text[0]}.{text[1:] or '0'}E{exponent + len(digits) - 1}"


def test_doubles_have_the_fewest_digits(spark):
    rng = random.Random(1)
    values = [0.0, -0.0, 1e7, 9999999.0, 1e-3, 9.99e-4, 1.25e-4, 2e23, 2e-3, 5e-324, 1.7976931348623157e308, 0.1 + 0.2,
              1e23, 8.41e21, 2.2250738585072014e-308, 1e-310, float("inf"), float("-inf"), float("nan"), 123456789012345680.0]
    values += [struct.unpack("d", rng.randbytes(8))[0] for _ in range(3000)]
    values += [rng.uniform(0, 1e7) for _ in range(1000)] + [round(rng.uniform(0, 1e9), 2) for _ in range(1000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.text for r in df.select("i", json_double("x").alias("text")).collect()}
    assert [got[i] for i in range(len(values))] == [_expected(v) for v in values]
