"""Brute-force strict decoder used as the test oracle for message decoding.

Written independently of the Spark implementation with Python's ``json``
module, row by row; only for small test inputs.
"""

from __future__ import annotations

import decimal
import json
import re

NUMERIC_TEXT = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")

ORDER_FIELDS = [("orderNo", "text"), ("storeCode", "text"), ("price", "double"), ("timeStamp", "millis")]
ITEM_FIELDS = [("orderNo", "text"), ("itemCode", "text"), ("name", "text"), ("timeStamp", "millis")]


class _Number(decimal.Decimal):
    """A number with its text as written in the message."""

    def __new__(cls, text):
        number = super().__new__(cls, text)
        number.text = text
        return number


class _Object(list):
    """The properties of an object, repeated ones included."""


def _reject_constant(name):
    raise ValueError(name)


def decode(value, fields):
    """Return (fields tuple or None, error)."""
    if value is None:
        return None, "unreadable"
    try:
        doc = json.loads(value, object_pairs_hook=_Object, parse_constant=_reject_constant,
                         parse_float=_Number, parse_int=_Number)
    except ValueError:
        return None, "unreadable"
    if not isinstance(doc, _Object):
        return None, "not_object"
    names = [n for n, _ in fields]
    if any(k not in names for k, _ in doc):
        return None, "unknown_field"
    out = []
    for name, kind in fields:
        try:
            values = [_value(v, kind) for k, v in doc if k == name]
        except TypeError:
            return None, "bad_type"
        out.append(values[-1] if values else _value(None, kind))
    return tuple(out), None


def _value(v, kind):
    """The value as the field takes it; a type error if it cannot."""
    if v is None:
        return {"text": None, "double": 0.0, "millis": 0}[kind]
    if kind == "text":
        if isinstance(v, (str, bool)):
            return v if isinstance(v, str) else ("true" if v else "false")
        if isinstance(v, decimal.Decimal):
            return v.text
        raise TypeError
    if kind == "double" and v in ("Infinity", "-Infinity"):
        return float(v)
    if isinstance(v, bool) or not isinstance(v, (str, decimal.Decimal)):
        raise TypeError
    if isinstance(v, str) and not NUMERIC_TEXT.match(v):
        raise TypeError
    if kind == "double":
        return float(v)
    number = decimal.Decimal(v)
    if (number and number.adjusted() > 20) or not -(2**63) <= int(number) < 2**63:  # truncates toward zero
        raise TypeError
    return int(number)
