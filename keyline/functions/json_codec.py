"""Strict binding of JSON messages to typed records, and the wire encoding.

A message is accepted when it is exactly one JSON object in strict syntax
(double quotes, no comments, nothing but whitespace after it) whose property
names all belong to the record.  Text fields take a string, or a number or
boolean as its JSON text; number fields take a number or a string holding one,
and fractional numbers also an infinite one.  A property may repeat: all its
values must be acceptable, and the last one counts.  The first problem found
names the rejection:

``unreadable``
    SQL null, empty, not well-formed (single quotes, truncated, trailing
    content).
``not_object``
    well-formed JSON that is not an object, including ``null``.
``unknown_field``
    a property that the record does not have.
``bad_type``
    a property whose value has a type the field cannot take.

Everything runs as built-in column expressions.  A message is parsed once, into
a map that keeps every occurrence of a property as text.  Further looks at the
message are taken only where that text leaves a question open, such as how a
fraction was written.  No Python code runs per row.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT = "text"
DOUBLE = "double"
MILLIS = "millis"

UNREADABLE = "unreadable"
NOT_OBJECT = "not_object"
UNKNOWN_FIELD = "unknown_field"
BAD_TYPE = "bad_type"

# Numbers inside strings: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent; no spaces, NaN, Infinity or hex.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


@dataclass(frozen=True)
class Field:
    """One property of a record: its JSON name, output column and kind."""

    json_name: str
    column: str
    kind: str


@dataclass(frozen=True)
class Record:
    """A record type bound from JSON: its fields in wire order."""

    name: str
    fields: tuple[Field, ...]

    @property
    def json_names(self) -> list[str]:
        return [f.json_name for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]


# Wire properties of the two record types, in the order they are written.
ORDER = Record(
    "order",
    (
        Field("orderNo", "order_no", TEXT),
        Field("storeCode", "store_code", TEXT),
        Field("price", "price", DOUBLE),
        Field("timeStamp", "ts_ms", MILLIS),
    ),
)
ITEM = Record(
    "item",
    (
        Field("orderNo", "order_no", TEXT),
        Field("itemCode", "item_code", TEXT),
        Field("name", "name", TEXT),
        Field("timeStamp", "ts_ms", MILLIS),
    ),
)

# Single quotes, NaN and the like are no JSON.
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
_INFINITE = ("Infinity", "-Infinity")
# Names and values of an object without nested ones, as written.
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_TOKEN = _STRING + r'|[^\s{}:,"\[\]]++'


def _parsed(text: Column, kind: str) -> Column:
    """The text parsed as the one element of an array; null where it is no JSON of ``kind``."""
    wrapped = F.concat(F.lit("["), text, F.lit("]"))
    return F.call_function("from_json", wrapped, F.lit(f"array<{kind}>"), F.expr(_STRICT))


def _closed(text: Column) -> Column:
    """Whether the text does not end the array that it was parsed in.

    Wrapping in [...] makes trailing content either a parse error or a second
    element, unless a ']' in the text closes the array early.  Such texts are also
    parsed inside an object, where an early ']' is an error.
    """
    inside = F.concat(F.lit('{"k":'), text, F.lit("}"))
    parsed = _rarely(inside, lambda t: F.call_function("from_json", t, F.lit("map<string, string>"), F.expr(_STRICT)))
    return (F.instr(text, "]") == 0) | parsed.isNotNull()


def _double(text: Column) -> Column:
    """A number of any notation; null for other texts."""
    return F.when(text.rlike(NUMERIC_TEXT) | text.isin(*_INFINITE), text.try_cast("double"))


def _rarely(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` for a branch that few rows take.

    As the body of a lambda it gets no generated code, which would take longer to
    compile than it runs.
    """
    return F.try_element_at(F.transform(F.array(value), then), F.lit(1))


def _whole(text: Column) -> Column:
    """A number of any notation, truncated toward zero; null for other texts and beyond 64 bits."""
    parts = F.split(F.regexp_replace(text, r"^([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)$", "$1,$2,$3,$4"), ",")
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("long")).when(
        text.rlike(NUMERIC_TEXT), _rarely(parts, _truncated)
    )


def _truncated(parts: Column) -> Column:
    """The whole part of a number given as sign, digits, decimals and exponent."""
    sign, digits, decimals, exponent = (parts[i] for i in range(4))
    significant = F.ltrim(F.concat(digits, decimals), F.lit("0"))
    # How many significant digits stand before the decimal point.
    shift = F.when(exponent == "", 0).otherwise(exponent.try_cast("long"))
    shift = F.coalesce(shift, F.when(exponent.startswith("-"), -(1 << 40)).otherwise(1 << 40))
    before = shift - F.length(decimals) + F.length(significant)
    kept = F.least(before, F.lit(20)).cast("int")
    return F.when((significant == "") | (before <= 0), F.lit(0).cast("long")).otherwise(
        F.concat(sign, F.rpad(F.substring(significant, F.lit(1), kept), kept, "0")).try_cast("long")
    )


_NUMBERS = {DOUBLE: _double, MILLIS: _whole}
_ZEROS = {DOUBLE: 0.0, MILLIS: 0}


def decode(df: DataFrame, record: Record, value_col: str = "value") -> DataFrame:
    """Add the record's typed columns and an ``error`` column to ``df``.

    Accepted rows have a null ``error``; absent or null numbers become 0, a
    fractional time is truncated toward zero, and a fractional number that no
    double can hold becomes infinite.  Rejected rows have null fields.  Other
    columns of ``df`` pass through unchanged.
    """
    v = F.col(value_col)
    keep = df.columns
    fields = list(enumerate(record.fields))

    # Every costly expression gets its own column so that it runs once per
    # row; inside CASE and AND/OR branches Spark would not share it.
    #
    # Stage 1: the one full parse, as the only element of an array.
    staged = df.select(*keep, _parsed(v, "map<string, string>").alias("_all"))
    only = F.when((F.size("_all") == 1) & _closed(v), F.try_element_at("_all", F.lit(1)))
    staged = staged.select(*keep, only.alias("_map"))

    # Stage 2: names and values, the last occurrence first.
    staged = staged.select(
        *keep, F.reverse(F.map_keys("_map")).alias("_names"), F.reverse(F.map_values("_map")).alias("_values")
    )
    at = [F.array_position("_names", f.json_name).cast("int").alias(f"_at{i}") for i, f in fields]
    staged = staged.select(*keep, "_names", "_values", *at)
    last = [F.when(F.col(f"_at{i}") > 0, F.try_element_at("_values", F.col(f"_at{i}"))).alias(f"_t{i}") for i, _ in fields]
    found = sum(((F.col(f"_at{i}") > 0).cast("int") for i, _ in fields), F.lit(0))
    staged = staged.select(*keep, "_names", "_values", *[f"_at{i}" for i, _ in fields], *last, (F.size("_names") > found).alias("_more"))

    # Stage 3: parsing rewrites fractions, exponents and -0; where a field needs
    # the number as written, it is taken from the message.
    def rewritten(i: int, kind: str) -> Column:
        t = F.col(f"_t{i}")
        if kind == DOUBLE:
            return t.contains("Infinity")
        return t.contains(".") | (t == "0") | t.contains("Infinity")

    doubtful = F.lit(False)
    for i, f in fields:
        doubtful = doubtful | F.coalesce(rewritten(i, f.kind), F.lit(False))
    tokens = F.when(doubtful, F.regexp_extract_all(v, F.lit(_TOKEN), F.lit(0)))
    staged = staged.withColumn("_tokens", tokens)
    exact = []
    for i, f in fields:
        token = F.try_element_at("_tokens", 2 * (F.size("_names") - F.col(f"_at{i}") + 1))
        exact.append(F.when(rewritten(i, f.kind) & ~token.startswith('"'), token).otherwise(F.col(f"_t{i}")).alias(f"_t{i}"))
    staged = staged.select(*keep, "_names", "_values", "_more", *exact)

    # Stage 4: typed values and the first problem.
    values = [
        (F.col(f"_t{i}") if f.kind == TEXT else _NUMBERS[f.kind](F.col(f"_t{i}"))).alias(f"_x{i}") for i, f in fields
    ]
    staged = staged.select(*keep, "_names", "_values", "_more", *[f"_t{i}" for i, _ in fields], *values)
    bad = nested = F.lit(False)
    for i, f in fields:
        if f.kind == TEXT:
            nested = nested | F.coalesce(F.col(f"_t{i}").rlike(r"^[{\[]"), F.lit(False))
        else:
            bad = bad | (F.col(f"_t{i}").isNotNull() & F.col(f"_x{i}").isNull())
    entries = F.struct(v.alias("text"), F.arrays_zip("_names", "_values").alias("entries"))
    error = (
        F.when(F.col("_names").isNull(), _rarely(v, _unparsed))
        .when(F.col("_more") | nested, _rarely(entries, lambda e: _closer_look(e, record, bad)))
        .when(bad, F.lit(BAD_TYPE))
    )
    staged = staged.select(*keep, error.alias("error"), *[F.col(f"_x{i}") for i, _ in fields])
    accepted = F.col("error").isNull()
    result = F.struct(
        *[
            F.when(accepted, F.col(f"_x{i}") if f.kind == TEXT else F.coalesce(F.col(f"_x{i}"), F.lit(_ZEROS[f.kind]))).alias(f.column)
            for i, f in fields
        ],
        F.col("error").alias("error"),
    )
    # The fields leave through a one-row generator.  A filter on them (say,
    # on ``error``) then stays above the decoding instead of being pushed
    # into it, where every use would repeat the whole parse.
    return staged.select(*keep, F.inline(F.array(result)))


def _unparsed(text: Column) -> Column:
    """Why a message was not parsed as one object."""
    well_formed = (F.size(_parsed(text, "string")) == 1) & _closed(text)
    return F.when(well_formed, F.lit(NOT_OBJECT)).otherwise(F.lit(UNREADABLE))


def _closer_look(message: Column, record: Record, bad: Column) -> Column:
    """The first problem of an object with unknown, repeated or perhaps nested properties."""
    unknown = F.exists(message.entries, lambda e: ~e["_names"].isin(*record.json_names))
    # A second opening bracket outside of strings is an object or array as a value.
    nested = F.regexp_replace(message.text, _STRING, "").rlike(r"(?s)[{\[].*[{\[]")

    def no_number(entry: Column) -> Column:
        text = F.replace(entry["_values"], F.lit('"'))
        out = F.lit(False)
        for f in record.fields:
            if f.kind != TEXT:
                out = out | ((entry["_names"] == f.json_name) & text.isNotNull() & _NUMBERS[f.kind](text).isNull())
        return out

    return F.when(unknown, F.lit(UNKNOWN_FIELD)).when(
        bad | nested | F.exists(message.entries, no_number), F.lit(BAD_TYPE)
    )


def json_string(c: Column | str) -> Column:
    """A string column as a JSON string literal, or ``null``.

    Escapes only the quote, the backslash and control characters; other
    characters, non-ASCII included, are written as they are.
    """
    col = F.col(c) if isinstance(c, str) else c
    arr = F.to_json(F.array(col))
    return F.substring(arr, F.lit(2), F.length(arr) - 2)


def json_double(c: Column | str) -> Column:
    """A double with the fewest digits that read back as the same value.

    Always has a fraction part (12.0, 12.5).  Sizes from 0.001 up to 10000000 are
    written plainly, others with one digit before the point and an exponent
    (1.0E7, 1.25E-4).  JSON has no infinite numbers and no NaN, so these are written
    as strings.
    """
    col = F.col(c) if isinstance(c, str) else c
    # Java's own text has this form, but sometimes digits to spare.  One of up to
    # 15 digits is the shortest, as no other of that length reads back the same.
    text = col.cast("string")
    return (
        F.when(col.isNull(), F.lit("null"))
        .when(F.isnan(col) | (F.abs(col) == float("inf")), F.concat(F.lit('"'), text, F.lit('"')))
        .when((F.length(text) > 16) | ((F.abs(col) < _SMALLEST_NORMAL) & (col != 0)), _rarely(col, _fewest_digits))
        .otherwise(text)
    )


# Smaller doubles have fewer significant digits.
_SMALLEST_NORMAL = 2.2250738585072014e-308


def _fewest_digits(value: Column) -> Column:
    """The text of a double from trying growing numbers of digits."""
    least = F.when(F.abs(value) < _SMALLEST_NORMAL, 0).otherwise(14)
    written = F.transform(
        F.sequence(least, F.lit(16)),
        lambda n: F.call_function("format_string", F.concat(F.lit("%."), n.cast("string"), F.lit("e")), value),
    )
    short = F.try_element_at(F.filter(written, lambda t: t.cast("double") == value), F.lit(1))
    plain = F.regexp_replace(short.try_cast("decimal(38,20)").cast("string"), r"(\.[0-9]+?)0*$", "$1")
    digits = F.regexp_replace(short, r"^(-?[0-9])\.?([0-9]*?)0*e\+?(-?)0*([0-9]+)$", "$1.$2E$3$4")
    return F.when((F.abs(value) >= 1e-3) & (F.abs(value) < 1e7), plain).otherwise(F.replace(digits, F.lit(".E"), F.lit(".0E")))


def encode(record: Record, columns: dict[str, Column] | None = None) -> Column:
    """The record as one JSON object in wire order, null fields included."""
    columns = columns or {}
    parts = []
    for i, f in enumerate(record.fields):
        c = columns.get(f.column, F.col(f.column))
        if f.kind == TEXT:
            text = json_string(c)
        elif f.kind == DOUBLE:
            text = json_double(c)
        else:
            text = F.coalesce(c.cast("long").cast("string"), F.lit("null"))
        sep = "{" if i == 0 else ","
        parts += [F.lit(f'{sep}"{f.json_name}":'), text]
    parts.append(F.lit("}"))
    return F.concat(*parts)
