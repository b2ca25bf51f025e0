"""Finding credentials in texts, also those whose parts are only telling together.

Three patterns are strong enough alone: a password, secret, token or key that is
assigned, an access identifier, and a long hexadecimal string.  Much else could be
part of a credential but mostly is not, such as a user name, an opaque string or a
server's address.  Such weak candidates are reported only when complementary parts
stand within one scope, no more than 200 characters apart:

* an identifier with a secret, either of which may be a strong match;
* an endpoint with both.

The parts of a text are joined by their intervals.  Two binary searches tell how
many parts of the other role reach into an interval's scope, so a text with many
parts never forms their pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm.tables import table

SCOPE = 200
ASSIGN, ACCESS, HEX, IDENTIFIER, SECRET, ENDPOINT = KINDS = "assign", "access", "hex", "identifier", "secret", "endpoint"
STRONG_KINDS = KINDS[:3]

_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
_STRONG = {
    ASSIGN: re.compile(r"(?:password|passwd|secret|token|api_?key)" + _VALUE + r"([A-Za-z0-9+/_.=-]+)", re.A | re.I),
    ACCESS: re.compile(r"AKIA[A-Z0-9]{16,}"),
    HEX: re.compile(r"[0-9a-f]{24,}"),
}
_LEAST_ASSIGNED = 6
_WEAK = {
    # Named accounts, and identifiers of temporary access.
    IDENTIFIER: re.compile(
        r"\b(?:user(?:_?name|_?id)?|login|account(?:_?id)?|client_?id|access_?key(?:_?id)?)"
        + _VALUE + r"[A-Za-z0-9._@+-]{3,}|\b(?-i:ASIA[A-Z0-9]{12,})", re.A | re.I,
    ),
    # Values under other names for secrets, and opaque strings of mixed characters.
    SECRET: re.compile(
        r"\b(?:pwd|pass(?:phrase|code)?|secret_?(?:access_?)?key|private_?key|credentials?|auth)"
        + _VALUE + r"[^\s\"',;]{4,}"
        r"|(?<![A-Za-z0-9+/_=-])(?-i:(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])(?=[A-Za-z+/_=-]*[0-9]))[A-Za-z0-9+/_=-]{20,}",
        re.A | re.I,
    ),
    ENDPOINT: re.compile(
        r"\b[a-z][a-z0-9+.-]{1,20}://[^\s\"'<>]+|\b(?:host(?:_?name)?|endpoint|server)" + _VALUE + r"[A-Za-z0-9.-]{3,}(?::[0-9]+)?",
        re.A | re.I,
    ),
}


def _strong(text: str, kind: str) -> list[tuple[int, int]]:
    found = _STRONG[kind].finditer(text)
    if kind == ASSIGN:
        return [m.span() for m in found if len(m[1]) >= _LEAST_ASSIGNED]
    return [m.span() for m in found]


def _reached(spans: np.ndarray, others: np.ndarray, scope: int) -> np.ndarray:
    """Whether each span has one of ``others`` within ``scope`` characters."""
    begun = np.searchsorted(np.sort(others[:, 0]), spans[:, 1] + scope, "right")
    ended = np.searchsorted(np.sort(others[:, 1]), spans[:, 0] - scope, "left")
    return begun > ended


def _array(spans: list[tuple[int, int]]) -> np.ndarray:
    return np.array(spans, np.int64).reshape(-1, 2)


def _linked(text: str, strong: dict[str, list[tuple[int, int]]], scope: int) -> dict[str, np.ndarray]:
    """Weak candidates that complementary parts confirm."""
    taken = _array([s for spans in strong.values() for s in spans])

    def weak(kind: str, *claimed: np.ndarray) -> np.ndarray:
        spans = _array([m.span() for m in _WEAK[kind].finditer(text)])
        for others in (taken, *claimed):
            spans = spans[~_reached(spans, others, -1)]
        return spans

    identifiers = weak(IDENTIFIER)
    all_identifiers = np.concatenate([identifiers, _array(strong[ACCESS])])
    if not len(all_identifiers):
        return {}
    endpoints = weak(ENDPOINT, identifiers)
    secrets = weak(SECRET, identifiers, endpoints)
    all_secrets = np.concatenate([secrets, _array(strong[ASSIGN]), _array(strong[HEX])])
    return {
        IDENTIFIER: identifiers[_reached(identifiers, all_secrets, scope)],
        SECRET: secrets[_reached(secrets, all_identifiers, scope)],
        ENDPOINT: endpoints[_reached(endpoints, all_identifiers, scope) & _reached(endpoints, all_secrets, scope)],
    }


def find(text: str | None, scope: int = SCOPE) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all credentials of a text, by start, then kind."""
    text = text or ""
    strong = {kind: _strong(text, kind) for kind in STRONG_KINDS}
    found = [(a, KINDS.index(k), b) for k, spans in (strong | _linked(text, strong, scope)).items() for a, b in spans]
    return [(KINDS[k], int(a), int(b)) for a, k, b in sorted(found)]


def credentials(text: Column | str, *, scope: int = SCOPE) -> Column:
    """Array of structs ``(kind, start, end)`` for each text, by start, then kind.

    Positions count characters; ``end`` is exclusive.  Strong matches of one kind
    never overlap each other; weak ones overlap no strong match.  Null and
    empty texts have an empty array.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(t.as_py(), scope)] for t in texts]
            yield pa.array(rows, pa.list_(span))

    search.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    return F.arrow_udf(search, "array<struct<kind: string, start: long, end: long>>")(text)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def secrets_query(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials of every document: counts and a checksum of the strong ones, and all spans."""
    found = table(spark, folder, "documents").select("doc_id", credentials("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    strong = F.filter("found", lambda s: s.kind.isin(*STRONG_KINDS))
    return found.select(
        "doc_id",
        *map(count, STRONG_KINDS),
        F.sha2(_written(strong), 256).alias("base_sha256"),
        _written(F.col("found")).alias("spans"),
    )
