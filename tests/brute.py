"""Row-by-row oracle implementations for the tests, in plain Python.

They state what each job returns in the most direct way (sorting, loops,
dictionaries) and are only meant for the small test tables.
"""

from __future__ import annotations

from collections import defaultdict

import strict_json_oracle as oracle

ORDER_FIELDS = oracle.ORDER_FIELDS
ITEM_FIELDS = oracle.ITEM_FIELDS


def distinct(rows):
    """{msg_id: value} over (msg_id, value) pairs."""
    out = {}
    for mid, value in rows:
        out.setdefault(mid, value)
    return out


def decode_all(rows, fields):
    """[(msg_id, fields or None, error)] in msg_id order."""
    msgs = distinct(rows)
    return [(mid, *oracle.decode(msgs[mid], fields)) for mid in sorted(msgs)]


def ingest(rows, fields):
    """[(msg_id, key, fields..., out_of_order)] for kept rows in msg_id order."""
    out = []
    best = None
    for mid, vals, err in decode_all(rows, fields):
        if err is not None or vals[0] is None:
            continue
        ts = vals[3]
        late = best is not None and ts < best
        best = ts if best is None else max(best, ts)
        out.append((mid, vals[0], *vals, late))
    return out


def left_join(orders, items, band=None):
    """orders: [(msg_id, key, price, ts)], items: [(msg_id, key, code, name, ts)]."""
    by_key = defaultdict(list)
    for it in items:
        by_key[it[1]].append(it)
    out = []
    for o in orders:
        hits = [
            it for it in by_key.get(o[1], [])
            if band is None or o[3] - band[0] <= it[4] <= o[3] + band[1]
        ]
        if hits:
            out += [(o[0], it[0], o[1], o[2], o[3], it[2], it[3], it[4]) for it in hits]
        else:
            out.append((o[0], None, o[1], o[2], o[3], None, None, None))
    return out
