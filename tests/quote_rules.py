"""A plain-Python statement of the ingest rules, used as the reference in tests.

It reads the two quote tables with pandas and applies the rules one request
at a time; it is slow and simple on purpose.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime
from decimal import Decimal

import pandas as pd

SERIES = "Time Series (Daily)"
FIELDS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
CAP = 90


def _no_json(name):
    raise ValueError(f"{name} is not JSON")


def _pairs(body):
    try:
        return json.loads(body, object_pairs_hook=lambda p: ("obj", p), parse_float=str, parse_constant=_no_json)
    except (ValueError, TypeError, RecursionError):
        return None


def _text(value):
    if isinstance(value, tuple) and value[0] == "obj":
        return None
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value) if not isinstance(value, str) else value


def _double(value):
    text = _text(value)
    if text is None or "_" in text:
        return None
    try:
        x = float(text.strip())
    except ValueError:
        return None
    return x if math.isfinite(x) else None


def _long(value):
    """A whole number however it is written: 300, "300", 300.0 and 3e2 are one."""
    if _double(value) is None:
        return None
    x = Decimal(_text(value).strip())
    return int(x) if x == x.to_integral_value() and -(2 ** 63) <= x < 2 ** 63 else None


def _day(key):
    if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", key):
        return None
    try:
        return datetime.strptime(key, "%Y-%m-%d")
    except ValueError:
        return None


def series_of(body):
    """The series entries as [(key, {field: value})] in document order, or None."""
    doc = _pairs(body) if body is not None else None
    if not (isinstance(doc, tuple) and doc[0] == "obj"):
        return None
    found = None
    for key, value in doc[1]:
        if key == SERIES:
            found = value
    if not (isinstance(found, tuple) and found[0] == "obj"):
        return None
    entries = []
    for key, value in found[1]:
        fields = dict(value[1]) if isinstance(value, tuple) and value[0] == "obj" else {}
        entries.append((key, fields))
    return entries


def typed(fields):
    return ([_double(fields.get(f)) for f in FIELDS[:4]] + [_long(fields.get(FIELDS[4]))])


def decide(requests: pd.DataFrame, responses: pd.DataFrame):
    """Per request: (request row, response_id, entries, reason)."""
    ok = responses[responses["status"] == 200].sort_values(["fetched_at", "response_id"])
    latest = ok.groupby("request_id").tail(1).set_index("request_id")
    out = []
    for req in requests.itertuples(index=False):
        if req.request_id not in latest.index:
            out.append((req, None, None, "no_answer"))
            continue
        answer = latest.loc[req.request_id]
        entries = series_of(answer["body"])
        if entries is None:
            reason = "no_series"
        elif len({k for k, _ in entries}) != len(entries):
            reason = "repeated_date"
        elif any(_day(k) is None or None in typed(f) for k, f in entries):
            reason = "bad_entry"
        else:
            reason = None
        out.append((req, int(answer["response_id"]), entries, reason))
    return out


def expected_bars(decisions, keep=None):
    rows = []
    for req, _, entries, reason in decisions:
        if reason is not None:
            continue
        limit = CAP if keep is None else keep[req.request_id]
        for pos, (key, fields) in enumerate(entries):
            if pos < limit:
                rows.append((req.request_id, req.batch_id, req.stock, *typed(fields), _day(key)))
    return pd.DataFrame(rows, columns=["request_id", "batch_id", "stock", "open", "high", "low", "close",
                                       "volume", "date"])


def carry_over_keep(decisions, cap=CAP):
    by_batch = {}
    for req, _, entries, reason in decisions:
        by_batch.setdefault(req.batch_id, []).append((req.symbol_order, req.request_id,
                                                      len(entries) if reason is None else 0))
    keep = {}
    for items in by_batch.values():
        total, low, kept_before = 0, 0, 0
        for j, (_, request_id, n) in enumerate(sorted(items), start=1):
            total += n
            low = min(low, cap * j - total)
            kept = total + min(0, low)
            keep[request_id] = kept - kept_before
            kept_before = kept
    return keep


def expected_rejects(decisions):
    rows = [(req.request_id, req.batch_id, req.stock, rid, reason)
            for req, rid, _, reason in decisions if reason is not None]
    return pd.DataFrame(rows, columns=["request_id", "batch_id", "stock", "response_id", "reason"])


def expected_entries(decisions):
    rows = []
    for req, _, entries, reason in decisions:
        if reason in ("no_answer", "no_series") or not entries:
            continue
        for pos, (key, fields) in enumerate(entries):
            rows.append((req.request_id, req.stock, pos, key, *typed(fields)))
    return pd.DataFrame(rows, columns=["request_id", "stock", "pos", "date_key", "open", "high", "low",
                                       "close", "volume"])


def expected_audit(requests, responses, decisions):
    attempts = responses.groupby("request_id").size()
    answered = set(responses.loc[responses["status"] == 200, "request_id"])
    accepted = {req.request_id: min(len(entries), CAP) for req, _, entries, reason in decisions if reason is None}
    rows = []
    for batch_id, group in requests.groupby("batch_id"):
        ids = list(group["request_id"])
        rows.append((batch_id, len(ids), int(sum(attempts.get(i, 0) for i in ids)),
                     sum(1 for i in ids if i in answered), sum(1 for i in ids if i in accepted),
                     sum(accepted.get(i, 0) for i in ids)))
    return pd.DataFrame(rows, columns=["batch_id", "requests", "attempts", "answered", "accepted", "entries_kept"])
