"""Plain-Python versions of the message rules, used to check the Spark plans.

They are deliberately naive (row by row, standard library only) so that they
can serve as an independent statement of the rules.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

WS = " \t\n\x0b\f\r"
DECIMAL = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[ \t\n\x0b\f\r]*$", re.ASCII)
FIELDS = ("timestamp", "text", "channel")


def _reject_constant(name):
    raise ValueError(name)


def parse_payload(payload):
    """(lost, kept, rows) where rows are (position, ts_seconds, text, channel)."""
    if payload is None:
        return "payload", 0, []
    body = payload.lstrip(" \t\r\n")
    if not body.startswith("["):
        return "payload", 0, []
    try:
        arr, _ = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_reject_constant).raw_decode(body)
    except ValueError:
        return "payload", 0, []
    if not isinstance(arr, list):
        return "payload", 0, []
    for e in arr:
        if e is None:
            continue
        if not isinstance(e, dict):
            return "payload", 0, []
        for k, v in e.items():
            if k not in FIELDS:
                return "payload", 0, []
            if isinstance(v, (bool, dict, list)):
                return "payload", 0, []
        ts = e.get("timestamp")
        if isinstance(ts, str) and ts.strip(WS) != "" and not DECIMAL.match(ts):
            return "payload", 0, []
    rows = []
    for i, e in enumerate(arr):
        ts = None if e is None else e.get("timestamp")
        if e is None or ts is None or (isinstance(ts, str) and ts.strip(WS) == ""):
            return "tail", i, rows
        rows.append((i, float(ts), e.get("text"), e.get("channel")))
    return None, len(arr), rows


def normalize_lexicon(rows):
    """rows of (term, valence, updated_at) -> {term: valence}."""
    best = {}
    for term, valence, updated in rows:
        t = term.strip(" \t\n\r\f\x0b").lower()
        if t.startswith(":"):
            t = t[1:]
        if t.endswith(":"):
            t = t[:-1]
        if t == "":
            continue
        key = (-updated.timestamp(), valence is None, valence if valence is not None else 0)
        if t not in best or key < best[t][0]:
            best[t] = (key, valence)
    return {t: v for t, (_, v) in best.items() if v is not None}


TOKEN = re.compile(r"[^\W\d]+|[_']+")


def tokens(text):
    clean = re.sub(r"<[^>]*>", "", text).replace("’", "'").lower()
    return _tokens_of(clean)


def _tokens_of(s):
    out, cur = [], []
    for ch in s:
        if ch.isalpha() or ch in "_'":
            cur.append(ch)
        else:
            if cur:
                out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


def _q(v):
    x = 1000.0 * v / math.sqrt(v * v + 15.0)
    return math.floor(abs(x) + 0.5) * (1 if x >= 0 else -1)


def score(text, lexicon):
    if text is None:
        return None
    clean = re.sub(r"<[^>]*>", "", text).replace("’", "'").lower()
    vs = [sum(lexicon.get(t, 0) for t in _tokens_of(s)) for s in re.split(r"[.!?\n]+", clean)]
    return _q(sum(vs)) / 1000.0, sum(abs(_q(v)) for v in vs) / 1000.0


def utc_text(ts):
    if ts is None or math.isnan(ts) or math.isinf(ts):
        return None
    ms = int(ts * 1000.0)
    if ms < -62135596800000 or ms > 253402300799999:
        return None
    sec = ms // 1000
    return (dt.datetime(1970, 1, 1) + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S") \
        if sec >= -62135596800 else None
