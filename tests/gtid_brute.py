"""Plain-Python GTID set semantics, used as the brute-force check for the Spark operators."""

from __future__ import annotations

import re

UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
ENTRY = re.compile(rf"^{UUID}(:[0-9]+(-[0-9]+)?)+$")
MEMBER = re.compile(rf"^({UUID}):([0-9]+)$")
LONG_MAX = 2**63 - 1


def merge(ivs):
    out = []
    for a, b in sorted(ivs):
        if out and a <= out[-1][1] + 1:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return [tuple(x) for x in out]


def parse(text):
    """dict uuid -> merged intervals, or None when null or malformed."""
    if text is None:
        return None
    per = {}
    for e in text.replace("\n", "").replace("\r", "").split(","):
        e = e.strip(" ")
        if not e:
            continue
        if not ENTRY.match(e):
            return None
        parts = e.split(":")
        for iv in parts[1:]:
            ends = iv.split("-")
            a = int(ends[0])
            b = int(ends[1]) if len(ends) > 1 else a
            if a > b or b > LONG_MAX:
                return None
            per.setdefault(parts[0], []).append((a, b))
    return {u: merge(v) for u, v in per.items()}


def fmt(s):
    return ",".join(f"{u}:" + ":".join(f"{a}-{b}" for a, b in s[u]) for u in sorted(s))


def rows(set_id, s):
    return [(set_id, u, a, b) for u in s for a, b in s[u]]


def member(g):
    m = MEMBER.match(g or "")
    if not m or int(m.group(2)) > LONG_MAX:
        return None
    return m.group(1), int(m.group(2))


def contained(a, b):
    for u, ivs in a.items():
        for x, y in ivs:
            if not any(p <= x and y <= q for p, q in b.get(u, [])):
                return False
    return True
