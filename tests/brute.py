"""Plain-Python statements of the rules, used as the expected side of tests.

Each function follows the written rule literally, row by row, with no Spark,
so it can be trusted on the small inputs the tests use.
"""

import json
import math
import re
from collections import defaultdict

AS_OF = 1706659200
POST_KEYS = ("title", "score", "id", "url", "comms_num", "created_utc", "selftext")


def is_word_char(c: str) -> bool:
    return c.isalnum() or c == "_"


def decode_post(value: bytes):
    """Seven typed fields, or None when the value is not one complete JSON object."""
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return None
    if not isinstance(obj, dict):
        return None

    def text(k):
        v = obj.get(k)
        return v if isinstance(v, str) else None

    def int32(k):
        v = obj.get(k)
        ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
        return v if ok else None

    def number(k):
        v = obj.get(k)
        ok = isinstance(v, (int, float)) and not isinstance(v, bool)
        return float(v) if ok else None

    return {"title": text("title"), "score": int32("score"), "id": text("id"),
            "url": text("url"), "comms_num": int32("comms_num"),
            "created_utc": number("created_utc"), "selftext": text("selftext")}


def first_arrivals(records):
    """records: dicts with partition, offset, timestamp, value. Returns id -> post dict."""
    best = {}
    for r in records:
        p = decode_post(r["value"])
        if p is None or p["id"] is None:
            continue
        k = (r["timestamp"], r["partition"], r["offset"])
        cur = best.get(p["id"])
        if cur is None or k < cur[0]:
            best[p["id"]] = (k, p)
    return {i: dict(p, partition=k[1], offset=k[2], arrived_at=k[0]) for i, (k, p) in best.items()}


def post_text(title, selftext) -> str:
    return ((title or "") + " " + (selftext or "")).strip()


def weight(score, comms_num, created_utc, as_of=AS_OF) -> float:
    """Product of three factors: votes and replies up to their caps, and a half-life of a week."""
    factors = [1 + min(value or 0, cap) / cap for value, cap in ((score, 500), (comms_num, 100))]
    weeks_old = max(as_of - (created_utc or 0), 0) / (7 * 24 * 3600)
    return math.prod(factors) * math.pow(2, -weeks_old)


def polarity(text: str, positive: set, negative: set, limit: int = 512) -> int:
    tokens = re.findall("[a-z]+", text.lower())[:limit]
    return sum(t in positive for t in tokens) - sum(t in negative for t in tokens)


def label(p: int) -> str:
    return "positive" if p > 0 else "negative" if p < 0 else "neutral"


def scan_entities(text: str, names) -> list:
    """Leftmost-longest, non-overlapping dictionary matches on word boundaries."""
    names = {n for n in names if n}
    longest = max((len(n) for n in names), default=0)
    out, i, n = [], 0, len(text)
    while i < n:
        hit = None
        if i == 0 or not is_word_char(text[i - 1]):
            for size in range(min(longest, n - i), 0, -1):
                cand = text[i:i + size]
                if cand in names and (i + size == n or not is_word_char(text[i + size])):
                    hit = cand
                    break
        if hit:
            out.append((i, hit))
            i += len(hit)
        else:
            i += 1
    return out


def entity_totals(posts: dict, dictionary, positive, negative, as_of=AS_OF):
    """entity -> [mentions, negative, neutral, positive] over ORG occurrences."""
    names = {n for n, _ in dictionary}
    orgs = {n for n, t in dictionary if t == "ORG"}
    out = defaultdict(lambda: [0, 0.0, 0.0, 0.0])
    slot = {"negative": 1, "neutral": 2, "positive": 3}
    for p in posts.values():
        text = post_text(p["title"], p["selftext"])
        lab = label(polarity(text, positive, negative))
        w = weight(p["score"], p["comms_num"], p["created_utc"], as_of)
        for _, name in scan_entities(text, names):
            if name in orgs:
                e = out[name.strip()]
                e[0] += 1
                e[slot[lab]] += w
    return dict(out)


def advice(mentions, neg, neu, pos, margin=0.15) -> str:
    """The lead of positive over negative shares decides, once there is enough to go by."""
    everything = pos + neg + neu
    if mentions < 10 or not everything:
        return "insufficient"
    lead = pos / everything - neg / everything
    return "Buy" if lead > margin else "Sell" if -lead > margin else "Hold"


def report(totals: dict):
    rows = [(e, m, n, u, p, advice(m, n, u, p)) for e, (m, n, u, p) in totals.items()
            if m >= 10 and not (n == 0.0 and u == 0.0 and p == 0.0)]
    rows.sort(key=lambda r: (-r[4], r[0].encode("utf-8")))
    return [r + (i + 1,) for i, r in enumerate(rows)]


def close(a: float, b: float, rel: float = 1e-9) -> bool:
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
