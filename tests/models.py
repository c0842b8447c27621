"""Record-at-a-time models of the stream jobs, used as brute-force references.

They replay rows one by one in arrival order with plain Python state, the
way a stream processor with per-record watermarks and count triggers would.
Only for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

EPOCH = dt.datetime(1970, 1, 1)


def micros(t: dt.datetime) -> int:
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return (t - EPOCH) // dt.timedelta(microseconds=1)


def window_starts(t_us: int, size_us: int, slide_us: int) -> list[int]:
    last = (t_us // slide_us) * slide_us
    return [s for s in range(last - size_us + slide_us, last + 1, slide_us) if s <= t_us < s + size_us]


def append_avg(rows, delay_s=300, size_s=8, slide_s=4):
    """rows: dicts with record_time, partition, offset, review_time_s, reviewer_id, rating."""
    rows = sorted(rows, key=lambda r: (micros(r["record_time"]), r["partition"], r["offset"]))
    prior = None
    acc = defaultdict(list)
    for r in rows:
        t = r["review_time_s"]
        if t is None:
            continue
        for s in window_starts(t, size_s, slide_s):
            if prior is None or s + size_s > prior - delay_s:
                acc[(s, r["reviewer_id"])].append(r["rating"])
        prior = t if prior is None else max(prior, t)
    out = {}
    for (s, rid), ratings in acc.items():
        vals = [x for x in ratings if x is not None]
        out[(s, rid)] = sum(vals) / len(vals) if vals else None
    return out


def join_then_avg(left, right, delay_s=300, size_s=8, slide_s=4, watermark=True):
    """Stream join on reviewer, then mean left rating per left asin and left window."""
    events = [(micros(r["record_time"]), 0, r["partition"], r["offset"], r) for r in left]
    events += [(micros(r["record_time"]), 1, r["partition"], r["offset"], r) for r in right]
    events.sort(key=lambda e: e[:4])
    max_l = max_r = None
    seen = (defaultdict(list), defaultdict(list))
    acc = defaultdict(lambda: [0, 0.0, 0])

    def add(lrow, wm):
        t = lrow["review_time_s"]
        if t is None:
            return
        for s in window_starts(t, size_s, slide_s):
            if not watermark or wm is None or s + size_s > wm:
                a = acc[(s, lrow["asin"])]
                a[0] += 1
                if lrow["rating"] is not None:
                    a[1] += lrow["rating"]
                    a[2] += 1

    for _, side, _, _, r in events:
        wm = (min(max_l, max_r) - delay_s) if (max_l is not None and max_r is not None) else None
        rid = r["reviewer_id"]
        if rid is not None:
            if side == 0:
                for _ in seen[1][rid]:
                    add(r, wm)
            else:
                for lrow in seen[0][rid]:
                    add(lrow, wm)
            seen[side][rid].append(r)
        t = r["review_time_s"]
        if t is not None:
            if side == 0:
                max_l = t if max_l is None else max(max_l, t)
            else:
                max_r = t if max_r is None else max(max_r, t)
    return {k: (v[0], v[1] / v[2] if v[2] else None) for k, v in acc.items() if v[0] > 0}


def count_fired_avg(rows, time_key, size_us, slide_us, every):
    """Running mean per reviewer and window, emitted at every ``every``-th record."""
    rows = sorted(rows, key=lambda r: (micros(r["record_time"]), r["partition"], r["offset"]))
    state = defaultdict(lambda: [0, 0.0, 0.0])
    out = {}
    for r in rows:
        t = r[time_key]
        t_us = micros(t) if isinstance(t, dt.datetime) else t * 1_000_000
        for s in window_starts(t_us, size_us, slide_us):
            st = state[(r["reviewer_id"], s)]
            st[0] += 1
            st[1] += r["rating"]
            st[2] += math.floor(r["rating"])
            if st[0] % every == 0:
                out[(r["reviewer_id"], s, st[0])] = (r["asin"], st[1] / st[0], st[2] / st[0])
    return out


def count_fired_pairs(left, right, size_us, slide_us, every, first_only=False):
    events = [(micros(r["record_time"]), 0, r["partition"], r["offset"], r) for r in left]
    events += [(micros(r["record_time"]), 1, r["partition"], r["offset"], r) for r in right]
    events.sort(key=lambda e: e[:4])
    groups = defaultdict(list)
    for t_us, side, _, _, r in events:
        for s in window_starts(t_us, size_us, slide_us):
            groups[(r["reviewer_id"], s)].append((side, r))
    out = set()
    for (rid, s), recs in groups.items():
        n = len(recs)
        for k in range(1, n // every + 1):
            upto = recs[:every * k]
            ls = [(i + 1, r) for i, (side, r) in enumerate(upto) if side == 0]
            rs = [(i + 1, r) for i, (side, r) in enumerate(upto) if side == 1]
            for lp, lr in ls:
                for rp, rr in rs:
                    first = -(-max(lp, rp) // every)
                    if first_only and first != k:
                        continue
                    out.add((rid, s, k, lr["partition"], lr["offset"], rr["partition"], rr["offset"],
                             (lr["rating"] + rr["rating"]) / 2))
    return out


def late_rows(rows, delay_s=300):
    by_topic = defaultdict(list)
    for r in rows:
        if r["review_time_s"] is not None:
            by_topic[r["topic"]].append(r)
    out = {}
    for topic, rs in by_topic.items():
        rs.sort(key=lambda r: (micros(r["record_time"]), r["partition"], r["offset"]))
        prior = None
        late = 0
        worst = None
        for r in rs:
            t = r["review_time_s"]
            if prior is not None and prior - t > delay_s:
                late += 1
                worst = prior - t if worst is None else max(worst, prior - t)
            prior = t if prior is None else max(prior, t)
        out[topic] = (len(rs), late, worst)
    return out
