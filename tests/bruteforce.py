"""Plain-Python restatements of the jobs, row by row, for small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq

from tests.wire import PlainDecoder

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
US = dt.timedelta(microseconds=1)
SEC = 1_000_000


def micros(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - EPOCH) // US


def records(data_dir: str, table: str) -> list[dict]:
    """Distinct positions of a log, in no particular order."""
    seen = {}
    for r in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist():
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return list(seen.values())


def registry(data_dir: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/schema_registry.parquet").to_pylist()


def decoder(data_dir: str, subject: str) -> PlainDecoder:
    regs = [r for r in registry(data_dir) if r["subject"] == subject]
    latest = max(regs, key=lambda r: r["version"])
    return PlainDecoder({r["schema_id"]: r["schema"] for r in regs}, latest["schema"])


def text(b: bytes | None) -> str | None:
    return None if b is None else b.decode("utf-8", "replace")


def be_int(b: bytes | None) -> int | None:
    return int.from_bytes(b, "big", signed=True) if b is not None and len(b) == 4 else None


def decoded(data_dir: str, table: str, topic: str) -> list[tuple[dict, str | None, int | None, dict | None]]:
    """(record, reason, schema id, fields by name) per distinct record."""
    d = decoder(data_dir, f"{topic}-value")
    names = d.names
    out = []
    for r in records(data_dir, table):
        reason, sid, vals = d.decode(r["value"])
        out.append((r, reason, sid, None if vals is None else dict(zip(names, vals))))
    return out


def counted_clicks(data_dir: str) -> list[tuple[dict, dict]]:
    return [(r, f) for r, reason, _, f in decoded(data_dir, "click_log", "web.clicks")
            if r["key"] is not None and r["value"] is not None and reason is None]


def click_counts(data_dir: str) -> Counter:
    return Counter(text(r["key"]) for r, _ in counted_clicks(data_dir))


def click_changelog(data_dir: str) -> set:
    by_key = defaultdict(list)
    for r, _ in counted_clicks(data_dir):
        by_key[r["key"]].append(r)
    out = set()
    for key, rs in by_key.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r["offset"], r["partition"])), 1):
            out.add((text(key), r["partition"], r["offset"], i))
    return out


def hop_starts(t_us: int, size_s: int = 10, slide_s: int = 2) -> list[int]:
    base = t_us // (slide_s * SEC)
    return [(base - i) * slide_s * SEC for i in range(size_s // slide_s)]


def hopping_counts(data_dir: str, retention_s: int | None = None) -> Counter:
    keep = retained(data_dir, retention_s) if retention_s is not None else None
    out = Counter()
    for r, _ in counted_clicks(data_dir):
        t = micros(r["timestamp"])
        for s in hop_starts(t):
            if keep is None or keep((r["topic"], r["partition"], r["offset"]), s + 10 * SEC):
                out[(r["key"], s)] += 1
    return Counter({(text(k), s): n for (k, s), n in out.items()})


def retained(data_dir: str, retention_s: int):
    """Whether a record may still update a window ending at ``end``: the
    window may not end more than the retention before the largest record
    time among the partition's earlier counted records."""
    by_part = defaultdict(list)
    for r, _ in counted_clicks(data_dir):
        by_part[(r["topic"], r["partition"])].append(r)
    stream_time = {}
    for part, rs in by_part.items():
        best = None
        for r in sorted(rs, key=lambda r: r["offset"]):
            stream_time[(part[0], part[1], r["offset"])] = best
            t = micros(r["timestamp"])
            best = t if best is None else max(best, t)

    def keep(pos, end):
        st = stream_time[pos]
        return st is None or end >= st - retention_s * SEC

    return keep


def hopping_changelog(data_dir: str) -> set:
    groups = defaultdict(list)
    for r, _ in counted_clicks(data_dir):
        for s in hop_starts(micros(r["timestamp"])):
            groups[(r["key"], s)].append(r)
    out = set()
    for (k, s), rs in groups.items():
        for i, r in enumerate(sorted(rs, key=lambda r: (r["offset"], r["partition"])), 1):
            out.add((text(k), s, r["partition"], r["offset"], i))
    return out


def decodable_clicks(data_dir: str) -> list[tuple[dict, dict]]:
    return [(r, f) for r, reason, _, f in decoded(data_dir, "click_log", "web.clicks")
            if r["value"] is not None and reason is None]


def live_retailers(data_dir: str) -> dict[int, tuple[dict, dict]]:
    latest = {}
    for r, reason, _, f in decoded(data_dir, "retailer_log", "shop.retailers"):
        if be_int(r["key"]) is None or (r["value"] is not None and reason is not None):
            continue
        k = be_int(r["key"])
        if k not in latest or (r["offset"], r["partition"]) > (latest[k][0]["offset"], latest[k][0]["partition"]):
            latest[k] = (r, f)
    return {k: v for k, v in latest.items() if v[0]["value"] is not None}


def retailers_per_location(data_dir: str, size_s: int) -> set:
    groups = defaultdict(list)
    for k, (r, f) in live_retailers(data_dir).items():
        if f["location"] is None:
            continue
        t = micros(r["timestamp"])
        groups[((t // (size_s * SEC)) * size_s * SEC, f["location"])].append((r, f))
    out = set()
    for (ws, loc), members in groups.items():
        last = max(members, key=lambda m: (micros(m[0]["timestamp"]), m[0]["partition"], m[0]["offset"]))
        out.add((ws, loc, len(members), last[1]["name"]))
    return out


def quarantine(data_dir: str) -> set:
    out = set()
    utf8_keys = {"click_log", "order_log", "amount_log"}
    for table in ["click_log", "order_log", "retailer_log", "amount_log", "text_log"]:
        for r in records(data_dir, table):
            pos = (r["topic"], r["partition"], r["offset"])
            k = r["key"]
            if k is not None:
                if table in utf8_keys:
                    try:
                        k.decode("utf-8")
                    except UnicodeDecodeError:
                        out.add((*pos, "key", "bad_key"))
                elif len(k) != 4:
                    out.add((*pos, "key", "bad_key"))
            v = r["value"]
            if v is not None and table == "amount_log" and len(v) != 4:
                out.add((*pos, "value", "bad_value"))
            if v is not None and table == "text_log":
                try:
                    v.decode("utf-8")
                except UnicodeDecodeError:
                    out.add((*pos, "value", "bad_value"))
    for table, topic in [("click_log", "web.clicks"), ("order_log", "shop.orders"),
                         ("retailer_log", "shop.retailers")]:
        for r, reason, _, _ in decoded(data_dir, table, topic):
            if reason is not None:
                out.add((r["topic"], r["partition"], r["offset"], "value", reason))
    return out
