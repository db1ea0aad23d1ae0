"""Orders with retailers, sessions, traffic, delivery and lateness against plain loops."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import bruteforce as B
from tests.conftest import data_root
from tidelog.operators.ordered import exact_quantiles, following_min, latest_values
from tidelog.plans import clicks, logs, orders, retailers, sales, visits

HOUR = 3600 * B.SEC


@pytest.fixture(params=["odd", "sf0.01"])
def data_dir(request):
    path = data_root() / request.param
    if not path.exists():
        pytest.skip(f"no {request.param} tables")
    return str(path)


def nan_free(row):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in row)


def retailer_log(data_dir):
    """Retailer id -> its records in offset order: (offset, partition, time, fields or None)."""
    out = defaultdict(list)
    for r, reason, _, f in B.decoded(data_dir, "retailer_log", "shop.retailers"):
        if B.be_int(r["key"]) is not None and (r["value"] is None or reason is None):
            out[B.be_int(r["key"])].append((r["offset"], r["partition"], B.micros(r["timestamp"]), None if r["value"] is None else f))
    return {key: sorted(own, key=lambda x: x[:2]) for key, own in out.items()}


def details(fields):
    return nan_free((fields["name"], fields["retailPrice"], fields["location"])) if fields else (None, None, None)


def order_rows(data_dir):
    """Each order with the last retailer record by offset whose time isn't later."""
    versions, out = retailer_log(data_dir), []
    for r, reason, _, f in B.decoded(data_dir, "order_log", "shop.orders"):
        if r["value"] is None or reason is not None:
            continue
        t = B.micros(r["timestamp"])
        held = [v[3] for v in versions.get(f["retailerId"], []) if v[2] <= t]
        found = held[-1] if held else None
        out.append((r["partition"], r["offset"], t, f["orderId"], f["retailerId"], f["quantity"], f["product"], found is not None, *details(found)))
    return out


def test_orders_take_the_retailer_of_their_time(spark, data_dir):
    got = Counter(nan_free((r[0], r[1], B.micros(r[2]), *r[3:])) for r in map(tuple, sales.orders_with_retailer(spark, data_dir).collect()))
    want = order_rows(data_dir)
    assert got == Counter(want)
    assert 0 < sum(row[7] for row in want) < len(want) or data_dir.endswith("sf0.01")


def test_retailer_history(spark, data_dir):
    want = set()
    for key, own in retailer_log(data_dir).items():
        for i, (offset, partition, start, fields) in enumerate(own):
            end = min((v[2] for v in own[i + 1:]), default=None)
            if fields and (end is None or end > start):
                want.add((key, partition, offset, *details(fields), start, end))
    rows = sales.retailer_history(spark, data_dir).collect()
    got = {nan_free((*r[:6], B.micros(r[6]), r[7] and B.micros(r[7]))) for r in map(tuple, rows)}
    assert len(rows) == len(got) and got == want
    assert {r.retailer_id for r in rows if r.valid_to is None} == {r.rowkey for r in retailers.table_view(spark, data_dir).collect()}


def counted(data_dir):
    first = {}
    for row in order_rows(data_dir):
        if row[3] not in first or (row[2], row[0], row[1]) < (first[row[3]][2], first[row[3]][0], first[row[3]][1]):
            first[row[3]] = row
    return first.values()


def test_retailer_sales(spark, data_dir):
    want = {}
    for row in counted(data_dir):
        n, units, priced, revenue = want.get(row[4], (0, 0, 0, None))
        if row[7]:
            price = math.nan if row[9] == "NaN" else row[9]
            priced, revenue = priced + 1, (revenue or 0.0) + row[5] * price
        want[row[4]] = (n + 1, units + row[5], priced, revenue)
    got = {r[0]: tuple(r[1:]) for r in map(tuple, sales.retailer_sales(spark, data_dir).collect())}
    assert set(got) == set(want)
    for key, (*counts, revenue) in want.items():
        assert list(got[key][:3]) == counts
        assert got[key][3] == (None if revenue is None else pytest.approx(revenue, nan_ok=True))


def test_top_products(spark, data_dir):
    sold = defaultdict(lambda: [0, 0])
    for row in counted(data_dir):
        if row[10] is not None:
            sold[row[10], row[6]][0] += 1
            sold[row[10], row[6]][1] += row[5]
    want = set()
    for (location, product), (n, units) in sold.items():
        rank = 1 + sum(1 for (other, _), (m, _) in sold.items() if other == location and m > n)
        if rank <= 5:
            want.add((location, rank, product, n, units))
    assert {tuple(r) for r in sales.top_products_by_location(spark, data_dir).collect()} == want


def sessions(data_dir):
    out = defaultdict(list)
    for r, f in B.decodable_clicks(data_dir):
        if f["sessionid"] is not None:
            out[f["sessionid"]].append((B.micros(r["timestamp"]), r["partition"], r["offset"], f["url"]))
    return {key: sorted(own) for key, own in out.items()}


def test_click_sessions(spark, data_dir):
    got = {(r[0], r[1], B.micros(r[2]), B.micros(r[3]), r[4], r[5]) for r in visits.click_sessions(spark, data_dir).collect()}
    assert got == {(key, len(own), own[0][0], own[-1][0], own[0][3], own[-1][3]) for key, own in sessions(data_dir).items()}


def lowered(text):
    return "".join(c.lower() if c.isascii() else c for c in text)


def plain_page(url):
    page = url.split("#")[0].split("?")[0]
    site, slash, rest = page.partition("/")
    return lowered(site) + slash + rest


def test_page_transitions(spark, data_dir):
    moves, who = Counter(), defaultdict(set)
    for key, own in sessions(data_dir).items():
        pages = [plain_page(url) for *_, url in own]
        for a, b in zip(pages, pages[1:]):
            if a != b:
                moves[a, b] += 1
                who[a, b].add(key)
    got = {tuple(r) for r in visits.page_transitions(spark, data_dir).collect()}
    assert got == {(a, b, n, len(who[a, b])) for (a, b), n in moves.items()}


@pytest.mark.parametrize("url, page, site", [
    ("A.test/x?1", "a.test/x", "a.test"), ("a.test/X#y?z", "a.test/X", "a.test"), ("WWW.É.Test", "www.É.test", "www.É.test"),
    ("", "", ""), ("?q", "", ""), ("/Root", "/Root", ""), ("B.test\n/Pa?", "b.test\n/Pa", "b.test\n")])
def test_pages_and_sites(spark, url, page, site):
    row = spark.createDataFrame([(url,)], "u string").select(visits.page_of(F.col("u")), visits.site_of(F.col("u"))).first()
    assert tuple(row) == (page, site)


def test_site_traffic(spark, data_dir):
    clicks_, people, first = Counter(), defaultdict(set), {}
    for r, f in B.decodable_clicks(data_dir):
        site = lowered(f["url"].split("/")[0].split("?")[0].split("#")[0])
        hour, who = B.micros(r["timestamp"]) // HOUR * HOUR, (site, f["ip"], f["useragent"])
        clicks_[site, hour] += 1
        people[site, hour].add(who)
        first[who] = min(first.get(who, hour), hour)
    got = {(r[0], B.micros(r[1]), *r[2:]) for r in map(tuple, visits.site_traffic(spark, data_dir).collect())}
    assert got == {(site, hour, n, len(people[site, hour]), sum(first[who] == hour for who in people[site, hour]))
                   for (site, hour), n in clicks_.items()}


def ranked(values, a, b):
    return sorted(values)[-(-len(values) * a // b) - 1] if values else None


def test_producer_delivery(spark, data_dir):
    copies = Counter(B.text(r["key"]) for r in B.records(data_dir, "order_log") if r["key"] is not None)
    sent = {r.send_id: r.send_time for r in spark.read.parquet(f"{data_dir}/order_sends.parquet").collect()}
    groups = defaultdict(list)
    for r in orders.delivery_report(spark, data_dir).collect():
        groups[r.client_id, B.micros(sent[r.send_id]) // HOUR * HOUR].append((r.elapsed_ms, r.delivered, copies[r.order_id] > 1))
    want = set()
    for (client, hour), own in groups.items():
        times = [t for t, delivered, _ in own if delivered]
        want.add((client, hour, len(own), sum(not d for _, d, _ in own), sum(twice for *_, twice in own),
                  ranked(times, 1, 2), ranked(times, 99, 100), max(times, default=None)))
    assert {(r[0], B.micros(r[1]), *r[2:]) for r in map(tuple, orders.producer_delivery(spark, data_dir).collect())} == want


def test_record_lateness(spark, data_dir):
    want = set()
    for table, topic in logs.ALL_LOGS:
        by_partition, late = defaultdict(list), []
        for r in B.records(data_dir, table):
            by_partition[r["partition"]].append((r["offset"], B.micros(r["timestamp"])))
        for own in by_partition.values():
            latest = None
            for _, t in sorted(own):
                late.append(max(0, ((latest or t) - t) // 1000))
                latest = t if latest is None else max(latest, t)
        want.add((topic, len(late), sum(x > 0 for x in late), ranked(late, 99, 100), ranked(late, 999, 1000), max(late)))
    assert {tuple(r) for r in logs.record_lateness(spark, data_dir).collect()} == want


def test_updates_per_commit(spark, data_dir):
    counts, latest, last = Counter(), {}, {}
    for r, _ in sorted(B.counted_clicks(data_dir), key=lambda rf: rf[0]["offset"]):
        t = latest[r["partition"]] = max(latest.get(r["partition"], 0), B.micros(r["timestamp"]))
        counts[r["key"]] += 1
        last[B.text(r["key"]), (t // (10 * B.SEC) + 1) * 10 * B.SEC] = counts[r["key"]]
    got = {(r.agent, B.micros(r.commit_time)): r.clicks for r in clicks.coalesced_updates(spark, data_dir).collect()}
    assert got == last and len(set(t for _, t in got)) > 10


def test_ordered_operators_cross_blocks(spark):
    """One key over many small blocks gives what a single pass would."""
    values = [(0, i, (i * 37) % 23, None if i % 4 else i) for i in range(60)]
    df, block = spark.createDataFrame(values, "k int, i int, v int, w int"), F.floor(F.col("i") / 7)
    low = {r.i: r.low for r in following_min(df, ["k"], ["i"], block, "v", "low").collect()}
    held = {r.i: r.held for r in latest_values(df, ["k"], ["i"], block, "w", "held").collect()}
    for _, i, _, _ in values:
        assert low[i] == min((v for _, j, v, _ in values if j > i), default=None) and held[i] == i // 4 * 4
    got = exact_quantiles(df, ["k"], "v", {"p10": (1, 10), "half": (1, 2), "most": (1, 1)}, width=4).first()
    assert tuple(got) == (0, *(ranked([v for _, _, v, _ in values], a, b) for a, b in [(1, 10), (1, 2), (1, 1)]))
