"""Member analytics and delivery reports against brute-force pandas versions."""

import datetime as dt
from collections import defaultdict

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedlake.layout import MEMBER_FIELDS
from feedlake.operators import deliveries as dl
from feedlake.operators import members as mb
from feedlake.operators import profiling
from feedlake.operators import quality as qa
from feedlake.operators import sketches
from feedlake.plans import queries as q
from feedlake.plans.feed import FeedJob
from feedlake.plans.upsert import MemberTable

from .helpers import spark_rows

ORDER = ["effective_date", "received_at", "delivery_id", "line_no"]


@pytest.fixture(scope="module")
def job(spark, data_dir):
    return FeedJob.read(spark, f"{data_dir}/odd")


@pytest.fixture(scope="module")
def records(job):
    return q._records(job)


@pytest.fixture(scope="module")
def recs_pd(records):
    return records.toPandas().sort_values(ORDER, kind="mergesort").reset_index(drop=True)


def _key(r):
    return (r["client_name"], r["memberId"])


def test_latest_member_state(records, recs_pd):
    got = {(r.client_name, r.memberId): (r.delivery_id, r.line_no) for r in mb.latest_member_state(records).collect()}
    want = {}
    for _, r in recs_pd.iterrows():
        want[_key(r)] = (r["delivery_id"], r["line_no"])
    assert got == want


def test_member_upsert_in_any_order_equals_latest(spark, job, records, tmp_path):
    latest = spark_rows(mb.latest_member_state(records))
    ids = [r.delivery_id for r in records.select("delivery_id").distinct().orderBy(F.desc("delivery_id")).collect()]
    table = MemberTable(str(tmp_path / "members"))
    chunks = [ids[i::3] for i in range(3)]
    v = 0
    for chunk in chunks:
        table.merge(records.where(F.col("delivery_id").isin(chunk)), v)
        v += 1
    # Merging one delivery again changes nothing.
    table.merge(records.where(F.col("delivery_id") == ids[0]), v)
    got = table.read(spark, v).select(*mb.STATE_COLUMNS)
    assert spark_rows(got) == latest
    assert spark_rows(table.merge_in_arrival_batches(records, job.manifest)) == latest


def test_history_versions(records, recs_pd):
    got = [(r.client_name, r.memberId, r.version, r.valid_from, r.valid_to, r.delivery_id, r.line_no) for r in mb.member_history_scd2(records).collect()]
    want = []
    by_member = defaultdict(list)
    for _, r in recs_pd.iterrows():
        by_member[_key(r)].append(r)
    for k, rows in by_member.items():
        versions, prev = [], None
        for r in rows:
            vals = tuple(None if pd.isna(r[f]) else r[f] for f in MEMBER_FIELDS)
            if vals != prev:
                versions.append(r)
            prev = vals
        for i, r in enumerate(versions):
            nxt = versions[i + 1]["effective_date"] if i + 1 < len(versions) else None
            want.append((k[0], k[1], i + 1, r["effective_date"], nxt, r["delivery_id"], r["line_no"]))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_coverage_spans(records, recs_pd):
    days = defaultdict(set)
    for _, r in recs_pd.iterrows():
        s, e = r["effectiveDate"], r["terminationDate"]
        if s is None or e is None or pd.isna(s) or pd.isna(e) or s > e:
            continue
        days[_key(r)].add((s, e))
    want = set()
    for k, ranges in days.items():
        cur = None
        for s, e in sorted(ranges):
            if cur and s <= cur[1] + dt.timedelta(days=1):
                cur = (cur[0], max(cur[1], e))
            else:
                if cur:
                    want.add((k[0], k[1], cur[0], cur[1]))
                cur = (s, e)
        if cur:
            want.add((k[0], k[1], cur[0], cur[1]))
    got = {(r.client_name, r.memberId, r.span_start, r.span_end) for r in mb.coverage_spans(records).collect()}
    assert got == want


def test_coverage_gaps_lie_between_spans(records):
    spans = mb.coverage_spans(records)
    gaps = mb.coverage_gaps(spans).collect()
    by_member = defaultdict(list)
    for r in spans.collect():
        by_member[(r.client_name, r.memberId)].append((r.span_start, r.span_end))
    want = set()
    for k, ss in by_member.items():
        ss.sort()
        for (s1, e1), (s2, e2) in zip(ss, ss[1:]):
            want.add((k[0], k[1], e1 + dt.timedelta(days=1), s2 - dt.timedelta(days=1), (s2 - e1).days - 1))
    assert {(g.client_name, g.memberId, g.gap_start, g.gap_end, g.gap_days) for g in gaps} == want
    assert all(g.gap_days >= 1 for g in gaps)


def test_identity_clusters(records, recs_pd):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_ssn = defaultdict(set)
    for _, r in recs_pd.iterrows():
        if r["socialSecurityNumber"]:
            by_ssn[r["socialSecurityNumber"]].add(f"{r['client_name']}|{r['memberId']}")
    for keys in by_ssn.values():
        keys = sorted(keys)
        for k in keys[1:]:
            parent[find(k)] = find(keys[0])
    groups = defaultdict(list)
    for k in list(parent):
        groups[find(k)].append(k)
    want = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                want[m] = (min(members), len(members))
    got = {f"{r.client_name}|{r.memberId}": (r.cluster_id, r.cluster_size) for r in mb.member_identity_clusters(records).collect()}
    assert got == want


def test_monthly_enrollment_matches_per_month_state(records):
    got = {(r.month_end, r.plan): r.active_members for r in mb.monthly_enrollment_by_plan(records).collect()}
    for m in [dt.date(2024, 6, 30), dt.date(2025, 2, 28), dt.date(2025, 12, 31)]:
        active = mb.active_coverage_on_date(records, m).groupBy("plan").count().collect()
        for r in active:
            assert got[(m, r["plan"])] == r["count"]
        assert sum(v for (me, _), v in got.items() if me == m) == sum(r["count"] for r in active)


def test_changes_between_deliveries_add_up(records):
    c = mb.member_changes_between_deliveries(records)
    assert c.where("members != new_members + changed_members + unchanged_members").count() == 0
    changed = c.agg(F.sum("changed_members")).first()[0] or 0
    fields = mb.member_field_changes(records)
    assert fields.select("client_name", "memberId", "delivery_id").distinct().count() == changed


def test_approximations_within_bounds(job, records):
    exact = {r.client_name: r.n for r in records.groupBy("client_name").agg(F.count_distinct("memberId").alias("n")).collect()}
    for r in mb.approx_distinct_members_by_client(records).collect():
        assert abs(r.approx_members - exact[r.client_name]) <= 0.05 * exact[r.client_name]
    parsed = job.parsed
    card = {r.field: r.approx_distinct for r in sketches.approx_field_cardinality(parsed, MEMBER_FIELDS).collect()}
    for f in MEMBER_FIELDS:
        n = parsed.where(F.col(f) != "").select(f).distinct().count()
        assert card[f] == n if n < 1000 else abs(card[f] - n) <= 0.05 * n
    total = parsed.count()
    heavy = {r.groupId for r in sketches.approx_heavy_groups(parsed, 0.02).collect()}
    counts = {r.groupId: r["count"] for r in parsed.groupBy("groupId").count().collect()}
    assert {g for g, n in counts.items() if n > 0.02 * total} <= heavy
    assert not {g for g in heavy if counts[g] < 0.01 * total}


def test_reject_examples_are_first_k(job):
    judged = job.judged
    got = {(r.validation_status, r.rank): (r.delivery_id, r.line_no) for r in qa.reject_examples_per_code(judged, 3).collect()}
    pdf = judged.where("reaction_type = 'Reject'").select("validation_status", "delivery_id", "line_no").toPandas()
    want = {}
    for status, g in pdf.groupby("validation_status"):
        g = g.sort_values(["delivery_id", "line_no"]).head(3)
        for i, (_, r) in enumerate(g.iterrows(), start=1):
            want[(status, i)] = (r["delivery_id"], r["line_no"])
    assert got == want


def test_out_of_order_and_resent(job):
    m = job.manifest.toPandas()
    m = m[m["business_date"].notna()].copy()
    m["series"] = m["file_name"].str.rsplit("/", n=1).str[0]
    want = {}
    for _, d in m.iterrows():
        same = m[(m["series"] == d["series"]) & (m["business_date"] > d["business_date"]) & (m["received_at"] < d["received_at"])]
        if len(same):
            want[d["delivery_id"]] = len(same)
    got = {r.delivery_id: r.overtaken_by for r in dl.out_of_order_deliveries(job.tables.deliveries).collect()}
    assert got == want

    man = job.manifest.toPandas().sort_values(["received_at", "delivery_id"])
    lines = job.tables.lines.toPandas()
    by_delivery = {d: dict(zip(g["line_no"], g["value"])) for d, g in lines.groupby("delivery_id")}
    want = {}
    for name, g in man.groupby("file_name"):
        first = g.iloc[0]["delivery_id"]
        for d in g["delivery_id"].iloc[1:]:
            want[d] = (first, by_delivery.get(d, {}) == by_delivery.get(first, {}))
    got = {r.delivery_id: (r.first_delivery_id, r.same_lines) for r in dl.resent_deliveries(job.tables.deliveries, job.tables.lines).collect()}
    assert got == want


def test_history_versions_inside_and_across_deliveries(spark):
    # Made-up records of one member: changes inside a delivery, a change back,
    # and a later delivery repeating the last value.
    rows = []
    plans = [(1, 1, "A"), (1, 2, "A"), (1, 3, "B"), (1, 4, "A"), (2, 1, "A"), (2, 2, "C"), (3, 1, "C"), (3, 2, "C")]
    for d, line, plan in plans:
        r = {f: "x" for f in MEMBER_FIELDS}
        r.update(memberId="M1", plan=plan, dateOfBirth=None, effectiveDate=None, terminationDate=None)
        rows.append(dict(r, client_name="ACME", delivery_id=d, line_no=line, effective_date=dt.date(2024, d, 1), received_at=dt.datetime(2024, d, 2)))
    schema = "client_name string, delivery_id bigint, line_no int, effective_date date, received_at timestamp, " + ", ".join(
        f"{f} {'date' if f in ('dateOfBirth', 'effectiveDate', 'terminationDate') else 'string'}" for f in MEMBER_FIELDS
    )
    df = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    got = [(r.version, r.valid_from, r.valid_to, r.delivery_id, r.line_no, r.plan) for r in mb.member_history_scd2(df).orderBy("version").collect()]
    d = dt.date
    assert got == [
        (1, d(2024, 1, 1), d(2024, 1, 1), 1, 1, "A"),
        (2, d(2024, 1, 1), d(2024, 1, 1), 1, 3, "B"),
        (3, d(2024, 1, 1), d(2024, 2, 1), 1, 4, "A"),
        (4, d(2024, 2, 1), None, 2, 2, "C"),
    ]


def test_identity_clusters_on_a_long_chain(spark):
    # Made-up keys linked in a chain of 40 shared numbers, plus a lone key.
    rows = [("C", f"M{i:03d}", f"S{i:03d}") for i in range(41)] + [("C", f"M{i + 1:03d}", f"S{i:03d}") for i in range(40)]
    rows.append(("D", "LONE", "S999"))
    df = spark.createDataFrame(rows, "client_name string, memberId string, socialSecurityNumber string")
    got = mb.member_identity_clusters(df).collect()
    assert len(got) == 41
    assert {r.cluster_id for r in got} == {"C|M000"} and {r.cluster_size for r in got} == {41}


def test_age_quartiles(records):
    as_of = dt.date(2025, 12, 31)
    ages = defaultdict(list)
    for r in mb.latest_member_state(records).collect():
        if (born := r.dateOfBirth) and born <= as_of:
            ages[r.plan].append(as_of.year - born.year - ((as_of.month, as_of.day) < (born.month, born.day)))
    found = q.mb.approx_member_age_quantiles(mb.latest_member_state(records), as_of).collect()
    assert {r.plan: r.members for r in found} == {plan: len(own) for plan, own in ages.items()}
    for r in found:
        own = sorted(ages[r.plan])
        assert [r.q25, r.q50, r.q75] == [own[-(-len(own) * i // 4) - 1] for i in (1, 2, 3)]


def test_only_unusual_deliveries_are_flagged(spark):
    """Made-up defect rates: of one sender's ten deliveries, one has many rejects."""
    rates = {m: 0.02 for m in profiling.ANOMALY_METRICS}
    rows = [{"delivery_id": i, "lines": 100} | rates | {"reject_rate": 0.5 if i == 7 else 0.02 + i / 1000} for i in range(10)]
    rows += [{"delivery_id": 20 + i, "lines": 100} | rates | {"reject_rate": 0.5} for i in range(5)]  # usual for this sender
    manifest = spark.createDataFrame([(r["delivery_id"], "a" if r["delivery_id"] < 20 else "b") for r in rows], "delivery_id long, client_name string")
    found = profiling.delivery_anomalies(spark.createDataFrame(pd.DataFrame(rows)), manifest).collect()
    assert [(r.delivery_id, r.metric, r.value) for r in found] == [(7, "reject_rate", 0.5)] and found[0].robust_z > 10


def test_records_lie_by_quarter_of_arrival(spark, tmp_path):
    """Made-up deliveries of three quarters: each merge reads its own records, and the last one wins."""
    sent = spark.createDataFrame([(d, dt.datetime(2024, 3 * d, 3)) for d in (1, 2, 3)], "delivery_id long, received_at timestamp")
    records = sent.crossJoin(spark.range(5)).withColumns({"client_name": F.lit("A"), "memberId": F.col("id").cast("string"), "line_no": F.lit(1), "effective_date": F.to_date("received_at")})
    records = records.select(*(F.col(c) if c in records.columns else F.lit("").alias(c) for c in mb.TABLE_COLUMNS))
    found = MemberTable(str(tmp_path)).merge_in_arrival_batches(records, sent)
    assert {(r.memberId, r.delivery_id) for r in found.collect()} == {(str(i), 3) for i in range(5)}
    assert len(list((tmp_path / "arrivals").glob("_batch=*"))) == 3
