"""Laws of the jobs over time, checked against plain runs on the rows known at the time."""

from __future__ import annotations

import datetime
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from autorisk.functions.text import null_tokens, parse_yyyymmdd
from autorisk.operators import brands, cleaning, history, prep, vehicles
from autorisk.plans import history as jobs
from autorisk.sources.raw import LOAD_COLUMNS, RAW_COLUMNS, parse_complaint_dump
from autorisk.sources.tables import read_table


def _latest(rows):
    """The latest version of each complaint, by a plain order of all its rows."""
    date = parse_yyyymmdd(null_tokens(F.col("LDATE")))
    order = [date.desc_nulls_last(), F.col("loaded_at").desc(), *[F.col(c).asc_nulls_first() for c in RAW_COLUMNS + LOAD_COLUMNS]]
    ranked = rows.withColumn("n", F.row_number().over(Window.partitionBy("CMPLID").orderBy(*order)))
    return ranked.where("n = 1").drop("n")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_history_gives_every_past_state(spark, data_root, folder):
    dump = read_table(spark, f"{data_root}/{folder}", "complaint_dump").cache()
    periods = history.version_periods(dump).cache()
    times = [r[0] for r in dump.select("loaded_at").distinct().orderBy("loaded_at").collect()]
    for time in [times[0] - datetime.timedelta(1), times[len(times) // 3], times[-2], times[-1]]:
        at = F.lit(time)
        then = periods.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        want = _latest(dump.where(F.col("loaded_at") <= at))
        assert Counter(then.select(*want.columns).collect()) == Counter(want.collect())
    assert periods.where("valid_from != loaded_at or valid_to <= valid_from").isEmpty()


def test_history_names_changed_columns(spark, sf0001):
    row = read_table(spark, sf0001, "complaint_dump").limit(1)
    day = lambda n: F.lit(datetime.datetime(2024, 1, n)).cast("timestamp_ntz")
    first = row.withColumns({"loaded_at": day(1), "LDATE": F.lit("20240101"), "CITY": F.lit("Ab"), "STATE": F.lit(None).cast("string")})
    second = first.withColumns({"loaded_at": day(2), "CITY": F.lit("AB")})
    late = first.withColumns({"loaded_at": day(3), "LDATE": F.lit("20231201"), "CITY": F.lit("late and old")})
    got = history.version_periods(first.union(first).union(second).union(late)).orderBy("valid_from").collect()
    assert [(r.CITY, r.valid_to and r.valid_to.day, r.changed) for r in got] == [("Ab", 2, []), ("AB", None, ["CITY"])]


def test_typed_periods_settle_ties_by_all_stored_columns(spark, sf0001):
    """Made-up ties: equal change date and load time, apart only in columns that are cut away afterwards."""
    dump = read_table(spark, sf0001, "complaint_dump")
    some = dump.where("CMPLID % 7 = 0")
    tied = some.withColumns({"CITY": F.lit(None).cast("string"), "MAKETXT": F.concat(F.lit("Z"), "MAKETXT")})
    rows = dump.unionByName(tied).unionByName(some.withColumns({"DEALER_ZIP": F.lit("~"), "MILES": F.lit("77")})).cache()
    kept = ["CMPLID", "MAKETXT", "MILES", "LDATE", "loaded_at"]
    typed = history.typed_periods(parse_complaint_dump(history.without_lost_ties(rows)).select(*kept))
    want = parse_complaint_dump(history.version_periods(rows), keep=["valid_from", "valid_to"]).select(*typed.columns)
    assert Counter(typed.collect()) == Counter(want.collect())
    moved = typed._jdf.queryExecution().optimizedPlan().toString().partition("Repartition")[0]
    assert "CDESCR" not in moved and "DEALER_ZIP" not in moved


def _close(got, want):
    key = lambda r: tuple(str(v) for v in r if not isinstance(v, float))
    got, want = sorted(map(tuple, got), key=key), sorted(map(tuple, want), key=key)
    assert len(got) == len(want) > 0
    for a, b in zip(got, want):
        assert a == pytest.approx(b, abs=1e-9)


def test_brand_trend_equals_the_ranking_of_each_month(spark, sf001):
    trend = jobs.brand_trend_by_delivery(spark, sf001).cache()
    dump, families = (read_table(spark, sf001, name) for name in ("complaint_dump", "component_families"))
    months = [r[0] for r in trend.select("delivery_month").distinct().orderBy("delivery_month").collect()]
    for month in (months[len(months) // 2], months[-1]):
        known = parse_complaint_dump(_latest(dump.where(F.trunc("loaded_at", "month") <= F.lit(month))))
        clean = cleaning.clean_complaints(prep.scope_and_dedup(known, read_table(spark, sf001, "scope_lists")), families)
        want = brands.brand_ranking(vehicles.vehicle_scores(vehicles.vehicle_aggregates(clean), families))
        _close(trend.where(F.col("delivery_month") == F.lit(month)).select(*want.columns).collect(), want.collect())
    position = {(r.delivery_month, r.MAKETXT): r.position for r in trend.collect()}
    before = dict(zip(months[1:], months))
    assert all(r.previous_position == position.get((before.get(r.delivery_month), r.MAKETXT)) for r in trend.collect())


def _scored(dump, lists, families):
    clean = cleaning.clean_complaints(prep.scope_and_dedup(parse_complaint_dump(_latest(dump)), lists), families)
    scores = vehicles.vehicle_scores(vehicles.vehicle_aggregates(clean), families)
    return {tuple(r[:3]): tuple(r[3:]) for r in scores.select(*vehicles.KEYS, "total_complaints", "risk_score", "decision").collect()}


def test_refresh_and_past_advice_equal_plain_scores(spark, sf0001):
    tables = [read_table(spark, sf0001, name) for name in ("complaint_dump", "scope_lists", "component_families")]
    loaded = F.trunc("loaded_at", "month")
    months = sorted(r[0] for r in tables[0].select(loaded).distinct().collect())
    before, after = (_scored(tables[0].where(loaded <= F.lit(m)), *tables[1:]) for m in months[-2:])
    got = {tuple(r[:3]): r for r in jobs.monthly_risk_refresh(spark, sf0001).collect()}
    assert set(got) == {*before, *after}
    for key, r in got.items():
        b, a = before.get(key, (None,) * 3), after.get(key, (None,) * 3)
        assert (r.complaints_before, r.complaints_after, r.decision_before, r.decision_after) == (b[0], a[0], b[2], a[2])
        assert (r.risk_before, r.risk_after) == (pytest.approx(b[1]), pytest.approx(a[1]))
        assert r.change == ("new" if key not in before else "gone" if key not in after else "same" if a[2] == b[2] else "verdict")

    requests = {r.request_id: r for r in read_table(spark, sf0001, "app_requests").collect()}
    asked = Counter(max((m for m in months if m < r.requested_at.date().replace(day=1)), default=None) for r in requests.values())
    month = asked.most_common(1)[0][0]
    then = _scored(tables[0].where(loaded <= F.lit(month)), *tables[1:])
    want = {}
    for r in requests.values():
        if max((m for m in months if m < r.requested_at.date().replace(day=1)), default=None) == month:
            for side in "ab" if r.kind == "compare" else "a":
                key = ((r[f"make_{side}"] or "").upper(), (r[f"model_{side}"] or "").upper(), r[f"year_{side}"])
                if key in then or key in after:
                    want[r.request_id, side.upper()] = (key, then.get(key, (None,) * 3)[2], after.get(key, (None,) * 3)[2])
    advice = {(r.request_id, r.side): r for r in jobs.outdated_advice(spark, sf0001).collect()}
    assert want and all(((r := advice[k]).MAKETXT, r.MODELTXT, r.YEARTXT) == key and (r.decision_then, r.decision_now, r.outdated) == (t, n, t != n)
                        for k, (key, t, n) in want.items())
    assert {k for k in advice if k in want or max((m for m in months if m < requests[k[0]].requested_at.date().replace(day=1)), default=None) == month} == set(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_audit_accounts_for_every_delivered_row(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    dump = read_table(spark, folder, "complaint_dump")
    date = parse_yyyymmdd(null_tokens(F.col("LDATE"))).alias("changed_on")
    rows = dump.where("loaded_at is not null").select("*", date).collect()
    month = lambda r: r.loaded_at.date().replace(day=1)
    version = lambda r: (r.changed_on or datetime.date.min, r.loaded_at)
    parsed = parse_complaint_dump(dump.where("loaded_at is not null").distinct())
    bad = Counter(month(r) for r in prep.split_quarantine(prep.with_quarantine_reasons(parsed))[1].collect())
    want, latest = [], {}
    for m in sorted({month(r) for r in rows}):
        here, known, newest = [r for r in rows if month(r) == m], dict(latest), {}
        for r in here:
            newest[r.CMPLID] = max(newest.get(r.CMPLID, version(r)), version(r))
            latest[r.CMPLID] = max(latest.get(r.CMPLID, version(r)), version(r))
        new, corrected = sum(i not in known for i in newest), sum(i in known and v > known[i] for i, v in newest.items())
        want.append((m, len(here), len(here) - len(set(here)), bad[m], len(newest), new, corrected, len(newest) - new - corrected, len(latest)))
    assert sorted(map(tuple, jobs.delivery_audit(spark, folder).collect())) == want
    assert want[-1][-1] == prep.latest_versions(dump).count()


def test_backtest_scores_only_earlier_complaints(spark, sf001):
    got = jobs.verdict_backtest(spark, sf001).cache()
    extract, families = (read_table(spark, sf001, name) for name in ("complaint_extract", "component_families"))
    for year in (2012, 2026):
        clean = cleaning.clean_complaints(extract.where(F.col("FAILDATE").between(1, year - 1)), families)
        verdict = {tuple(r[:3]): r.decision for r in vehicles.vehicle_scores(vehicles.vehicle_aggregates(clean), families).select(*vehicles.KEYS, "decision").collect()}
        fared = cleaning.usable_complaints(extract).where(F.col("FAILDATE") == year).select(*vehicles.KEYS, "CRASH", "FIRE", "INJURED").collect()
        want = []
        for decision, n in Counter(verdict.values()).items():
            rows = [r for r in fared if verdict.get(tuple(r[:3])) == decision]
            mean = lambda values: sum(values) / len(values) if values else None
            want.append((year, decision, n, len({tuple(r[:3]) for r in rows}), len(rows), mean([r.CRASH for r in rows if r.CRASH is not None]),
                         mean([r.FIRE for r in rows if r.FIRE is not None]), mean([float((r.INJURED or 0) > 0) for r in rows])))
        _close(got.where(F.col("year") == year).collect(), want)


def test_emerging_issues_count_absent_months_as_zero(spark):
    """Made-up counts: one issue with gaps, one that starts late, two that tie."""
    seen = {("A", 0): 2, ("A", 3): 1, ("A", 13): 5, ("B", 12): 4, ("B", 13): 4, ("C", 13): 5, ("D", 30): 1}
    month = lambda n: datetime.date(2020 + n // 12, n % 12 + 1, 1)
    rows = [(month(m), "MAKE", "MODEL", issue) for (issue, m), n in seen.items() for _ in range(n)]
    got = history.emerging_issues(spark.createDataFrame(rows, "month date, MAKETXT string, MODELTXT string, component string")).collect()
    want = {}
    for (issue, m), n in seen.items():
        past = [seen.get((issue, k), 0) for k in range(max(0, m - 12), m)]
        want[issue, month(m)] = (n, sum(past) / len(past) if past else None)
    assert {(r.component, r.month): (r.complaints, r.expected) for r in got} == want
    assert [r.component for r in sorted(got, key=lambda r: r.position) if r.month == month(13)] == ["C", "A", "B"]
