"""Complaint versions with periods of validity, and what the table looked like at any time.

Corrections arrive as new versions of a complaint.  Each version that was ever the latest
one has a period, from the time it was loaded to the time a later one replaced it.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autorisk.functions.text import null_tokens, parse_yyyymmdd
from autorisk.operators.prep import version_key
from autorisk.operators.stats import materialize
from autorisk.operators.vehicles import KEYS
from autorisk.sources.raw import LOAD_COLUMNS, RAW_COLUMNS

#: Ties that are sent to every task; more are shuffled.
BROADCAST_TIES = 1_000_000


def version_periods(deliveries: DataFrame) -> DataFrame:
    """Every version of every complaint that was its latest, with valid_from, valid_to and changed.

    The latest version has the greatest LDATE (an unreadable one counts as the oldest), then
    the latest loaded_at; versions equal in both are settled by their stored columns, smallest
    first.  valid_to is null for the current version.  changed names the columns, apart from
    the load columns, that differ from the version replaced.  A version that arrives after a
    newer one never was the latest and has no row; repeated rows add nothing.

    Versions loaded at the same time are combined before the shuffle; what is ordered per
    complaint is one row for each time it was delivered.
    """
    stored = [c for c in RAW_COLUMNS + LOAD_COLUMNS if c != "CMPLID"]
    age = -F.coalesce(F.unix_date(parse_yyyymmdd(null_tokens(F.col("LDATE")))), F.lit(-(1 << 31))).cast("long")
    candidate = F.min(F.struct(age.alias("age"), F.struct(*stored).alias("row"))).alias("version")
    loads = deliveries.groupBy("CMPLID", F.col("loaded_at").alias("valid_from")).agg(candidate)
    by_load = Window.partitionBy("CMPLID").orderBy("valid_from")
    latest = _with_periods(loads).withColumn("old", F.lag("version").over(by_load))
    differs = [F.when(~F.col(f"version.row.{c}").eqNullSafe(F.col(f"old.row.{c}")), F.lit(c)) for c in RAW_COLUMNS if c != "CMPLID"]
    changed = F.when(F.col("old").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    rows = [F.col(c) if c == "CMPLID" else F.col(f"version.row.{c}").alias(c) for c in RAW_COLUMNS + LOAD_COLUMNS]
    return latest.select(*rows, "valid_from", "valid_to", changed.alias("changed"))


def _with_periods(loads: DataFrame) -> DataFrame:
    """Of one `version` for each complaint and valid_from, those that were its latest, with valid_to."""
    by_load = Window.partitionBy("CMPLID").orderBy("valid_from")
    youngest = F.min("version.age").over(by_load.rowsBetween(Window.unboundedPreceding, -1))
    latest = loads.withColumn("youngest", youngest).where(F.col("youngest").isNull() | (F.col("version.age") <= F.col("youngest")))
    return latest.withColumn("valid_to", F.lead("valid_from").over(by_load)).drop("youngest")


def without_lost_ties(deliveries: DataFrame) -> DataFrame:
    """The deliveries without versions that tie with another in change date and load time, and lose.

    They are settled as in `version_periods`, by all stored columns.  What is left can be cut to
    the columns that a job needs.  Only ids, times and hashes are moved to find the ties, which are few.
    """
    stored = [c for c in RAW_COLUMNS + LOAD_COLUMNS if c != "CMPLID"]
    key = {"_id": F.col("CMPLID"), "_load": F.col("loaded_at"), "_change": parse_yyyymmdd(null_tokens(F.col("LDATE")))}
    digest = F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("\0")) for c in stored])
    keyed = deliveries.withColumns(key | {"_digest": digest})
    ties = materialize(keyed.groupBy(*key).agg(F.min("_digest").alias("a"), F.max("_digest").alias("b")).where("a <> b").select(*key))
    n = ties.count()
    if not n:
        return deliveries
    sent = F.broadcast if n <= BROADCAST_TIES else lambda df: df
    same = lambda other: reduce(and_, [keyed[c].eqNullSafe(other[c]) for c in key])
    first = keyed.join(sent(ties), same(ties), "left_semi").groupBy(*key).agg(F.min(F.struct(F.struct(*stored), "_digest"))["_digest"].alias("_first"))
    lost = keyed.join(sent(first), same(first), "left").where("_first is null or _first = _digest")
    return lost.select(*[deliveries[c] for c in deliveries.columns])


def typed_periods(typed: DataFrame) -> DataFrame:
    """The versions of `version_periods` with any typed columns, among them CMPLID, LDATE and loaded_at.

    typed: rows of `without_lost_ties`.  They are moved once, and then lie as both steps need them.
    """
    age = -F.coalesce(F.unix_date("LDATE"), F.lit(-(1 << 31))).cast("long")
    row = F.struct(*[c for c in typed.columns if c != "CMPLID"])
    loads = typed.repartition("CMPLID").groupBy("CMPLID", F.col("loaded_at").alias("valid_from")).agg(
        F.min(F.struct(age.alias("age"), row.alias("row"))).alias("version"))
    return _with_periods(loads).select("CMPLID", "version.row.*", "valid_from", "valid_to")


def current_versions(deliveries: DataFrame) -> DataFrame:
    """The latest version of every complaint, ties settled as in `version_periods`."""
    return version_periods(deliveries).where("valid_to is null").select(*RAW_COLUMNS, *LOAD_COLUMNS)


def audit_deliveries(judged: DataFrame) -> DataFrame:
    """Per delivery month: its rows, what they did to the table of complaints, and that table's size.

    judged: CMPLID, LDATE as stored, loaded_at, digest (equal for equal rows) and usable.  A
    complaint is new in its first month; later it is corrected if its latest version so far
    came this month, and outdated if an earlier month brought a newer one.
    """
    month = F.trunc("loaded_at", "month").alias("delivery_month")
    judged = judged.where("loaded_at is not null")
    different = judged.groupBy(month, "digest").agg(F.count("*").alias("n"), F.bool_and("usable").alias("usable"))
    rows = different.groupBy("delivery_month").agg(
        F.sum("n").alias("rows"), (F.sum("n") - F.count("*")).alias("copies"), F.count_if(~F.col("usable")).alias("unusable"))
    brought = judged.groupBy(month, "CMPLID").agg(F.max(version_key(F.col("LDATE"), F.col("loaded_at"))).alias("version"))
    before = Window.partitionBy("CMPLID").orderBy("delivery_month").rowsBetween(Window.unboundedPreceding, -1)
    newest = brought.withColumn("known", F.max("version").over(before))
    complaints = newest.groupBy("delivery_month").agg(
        F.count("*").alias("complaints"), F.count_if(F.col("known").isNull()).alias("new_complaints"),
        F.count_if(F.col("version") > F.col("known")).alias("corrected"), F.count_if(F.col("version") <= F.col("known")).alias("outdated"))
    return rows.join(complaints, "delivery_month").withColumn("table_complaints", F.sum("new_complaints").over(Window.orderBy("delivery_month")))


def changed_verdicts(scores: DataFrame, before: Column, after: Column) -> DataFrame:
    """Each vehicle's complaints, risk and decision in two months of ``scores``, and what changed."""
    verdict = F.struct("total_complaints", "risk_score", "decision")
    side = lambda month: F.max(F.when(F.col("delivery_month") == month, verdict))
    both = scores.where(F.col("delivery_month").isin(before, after)).groupBy(*KEYS).agg(side(before).alias("b"), side(after).alias("a"))
    same = F.col("a.decision").eqNullSafe(F.col("b.decision"))
    change = F.when(F.col("b").isNull(), "new").when(F.col("a").isNull(), "gone").when(~same, "verdict").otherwise("same")
    pairs = [F.col(f"{s[0]}.{c}").alias(f"{name}_{s}") for c, name in
             (("total_complaints", "complaints"), ("risk_score", "risk"), ("decision", "decision")) for s in ("before", "after")]
    return both.select(*KEYS, change.alias("change"), *pairs)


def advice_then_and_now(requests: DataFrame, scores: DataFrame, months: Column) -> DataFrame:
    """The verdict on each requested vehicle when it was asked for, against that of the last month.

    requests: one row per request; scores: vehicle scores by delivery_month; months: all delivery
    months.  A request was answered from the deliveries of the months before its own.
    """
    side = lambda name: F.struct(F.lit(name.upper()).alias("side"), F.upper(f"make_{name}").alias("MAKETXT"),
                                 F.upper(f"model_{name}").alias("MODELTXT"), F.col(f"year_{name}").alias("YEARTXT"))
    sides = F.when(F.col("kind") == "compare", F.array(side("a"), side("b"))).otherwise(F.array(side("a")))
    request = ["request_id", "session_id", "kind", "requested_at"]
    asked = requests.withColumn("_months", months).withColumn("_then", F.array_max(F.filter(
        "_months", lambda m: m < F.trunc("requested_at", "month")))).withColumn("_now", F.array_max("_months"))
    asked = asked.select(*request, "_then", "_now", F.inline(sides))
    asked = asked.withColumn("delivery_month", F.explode(F.array_distinct(F.array_compact(F.array("_then", "_now")))))
    found = asked.join(scores.select("delivery_month", *KEYS, "decision", "risk_score"), ["delivery_month", *KEYS])
    at = lambda month: F.max(F.when(F.col("delivery_month") == F.col(month), F.struct("decision", "risk_score")))
    both = found.groupBy(*request, "side", *KEYS).agg(at("_then").alias("then"), at("_now").alias("now"))
    return both.select("request_id", "side", "session_id", "kind", "requested_at", *KEYS,
                       F.col("then.decision").alias("decision_then"), F.col("then.risk_score").alias("risk_then"),
                       F.col("now.decision").alias("decision_now"), F.col("now.risk_score").alias("risk_now"),
                       (~F.col("then.decision").eqNullSafe(F.col("now.decision"))).alias("outdated"))


def emerging_issues(complaints: DataFrame) -> DataFrame:
    """Complaints per month, make, model and component against the mean of the twelve months before.

    complaints: month, MAKETXT, MODELTXT, component.  Months without complaints count as 0, but
    not those before the first month of the table, in which expected is null.
    """
    issue = ["MAKETXT", "MODELTXT", "component"]
    number = F.year("month") * 12 + F.month("month")
    counts = complaints.groupBy("month", *issue).agg(F.count(F.lit(1)).alias("complaints")).withColumn("_month", number)
    first = complaints.agg(F.min(number)).scalar()
    year_before = Window.partitionBy(*issue).orderBy("_month").rangeBetween(-12, -1)
    months = F.least(F.lit(12), F.col("_month") - first)
    expected = F.when(months > 0, F.coalesce(F.sum("complaints").over(year_before), F.lit(0)) / months)
    rows = counts.withColumn("expected", expected).withColumn("excess", F.col("complaints") - F.col("expected"))
    order = Window.partitionBy("month").orderBy(F.round("excess", 9).desc(), F.col("complaints").desc(), *issue)
    return rows.select("month", *issue, "complaints", "expected", "excess", F.row_number().over(order).cast("int").alias("position"))
