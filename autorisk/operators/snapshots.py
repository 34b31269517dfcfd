"""Vehicle measures of every monthly snapshot, from complaint versions that are valid over ranges of months.

A version that nothing replaces belongs to every later snapshot.  Here it stays one row with
the range of its snapshots, `first` up to but not including `end`, numbered from 1.  Only counts and
sums are spread over the months, so what is moved and stored grows with the complaints
and not with complaints times months.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autorisk.functions.rules import FAMILIES
from autorisk.operators import cleaning, prep
from autorisk.operators.stats import clamp_to, materialize
from autorisk.operators.vehicles import AGG_COLUMNS, FILLED_MEASURES, KEYS, median_fill

RANGE = ["first", "end"]
#: Values that lie next to each other in order and are counted together, as a power of two.
CHUNK_BITS = 7


def in_month_ranges(periods: DataFrame, months: Column) -> DataFrame:
    """The versions that were valid at the end of any of the ordered `months`, with the range of these months."""
    place = lambda time: F.array_position("_months", F.trunc(time, "month")).cast("int")
    numbered = periods.withColumn("_months", months).withColumns(
        {"first": place("valid_from"), "end": F.coalesce(place("valid_to"), F.size("_months") + 1)})
    return numbered.where("first < end").drop("_months")


def _month() -> Column:
    return F.explode(F.sequence("first", F.col("end") - 1)).alias("month")


def mean_miles(ranged: DataFrame) -> DataFrame:
    """The mean mileage of each month: month, mean."""
    sums = ranged.groupBy(*RANGE).agg(F.sum("MILES").alias("miles"), F.count("MILES").alias("n"))
    return sums.select(_month(), "miles", "n").groupBy("month").agg(F.try_divide(F.sum("miles"), F.sum("n")).alias("mean"))


def one_per_narrative(ranged: DataFrame, columns: list[str]) -> DataFrame:
    """The record that `prep.keep_one_per_narrative` keeps in each month, with the range of months in which it does.

    Records of one range are compared first, so a common narrative leaves a row for each
    different range.  The choice can only change where a range begins or ends.
    """
    preference = prep.preference_key(prep.component_length(F.col("COMPDESC")), F.col("CMPLID"), F.col("LDATE"), F.col("loaded_at"))
    best = ranged.where("CDESCR is not null").groupBy("CDESCR", *RANGE).agg(
        F.min(F.struct(preference.alias("preference"), F.struct(*columns).alias("row"))).alias("best"))
    found = best.groupBy("CDESCR").agg(F.collect_list(F.struct(*RANGE, "best")).alias("found"))
    found = found.withColumn("points", F.array_sort(F.array_distinct(F.concat("found.first", "found.end"))))
    valid = lambda at: F.filter("found", lambda c: (c["first"] <= at) & (at < c["end"]))
    kept = F.transform("points", lambda at, i: F.struct(
        at.alias("first"), F.get("points", i + 1).alias("end"), F.array_min(F.transform(valid(at), lambda c: c["best"])).alias("best")))
    return found.select(F.inline(kept)).where("best is not null").select(*RANGE, "best.row.*")


def values_by_range(rows: DataFrame, keys: list[str], means: DataFrame) -> DataFrame:
    """How often each mileage occurs: keys, value, range, n.  Complaints without one have their month's mean."""
    counted = lambda df, *more: df.groupBy(*keys, *more, *RANGE).agg(F.count(F.lit(1)).alias("n"))
    given = counted(rows.where("MILES is not null").withColumnRenamed("MILES", "value"), "value")
    missing = counted(rows.where("no_miles")).select(*keys, _month(), "n").groupBy(*keys, "month").agg(F.sum("n").alias("n"))
    filled = missing.join(F.broadcast(means), "month").where("mean >= 0")
    return given.unionByName(filled.select(*keys, F.col("mean").alias("value"), F.col("month").alias("first"), (F.col("month") + 1).alias("end"), "n"))


def monthly_quantiles(values: DataFrame, keys: list[str], fractions: list[float]) -> DataFrame:
    """keys, month and, for each fraction, the values around its place in order: `places` of (lower, upper, part).

    Values are put in order once for all months and cut into short chunks.  Counts per chunk and
    month tell which chunk holds a place, and only that one is looked at for the month.
    """
    ranges = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (values.select(F.struct(*keys).alias("key"), "value", *RANGE, "n").repartitionByRange(ranges, "key", "value")
               .sortWithinPartitions("key", "value"))
    counts = materialize(ordered.withColumn("chunk", F.shiftright(F.monotonically_increasing_id(), CHUNK_BITS)))
    whole = Window.partitionBy("key", "month")
    before = lambda order: order.rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.select("key", "chunk", _month(), "n").groupBy("key", "chunk", "month").agg(F.sum("n").alias("chunk_n"))
    totals = totals.withColumns({"offset": F.coalesce(F.sum("chunk_n").over(before(whole.orderBy("chunk"))), F.lit(0)),
                                 "total": F.sum("chunk_n").over(whole)})
    places = [(F.col("total") - 1) * F.lit(float(p)) for p in fractions]
    holds = lambda rank, start, n: (F.col(start) <= rank) & (rank < F.col(start) + F.col(n))
    wanted = totals.where(reduce(or_, [holds(rank(place), "offset", "chunk_n") for place in places for rank in (F.floor, F.ceil)]))
    inside = before(Window.partitionBy("key", "month", "chunk").orderBy("value"))
    ranked = counts.join(wanted, ["key", "chunk"]).where("first <= month and month < end").withColumn(
        "start", F.col("offset") + F.coalesce(F.sum("n").over(inside), F.lit(0)))
    at = lambda rank: F.max(F.when(holds(rank, "start", "n"), F.col("value")))
    found = [F.struct(at(F.floor(place)).alias("lower"), at(F.ceil(place)).alias("upper"), F.max(place - F.floor(place)).alias("part"))
             for place in places]
    return ranked.groupBy("key", "month").agg(F.array(*found).alias("places")).select("key.*", "month", "places")


def between(place: Column, bound: Column | None = None) -> Column:
    """The value at a place of `monthly_quantiles`, its neighbours clamped to the struct `bound` (lo, hi) if given."""
    lower, upper = (place[side] if bound is None else clamp_to(place[side], bound["lo"], bound["hi"]) for side in ("lower", "upper"))
    return F.when(lower == upper, lower).otherwise((1 - place["part"]) * lower + place["part"] * upper)


def clamp_bounds(values: DataFrame) -> DataFrame:
    """The bounds that `cleaning.winsorize` clamps to in each month: month, bound (lo, hi)."""
    found = monthly_quantiles(values.withColumn("all", F.lit(0)), ["all"], [0.01, 0.99])
    return found.select("month", F.struct(between(F.col("places")[0]).alias("lo"), between(F.col("places")[1]).alias("hi")).alias("bound"))


def vehicle_aggregates(ranged: DataFrame, families: DataFrame, months: Column) -> DataFrame:
    """What `vehicles.vehicle_aggregates` gives for the clean complaints of each month, in `delivery_month`.

    ranged: scoped versions with AGE and their ranges; months: the months that these number.
    """
    columns = [*KEYS, "CRASH", "FIRE", "INJURED", "DEATHS", "COMPDESC", "MILES", "OCCURENCES", "AGE"]
    means = materialize(mean_miles(ranged))
    kept = materialize(one_per_narrative(ranged, columns))
    usable = cleaning.usable_complaints(kept.withColumn("no_miles", F.col("MILES").isNull()))
    occurrences = usable.where("OCCURENCES is not null").groupBy(F.col("OCCURENCES").alias("value"), *RANGE).agg(F.count(F.lit(1)).alias("n"))
    most = clamp_bounds(occurrences)
    farthest = clamp_bounds(values_by_range(usable, [], means))
    filed = cleaning.attach_family(usable, families)

    places = monthly_quantiles(values_by_range(filed, KEYS, means), KEYS, [0.5]).join(F.broadcast(farthest), "month")
    medians = places.select("month", *KEYS, between(F.col("places")[0], F.col("bound")).alias("median_miles"))

    n, injured = F.col("n"), F.count_if(F.col("INJURED") > 0).alias("injured")
    means_of = {"AGE": "avg_age", "CRASH": "crash_rate", "FIRE": "fire_rate"}
    sums = [f(c).alias(f"{name}_{c}") for c in means_of for name, f in (("sum", F.sum), ("count", F.count))]
    sums += [F.sum("INJURED").alias("total_injured"), F.sum("DEATHS").alias("total_deaths"), injured]
    equal = filed.groupBy(*KEYS, "compdesc_lvl1", "component_family", "OCCURENCES", *RANGE).agg(F.count(F.lit(1)).alias("n"), *sums)
    monthly = equal.select("*", _month()).join(F.broadcast(most), "month", "left")
    clamped = F.coalesce(clamp_to(F.col("OCCURENCES"), F.col("bound.lo"), F.col("bound.hi")), F.lit(1.0))
    added = [c for c in equal.columns if c.startswith(("sum_", "count_", "total_")) or c == "injured"]
    issues = monthly.groupBy("month", *KEYS, "compdesc_lvl1").agg(
        F.sum("n").alias("n"), F.sum(n * clamped).alias("occurrences"), *[F.sum(c).alias(c) for c in added],
        *[F.sum(F.when(F.col("component_family") == f, n).otherwise(0)).alias(f) for f in FAMILIES])
    total = F.sum("n")
    found = issues.groupBy("month", *KEYS).agg(
        total.alias("total_complaints"), (F.sum("occurrences") / total).alias("avg_occurrences"), (F.sum("injured") / total).alias("injured_rate"),
        *[F.try_divide(F.sum(f"sum_{c}"), F.sum(f"count_{c}")).alias(name) for c, name in means_of.items()],
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in ("total_injured", "total_deaths")],
        F.min(F.struct(-n, "compdesc_lvl1"))["compdesc_lvl1"].alias("top_issue"), *[(F.sum(f) / total).alias(f) for f in FAMILIES])
    dated = found.join(medians, ["month", *KEYS], "left").withColumn("delivery_month", F.element_at(months, F.col("month")))
    return median_fill(materialize(dated), FILLED_MEASURES, ["delivery_month"]).select("delivery_month", *AGG_COLUMNS)
