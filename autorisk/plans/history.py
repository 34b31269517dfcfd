"""Jobs over time: complaint history, brand rankings after every delivery, verdicts put to the test, emerging issues."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from autorisk.operators import brands, cleaning, history, prep, reports, snapshots, vehicles
from autorisk.operators.stats import materialize
from autorisk.sources import store
from autorisk.sources.raw import parse_complaint_dump
from autorisk.sources.tables import read_table


def complaint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every complaint with its period of validity, to query any past state of the table."""
    return history.version_periods(read_table(spark, data_dir, "complaint_dump"))


def emerging_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of models that draw more complaints in a month than in the year before, worst first."""
    parsed = parse_complaint_dump(history.current_versions(read_table(spark, data_dir, "complaint_dump")))
    path = F.upper("COMPDESC")
    known = parsed.where(F.col("MAKETXT").isNotNull() & F.col("MODELTXT").isNotNull() & F.col("DATEA").isNotNull()
                         & path.isNotNull() & ~path.isin(cleaning.UNUSABLE_COMPONENTS))
    return history.emerging_issues(known.select(
        F.trunc("DATEA", "month").alias("month"), F.upper("MAKETXT").alias("MAKETXT"), F.upper("MODELTXT").alias("MODELTXT"),
        F.substring_index(path, ":", 1).alias("component")))


def delivery_months(spark: SparkSession, data_dir: str) -> Column:
    """The calendar months in which complaints were delivered, in order."""
    found = read_table(spark, data_dir, "complaint_dump").agg(F.sort_array(F.collect_set(F.trunc("loaded_at", "month")))).first()[0]
    return F.lit(found).cast("array<date>")


def scores_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vehicle scores as they stood after every monthly delivery, from the versions valid at the time.

    All months are scored in one plan: a version counts in every month at whose end it was
    valid, and each statistic is taken within its month.  Versions are not copied to their
    months (see `operators.snapshots`).  Before any row is moved it is cut to the columns that
    scoring needs, and narratives, which only tell records apart here, are replaced by their
    hashes.  The scores are stored until another delivery arrives.
    """
    root = store.table_root(spark, data_dir, "scores_by_delivery", ["complaint_dump", "scope_lists", "component_families"])
    if (current := store.read_current(spark, root)) is not None:
        return current
    families, months = read_table(spark, data_dir, "component_families"), delivery_months(spark, data_dir)
    unused = ("FAILDATE", "PROD_TYPE", "MEDICAL_ATTN", "VEHICLES_TOWED_YN", "COMPDESC_len", "AGE")
    columns = [c for c in prep.PREPARED_COLUMNS if c not in unused]
    typed = parse_complaint_dump(history.without_lost_ties(read_table(spark, data_dir, "complaint_dump")))
    narrow = typed.withColumn("CDESCR", F.unhex(F.sha2("CDESCR", 256))).select(*columns, "FAILDATE", "LDATE", "loaded_at")
    scoped = prep.with_age_in_range(prep.scope(history.typed_periods(narrow), read_table(spark, data_dir, "scope_lists")))
    stored = materialize(snapshots.in_month_ranges(scoped, months).select(*columns, "AGE", "LDATE", "loaded_at", *snapshots.RANGE))
    aggregates = snapshots.vehicle_aggregates(stored, families, months)
    store.write_version(vehicles.vehicle_scores(aggregates, families, by=["delivery_month"]), root)
    return store.read_current(spark, root)


def brand_trend_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """The brand ranking as it stood after every monthly delivery."""
    month = ["delivery_month"]
    ranked = brands.ranking_by_snapshot(scores_by_delivery(spark, data_dir), month)
    ranked = ranked.withColumn("_month", F.array_position(delivery_months(spark, data_dir), F.col("delivery_month")))
    before = Window.partitionBy("MAKETXT").orderBy("_month").rangeBetween(-1, -1)
    return ranked.select(*month, *brands.BRAND_COLUMNS, F.max("position").over(before).alias("previous_position"))


def monthly_risk_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the newest monthly delivery changed: every vehicle's verdict before and after it."""
    months = delivery_months(spark, data_dir)
    return history.changed_verdicts(scores_by_delivery(spark, data_dir), F.try_element_at(months, F.lit(-2)), F.try_element_at(months, F.lit(-1)))


def outdated_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard answers that newer complaints have overturned: each verdict when asked for and now."""
    requests = reports.distinct_requests(read_table(spark, data_dir, "app_requests"))
    return history.advice_then_and_now(requests, scores_by_delivery(spark, data_dir), delivery_months(spark, data_dir))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every monthly delivery brought: new, corrected, outdated, repeated and unusable records.

    Whole rows are compared by their SHA-256, so only digests are shuffled.
    """
    dump = read_table(spark, data_dir, "complaint_dump")
    row = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in dump.columns]))
    keyed = dump.withColumns({"digest": F.unhex(F.sha2(row, 256)), "changed_on": F.col("LDATE")})
    parsed = parse_complaint_dump(keyed, keep=["digest", "changed_on"])
    judged = parsed.withColumn("usable", F.size(prep.quarantine_reasons(parsed)) == 0)
    return history.audit_deliveries(judged.select("CMPLID", F.col("changed_on").alias("LDATE"), "loaded_at", "digest", "usable"))


def verdict_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How vehicles with each verdict fared in the year after it, scored on earlier complaints only.

    A complaint counts in the scores of every later year; all years are scored in one plan,
    with clamps, medians, maxima and ranks of their own.
    """
    families = read_table(spark, data_dir, "component_families")
    dated = read_table(spark, data_dir, "complaint_extract").where("FAILDATE > 0").drop("CDESCR")
    outcomes = cleaning.usable_complaints(dated).withColumnRenamed("FAILDATE", "year")
    years = sorted(row.year for row in outcomes.select("year").distinct().collect())[1:]
    later = F.filter(F.lit(years).cast("array<int>"), lambda year: year > F.col("FAILDATE"))
    year = ["year"]
    clean = cleaning.clean_complaints(dated.withColumn("year", F.explode(later)), families, by=year)
    scores = vehicles.vehicle_scores(vehicles.vehicle_aggregates(clean, by=year), families, by=year)
    found = outcomes.groupBy(*year, *vehicles.KEYS).agg(
        F.count(F.lit(1)).alias("complaints"), F.sum("CRASH").alias("crashes"), F.count("CRASH").alias("crash_flags"),
        F.sum("FIRE").alias("fires"), F.count("FIRE").alias("fire_flags"), F.count_if(F.col("INJURED") > 0).alias("injured"))
    judged = scores.select(*year, *vehicles.KEYS, "decision").join(found, [*year, *vehicles.KEYS], "left")
    rate = lambda n, of: F.try_divide(F.sum(n), F.sum(of))
    return judged.groupBy(*year, "decision").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count("complaints").alias("reported_vehicles"),
        F.coalesce(F.sum("complaints"), F.lit(0)).alias("complaints"), rate("crashes", "crash_flags").alias("crash_rate"),
        rate("fires", "fire_flags").alias("fire_rate"), rate("injured", "complaints").alias("injured_rate"))
