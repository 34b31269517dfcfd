"""Dashboard answers computed for whole request logs and whole vehicle tables.

A dashboard lookup is a keyed join: requests are matched to vehicles on the
upper-cased make and model (not trimmed) and the exact model year.  Comparisons
join both sides.  Reports that a user would see for one vehicle at a time
(profiles, checklists, briefs) are computed for every vehicle at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autorisk.functions import rules

KEYS = ["MAKETXT", "MODELTXT", "YEARTXT"]


def distinct_requests(requests: DataFrame, kinds: list[str] | None = None) -> DataFrame:
    """One row per request id (retried copies are identical), optionally of some kinds."""
    if kinds:
        requests = requests.where(F.col("kind").isin(kinds))
    return requests.dropDuplicates(["request_id"])


def match_side(requests: DataFrame, veh: DataFrame, side: str, columns: list[str], prefix: str) -> DataFrame:
    """Left-join the vehicle named by side ``side`` ('a' or 'b') of each request.

    Vehicle columns come back renamed ``prefix + name``; ``prefix + 'found'``
    says whether a vehicle matched.
    """
    v = veh.select(F.col("MAKETXT").alias(f"{prefix}_mk"), F.col("MODELTXT").alias(f"{prefix}_md"),
                   F.col("YEARTXT").alias(f"{prefix}_yr"), F.lit(True).alias(f"{prefix}found"),
                   *[F.col(c).alias(f"{prefix}{c}") for c in columns])
    cond = ((F.upper(F.col(f"make_{side}")) == F.col(f"{prefix}_mk"))
            & (F.upper(F.col(f"model_{side}")) == F.col(f"{prefix}_md"))
            & (F.col(f"year_{side}") == F.col(f"{prefix}_yr")))
    out = requests.join(v, cond, "left").drop(f"{prefix}_mk", f"{prefix}_md", f"{prefix}_yr")
    return out.withColumn(f"{prefix}found", F.coalesce(F.col(f"{prefix}found"), F.lit(False)))


def lookup_vehicle(requests: DataFrame, veh: DataFrame) -> DataFrame:
    cols = KEYS + ["decision", "risk_label", "risk_score", "total_complaints", "top_issue", "risk_percentile"]
    m = match_side(distinct_requests(requests, ["lookup"]), veh, "a", cols, "v_")
    return m.select("request_id", F.col("v_found").alias("found"), *[F.col(f"v_{c}").alias(c) for c in cols],
                    rules.percentile_band(F.col("v_risk_percentile")).alias("percentile_band"))


COMPARE_METRICS = ["risk_score", "risk_percentile", "total_complaints", "crash_rate", "fire_rate", "injured_rate"]


def matched_pairs(requests: DataFrame, veh: DataFrame, columns: list[str]) -> DataFrame:
    """Compare requests whose two sides both name a vehicle, with both sides' columns."""
    req = distinct_requests(requests, ["compare"])
    both = match_side(match_side(req, veh, "a", columns, "a_"), veh, "b", columns, "b_")
    return both.where(F.col("a_found") & F.col("b_found"))


def winner(risk_a: Column, risk_b: Column) -> Column:
    """'A' when side A is at most as risky as side B (a tie goes to A)."""
    return F.when(risk_a <= risk_b, F.lit("A")).otherwise(F.lit("B"))


def compare_vehicles(requests: DataFrame, veh: DataFrame) -> DataFrame:
    cols = ["risk_score", "risk_percentile", "total_complaints", "decision"]
    p = matched_pairs(requests, veh, cols)
    return p.select(
        "request_id", F.col("a_risk_score").alias("risk_a"), F.col("b_risk_score").alias("risk_b"),
        F.col("a_risk_percentile").alias("percentile_a"), F.col("b_risk_percentile").alias("percentile_b"),
        F.col("a_total_complaints").alias("complaints_a"), F.col("b_total_complaints").alias("complaints_b"),
        F.col("a_decision").alias("decision_a"), F.col("b_decision").alias("decision_b"),
        winner(F.col("a_risk_score"), F.col("b_risk_score")).alias("winner"))


def comparison_long(requests: DataFrame, veh: DataFrame) -> DataFrame:
    """Six metrics of both sides of every matched comparison as (metric, side, value) rows."""
    p = matched_pairs(requests, veh, COMPARE_METRICS)
    cells = [F.struct(F.lit(m).alias("metric"), F.lit(s.upper()).alias("side"),
                      F.col(f"{s}_{m}").cast("double").alias("value"))
             for m in COMPARE_METRICS for s in ("a", "b")]
    return p.select("request_id", F.explode(F.array(*cells)).alias("c")).select("request_id", "c.*")


def long_rows(veh: DataFrame, name: str, cells: list[tuple[str, Column]], value: str) -> DataFrame:
    """One row per vehicle and labelled cell."""
    arr = F.array(*[F.struct(F.lit(label).alias(name), col.cast("double").alias(value)) for label, col in cells])
    return veh.select(*KEYS, F.explode(arr).alias("c")).select(*KEYS, f"c.{name}", f"c.{value}")


def risk_profile_axes(veh: DataFrame) -> DataFrame:
    cells = [("crash_rate", F.col("crash_rate")), ("fire_rate", F.col("fire_rate")),
             ("injured_rate", F.col("injured_rate")),
             ("volume", F.least(F.col("total_complaints") / F.lit(500.0), F.lit(1.0))),
             ("severity_score", F.col("severity_score"))]
    return long_rows(veh, "axis", cells, "value")


def family_share_rows(veh: DataFrame) -> DataFrame:
    cells = [(f, F.coalesce(F.col(f), F.lit(0.0))) for f in rules.FAMILIES]
    return long_rows(veh, "family", cells, "share")


def vehicle_catalog(veh: DataFrame) -> DataFrame:
    """Make and model options with their model years, newest first."""
    known = veh.where(F.col("MAKETXT").isNotNull() & F.col("MODELTXT").isNotNull())
    return known.groupBy("MAKETXT", "MODELTXT").agg(
        F.sort_array(F.collect_set("YEARTXT"), asc=False).alias("years"))


def inspection_checklist(veh: DataFrame) -> DataFrame:
    return veh.select(*KEYS, rules.inspection_checks(
        F.col("subcluster_label"), F.col("top_issue"), F.col("crash_rate"), F.col("fire_rate"),
        F.col("injured_rate")).alias("checks"))


def summary_cards(veh: DataFrame) -> DataFrame:
    """Expects segment labels and ``brand_avg_risk`` already attached."""
    return veh.select(*KEYS, "decision", "risk_score", "total_complaints", "top_issue", "risk_label",
                      rules.percentile_band(F.col("risk_percentile")).alias("percentile_band"),
                      "cluster_label", "subcluster_label", "cluster_description", "brand_avg_risk")


def _pct(col: Column) -> Column:
    """A share as a percentage with one decimal, e.g. 6.2%."""
    return F.concat(F.format_number(col * 100, 1), F.lit("%"))


BAND_TEXT = {"low": "It belongs to the calmest third of all vehicles on record.",
             "middle": "It sits in the middle third of all vehicles on record.",
             "high": "It belongs to the most troubled third of all vehicles on record.",
             "unknown": "Its rank among all vehicles is not known."}
PATTERN_TEXT = {"electrical_fuel": "Look first at wiring, battery and fuel lines: that is where trouble gathers.",
                "safety_control": "Brakes, steering and restraints account for most of the trouble.",
                "wear": "Age and mileage explain most of what owners report.",
                "none_dominant": "No single kind of trouble prevails.",
                "critical": "Severe incidents are common enough to call for a full inspection or another car.",
                "inconclusive": "The reports do not add up to one clear kind of trouble."}


def _mapped(col: Column, mapping: dict[str, str]) -> Column:
    expr = None
    for key, text in mapping.items():
        expr = F.when(col == key, text) if expr is None else expr.when(col == key, text)
    return expr


def _opening(vehicles_total: Column, names: Column, labels: Column) -> Column:
    """How many vehicles are on record, and the best makes with their labels."""
    makes = F.array_join(F.zip_with(names, labels, lambda n, l: F.concat(n, F.lit(" ("), l, F.lit(")"))), ", ")
    return F.concat(F.format_number(vehicles_total, 0), F.lit(" vehicles are on record. "),
                    F.when(F.size(names) > 0, F.concat(F.lit("The makes with the least trouble are "), makes, F.lit(".")))
                    .otherwise(F.lit("No make has enough reports to stand out.")))


def vehicle_text() -> Column:
    """What a brief says about one vehicle, from its facts."""
    known = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("unknown"))
    return F.concat_ws(
        " ",
        F.concat(known("MAKETXT"), F.lit(" "), known("MODELTXT"), F.lit(" of "), known("YEARTXT"), F.lit(": "), known("decision"), F.lit(".")),
        F.concat(F.lit("Its risk is rated "), known("risk_label"), F.lit(" after "), known("total_complaints"),
                 F.lit(" complaints, most of them about "), known("top_issue"), F.lit(".")),
        F.concat(F.lit("A crash is part of "), _pct(F.col("crash_rate")), F.lit(" of them, a fire of "), _pct(F.col("fire_rate")),
                 F.lit(" and an injury of "), _pct(F.col("injured_rate")), F.lit(".")),
        _mapped(F.col("percentile_band"), BAND_TEXT),
        F.when(F.col("above_brand_average"), F.lit("The make's other vehicles do better on average."))
        .otherwise(F.lit("It does no worse than its make does on average.")),
        _mapped(F.col("issue_pattern"), PATTERN_TEXT),
        F.concat(F.lit("Of the make's well-reported vehicles, "), _pct(F.col("peer_ratio")), F.lit(" are safer.")))


UNKNOWN_VEHICLE = "There is too little information on the requested vehicle to recommend anything."
BRIEF_FACTS = ["decision", "risk_label", "total_complaints", "top_issue", "percentile_band", "above_brand_average",
               "issue_pattern", "peer_ratio"]


def _best_makes(best: DataFrame) -> list[Column]:
    """Names and labels of the best makes of a group, in order; a handful of rows each."""
    makes = F.array_sort(F.collect_list(F.struct("position", "MAKETXT", "brand_label")))
    return [makes["MAKETXT"].alias("best_brands"), makes["brand_label"].alias("brand_labels")]


def vehicle_briefs(veh: DataFrame, best: DataFrame) -> DataFrame:
    """A written buying brief per vehicle and the facts it states.

    ``veh`` carries scores and the columns of BRIEF_FACTS; ``best`` is the top of the
    brand ranking (position, MAKETXT, brand_label), a handful of rows.
    """
    total = veh.agg(F.count(F.lit(1))).scalar()
    makes = best.agg(*_best_makes(best))
    makes = makes.select(F.struct("best_brands", _opening(total, F.col("best_brands"), F.col("brand_labels")).alias("text"))).scalar()
    text = F.concat_ws("\n\n", makes["text"], vehicle_text())
    return veh.select(*KEYS, text.alias("brief"), F.lit(total).cast("long").alias("vehicles_total"),
                      makes["best_brands"].alias("best_brands"), *BRIEF_FACTS)


def answer_brief_requests(requests: DataFrame, veh: DataFrame, rankings: DataFrame) -> DataFrame:
    """A brief for every brief request, with the best makes at the request's own threshold.

    ``rankings`` has the brand ranking for each min_complaints value asked for.  A request
    that names no known vehicle gets the makes and an honest answer, and no facts.
    """
    asked = match_side(distinct_requests(requests, ["brief"]), veh.withColumn("text", vehicle_text()), "a",
                       [*KEYS, *BRIEF_FACTS, "text"], "v_")
    top = rankings.where(F.col("position") <= 5)
    makes = top.groupBy(F.col("min_complaints").alias("_t")).agg(*_best_makes(top))
    total = veh.agg(F.count(F.lit(1))).scalar()
    none = F.array().cast("array<string>")
    rows = asked.join(makes, F.col("min_complaints") == F.col("_t"), "left").withColumns(
        {c: F.coalesce(F.col(c), none) for c in ("best_brands", "brand_labels")})
    text = F.concat_ws("\n\n", _opening(total, F.col("best_brands"), F.col("brand_labels")),
                       F.when(F.col("v_found"), F.col("v_text")).otherwise(F.lit(UNKNOWN_VEHICLE)))
    return rows.select("request_id", F.col("v_found").alias("found"), *[F.col(f"v_{c}").alias(c) for c in [*KEYS, *BRIEF_FACTS]],
                       F.lit(total).cast("long").alias("vehicles_total"), "best_brands", "brand_labels", text.alias("brief"))
