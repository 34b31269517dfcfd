"""Preparation of raw complaint records: scope, deduplication, validation and versions.

Deduplication and "latest version" selection are aggregates with ``min_by`` /
``max_by`` rather than windows: Spark combines rows on the map side, so a
narrative shared by thousands of records (boilerplate) or a heavily corrected
complaint does not pile up in one task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autorisk.operators.stats import materialize, scalar_struct
from autorisk.sources.raw import LOAD_COLUMNS, RAW_COLUMNS
from autorisk.functions.text import parse_yyyymmdd, null_tokens

PREPARED_COLUMNS = ["CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", "CRASH", "FAILDATE", "FIRE", "INJURED", "DEATHS",
                    "COMPDESC", "MILES", "OCCURENCES", "CDESCR", "PROD_TYPE", "MEDICAL_ATTN",
                    "VEHICLES_TOWED_YN", "AGE", "COMPDESC_len"]
# Model years and failure years kept by the preparation job (closed range).
YEAR_RANGE = (2000, 2027)
BAD_COMPONENTS = ["UNKNOWN", "NONE", "NAN", "OTHER/UNKNOWN", "OTHER/I AM NOT SURE"]
_FAR = 1 << 62
#: Ids that are sent to every task to find their versions; with more, the rows are shuffled.
BROADCAST_IDS = 2_000_000


def failure_year(faildate: Column) -> Column:
    """First four characters of the integer date as a year; null gives 0."""
    return F.coalesce(F.substring(faildate.cast("string"), 1, 4).try_cast("int"), F.lit(0))


def component_length(compdesc: Column) -> Column:
    """Character length of the component path, 3 when null (the length of 'nan')."""
    return F.coalesce(F.length(compdesc), F.lit(3))


def preference_key(length: Column, cmplid: Column, ldate: Column, loaded_at: Column) -> Column:
    """Ascending key of the record to keep: longest component, lowest id, newest change, latest load."""
    return F.struct((-length).alias("l"), cmplid.alias("i"),
                    F.coalesce(-F.unix_date(ldate), F.lit(_FAR)).alias("d"),
                    F.coalesce(-F.unix_micros(loaded_at.cast("timestamp")), F.lit(_FAR)).alias("t"))


def scope(parsed: DataFrame, scope_lists: DataFrame) -> DataFrame:
    """Keep complaints whose upper-cased make and model are listed (independent lists).

    The lists are a small dimension; the semi joins are planned as broadcasts
    when the lists are under the broadcast threshold.
    """
    makes = scope_lists.where(F.col("kind") == "make").select(F.col("term").alias("_make"))
    models = scope_lists.where(F.col("kind") == "model").select(F.col("term").alias("_model"))
    return (parsed.join(makes, F.upper(F.col("MAKETXT")) == F.col("_make"), "left_semi")
            .join(models, F.upper(F.col("MODELTXT")) == F.col("_model"), "left_semi"))


def with_age(parsed: DataFrame) -> DataFrame:
    """FAILDATE cut to the failure year, and AGE, the years from the model year to it."""
    df = parsed.withColumn("FAILDATE", failure_year(F.col("FAILDATE")))
    return df.withColumn("AGE", (F.col("FAILDATE") - F.col("YEARTXT")).cast("double"))


def with_age_in_range(scoped: DataFrame) -> DataFrame:
    """The complaints whose model and failure years are kept, with AGE at least 0."""
    lo, hi = YEAR_RANGE
    df = with_age(scoped)
    df = df.where(F.col("YEARTXT").between(lo, hi) & F.col("FAILDATE").between(lo, hi))
    return df.where(F.col("AGE") >= -1).withColumn("AGE", F.abs(F.col("AGE")))


def scope_and_dedup(parsed: DataFrame, scope_lists: DataFrame) -> DataFrame:
    """Scoped, aged, mean-imputed complaints with one record per exact narrative."""
    return age_and_dedup(scope(parsed, scope_lists))


def age_and_dedup(scoped: DataFrame) -> DataFrame:
    """What `scope_and_dedup` does after scoping."""
    df = with_age_in_range(scoped)
    df = df.withColumns({"MILES": F.coalesce(F.col("MILES"), scalar_struct(df, miles=F.avg("MILES"))["miles"]),
                         "COMPDESC_len": component_length(F.col("COMPDESC"))})
    return keep_one_per_narrative(df, PREPARED_COLUMNS)


def keep_one_per_narrative(df: DataFrame, columns: list[str], copies: bool = False) -> DataFrame:
    """One row per non-null exact narrative, the record with the most specific component.

    Records that tie on every preference (copies with different contents) are
    settled by their kept values in column order, nulls first, so reruns agree.
    """
    payload = F.struct(*[F.col(c) for c in columns if c != "CDESCR"])
    preference = preference_key(F.col("COMPDESC_len"), F.col("CMPLID"), F.col("LDATE"), F.col("loaded_at"))
    aggs = [F.min(F.struct(preference.alias("first"), payload.alias("row"))).alias("_kept")]
    if copies:
        aggs.append(F.count(F.lit(1)).alias("copies"))
    out = df.where(F.col("CDESCR").isNotNull()).groupBy("CDESCR").agg(*aggs)
    extra = ["copies"] if copies else []
    return out.select(*[F.col("CDESCR") if c == "CDESCR" else F.col(f"_kept.row.{c}").alias(c) for c in columns], *extra)


def dedup_narratives(parsed: DataFrame) -> DataFrame:
    """Per exact narrative: number of copies and the kept record's id and component."""
    df = parsed.withColumn("COMPDESC_len", component_length(F.col("COMPDESC")))
    out = keep_one_per_narrative(df, ["CMPLID", "COMPDESC", "COMPDESC_len", "CDESCR"], copies=True)
    return out.select("CDESCR", "CMPLID", "COMPDESC", "COMPDESC_len", "copies")


def quarantine_reasons(parsed: DataFrame) -> Column:
    """The reasons a parsed record cannot be scored, in a fixed order (empty when none)."""
    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.upper(F.col(c)) == "NAN")

    def bad_count(c: str) -> Column:
        return (F.col(c) < 0) | (F.col(c) > 10)

    comp = F.upper(F.col("COMPDESC"))
    checks = [
        ("missing_make", missing("MAKETXT")),
        ("missing_model", missing("MODELTXT")),
        ("missing_year", F.col("YEARTXT").isNull()),
        ("bad_casualties", F.coalesce(bad_count("INJURED"), F.lit(False)) | F.coalesce(bad_count("DEATHS"), F.lit(False))),
        ("unknown_component", F.col("COMPDESC").isNull() | comp.isin(BAD_COMPONENTS)),
    ]
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]))


def with_quarantine_reasons(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("reasons", quarantine_reasons(parsed))


def split_quarantine(judged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, bad rows with their reasons); repeated rows are kept as often as they occur."""
    good = judged.where(F.size("reasons") == 0).drop("reasons")
    bad = judged.where(F.size("reasons") > 0).select("CMPLID", "load_file", "loaded_at", "reasons")
    return good, bad


def version_key(ldate_text: Column, loaded_at: Column) -> Column:
    """Ordering of complaint versions: valid change date first (invalid lowest), then load time."""
    parsed = parse_yyyymmdd(null_tokens(ldate_text))
    return F.struct(F.coalesce(F.unix_date(parsed), F.lit(-(1 << 31))).alias("d"),
                    loaded_at.cast("timestamp").alias("t"))


def stored_version() -> Column:
    """A stored record as a struct (at, row) that is greater for later versions of a complaint.

    Versions that tie on change date and load time are settled by their values, so reruns agree.
    """
    payload = F.struct(*[F.col(c) for c in RAW_COLUMNS + LOAD_COLUMNS if c != "CMPLID"])
    return F.struct(version_key(F.col("LDATE"), F.col("loaded_at")).alias("at"), payload.alias("row"))


def latest_versions(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """One row per CMPLID: its latest version, all stored columns unchanged.

    With ``by``, columns that follow from the id and come first in the result, rows already
    distributed by them are not moved again.

    An associative, idempotent merge: merging deliveries in any order or
    grouping, or merging the same delivery twice, gives the same table.
    """
    out = rows.groupBy(*(by or []), "CMPLID").agg(F.max(stored_version()).alias("_v"))
    return out.select(*(by or []), *version_columns("_v"))


def latest_stored_versions(rows: DataFrame) -> DataFrame:
    """What `latest_versions` gives for stored rows that can be read twice, most of them the only version of their id.

    Ids are counted first.  Only complaints with several versions are moved and put in order; the others pass as they are.
    """
    repeated = materialize(rows.groupBy(F.col("CMPLID").alias("_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_id"))
    if repeated.count() > BROADCAST_IDS:
        return latest_versions(rows)
    known = F.col("CMPLID").eqNullSafe(F.col("_id"))
    single, several = (rows.join(F.broadcast(repeated), known, how) for how in ("left_anti", "left_semi"))
    return single.select(*RAW_COLUMNS, *LOAD_COLUMNS).unionByName(latest_versions(several))


def version_columns(version: str) -> list[Column]:
    """The stored columns of a complaint from CMPLID and the column `version`, made by `stored_version`."""
    return [F.col(c) if c == "CMPLID" else F.col(f"{version}.row.{c}").alias(c) for c in RAW_COLUMNS + LOAD_COLUMNS]
