"""Cleaning prepared complaints into the fact table the scoring reads.

Two presets exist.  The core preset upper-cases text, drops rows without a
usable vehicle key or component, and clamps miles and occurrences.  The
exploratory preset keeps case, nulls impossible negatives instead of dropping
rows, requires miles and the towed flag, and clamps four measures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autorisk.functions.rules import OTHER_FAMILY
from autorisk.functions.text import strip_space
from autorisk.operators.stats import clamp_to, column_quantiles, exact_quantiles

TEXT_COLUMNS = ["MAKETXT", "MODELTXT", "COMPDESC", "CDESCR"]
# Component paths that say nothing about the failing part (compared upper-cased).
UNUSABLE_COMPONENTS = ["", "UNKNOWN", "NONE", "NAN", "OTHER/UNKNOWN", "OTHER/I AM NOT SURE"]


def decode_flag(col):
    """Exactly 'Y' gives 1 and 'N' gives 0; anything else, even 'y', is null."""
    return F.when(col == "Y", F.lit(1)).when(col == "N", F.lit(0))


def winsorize(df: DataFrame, columns: list[str], lo: float = 0.01, hi: float = 0.99,
              by: list[str] | None = None) -> DataFrame:
    """Clamp each column to its own linearly interpolated quantiles; nulls stay null.

    With `by`, the quantiles are those of each snapshot.
    """
    if by:
        for c in columns:
            bounds = exact_quantiles(df, by, c, [lo, hi]).select(*[F.col("key")[k].alias(k) for k in by], F.col("quantiles").alias("_bounds"))
            df = df.join(F.broadcast(bounds), by, "left")
            df = df.withColumn(c, clamp_to(F.col(c), F.col("_bounds")[0], F.col("_bounds")[1])).drop("_bounds")
        return df
    bounds = column_quantiles(df, columns, [lo, hi])
    return df.withColumns({c: clamp_to(F.col(c), bounds[c][0], bounds[c][1]) for c in columns})


def attach_family(df: DataFrame, families: DataFrame) -> DataFrame:
    """Map ``compdesc_lvl1`` to its component family (exact match), else 'otros'.

    The family table is a small dimension; the planner broadcasts it when its
    size is under the broadcast threshold and shuffles otherwise.
    """
    fam = families.select(F.col("component").alias("_component"), F.col("family").alias("_family"))
    joined = df.join(fam, df["compdesc_lvl1"] == fam["_component"], "left")
    return (joined.withColumn("component_family", F.coalesce(F.col("_family"), F.lit(OTHER_FAMILY)))
            .drop("_component", "_family"))


def usable_complaints(prepared: DataFrame) -> DataFrame:
    """Core cleaning up to (not including) the clamp: normalised, filtered, negatives nulled."""
    cols = prepared.columns
    norm = {c: F.upper(strip_space(F.col(c))) for c in TEXT_COLUMNS if c in cols}
    norm["CRASH"] = decode_flag(F.col("CRASH"))
    norm["FIRE"] = decode_flag(F.col("FIRE"))
    df = prepared.withColumns(norm)
    injured, deaths = F.coalesce(F.col("INJURED"), F.lit(0.0)), F.coalesce(F.col("DEATHS"), F.lit(0.0))
    df = df.where(
        F.col("YEARTXT").isNotNull()
        & F.col("MAKETXT").isNotNull() & (F.col("MAKETXT") != "NAN")
        & F.col("MODELTXT").isNotNull() & (F.col("MODELTXT") != "NAN")
        & injured.between(0, 10) & deaths.between(0, 10)
        & F.col("COMPDESC").isNotNull() & ~F.col("COMPDESC").isin(UNUSABLE_COMPONENTS)
    )
    df = df.withColumns({
        "compdesc_clean": F.col("COMPDESC"),
        "compdesc_lvl1": F.substring_index(F.col("COMPDESC"), ":", 1),
        "MILES": F.when(F.col("MILES") >= 0, F.col("MILES")),
        "OCCURENCES": F.when(F.col("OCCURENCES") >= 0, F.col("OCCURENCES")),
        "AGE": F.when(F.col("AGE") >= 0, F.col("AGE")),
    })
    return df


def clean_complaints(prepared: DataFrame, families: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Core cleaning: normalise text and flags, drop unusable rows, clamp, map families."""
    cols = prepared.columns
    df = winsorize(usable_complaints(prepared), ["MILES", "OCCURENCES"], by=by)
    df = df.withColumn("OCCURENCES", F.coalesce(F.col("OCCURENCES"), F.lit(1.0)))
    df = attach_family(df, families)
    return df.select(*cols, "compdesc_clean", "compdesc_lvl1", "component_family")


def exploratory_clean(prepared: DataFrame) -> DataFrame:
    """Exploratory cleaning: strip text (case kept), null negatives, require miles and towed flag."""
    cols = [c for c in prepared.columns if c not in ("LANG", "COMPDESC_len")]
    df = prepared.withColumns({c: strip_space(F.col(c)) for c in TEXT_COLUMNS if c in cols})
    df = df.withColumns({"CRASH": decode_flag(F.col("CRASH")), "FIRE": decode_flag(F.col("FIRE"))})
    df = df.withColumn("OCCURENCES", F.coalesce(F.col("OCCURENCES"), F.lit(1.0)))
    df = df.withColumns({c: F.when(F.col(c) >= 0, F.col(c))
                         for c in ["MILES", "OCCURENCES", "AGE", "INJURED", "DEATHS"]})
    df = df.where((F.coalesce(F.col("INJURED"), F.lit(0.0)) <= 10)
                  & (F.coalesce(F.col("DEATHS"), F.lit(0.0)) <= 10)
                  & F.col("MILES").isNotNull() & F.col("VEHICLES_TOWED_YN").isNotNull())
    df = winsorize(df, ["MILES", "OCCURENCES", "AGE", "INJURED"])
    return df.select(*cols)
