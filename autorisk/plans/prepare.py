"""Jobs over the raw complaint records: parsing, profiling, validation, versions and preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autorisk.operators import cleaning, prep, vehicles
from autorisk.operators.stats import materialize, position_by_buckets, range_bucketed, small_position, top_k
from autorisk.sources import store
from autorisk.sources.raw import parse_complaint_dump as parse, parsed_type_names, stored_schema
from autorisk.sources.tables import read_table, table_files, table_path


def parsed_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse(read_table(spark, data_dir, "complaint_dump"))


def parse_complaint_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw records typed: trimmed text, null tokens as nulls, guarded numbers and dates."""
    return parsed_dump(spark, data_dir)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per parsed column: its type, null count and null percentage, worst first."""
    df = parsed_dump(spark, data_dir)
    types = parsed_type_names()
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(types[c]).alias("data_type"),
                               F.col(c).alias("nulls")) for c in df.columns])
    rows = counts.select(F.col("_rows").alias("rows"), F.explode(cells).alias("c")).select(
        "c.column_name", "c.data_type", "rows", "c.nulls",
        (F.lit(100.0) * F.col("c.nulls") / F.col("rows")).alias("null_pct"))
    return small_position(rows, [F.col("nulls").desc(), F.col("column_name").asc()])


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate raw records: whole-row copies, repeated complaint ids, repeated narratives."""
    raw = read_table(spark, data_dir, "complaint_dump")
    rows = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("CMPLID").alias("ids"),
                   (F.count_distinct("CDESCR") + F.max(F.col("CDESCR").isNull().cast("int"))).alias("texts"))
    whole = raw.distinct().agg(F.count(F.lit(1))).scalar()
    stats = rows.withColumn("whole", whole)
    cells = F.array(
        F.struct(F.lit("whole_row").alias("check"), F.col("whole").alias("distinct_values")),
        F.struct(F.lit("CMPLID").alias("check"), F.col("ids").alias("distinct_values")),
        F.struct(F.lit("CDESCR").alias("check"), F.col("texts").cast("long").alias("distinct_values")))
    return stats.select("rows", F.explode(cells).alias("c")).select(
        "c.check", "c.distinct_values", (F.col("rows") - F.col("c.distinct_values")).alias("duplicates"))


def quarantine_bad_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records the scoring cannot use, each with its reasons, stored as a quarantine table.

    The good records go on to cleaning: they are stored beside it as the cleaning leaves them.
    """
    good, bad = prep.split_quarantine(prep.with_quarantine_reasons(parsed_dump(spark, data_dir)))
    store.write_version(cleaning.usable_complaints(prep.with_age(good)), store.table_root(spark, data_dir, "accepted"))
    root = store.table_root(spark, data_dir, "quarantine")
    store.write_version(bad, root)
    return store.read_current(spark, root)


def upsert_complaint_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new deliveries into the table keyed by complaint id, keeping each id's latest version.

    The stored table remembers the files merged into it, so only new ones are read; without
    any it stays as it is.  When a merged file has changed or is gone, the deliveries were
    rewritten, and the table is made anew from what is there.
    """
    root, path = store.table_root(spark, data_dir, "complaint_versions"), table_path(data_dir, "complaint_dump")
    files = materialize(table_files(spark, path))
    merged = store.read_merged_files(spark, root)
    deliveries = read_table(spark, data_dir, "complaint_dump")
    if merged is not None and merged.exceptAll(files).isEmpty():
        new = [row.path for row in files.exceptAll(merged).select("path").collect()]
        current = store.read_current(spark, root, stored_schema())
        if not new:
            return current
        deliveries = current.unionByName(spark.read.schema(stored_schema()).parquet(*new))
    store.write_merged_files(files, store.write_version(prep.latest_versions(deliveries), root))
    return store.read_current(spark, root, stored_schema())


def scope_and_dedup_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints of the listed makes and models, aged, mean-imputed, one per narrative."""
    return prep.scope_and_dedup(parsed_dump(spark, data_dir), read_table(spark, data_dir, "scope_lists"))


def dedup_narratives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records sharing an exact narrative collapsed to the one with the most specific component."""
    return prep.dedup_narratives(parsed_dump(spark, data_dir))


# Half-open position ranges of the language-detection batches over the
# narrative-ordered complaints (positions 200000, 300000 and 400000 on are skipped).
NARRATIVE_BATCHES = [(1, 0, 100000), (2, 100000, 150000), (3, 150000, 200000), (4, 200001, 300000),
                     (5, 300001, 400000)]


def narrative_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixed positional batches of the narrative-ordered complaints.

    Positions are computed per range of narratives, so no single task orders the
    whole table; ranges that start past the last batch are skipped.
    """
    end = max(b[2] for b in NARRATIVE_BATCHES)
    rows = scope_and_dedup_complaints(spark, data_dir).select("CMPLID", "CDESCR")
    head = position_by_buckets(range_bucketed(rows, "CDESCR"), F.col("range"), [F.col("CDESCR").asc()], "_pos", end)
    position = (F.col("_pos") - 1).cast("long")
    batch = None
    for number, lo, hi in NARRATIVE_BATCHES:
        cond = (position >= lo) & (position < hi)
        batch = F.when(cond, number) if batch is None else batch.when(cond, number)
    return (head.select("CMPLID", "CDESCR", position.alias("position"), batch.cast("int").alias("batch"))
            .where(F.col("batch").isNotNull()))


def oldest_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five scoped complaints with the greatest vehicle age at failure."""
    rows = scope_and_dedup_complaints(spark, data_dir)
    head = top_k(rows, [F.col("AGE").desc(), F.col("CMPLID").asc()], 5)
    return head.select("position", "CMPLID", "MAKETXT", "MODELTXT", "YEARTXT", "FAILDATE", "AGE")


def prepared_schema(df: DataFrame) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in df.schema.fields])


def write_prepared_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the scoped, deduplicated complaints as CSV with a header and read them back."""
    rows = scope_and_dedup_complaints(spark, data_dir)
    path = store.table_root(spark, data_dir, "prepared_csv")
    store.write_csv(rows, path)
    return store.read_csv(spark, path, prepared_schema(rows))


def raw_to_vehicle_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """End to end from raw records: scope and deduplicate, clean, aggregate and score vehicles."""
    families = read_table(spark, data_dir, "component_families")
    # Scoring reads few columns several times: without the narratives the deduplicated rows are cheap to keep.
    prepared = materialize(scope_and_dedup_complaints(spark, data_dir).drop("CDESCR"))
    clean = cleaning.clean_complaints(prepared, families)
    return vehicles.vehicle_scores(vehicles.vehicle_aggregates(clean), families)


def publish_risk_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the vehicle and brand tables once and store them for later lookups and reports."""
    from autorisk.operators import brands
    from autorisk.plans.clustering import compute_vehicle_metrics
    from autorisk.plans.scoring import published_root

    metrics = materialize(compute_vehicle_metrics(spark, data_dir))
    out = []
    for name, df in (("vehicle_metrics", metrics), ("brand_ranking", brands.brand_ranking(metrics, 30))):
        root = published_root(spark, data_dir, name)
        store.write_version(df, root)
        stored = store.read_current(spark, root)
        out.append(stored.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows"))
    return out[0].unionByName(out[1])
