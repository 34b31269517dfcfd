"""What buyers are told beyond scores, against plain Python on small made-up complaints."""

from __future__ import annotations

import itertools
import math
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from autorisk.operators import advice
from autorisk.plans import advice as jobs

CAR = ("A", "M", 2015)


def test_typical_complaints_match_all_pairs(spark):
    # Narratives made up for the test: repeated words, boilerplate, one without words, one on another part.
    texts = ["BRAKE BRAKE NOISE", "brake, brake noise!", "BRAKE PEDAL SOFT", "PEDAL NOISE BRAKE", "SMOKE", "???", None, "BRAKE SOFT SOFT"]
    rows = [(*CAR, "BRAKES", n, t) for n, t in enumerate(texts)] + [(*CAR, "ENGINE", 90, "BRAKE BRAKE"), ("B", "N", 2016, "ENGINE", 91, "ONE ONLY")]
    clean = spark.createDataFrame(rows, "MAKETXT string, MODELTXT string, YEARTXT int, compdesc_lvl1 string, CMPLID long, CDESCR string")
    scores = spark.createDataFrame([(*CAR, "BRAKES"), ("B", "N", 2016, "ENGINE")], "MAKETXT string, MODELTXT string, YEARTXT int, top_issue string")
    got = {(r.MAKETXT, r.position): (r.CMPLID, r.typicality) for r in advice.typical_complaints(clean, scores).collect()}

    counts = {n: Counter(texts[n].split()) for n in (0, 2, 3, 4, 7)}
    length = lambda c: math.sqrt(sum(n * n for n in c.values()))
    cosine = lambda a, b: sum(a[w] * b[w] for w in a) / length(a) / length(b)
    mean = {n: sum(cosine(counts[n], counts[m]) for m in counts if m != n) / 4 for n in counts}
    best = sorted(mean, key=lambda n: (-round(mean[n], 9), n))[:3]
    assert got.pop(("B", 1)) == (91, None)
    assert got == {("A", k + 1): (n, pytest.approx(mean[n])) for k, n in enumerate(best)}


def _tables(spark, source, change):
    """A copy of the scored tables of a data folder with the complaints changed."""
    folder = tempfile.mkdtemp(prefix="advice-")
    change(spark.read.parquet(f"{source}/complaint_extract.parquet")).write.parquet(f"{folder}/complaint_extract.parquet")
    spark.read.parquet(f"{source}/component_families.parquet").write.parquet(f"{folder}/component_families.parquet")
    return folder


def test_blanked_components_are_recovered(spark, sf001):
    # Narratives made up for the test: each component has one word of its own among random common ones.
    parts = ["BRAKES", "ENGINE", "SEATS", "TIRES"]
    rng = random.Random(3)
    common = [a + b for a, b in itertools.product(["car", "road", "stop", "turn", "light"], ["", "s", "ing"])]
    said = {n: (parts[min(n % 8, 3)], n % 10 == 0) for n in range(600)}
    words = {n: " ".join([*rng.choices(common, k=12), f"zq{part.lower()}"]) for n, (part, _) in said.items()}

    def change(extract):
        row = extract.where("MAKETXT is not null and MODELTXT is not null and YEARTXT is not null").limit(1).collect()[0].asDict()
        row |= {"INJURED": 0.0, "DEATHS": 0.0}
        rows = [row | {"CMPLID": n, "COMPDESC": "unknown " if blank else f"{part}:X", "CDESCR": words[n]} for n, (part, blank) in said.items()]
        rows += [row | {"CMPLID": 700, "COMPDESC": None, "CDESCR": "?!"}, row | {"CMPLID": 701, "COMPDESC": None, "DEATHS": 11.0}]
        return spark.createDataFrame(rows, extract.schema)

    found = {r.CMPLID: r for r in jobs.recover_unknown_components(spark, _tables(spark, sf001, change)).collect()}
    assert set(found) == {n for n, (_, blank) in said.items() if blank} | {700}
    assert found[700].component is None and found[700].component_family is None
    right = [found[n].component == part for n, (part, blank) in said.items() if blank]
    assert sum(right) >= 0.9 * len(right)


def test_nothing_to_learn_from_gives_no_component(spark, sf001):
    folder = _tables(spark, sf001, lambda extract: extract.withColumn("COMPDESC", F.lit("UNKNOWN")))
    assert {r.component for r in jobs.recover_unknown_components(spark, folder).select("component").distinct().collect()} == {None}
