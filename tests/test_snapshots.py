"""Monthly snapshots from ranges of months, against plain work on the rows of each month."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from autorisk.operators import snapshots

MONTHS = [datetime.date(2024, m, 1) for m in range(1, 13)]


def test_a_version_stays_one_row_for_all_its_months(spark):
    """Made-up versions: never replaced, replaced later, replaced within its month, without a time."""
    day = lambda m, d=5: datetime.datetime(2024, m, d)
    rows = [(1, day(1), None), (2, day(3), day(7)), (3, day(4), day(4, 9)), (4, None, day(2))]
    periods = spark.createDataFrame(rows, "CMPLID long, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = snapshots.in_month_ranges(periods, F.lit(MONTHS).cast("array<date>"))
    assert sorted(map(tuple, got.select("CMPLID", "first", "end").collect())) == [(1, 1, 13), (2, 3, 7)]


def test_one_record_per_narrative_and_month(spark):
    """Made-up complaints of few narratives, so that most months have a choice."""
    draw, rows = random.Random(1), []
    for i in range(300):
        first = draw.randint(1, 12)
        rows.append((i, draw.choice(["a", "b", "c", None]), "X" * draw.randint(1, 4), first, draw.randint(first + 1, 13)))
    df = spark.createDataFrame(rows, "CMPLID long, CDESCR string, COMPDESC string, first int, end int").withColumns(
        {"LDATE": F.lit(None).cast("date"), "loaded_at": F.lit(None).cast("timestamp")})
    kept = snapshots.one_per_narrative(df, ["CMPLID"]).collect()
    want = []
    for month in range(1, 13):
        for text in "abc":
            valid = [(-len(r[2]), r[0]) for r in rows if r[1] == text and r[3] <= month < r[4]]
            want += [(month, min(valid)[1])] if valid else []
    assert sorted((m, r.CMPLID) for r in kept for m in range(r.first, r.end)) == sorted(want)
    assert len(kept) <= 3 * 12


@pytest.mark.parametrize("chunk_bits", [1, 7])
def test_quantiles_of_each_month(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(snapshots, "CHUNK_BITS", chunk_bits)
    draw, rows = random.Random(2), []
    for _ in range(400):
        first = draw.randint(1, 12)
        rows.append((draw.choice("kkkkl"), float(draw.randint(0, 90)), first, draw.randint(first + 1, 13), draw.randint(1, 3)))
    found = snapshots.monthly_quantiles(spark.createDataFrame(rows, "k string, value double, first int, end int, n long"), ["k"], [0.01, 0.5])
    got = {(r.k, r.month): (r.low, r.middle) for r in found.select(
        "k", "month", *[snapshots.between(F.col("places")[i]).alias(name) for i, name in enumerate(("low", "middle"))]).collect()}

    def quantile(values, p):
        place = (len(values) - 1) * p
        low = int(place)
        return values[low] + (place - low) * (values[min(low + 1, len(values) - 1)] - values[low])

    want = {}
    for key in "kl":
        for month in range(1, 13):
            values = sorted(v for k, v, first, end, n in rows if k == key and first <= month < end for _ in range(n))
            if values:
                want[key, month] = (pytest.approx(quantile(values, 0.01)), pytest.approx(quantile(values, 0.5)))
    assert got == want
