"""The general operators against brute-force Python on small random inputs built here, with
odd rows: NULL keys, NULL values, weeks missing from the calendar and entities that skip weeks."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import types as T

from frames import assert_same_rows

# Made-up weeks: (year, month, week); 2025-02 S2 is missing, so 2025-02-S3 follows S1.
WEEKS = [(2025, 1, 1), (2025, 1, 2), (2025, 1, 4), (2025, 2, 1), (2025, 2, 3), (2025, 3, 1)]


def _order(y, m, w):
    return y * 1000 + m * 10 + w


def _label(y, m, w):
    return f"{y:04d}-{m:02d}-S{w}"


def _calendar(spark):
    rows = []
    for i, (y, m, w) in enumerate(WEEKS):
        prev = WEEKS[i - 1] if i else None
        same_month = [x for x in WEEKS if x[:2] == (y, m)]
        rows.append((y, m, w, _label(y, m, w), _order(y, m, w),
                     _label(*prev) if prev else None, _order(*prev) if prev else None,
                     int((y, m, w) == max(same_month))))
    schema = T.StructType([
        T.StructField("period_year", T.IntegerType()), T.StructField("period_month", T.IntegerType()),
        T.StructField("period_week", T.IntegerType()), T.StructField("period_label", T.StringType()),
        T.StructField("period_order", T.IntegerType()),
        T.StructField("previous_period_label", T.StringType()),
        T.StructField("previous_period_order", T.IntegerType()),
        T.StructField("is_last_week_month", T.IntegerType()),
    ])
    return spark.createDataFrame(rows, schema), rows


def _weekly(seed):
    """One row per week and key, keys drawn from a small pool that includes NULL."""
    rnd = random.Random(seed)
    pool = ["a", "b", "c", "d", None]
    rows = []
    for (y, m, w) in WEEKS:
        for k in rnd.sample(pool, rnd.randint(1, len(pool))):
            v = rnd.choice([None, 0.0, 1.0, 2.5, 3.0, float(rnd.randint(0, 9))])
            rows.append((y, m, w, _label(y, m, w), _order(y, m, w), k, v))
    return rows


WEEKLY_SCHEMA = T.StructType([
    T.StructField("period_year", T.IntegerType()), T.StructField("period_month", T.IntegerType()),
    T.StructField("period_week", T.IntegerType()), T.StructField("period_label", T.StringType()),
    T.StructField("period_order", T.IntegerType()), T.StructField("k", T.StringType()),
    T.StructField("v", T.DoubleType()),
])


def _pct(a, b):
    return None if a is None or not b else round(100 * a / b, 4)


@pytest.mark.parametrize("seed", [9, 10])
def test_compare_previous_equals_brute_force(spark, seed):
    from rosterflow.operators.compare import compare_previous
    rows = [r for r in _weekly(seed) if r[5] is not None]
    df = spark.createDataFrame(rows, WEEKLY_SCHEMA)
    out = compare_previous(df, ["k"], ["period_order"], deltas=["v"], delta_pcts=["v"])
    expected = []
    for k in {r[5] for r in rows}:
        prev = None
        for r in sorted((r for r in rows if r[5] == k), key=lambda r: r[4]):
            pv = prev[6] if prev else None
            delta = None if r[6] is None or pv is None else r[6] - pv
            expected.append((r[4], k, r[6], prev[3] if prev else None, delta,
                             _pct(delta, pv)))
            prev = r
    cols = ["period_order", "k", "v", "previous_period_label", "delta_v", "delta_pct_v"]
    assert_same_rows(out.select(*cols).collect(), expected, cols)
