"""Rules that switch at fixed values, on both sides of each."""

from __future__ import annotations

from pyspark.sql import functions as F
from wellscope.operators.scoring import flag_columns


def test_flags_and_leakage(spark):
    wells = [("at", 0.15, 1000.0, 850.0, "active"), ("below", 0.1499, 1000.0, 850.1, "active"), ("idle", -1.0, 0.0, 0.0, "INACTIVE"),
             ("inactive but flowing", 0.0, 10.0, 10.0, "inactive"), ("above its curve", -0.1, 1000.0, 1100.0, None)]
    frame = spark.createDataFrame(wells, "well string, gap double, expected_last double, latest_oil double, status string")
    got = {r.well: (r.flagged, r.revenue_leakage_daily) for r in frame.withColumns(flag_columns(70.0, 0.15, F.col("status"))).collect()}
    # 150 barrels a month at 70 dollars over 30.4375 days.
    assert got == {"at": (True, 344.97), "below": (False, 344.74), "idle": (True, 0.0),
                   "inactive but flowing": (False, 0.0), "above its curve": (False, 0.0)}
