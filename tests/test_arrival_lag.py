"""Arrival lag per lab and month on made-up deliveries."""

import datetime as dt

from cohortlab.operators.quality import lab_arrival_lag


def test_spellings_of_a_lab_count_together(spark):
    sent = dt.datetime(2025, 3, 31, 20)
    rows = [("Lab-North", sent, sent + dt.timedelta(hours=2)), ("lab-north ", sent, sent + dt.timedelta(hours=24)),
            ("Läb-North", sent, sent - dt.timedelta(minutes=30))]
    files = spark.createDataFrame(rows, "lab_site string, exported_at timestamp, landed_at timestamp")
    march = dt.date(2025, 3, 1)
    assert sorted(map(tuple, lab_arrival_lag(files).collect())) == [
        ("lab-north", march, 2, 1, 13.0, 24.0), ("läb-north", march, 1, 0, -0.5, -0.5)]
