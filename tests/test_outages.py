"""Silent disks and failure outbreaks on small invented fleets."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from smartfleet.plans import reliability
from smartfleet.plans.outages import find_outbreaks, find_silences

SCHEMA = "seq long, serial_number string, day int, failure int, vault_id int, model string"


def fleet(spark, rows):
    days = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA)
    return days.withColumn("event_time", F.timestamp_seconds(F.lit(1_700_006_400) + 86_400 * F.col("day") + 7)).repartition(3)


def day(n):
    return dt.date(2023, 11, 15) + dt.timedelta(days=n)


def test_silences_end_with_a_report_or_with_the_data(spark):
    rows = [("back", d, 0, 1, "m") for d in (0, 1, 5, 6, 9, 10)] + [("lost", 1, None, 1, None), ("failed", 0, 1, 1, "m"), ("later", 0, 0, None, "m"), ("later", 4, 1, None, "m")]
    got = {(r.serial_number, r.silent_from, r.days, r.returned, r.vault_id, r.model, r.vault_silences) for r in find_silences(fleet(spark, rows + rows[:3])).collect()}
    assert got == {("back", day(2), 3, True, 1, "m", 2), ("lost", day(2), 9, False, 1, None, 2), ("later", day(1), 3, True, None, "m", 1)}
    assert find_silences(fleet(spark, rows).limit(0)).count() == 0


def test_an_outbreak_is_found_in_a_small_vault(spark):
    """Vault 1 is large and loses a disk now and then; three of the ten disks of vault 2 fail within two days."""
    rows = [(f"a{i}", d, int(d == i and i % 9 == 0), 1, "m") for i in range(60) for d in range(30) if i % 9 or d <= i]
    rows += [(f"b{i}", d, int(d == 11 + i % 2 and i < 3), 2, "m") for i in range(10) for d in range(30)]
    found = {r.vault_id: r for r in find_outbreaks(fleet(spark, rows)).collect()}
    assert (found[2].first_day, found[2].last_day, found[2].failures) == (day(11), day(12), 3)
    assert found[2].score > 3 * (found[1].score if 1 in found else 0)
    assert find_outbreaks(fleet(spark, rows[:3])).count() == 0


def test_the_clock_change_does_not_move_the_horizon(spark):
    """The last day of the data is a week after clocks in Berlin went back."""
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "Europe/Berlin"
    time.tzset()
    try:
        last = F.timestamp_micros(F.lit(1_698_850_800_000_000))
        assert spark.range(1).select(F.unix_micros(reliability.days_before(last, 7))).first()[0] == 1_698_246_000_000_000
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
