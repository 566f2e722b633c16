"""Disk reliability from the typed daily reports: warning counters, survival by age, failure risk."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from smartfleet.operators.disk_history import disk_reports, finite, with_neighbours
from smartfleet.schema import PROFILED_COLUMNS
from smartfleet.session import work_dir
from smartfleet.sources.tables import drive_days

HORIZON_DAYS = 7


def failure_warning_counters(spark: SparkSession, tables_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """How often a rise of each counter precedes a failure, against the rate of all reports.

    A report counts as compared when it and the disk's previous report both
    hold a finite value, and as a rise when the value grew.  ``lift`` above 1
    means that a rise makes a failure within ``horizon_days`` likelier.
    """
    reports = with_neighbours(disk_reports(drive_days(spark, tables_dir)), horizon_days)

    pairs = F.array(
        *[F.struct(F.lit(c).alias("counter"), F.col(c).alias("value"), F.col("previous")[c].alias("before")) for c in PROFILED_COLUMNS]
    )
    compared = F.col("value").isNotNull() & F.col("before").isNotNull()
    rise = F.col("value") > F.col("before")
    found = (
        reports.select("fails_soon", F.inline(pairs))
        .groupBy("counter")
        .agg(
            F.count_if(compared).alias("compared"),
            F.count_if(compared & F.col("fails_soon")).alias("compared_before_failure"),
            F.count_if(rise).alias("rises"),
            F.count_if(rise & F.col("fails_soon")).alias("rises_before_failure"),
        )
    )
    # Counters without any report to compare have a row too.
    names = spark.range(1).select(F.explode(F.array(*[F.lit(c) for c in PROFILED_COLUMNS])).alias("counter"))
    per_counter = names.join(found, "counter", "left").na.fill(0)
    usual = F.try_divide(F.col("compared_before_failure"), F.col("compared"))
    after_rise = F.try_divide(F.col("rises_before_failure"), F.col("rises"))
    return per_counter.withColumn("lift", F.try_divide(after_rise, usual))


def model_survival_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each model's disks that survive to an age, in days of power-on time.

    A disk is at risk from the age at which it was first seen to the age at
    which it failed or was last seen.  Disks are first counted per model and
    age, so the running totals pass over one row per age, however many disks
    a model has.
    """
    hours = finite("c12")
    ages = (
        drive_days(spark, tables_dir)
        .where(F.col("model").isNotNull() & (hours >= 0))
        .select("model", "serial_number", (F.col("failure") == 1).alias("_failed"), F.floor(hours / 24).alias("_age"))
    )
    disks = ages.groupBy("model", "serial_number").agg(
        F.min("_age").alias("entry"), F.max("_age").alias("last"), F.min(F.when(F.col("_failed"), F.col("_age"))).alias("failure")
    )
    steps = F.array(
        F.struct(F.col("entry").alias("age_days"), F.lit(1).alias("enter"), F.lit(0).alias("leave"), F.lit(0).alias("fail")),
        F.struct(
            F.coalesce("failure", "last").alias("age_days"),
            F.lit(0).alias("enter"),
            F.lit(1).alias("leave"),
            F.col("failure").isNotNull().cast("int").alias("fail"),
        ),
    )
    per_age = (
        disks.select("model", F.inline(steps))
        .groupBy("model", "age_days")
        .agg(F.sum("enter").alias("enter"), F.sum("leave").alias("leave"), F.sum("fail").alias("failed"))
    )
    by_age = Window.partitionBy("model").orderBy("age_days")
    to_here = by_age.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = by_age.rowsBetween(Window.unboundedPreceding, -1)
    at_risk = F.sum("enter").over(to_here) - F.coalesce(F.sum("leave").over(before), F.lit(0))
    return (
        per_age.withColumn("at_risk", at_risk)
        .where("failed > 0")
        .withColumn("survival", F.exp(-F.sum(F.col("failed") / F.col("at_risk")).over(to_here)))
        .select("model", "age_days", "at_risk", "failed", "survival")
    )


def _risk_features(name: str) -> list[Column]:
    """A counter's size on a log scale, whether it is missing, and whether it just rose."""
    value = F.col(name)
    return [
        F.coalesce(F.signum(value) * F.log1p(F.abs(value)), F.lit(0.0)).alias(f"{name}_size"),
        value.isNull().cast("double").alias(f"{name}_missing"),
        F.coalesce((value > F.col("previous")[name]).cast("double"), F.lit(0.0)).alias(f"{name}_rose"),
    ]


def days_before(time: Column, days: int) -> Column:
    """``time`` less so many times 24 hours."""
    return F.timestamp_micros(F.unix_micros(time) - days * 86_400_000_000)


def score_failure_risk(days: DataFrame, until: dt.datetime | Column, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Each working disk's risk to fail within ``horizon_days`` after ``until``: serial_number, as_of, risk.

    A logistic regression learns from every earlier report whose outcome was
    known by ``until``.  Disks that had failed by then are not scored.  While
    the history holds no failure to learn from, every risk is 0.
    """
    until = F.lit(until)
    history = with_neighbours(disk_reports(days.where(F.col("event_time") <= until)), horizon_days)
    disk = Window.partitionBy("serial_number")
    features = [f for c in PROFILED_COLUMNS for f in _risk_features(c)]
    rows = history.select(
        "serial_number",
        "event_time",
        F.col("fails_soon").cast("double").alias("label"),
        F.max("failed").over(disk).alias("_failed"),
        F.max("event_time").over(disk).alias("as_of"),
        *features,
    )
    # Fitting passes over the rows many times; a table keeps them when executors are lost.
    table = f"{work_dir(days.sparkSession, 'failure-risk')}/reports"
    rows.write.parquet(table)
    rows = days.sparkSession.read.parquet(table)
    latest = rows.where(~F.col("_failed") & (F.col("event_time") == F.col("as_of")))
    # The outcome of later reports is still open.
    known = rows.where(F.col("event_time") <= days_before(until, horizon_days))
    if known.where("label = 1").isEmpty():
        return latest.select("serial_number", "as_of", F.lit(0.0).alias("risk"))
    names = rows.columns[5:]
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(known).select("features", "label")
    model = LogisticRegression(maxIter=50, regParam=0.01).fit(vectors)
    margin = F.lit(float(model.intercept))
    for name, weight in zip(names, model.coefficients.toArray()):
        margin = margin + F.col(name) * float(weight)
    return latest.select("serial_number", "as_of", (1 / (1 + F.exp(-margin))).alias("risk"))


def predict_disk_failures(spark: SparkSession, tables_dir: str, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Risk of every working disk to fail in the last ``horizon_days`` of the data, and whether it did.

    The model sees nothing of those last days, so ``failed`` measures it.
    """
    days = drive_days(spark, tables_dir)
    # As a number, the time does not pass through this machine's time zone.
    last = days.agg(F.unix_micros(F.max("event_time"))).first()[0]
    if last is None:
        return days.select("serial_number", F.col("event_time").alias("as_of"), F.lit(0.0).alias("risk"), F.lit(False).alias("failed"))
    until = days_before(F.timestamp_micros(F.lit(last)), horizon_days)
    failed = days.where((F.col("event_time") > until) & (F.col("failure") == 1)).select("serial_number").distinct()
    risks = score_failure_risk(days, until, horizon_days)
    return risks.join(failed.withColumn("_failed", F.lit(True)), "serial_number", "left").select(
        "serial_number", "as_of", "risk", F.coalesce("_failed", F.lit(False)).alias("failed")
    )
