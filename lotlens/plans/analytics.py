"""Operational analytics over the record tables: attainment, downtime, shipments,
flagged lots, and approximate and predictive views for large histories.

All of these are grouped aggregations with map-side partial aggregation, so a label
or lot holding a large share of the rows (one part number is about a tenth of all
runs; one blanket lot holds many shipments) is pre-combined on every executor before
the shuffle.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from lotlens.functions.labels import BLOCKED_STATUSES, OUT_STATUSES
from lotlens.functions.measures import completeness_score, percent
from lotlens.sources.tables import Tables, distinct_records, inspections, runs, shipments


def _month(c: str) -> Column:
    return F.trunc(F.col(c), "month").alias("month")


def attainment_by_line(t: Tables) -> DataFrame:
    """Units produced against units planned per stored line label, over all runs."""
    return (
        runs(t, "production_line", "quantity_produced", "units_planned")
        .groupBy("production_line")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("quantity_produced").alias("total_units_produced"),
            F.sum("units_planned").alias("total_units_planned"),
        )
        .withColumn("attainment_pct", percent("total_units_produced", "total_units_planned"))
    )


def attainment_by_month_line(t: Tables) -> DataFrame:
    """Monthly attainment, downtime and flagged runs per line, by month then line."""
    return (
        runs(t, "production_date", "production_line", "quantity_produced", "units_planned", "downtime_min", "line_issue")
        .groupBy(_month("production_date"), "production_line")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.sum("quantity_produced").alias("total_units_produced"),
            F.sum("units_planned").alias("total_units_planned"),
            F.sum("downtime_min").alias("total_downtime_min"),
            F.count_if(F.col("line_issue")).alias("issue_runs"),
        )
        .withColumn("attainment_pct", percent("total_units_produced", "total_units_planned"))
        .orderBy("month", "production_line")
    )


def downtime_by_line_shift(t: Tables) -> DataFrame:
    """Total and average downtime per line and shift, and how many runs had any."""
    return (
        runs(t, "production_line", "shift", "downtime_min")
        .groupBy("production_line", "shift")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count("downtime_min").alias("reported_runs"),
            F.sum("downtime_min").alias("total_downtime_min"),
            F.count_if(F.col("downtime_min") > 0).alias("runs_with_downtime"),
        )
        .withColumn(
            "avg_downtime_min",
            F.when(F.col("reported_runs") > 0, F.col("total_downtime_min").cast(DoubleType()) / F.col("reported_runs")),
        )
        .select("production_line", "shift", "runs", "reported_runs", "total_downtime_min", "avg_downtime_min", "runs_with_downtime")
    )


def _flagged_by_lot(t: Tables) -> DataFrame:
    return (
        inspections(t, "lot_id", "issue_flag", "inspection_date")
        .where(F.col("issue_flag") & F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(
            F.count(F.lit(1)).alias("flagged_inspections"),
            F.min("inspection_date").alias("first_flagged_date"),
            F.max("inspection_date").alias("last_flagged_date"),
        )
    )


def flagged_lots_unshipped(t: Tables) -> DataFrame:
    """Lots with a flagged inspection and no shipment record of any status."""
    shipped = t.shipping.select("lot_id").where(F.col("lot_id").isNotNull()).distinct()
    return (
        t.lots.select("lot_id", "lot_code", "start_date", "end_date")
        .join(_flagged_by_lot(t), "lot_id", "inner")
        .join(shipped, "lot_id", "left_anti")
    )


def flagged_lots_shipped(t: Tables) -> DataFrame:
    """Lots with a flagged inspection whose goods are out (Shipped or Partial)."""
    out = (
        shipments(t, "lot_id", "shipment_status", "qty_shipped", "ship_date", "customer")
        .where(F.col("shipment_status").isin(OUT_STATUSES) & F.col("lot_id").isNotNull())
        .groupBy("lot_id")
        .agg(
            F.count(F.lit(1)).alias("shipments_out"),
            F.sum("qty_shipped").alias("qty_out"),
            F.max("ship_date").alias("last_ship_date"),
            F.sort_array(F.collect_set("customer")).alias("customers"),
        )
    )
    return (
        t.lots.select("lot_id", "lot_code")
        .join(_flagged_by_lot(t).select("lot_id", "flagged_inspections"), "lot_id", "inner")
        .join(out, "lot_id", "inner")
        .select("lot_id", "lot_code", "flagged_inspections", "shipments_out", "qty_out", "last_ship_date", "customers")
    )


def customer_exposure_to_flagged_lots(t: Tables) -> DataFrame:
    """Shipments, lots and units per customer and status from lots with a flagged inspection."""
    flagged = t.inspection.where(F.col("issue_flag") & F.col("lot_id").isNotNull()).select("lot_id").distinct()
    return (
        shipments(t, "lot_id", "customer", "shipment_status", "qty_shipped")
        .join(flagged, "lot_id", "left_semi")
        .groupBy("customer", "shipment_status")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.count_distinct("lot_id").alias("lots"),
            F.sum("qty_shipped").alias("qty_shipped"),
        )
    )


def blocked_shipments(t: Tables) -> DataFrame:
    """Every shipment on hold or backordered with its lot code, by ship date then id."""
    return (
        distinct_records(
            t.shipping.where(F.col("shipment_status").isin(BLOCKED_STATUSES)),
            "shipping_id",
            ["lot_id", "ship_date", "shipment_status", "customer", "destination", "qty_shipped", "hold_reason"],
        )
        .join(t.lots.select("lot_id", "lot_code"), "lot_id", "left")
        .select(
            "shipping_id", "lot_id", "lot_code", "ship_date", "shipment_status", "customer",
            "destination", "qty_shipped", "hold_reason",
        )
        .orderBy("ship_date", "shipping_id")
    )


def shipments_by_customer_month(t: Tables) -> DataFrame:
    """Shipments, units and distinct lots per customer, month and status."""
    return (
        shipments(t, "customer", "ship_date", "shipment_status", "qty_shipped", "lot_id")
        .groupBy("customer", _month("ship_date"), "shipment_status")
        .agg(
            F.count(F.lit(1)).alias("shipments"),
            F.sum("qty_shipped").alias("qty_shipped"),
            F.count_distinct("lot_id").alias("lots"),
        )
    )


def output_by_part_number(t: Tables) -> DataFrame:
    """Runs, lots, units, attainment and flagged runs per part number."""
    return (
        runs(t, "part_number", "lot_id", "quantity_produced", "units_planned", "line_issue")
        .groupBy("part_number")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.count_distinct("lot_id").alias("lots"),
            F.sum("quantity_produced").alias("total_units_produced"),
            F.sum("units_planned").alias("total_units_planned"),
            F.count_if(F.col("line_issue")).alias("issue_runs"),
        )
        .select(
            "part_number", "runs", "lots", "total_units_produced", "total_units_planned",
            percent("total_units_produced", "total_units_planned").alias("attainment_pct"), "issue_runs",
        )
    )


def approx_distinct_lots_by_customer(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lots per customer and month (HyperLogLog++), exact shipments.

    The sketch keeps a fixed-size register set per group and merges map-side, so the
    estimate costs the same however many shipments a customer has; ``rsd`` is its
    relative standard deviation. Shipments are counted exactly as distinct ids.
    """
    return (
        shipments(t, "customer", "ship_date", "lot_id").groupBy("customer", _month("ship_date"))
        .agg(F.approx_count_distinct("lot_id", rsd).alias("est_lots"), F.count(F.lit(1)).alias("shipments"))
    )


def downtime_quantiles_by_line(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile downtime per line, exact count and max.

    ``percentile_approx`` keeps a mergeable quantile summary per line with rank error
    about 1/``accuracy`` of the line's runs, without sorting any line's values.
    """
    q = F.percentile_approx("downtime_min", [0.5, 0.9, 0.99], accuracy)
    return (
        runs(t, "production_line", "downtime_min")
        .where(F.col("downtime_min").isNotNull())
        .groupBy("production_line")
        .agg(
            F.count(F.lit(1)).alias("reported_runs"),
            q.alias("q"),
            F.max("downtime_min").alias("max_downtime_min"),
        )
        .select(
            "production_line", "reported_runs",
            F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
            "max_downtime_min",
        )
    )


def downtime_anomaly_detection(t: Tables, threshold: float = 3.5, prior_runs: int = 8) -> DataFrame:
    """Runs whose downtime or output is unusual for their line, shift and part number.

    A run is compared with a centre that blends the median of its (line, shift, part)
    group with that of its line and shift; the latter counts as much as ``prior_runs``
    runs, so parts made only once or twice are judged too. The spread is the median
    distance from the centre within the line and shift. A run is flagged when
    0.6745 x |x - centre| / spread exceeds ``threshold`` for downtime or for units
    produced; with a spread of 0, any value that differs is. Medians resist the outliers
    they are meant to find. One row per flagged run.
    """
    shift, key = ["production_line", "shift"], ["production_line", "shift", "part_number"]
    measures = {"downtime": "downtime_min", "output": "quantity_produced"}
    middle = lambda c: F.percentile_approx(c, 0.5, 10000)
    r = runs(t, "lot_id", "production_date", *key, *measures.values())
    by_part = r.groupBy(*key).agg(F.count(F.lit(1)).alias("group_runs"), *[middle(c).alias(f"_part_{m}") for m, c in measures.items()])
    by_shift = r.groupBy(*shift).agg(*[middle(c).alias(f"_shift_{m}") for m, c in measures.items()])
    near = by_part.join(by_shift, shift).select(*key, "group_runs", *[
        ((F.col("group_runs") * F.coalesce(f"_part_{m}", f"_shift_{m}") + prior_runs * F.col(f"_shift_{m}")) / (F.col("group_runs") + prior_runs)).alias(f"{m}_centre")
        for m in measures])
    dev = r.join(near, key)
    spread = dev.groupBy(*shift).agg(*[middle(F.abs(F.col(c) - F.col(f"{m}_centre"))).alias(f"{m}_spread") for m, c in measures.items()])
    scored = dev.join(spread, shift)
    for m, c in measures.items():
        diff, wide = F.abs(F.col(c) - F.col(f"{m}_centre")), F.col(f"{m}_spread")
        scored = scored.withColumn(f"{m}_score", F.when(wide > 0, 0.6745 * diff / wide).when(diff > 0, float("inf")).otherwise(0.0))
    flagged = scored.where((F.col("downtime_score") > threshold) | (F.col("output_score") > threshold))
    return flagged.select(
        "production_id", "lot_id", "production_date", *key, "group_runs",
        "downtime_min", "downtime_centre", "downtime_spread", F.round("downtime_score", 2).alias("downtime_score"),
        "quantity_produced", "output_centre", "output_spread", F.round("output_score", 2).alias("output_score"),
        (F.col("downtime_score") > threshold).alias("unusual_downtime"),
        (F.col("output_score") > threshold).alias("unusual_output"),
    )


def weekly_output_by_line(t: Tables) -> DataFrame:
    """Units produced per line and calendar week (weeks start on Monday)."""
    return (
        runs(t, "production_line", "production_date", "quantity_produced")
        .groupBy("production_line", F.date_trunc("week", "production_date").cast("date").alias("week_start"))
        .agg(F.sum("quantity_produced").alias("units_produced"), F.count(F.lit(1)).alias("runs"))
    )


def output_forecast_by_line(t: Tables, horizon_weeks: int = 4, half_life: float = 13.0) -> DataFrame:
    """Forecast weekly units produced per line for the next ``horizon_weeks`` weeks.

    A trend line is fitted to all of a line's weeks since its first run (weeks without
    runs count as 0), a week weighing half as much for each ``half_life`` weeks of age.
    The forecast is the average of that trend and the weighted mean, which holds up
    better than either alone when output is mostly flat with drifts. The latest week of
    the whole table is taken as incomplete: it is the first one forecast, for every line.
    """
    weekly = weekly_output_by_line(t).where("week_start IS NOT NULL")
    now = weekly.agg(F.max("week_start")).first()[0]
    open_week = F.lit(now).cast("date")
    grid = weekly.groupBy("production_line").agg(F.min("week_start").alias("first_week")).where(F.col("first_week") < open_week)
    grid = grid.select("production_line", F.explode(F.sequence("first_week", F.date_sub(open_week, 7), F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    x = (F.datediff("week_start", open_week) / 7).alias("x")
    series = grid.join(weekly, ["production_line", "week_start"], "left").select(
        "production_line", x, F.coalesce("units_produced", F.lit(0)).cast(DoubleType()).alias("y"), F.pow(F.lit(0.5), -x / half_life).alias("w"))
    sums = {"w": F.col("w"), "wx": F.expr("w * x"), "wy": F.expr("w * y"), "wxx": F.expr("w * x * x"), "wxy": F.expr("w * x * y")}
    fit = series.groupBy("production_line").agg(F.count(F.lit(1)).alias("weeks_fitted"), *[F.sum(c).alias(f"_{n}") for n, c in sums.items()])
    fit = fit.select(
        "production_line", "weeks_fitted", (F.col("_wy") / F.col("_w")).alias("weighted_mean"), (F.col("_wx") / F.col("_w")).alias("_middle"),
        F.when(F.col("weeks_fitted") > 2, F.expr("(_w * _wxy - _wx * _wy) / (_w * _wxx - _wx * _wx)")).otherwise(0.0).alias("slope"))
    ahead = fit.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(horizon_weeks - 1))))
    trend = F.col("weighted_mean") + F.col("slope") * (F.col("step") - F.col("_middle"))
    return ahead.select(
        "production_line", F.date_add(open_week, F.col("step") * 7).alias("week_start"), (F.col("step") + 1).alias("weeks_ahead"),
        F.greatest((trend + F.col("weighted_mean")) / 2, F.lit(0.0)).alias("forecast_units"), "weighted_mean", "slope", "weeks_fitted")


def shipment_inspection_status(t: Tables) -> DataFrame:
    """Every shipment with the last inspection of its lot on or before the ship date.

    Shows goods that left uninspected, with an open issue, or before an issue was found
    (``flagged_later``). Among inspections of one date the highest id counts; undated
    ones never do. Inspections and ship dates are first reduced to one row per lot and
    date, so a lot with very many shipments is a short list of dates to search.
    """
    columns = ["inspection_id", "inspection_date", "inspection_result", "issue_flag"]
    checked = inspections(t, "lot_id", *columns).where("lot_id IS NOT NULL AND inspection_date IS NOT NULL")
    by_date = checked.groupBy("lot_id", F.col("inspection_date").alias("ship_date")).agg(
        F.max_by(F.struct(*columns), "inspection_id").alias("last"),
        F.max(F.when(F.col("issue_flag"), F.col("inspection_date"))).alias("flagged"),
    )
    sent = shipments(t, "lot_id", "ship_date", "shipment_status", "customer", "qty_shipped")
    dates = sent.select("lot_id", "ship_date").where("lot_id IS NOT NULL AND ship_date IS NOT NULL").distinct()
    per_lot = Window.partitionBy("lot_id")
    so_far = per_lot.orderBy("ship_date").rowsBetween(Window.unboundedPreceding, 0)
    found = dates.join(by_date, ["lot_id", "ship_date"], "full").select(
        "lot_id", "ship_date",
        F.last("last", ignorenulls=True).over(so_far).alias("last"),
        (F.max("flagged").over(per_lot) > F.col("ship_date")).alias("later"),
    )
    return sent.join(found, ["lot_id", "ship_date"], "left").select(
        "shipping_id", "lot_id", "ship_date", "shipment_status", "customer", "qty_shipped",
        *[F.col(f"last.{c}").alias(c) for c in columns],
        F.coalesce("later", F.lit(False)).alias("flagged_later"),
    )


def lot_cycle_times(t: Tables) -> DataFrame:
    """Days from each lot's opening to its first run, first inspection and first shipment.

    The three record tables are reduced to (lot, function, date) and combined in one
    aggregation, so each lot's first dates come from a single shuffle of three narrow
    columns. NULL where a function has no dated record for the lot.
    """
    dated = (
        t.production.select("lot_id", F.lit("p").alias("kind"), F.col("production_date").alias("d"))
        .unionByName(t.inspection.select("lot_id", F.lit("i").alias("kind"), F.col("inspection_date").alias("d")))
        .unionByName(t.shipping.select("lot_id", F.lit("s").alias("kind"), F.col("ship_date").alias("d")))
        .where(F.col("lot_id").isNotNull())
    )
    firsts = dated.groupBy("lot_id").agg(
        F.min(F.when(F.col("kind") == "p", F.col("d"))).alias("first_run_date"),
        F.min(F.when(F.col("kind") == "i", F.col("d"))).alias("first_inspection_date"),
        F.min(F.when(F.col("kind") == "s", F.col("d"))).alias("first_ship_date"),
    )
    j = t.lots.select("lot_id", "lot_code", "start_date").join(firsts, "lot_id", "left")
    return j.select(
        "lot_id", "lot_code", "start_date", "first_run_date", "first_inspection_date", "first_ship_date",
        F.datediff("first_run_date", "start_date").alias("days_to_first_run"),
        F.datediff("first_inspection_date", "start_date").alias("days_to_first_inspection"),
        F.datediff("first_ship_date", "start_date").alias("days_to_first_ship"),
    )


def _utc_date(c: str) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col(c).cast("timestamp_ntz")))


def late_record_arrivals(t: Tables, late_days: int = 20) -> DataFrame:
    """Records created more than ``late_days`` after their business date, per function and month.

    Reports over a period are only final once late records have arrived; this sizes
    how many arrive late and how late, per function and business month. The day a
    record was created is taken in UTC.
    """
    def shaped(df: DataFrame, kind: str, id_col: str, date_col: str) -> DataFrame:
        return distinct_records(df, id_col, [date_col, "created_at"]).select(
            F.lit(kind).alias("function"),
            F.trunc(date_col, "month").alias("month"),
            F.datediff(_utc_date("created_at"), F.col(date_col)).alias("days_late"),
        )

    records = (
        shaped(t.production, "production", "production_id", "production_date")
        .unionByName(shaped(t.inspection, "inspection", "inspection_id", "inspection_date"))
        .unionByName(shaped(t.shipping, "shipping", "shipping_id", "ship_date"))
        .where(F.col("month").isNotNull())
    )
    late = F.col("days_late") > late_days
    return (
        records.groupBy("function", "month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(late).alias("late_records"),
            F.max(F.when(late, F.col("days_late"))).alias("max_days_late"),
        )
        .withColumn("late_pct", percent("late_records", "records"))
    )


def changes_since_last_meeting(t: Tables, since: datetime, until: datetime) -> DataFrame:
    """What arrived per lot from ``since`` to just before ``until``, and how completeness moved.

    A lot or record arrived when it was created. Backdated records carry a business date
    before the day of ``since`` (UTC). The three record tables are brought to one shape, so
    counts and the presence of data at both times come from one aggregation per lot.
    """
    start, end = (F.lit(at).cast("timestamp") for at in (since, until))
    new = (F.col("created_at") >= start) & (F.col("created_at") < end)

    def shape(records: DataFrame, kind: str, day: str, units: Column, flagged: Column) -> DataFrame:
        return records.where(F.col("lot_id").isNotNull() & (F.col("created_at") < end)).select(
            "lot_id", "created_at", F.lit(kind).alias("kind"), F.col(day).alias("day"), units.cast("long").alias("units"), flagged.alias("flagged"))

    no, none = F.lit(False), F.lit(None)
    records = (
        shape(runs(t, "lot_id", "created_at", "production_date", "quantity_produced"), "p", "production_date", F.col("quantity_produced"), no)
        .unionByName(shape(inspections(t, "lot_id", "created_at", "inspection_date", "issue_flag"), "i", "inspection_date", none, F.col("issue_flag")))
        .unionByName(shape(shipments(t, "lot_id", "created_at", "ship_date", "qty_shipped"), "s", "ship_date", F.col("qty_shipped"), no))
    )
    count = lambda kind, name: F.count_if(new & (F.col("kind") == kind)).alias(name)
    units = lambda kind, name: F.coalesce(F.sum(F.when(new & (F.col("kind") == kind), F.col("units"))), F.lit(0)).alias(name)
    had = lambda kind: F.bool_or((F.col("kind") == kind) & (F.col("created_at") < start)).alias(f"had_{kind}")
    has = lambda kind: F.bool_or(F.col("kind") == kind).alias(f"has_{kind}")
    by_lot = records.groupBy("lot_id").agg(
        count("p", "new_runs"), units("p", "new_units"), count("i", "new_inspections"), F.count_if(new & F.col("flagged")).alias("new_flagged_inspections"),
        count("s", "new_shipments"), units("s", "new_qty_shipped"), F.count_if(new & (F.col("day") < F.lit(since.astimezone(timezone.utc).date()))).alias("backdated_records"),
        F.count_if(new).alias("_new"), *[had(k) for k in "pis"], *[has(k) for k in "pis"])
    flag = lambda c: F.coalesce(c, F.lit(False)).alias(c)
    counts = ["new_runs", "new_units", "new_inspections", "new_flagged_inspections", "new_shipments", "new_qty_shipped", "backdated_records"]
    rows = t.lots.select("lot_id", "lot_code", new.alias("new_lot")).join(by_lot, "lot_id", "left").where(F.col("new_lot") | (F.col("_new") > 0))
    rows = rows.select("lot_id", "lot_code", "new_lot", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], *[flag(f"{w}_{k}") for w in ("had", "has") for k in "pis"])
    return rows.select(
        "lot_id", "lot_code", "new_lot", *counts,
        completeness_score("had_p", "had_i", "had_s").alias("score_before"), completeness_score("has_p", "has_i", "has_s").alias("score_after"))


def cross_check_lots(t: Tables) -> DataFrame:
    """Conflicts between a lot's production, inspection and shipping records and its own dates.

    ``excess`` says by how many days or units. A conflict needs both of its sides: missing
    dates and functions without records are gaps in the data and no contradictions.
    """
    made = runs(t, "lot_id", "production_date", "quantity_produced").groupBy("lot_id").agg(
        F.min("production_date").alias("first_made"), F.max("production_date").alias("last_made"), F.sum("quantity_produced").alias("made"))
    checked = t.inspection.groupBy("lot_id").agg(F.min("inspection_date").alias("first_checked"))
    out = shipments(t, "lot_id", "shipment_status", "ship_date", "qty_shipped").where(F.col("shipment_status").isin(OUT_STATUSES))
    out = out.groupBy("lot_id").agg(F.min("ship_date").alias("first_out"), F.sum("qty_shipped").alias("out"))
    lots = t.lots.select("lot_id", "lot_code", "start_date", "end_date")
    for side in (made, checked, out):
        lots = lots.join(side, "lot_id", "left")
    excess = {
        "produced before opening": F.date_diff("start_date", "first_made"),
        "produced after closing": F.date_diff("last_made", "end_date"),
        "inspected before production": F.date_diff("first_made", "first_checked"),
        "shipped before production": F.date_diff("first_made", "first_out"),
        "shipped more than produced": F.col("out") - F.col("made"),
    }
    conflicts = F.array(*[F.struct(F.lit(name).alias("conflict"), by.cast("long").alias("excess")) for name, by in excess.items()])
    return lots.select("lot_id", "lot_code", F.explode(F.filter(conflicts, lambda c: c["excess"] > 0)).alias("c")).select("lot_id", "lot_code", "c.*")
