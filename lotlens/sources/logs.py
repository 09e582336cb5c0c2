"""Raw spreadsheet exports: reading, conforming, lot-code resolution and repeats.

The production and shipping exports arrive with every value as text, lot codes typed
by hand, several date and number spellings and repeated pasted rows. These jobs turn
each row into typed record columns and list, per row, the source columns that could
not be read (``problems``), instead of silently turning them into NULL.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
import re
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lotlens.functions import labels as L
from lotlens.functions import parsing as P
from lotlens.sources import schemas
from lotlens.sources.tables import customer_labels

PRODUCTION_LOG_COLUMNS = [f.name for f in schemas.PRODUCTION_LOG.fields]
SHIPPING_LOG_COLUMNS = [f.name for f in schemas.SHIPPING_LOG.fields]
LOCATION = ["source_file", "source_row"]


# Spreadsheet headers that do not reduce to the column name by lower-casing and joining
# words with underscores.
HEADER_NAMES = {
    "Lot ID": "lot_id",
    "Lot": "lot_id",
    "Lot Code": "lot_id",
    "Production Date": "date",
    "Line": "production_line",
    "Part": "part_number",
    "Part #": "part_number",
    "Planned": "units_planned",
    "Units Planned": "units_planned",
    "Units Actual": "units_actual",
    "Downtime (min)": "downtime_min",
    "Line Issue?": "line_issue",
    "Issue": "primary_issue",
    "Primary Issue": "primary_issue",
    "Notes": "supervisor_notes",
    "BOL #": "bol_number",
    "BOL": "bol_number",
    "PRO #": "tracking_pro",
    "Tracking PRO": "tracking_pro",
    "Qty": "qty_shipped",
    "Qty Shipped": "qty_shipped",
    "Status": "shipment_status",
    "SO #": "sales_order",
    "Sales Order": "sales_order",
    "Hold Reason": "hold_reason",
}


def column_name(header: str, names: dict[str, str] | None = None) -> str:
    """Column a spreadsheet header feeds: from ``names`` (default ``HEADER_NAMES``),
    else the header lower-cased with each run of other characters turned into '_'."""
    mapping = HEADER_NAMES if names is None else names
    if header.strip() in mapping:
        return mapping[header.strip()]
    return re.sub(r"[^a-z0-9]+", "_", header.strip().lower()).strip("_")


def _header_layouts(spark: SparkSession, path: str) -> list[list[str]]:
    """The CSV files under ``path``, grouped by their header line."""
    place = F.struct("_metadata.file_block_start", F.monotonically_increasing_id())
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    headers = lines.where(F.trim("value") != "").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    found = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).orderBy("files").collect()
    return [[unquote(f) for f in r.files] for r in found]


def read_csv_export(spark: SparkSession, path: str, kind: str, names: dict[str, str] | None = None) -> DataFrame:
    """Read CSV exports as text, map their headers to columns, and locate every row.

    Files may differ in their columns and column order: those with the same header line
    are read together, with an explicit all-text schema in their column order, so no
    value is ever inferred. ``source_file`` is the file name and ``source_row`` the
    row's line in the spreadsheet (the header is line 1), numbered within each file:
    multi-line CSV files are read whole by one task each, so the numbering never
    crosses tasks. Columns the export lacks are NULL; files without any line give no rows.
    """
    schema = schemas.PRODUCTION_LOG if kind == "production" else schemas.SHIPPING_LOG
    exports = spark.createDataFrame([], schema)
    for files in _header_layouts(spark, path):
        exports = exports.unionByName(_read_layout(spark, files, schema, names))
    return exports


def _read_layout(spark: SparkSession, files: list[str], schema: StructType, names: dict[str, str] | None) -> DataFrame:
    """Rows of CSV files that share one header line."""
    headers = spark.read.options(header=True, multiLine=True, escape='"').csv(files[0]).columns
    text = StructType([StructField(h, StringType()) for h in headers])
    raw = spark.read.schema(text).options(header=True, multiLine=True, escape='"').csv(files)
    renamed = raw.select(*[F.col(f"`{h}`").alias(column_name(h, names)) for h in headers])
    located = renamed.withColumn("source_file", F.regexp_extract(F.input_file_name(), r"([^/]+)$", 1)).withColumn(
        "_order", F.monotonically_increasing_id()
    )
    located = located.withColumn(
        "source_row", (F.row_number().over(Window.partitionBy("source_file").orderBy("_order")) + 1).cast("int")
    )
    return located.select(
        *[
            (F.col(f.name) if f.name in located.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_log(
    spark: SparkSession, path: str, kind: str, file_format: str | None = None, spread: bool = True
) -> DataFrame:
    """Read an export with its explicit all-text schema.

    ``file_format`` is "parquet" (a staged export table with its locations) or "csv"
    (spreadsheet exports, see :func:`read_csv_export`); by default a path ending in
    ``.csv`` is CSV.

    Conforming an export is CPU-bound text parsing. An export of a few files reads as
    fewer partitions than the cluster has cores, so with ``spread`` it is spread over
    the default parallelism first; exports of many files are left as read.
    """
    schema = schemas.PRODUCTION_LOG if kind == "production" else schemas.SHIPPING_LOG
    if file_format is None:
        file_format = "csv" if path.rstrip("/").endswith(".csv") else "parquet"
    if file_format == "csv":
        df = read_csv_export(spark, path, kind)
    else:
        df = spark.read.schema(schema).parquet(path)
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            df = df.repartition(cores)
    return df


def normalize_lot_codes(production_log: DataFrame, shipping_log: DataFrame) -> DataFrame:
    """One row per distinct typed lot string in either export, with its canonical code."""
    raw = (
        production_log.select(F.col("lot_id").alias("raw_code"))
        .unionByName(shipping_log.select(F.col("lot_id").alias("raw_code")))
        .where(F.col("raw_code").isNotNull())
        .distinct()
    )
    coded = raw.select("raw_code", P.normalize_lot_code(F.col("raw_code")).alias("lot_code"))
    return coded.withColumn("readable", F.col("lot_code").isNotNull())


def _problems(checks: list[tuple[str, Column]]) -> Column:
    """Sorted names of the failing source columns."""
    names = F.array(*[F.when(fails, F.lit(name)) for name, fails in sorted(checks)])
    return F.array_except(names, F.array(F.lit(None).cast("string")))


def _staged(log: DataFrame, columns: list[str]) -> DataFrame:
    """Trim the text columns once and split the lot code before parsing.

    Parsers refer to each value several times; computing the trimmed text and the
    code's parts in their own projection evaluates each regular expression once per
    row and keeps the parsing projection small enough for whole-stage code generation.
    """
    trimmed = log.select(
        *LOCATION,
        *[P.strip(F.col(c)).alias(c) for c in columns],
        F.upper(P.strip(F.col("lot_id"))).alias("_code_text"),
        *[c for c in log.columns if c not in LOCATION and c not in columns],
    )
    ymd, seq = P.lot_code_parts(F.col("_code_text"))
    return trimmed.withColumns({"_ymd": ymd, "_seq": seq})


def conform_production_log(log: DataFrame) -> DataFrame:
    """Typed production columns per export row, with the unreadable source columns."""
    log = _staged(log, [c for c in PRODUCTION_LOG_COLUMNS if c not in (*LOCATION, "supervisor_notes")])
    lot_code = P.lot_code_from_parts(F.col("_ymd"), F.col("_seq"))
    production_date = P.date_text(F.col("date"))
    line = P.label_text(F.col("production_line"), L.LINES)
    shift = P.label_text(F.col("shift"), L.SHIFTS)
    part = F.col("part_number")
    part_ok = F.coalesce((F.length(part) >= 1) & (F.length(part) <= 20), F.lit(False))
    planned = P.int_text(F.col("units_planned"))
    produced = P.int_text(F.col("units_actual"))
    downtime = P.minutes_text(F.col("downtime_min"))
    flag = P.yes_no_text(F.col("line_issue"))
    cause = P.label_text(F.col("primary_issue"), L.ISSUES)
    typed = log.select(
        "source_file",
        "source_row",
        lot_code.alias("lot_code"),
        production_date.alias("production_date"),
        line.alias("production_line"),
        shift.alias("shift"),
        F.when(part_ok, part).alias("part_number"),
        planned.alias("units_planned"),
        produced.alias("quantity_produced"),
        downtime.alias("downtime_min"),
        flag.alias("line_issue"),
        (~P.blank_text(F.col("primary_issue"))).alias("_cause_given"),
        cause.alias("_cause"),
        "supervisor_notes",
    )
    cause_fails = F.col("_cause_given") & (F.col("_cause").isNull() | (F.col("line_issue") == F.lit(False)))
    checks = [
        ("lot_id", F.col("lot_code").isNull()),
        ("date", F.col("production_date").isNull()),
        ("production_line", F.col("production_line").isNull()),
        ("shift", F.col("shift").isNull()),
        ("part_number", F.col("part_number").isNull()),
        ("units_planned", F.col("units_planned").isNull()),
        ("units_actual", F.col("quantity_produced").isNull()),
        ("downtime_min", F.col("downtime_min").isNull()),
        ("line_issue", F.col("line_issue").isNull()),
        ("primary_issue", F.coalesce(cause_fails, F.lit(False))),
    ]
    out = typed.select(
        "source_file", "source_row", "lot_code", "production_date", "production_line", "shift", "part_number",
        "units_planned", "quantity_produced", "downtime_min", "line_issue",
        F.when(F.col("_cause_given") & ~F.coalesce(cause_fails, F.lit(False)), F.col("_cause")).alias("primary_issue"),
        "supervisor_notes",
        _problems(checks).alias("problems"),
    )
    return out.withColumn("readable", F.size("problems") == 0)


def conform_shipping_log(log: DataFrame, customers: list[str] | None = None) -> DataFrame:
    """Typed shipping columns per export row, with the unreadable source columns.

    ``customers`` are the known customers; by default those of the export itself.
    """
    customers = customers or customer_labels(log, LOCATION)
    log = _staged(log, [c for c in SHIPPING_LOG_COLUMNS if c not in (*LOCATION, "shipping_notes")])
    sales_order, so_fails = P.optional_text(F.col("sales_order"), 20)
    bol, bol_fails = P.optional_text(F.col("bol_number"), 20)
    pro, pro_fails = P.optional_text(F.col("tracking_pro"), 50)
    reason, reason_long = P.optional_text(F.col("hold_reason"), 100)
    typed = log.select(
        "source_file",
        "source_row",
        P.lot_code_from_parts(F.col("_ymd"), F.col("_seq")).alias("lot_code"),
        P.date_text(F.col("ship_date")).alias("ship_date"),
        sales_order.alias("sales_order"),
        so_fails.alias("_so_fails"),
        P.label_text(F.col("customer"), customers, squeeze_space=True).alias("customer"),
        P.label_text(F.col("destination"), L.STATES, squeeze_space=True).alias("destination"),
        P.label_text(F.col("carrier"), L.CARRIERS, squeeze_space=True).alias("carrier"),
        (~P.blank_text(F.col("carrier"))).alias("_carrier_given"),
        bol.alias("bol_number"),
        bol_fails.alias("_bol_fails"),
        pro.alias("tracking_pro"),
        pro_fails.alias("_pro_fails"),
        F.when(P.blank_text(F.col("qty_shipped")), F.lit(0)).otherwise(P.int_text(F.col("qty_shipped"))).alias("qty_shipped"),
        P.label_text(F.col("shipment_status"), L.STATUSES, squeeze_space=True).alias("shipment_status"),
        reason.alias("_reason"),
        reason_long.alias("_reason_long"),
        "shipping_notes",
    )
    reason_fails = F.col("_reason_long") | ((F.col("shipment_status") == "On Hold") & F.col("_reason").isNull())
    reason_fails = F.coalesce(reason_fails, F.lit(False))
    checks = [
        ("lot_id", F.col("lot_code").isNull()),
        ("ship_date", F.col("ship_date").isNull()),
        ("customer", F.col("customer").isNull()),
        ("destination", F.col("destination").isNull()),
        ("shipment_status", F.col("shipment_status").isNull()),
        ("carrier", F.col("_carrier_given") & F.col("carrier").isNull()),
        ("sales_order", F.col("_so_fails")),
        ("bol_number", F.col("_bol_fails")),
        ("tracking_pro", F.col("_pro_fails")),
        ("qty_shipped", F.col("qty_shipped").isNull()),
        ("hold_reason", reason_fails),
    ]
    out = typed.select(
        "source_file", "source_row", "lot_code", "ship_date", "sales_order", "customer", "destination",
        "carrier", "bol_number", "tracking_pro", F.col("qty_shipped").cast("int").alias("qty_shipped"),
        "shipment_status",
        F.when(~reason_fails, F.col("_reason")).alias("hold_reason"),
        "shipping_notes",
        _problems(checks).alias("problems"),
    )
    return out.withColumn("readable", F.size("problems") == 0)


def code_owners(lots: DataFrame) -> DataFrame:
    """Per lot code: how many lots hold it, and the lot id when exactly one does."""
    return lots.groupBy("lot_code").agg(
        F.count(F.lit(1)).alias("lot_count"),
        F.min("lot_id").alias("_min_id"),
    ).select("lot_code", "lot_count", F.when(F.col("lot_count") == 1, F.col("_min_id")).alias("lot_id"))


def resolve_lot_ids(production_log: DataFrame, shipping_log: DataFrame, lots: DataFrame) -> DataFrame:
    """Registry lot id of every export row by its normalized code; no row dropped."""
    rows = production_log.select(F.lit("production").alias("log"), *LOCATION, "lot_id").unionByName(
        shipping_log.select(F.lit("shipping").alias("log"), *LOCATION, "lot_id")
    )
    coded = rows.select("log", *LOCATION, P.normalize_lot_code(F.col("lot_id")).alias("lot_code"))
    return coded.join(code_owners(lots), "lot_code", "left").select(
        "log", *LOCATION, "lot_code", F.coalesce("lot_count", F.lit(0)).alias("lot_count"), "lot_id"
    )


def derive_lots_from_production_log(production_log: DataFrame, lots: DataFrame) -> DataFrame:
    """Registry entries implied by an export: one per code, opened on its first run date."""
    conformed = conform_production_log(production_log).where(
        F.col("lot_code").isNotNull() & F.col("production_date").isNotNull()
    )
    known = lots.select("lot_code").distinct().withColumn("in_registry", F.lit(True))
    return (
        conformed.groupBy("lot_code")
        .agg(F.min("production_date").alias("start_date"), F.count(F.lit(1)).alias("log_rows"))
        .join(known, "lot_code", "left")
        .select("lot_code", "start_date", "log_rows", F.coalesce("in_registry", F.lit(False)).alias("in_registry"))
    )


def repeated_log_rows(production_log: DataFrame, shipping_log: DataFrame) -> DataFrame:
    """Groups of export rows with identical content, before loading.

    Content is every column except the location, compared exactly with NULL equal to
    NULL.
    """

    def groups(log: DataFrame, kind: str) -> DataFrame:
        content = [c for c in log.columns if c not in LOCATION]
        # Only rows that do repeat are gathered.
        repeated = log.groupBy(*content).agg(F.count("*").alias("_n")).where("_n > 1").select(*[F.col(c).alias(f"_{c}") for c in content])
        same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in content]
        log = log.join(repeated, reduce(and_, same), "left_semi")
        loc = F.struct("source_file", "source_row")
        return (
            log.groupBy(*content)
            .agg(
                F.count(F.lit(1)).alias("copies"),
                F.min(loc).alias("first"),
                F.sort_array(F.collect_list(loc)).alias("locs"),
            )
            .select(
                F.lit(kind).alias("log"),
                F.col("first.source_file").alias("first_file"),
                F.col("first.source_row").alias("first_row"),
                "copies",
                F.transform("locs", lambda x: F.concat(x["source_file"], F.lit("#"), x["source_row"].cast("string"))).alias("locations"),
            )
        )

    return groups(production_log, "production").unionByName(groups(shipping_log, "shipping"))
