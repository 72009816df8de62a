"""Offline ticketing load from folders of saved API responses, such as orders.json.

For each folder and file kind, the first match in FILE_NAMES is read. It must contain a JSON array,
either at the top level or under `data`. All records use the run time as `fetched_at`. Duplicate
orders and events resolve to the last item in the last folder, with folders sorted by name.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footlights.clock import DEFAULT_NOW
from footlights.functions.numbers import to_money
from footlights.functions.times import timestamp_ntz_lit
from footlights.operators.frames import constant_rows, union_by_name
from footlights.operators.joins import lookup
from footlights.operators.ranking import number_rows
from footlights.plans.raw import pages
from footlights.plans.ticketing.events import EVENTS, event_versions
from footlights.plans.ticketing.orders import SALES, validate_orders, current_sales
from footlights.plans.ticketing.staging import DAILY_FACTS, stage_sales
from footlights.session import checkpoint_frame, run_concurrently
from footlights.sources import folders, raw_pages
from footlights.sources.delimited import decode_text
from footlights.warehouse import Run, job_run

# Recognised file names for each kind of response, in priority order.
FILE_NAMES = {
    kind: (f"{kind}.json", f"{kind}_sample.json", f"{kind}_fixture.json")
    for kind in ("orders", "events")
}

_ENVELOPE_PATHS = ("$", "$.data")
# Number of low bits of `copy_id` that hold the item's index; the high bits hold the folder number.
_ITEM_BITS = 32


def load_offline_folders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    now: datetime = DEFAULT_NOW,
    more_folders: Sequence[str] = (),
    dry_run: bool = False,
) -> DataFrame:
    """Load sales, daily facts and events from folders of JSON files, and return a per-file report.

    A file is 'loaded', 'refused' (no JSON array), 'shadowed' by a higher-priority file, or
    'ignored'. A file kind that is absent from a folder is reported as 'missing'. A dry run writes
    nothing and returns the report for an initial load.
    """
    source_dirs = [input_dir, *more_folders]
    if dry_run:
        return preview_files(read_source_files(spark, source_dirs), now)
    with job_run("load_offline_folders", spark, output_dir, now) as run:
        return load_files(run, read_source_files(spark, source_dirs))


def read_source_files(spark: SparkSession, source_dirs: Sequence[str]) -> DataFrame:
    """List each `folder` and `file_name` (null if empty), with the `body` of recognised files."""
    source_dirs = sorted(
        {folders.qualify_path(spark, source_dir) for source_dir in source_dirs}
    )
    listing = [
        (path, name)
        for path in source_dirs
        for name in folders.list_dir(spark, path) or [None]
    ]
    files = constant_rows(spark, "folder string, file_name string", listing)
    known_names = ",".join(name for names in FILE_NAMES.values() for name in names)
    contents = spark.read.load(
        source_dirs, "binaryFile", pathGlobFilter=f"{{{known_names}}}"
    )
    bodies = contents.select("path", decode_text("content").alias("body"))
    return files.join(
        bodies, F.expr("path = concat(folder, '/', file_name)"), "left"
    ).drop("path")


def load_files(run: Run, files: DataFrame) -> DataFrame:
    """Load (folder, file_name, body) rows. Extra columns pass through to the returned report."""
    warehouse = run.warehouse
    manifest = _select_files(files)
    parsed = run.cache(_parse_files(files, manifest))
    orders = validate_orders(_extract_records(parsed, pages.ORDERS, run.now))
    events = event_versions(_extract_records(parsed, pages.EVENTS, run.now))
    load_sales = partial(stage_sales, warehouse, orders, DAILY_FACTS)
    run_concurrently(
        warehouse.spark, [load_sales, partial(warehouse.upsert, EVENTS, events)]
    )
    sales = warehouse.read(SALES, lineage=True).filter(
        F.col("fetched_at") == timestamp_ntz_lit(run.now)
    )
    report = checkpoint_frame(_build_load_report(manifest, parsed, sales))
    run.note(files=dict(report.groupBy("outcome").count().collect()))
    return report


def preview_files(files: DataFrame, now: datetime) -> DataFrame:
    """Return the report that `load_files` would produce for an empty warehouse."""
    manifest = _select_files(files)
    parsed = _parse_files(files, manifest)
    return _build_load_report(
        manifest, parsed, current_sales(_extract_records(parsed, pages.ORDERS, now))
    )


def _select_files(files: DataFrame) -> DataFrame:
    """Build a file manifest with `folder_no`, `kind` and `outcome` (null for files to be read)."""

    def pick_preferred_file(kind: str) -> Column:
        candidates = (
            F.when(F.bool_or(F.col("file_name") == n), n) for n in FILE_NAMES[kind]
        )
        return F.coalesce(*candidates).alias(kind)

    preferred_files = files.groupBy("folder").agg(*map(pick_preferred_file, FILE_NAMES))
    preferred_files, file_name = number_rows(
        preferred_files, ["folder"], "folder_no"
    ), F.col("file_name")
    kind = F.coalesce(
        *(F.when(file_name.isin(*names), kind) for kind, names in FILE_NAMES.items())
    )
    is_selected = F.coalesce(file_name.isin(*map(F.col, FILE_NAMES)), F.lit(False))
    outcome = F.when(kind.isNull(), "ignored").when(~is_selected, "shadowed")
    present = lookup(
        files.drop("body").filter(file_name.isNotNull()), preferred_files, "folder"
    )
    missing = (
        preferred_files.filter(F.isnull(kind_name)).withColumn(
            "file_name", F.lit(names[0])
        )
        for kind_name, names in FILE_NAMES.items()
    )
    present = present.withColumns({"kind": kind, "outcome": outcome})
    manifest = union_by_name(
        [present, union_by_name(missing).withColumn("outcome", F.lit("missing"))]
    )
    return manifest.drop(*FILE_NAMES)


def _parse_files(files: DataFrame, manifest: DataFrame) -> DataFrame:
    selected = manifest.filter("outcome IS NULL").select(
        "folder", "file_name", "folder_no", "kind"
    )
    bodies = files.join(selected, ["folder", "file_name"]).select(
        "folder_no", "kind", "body"
    )
    return raw_pages.with_items(bodies, _ENVELOPE_PATHS).drop("body")


def _extract_records(parsed: DataFrame, route: pages.Route, now: datetime) -> DataFrame:
    arrival_no = F.shiftleft("folder_no", _ITEM_BITS) + F.col("item_no")
    lineage = {
        "feed": F.col("kind"),
        "arrival_no": arrival_no,
        "fetched_at": timestamp_ntz_lit(now),
    }
    return route.table.as_read(
        route.rows(raw_pages.each_item(parsed).withColumns(lineage))
    )


def _build_load_report(
    manifest: DataFrame, parsed: DataFrame, sales: DataFrame
) -> DataFrame:
    """Report each file's outcome, item count, and the count and revenue of its current sales."""
    item_counts = parsed.withColumn("items", F.array_size("items").cast("bigint"))
    sales_by_file = sales.groupBy(
        F.shiftright("copy_id", _ITEM_BITS).alias("folder_no")
    )
    sales_totals = sales_by_file.agg(
        F.count("*").alias("sales"), F.sum("revenue").alias("revenue")
    )
    processed = (
        manifest.filter("outcome IS NULL")
        .join(item_counts, ["folder_no", "kind"])
        .join(
            sales_totals.withColumn("kind", F.lit("orders")),
            ["folder_no", "kind"],
            "left",
        )
        .withColumn("outcome", F.expr("if(items IS NULL, 'refused', 'loaded')"))
    )
    metrics = {name: F.zeroifnull(name) for name in ("items", "sales")}
    report = union_by_name([manifest.filter("outcome IS NOT NULL"), processed]).drop(
        "folder_no", "kind"
    )
    return report.withColumns(metrics | {"revenue": to_money(F.zeroifnull("revenue"))})
