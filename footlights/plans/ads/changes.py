"""Change tracking that keeps a daily per-ad table in sync as ads are moved, retagged or deleted.

Two state tables store each ad's last applied digest and the months in which it has metrics. A
changed ad triggers a rebuild of only those months, and a new ad triggers no historical rebuild.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footlights.clock import DateRange
from footlights.operators.frames import collect_distinct_dates
from footlights.operators.versions import diff_snapshots
from footlights.session import checkpoint_frame
from footlights.warehouse import DELETED, Table, Warehouse, by_hash


@contextmanager
def following_ads(
    warehouse: Warehouse, table: Table, ads: DataFrame, entries: DataFrame
) -> Iterator[list[date]]:
    """Yield the dates of `table` that the caller must rebuild for new `entries` and changed `ads`.

    `ads` contains ad_id and every ad attribute that the table uses. The digests of changed ads are
    null until the `with` block completes, so after an interrupted run those ads are reprocessed even
    if their changes have since been reverted.
    """
    partitioning, key = by_hash("ad_id"), ("ad_id",)
    digests_table = Table(
        f"{table.name}_ads",
        "ad_id bigint, digest bigint",
        partitioning,
        key,
        revised=True,
    )
    months_table = Table(
        f"{table.name}_months",
        "ad_id bigint, month date",
        partitioning,
        (*key, "month"),
    )

    digests = ads.select("ad_id", F.xxhash64(F.to_json(F.struct("*"))).alias("digest"))
    changed_ads = checkpoint_frame(
        diff_snapshots(warehouse.read(digests_table), digests, key, DELETED)
    )
    rebuild_dates = set(collect_distinct_dates(entries, "stat_date"))
    has_entries = bool(rebuild_dates)
    has_changes = not changed_ads.isEmpty()
    if has_changes:
        warehouse.upsert(
            digests_table,
            changed_ads.selectExpr("ad_id", "NULL AS digest"),
            unique=True,
        )
        for month in collect_distinct_dates(
            warehouse.read(months_table).join(changed_ads, "ad_id", "semi"), "month"
        ):
            rebuild_dates.update(DateRange.month_of(month))
    if has_entries:
        warehouse.append_new(
            months_table, entries.withColumn("month", F.trunc("stat_date", "month"))
        )
    yield sorted(rebuild_dates)
    if has_changes:
        warehouse.upsert(digests_table, changed_ads, unique=True)
