import csv
from dataclasses import replace
from decimal import Decimal
from pathlib import Path

from footlights.plans.ads.export import AD_STAGING, social_ads_export
from footlights.plans.ads.search import search_ads_ingest
from footlights.plans.ads.social import SOCIAL_ADS, social_ads_ingest
from tests.inputs import (
    ad,
    ad_fetch,
    at,
    jan,
    append_landing_rows,
    report_file,
    overwrite_snapshots,
)
from tests.support import get_last_run, stopping_at, collect_sorted_tuples


def read_exported_csvs(output):
    files = sorted(Path(output, "exports").rglob("*.csv"))
    return [
        list(csv.reader(file.read_text(encoding="utf-8").splitlines(True)))
        for file in files
    ]


def test_social_ads_ingest_extracts_utm_tags_and_upserts_later_fetches(
    spark, inputs, output
):
    link = "https://example.test/?utm_source=net&utm_content=ask_14_02"
    fetch = ad_fetch(
        1, 5, {"2026-01-17": "1", "2026-01-18": "123.45", "2026-01": "9", None: "9"}
    )
    append_landing_rows(inputs, ad_objects=[ad(5, link_url=link)], ad_stats=[fetch])
    facts_df = social_ads_ingest(spark, inputs, output, date_from=jan(18))
    columns = ("stat_date", "campaign_id", "spend", "utm_source", "utm_city")
    assert collect_sorted_tuples(facts_df, *columns) == [
        (jan(18), 900, Decimal("123.45"), "net", "ask")
    ]
    assert get_last_run(spark, output)["dropped_entries"] == 2
    append_landing_rows(inputs, ad_stats=[ad_fetch(2, 5, {"2026-01-18": "7"})])
    assert collect_sorted_tuples(social_ads_ingest(spark, inputs, output), "spend") == [
        (1,),
        (7,),
    ]


def test_date_range_without_entries_loads_no_rows(spark, inputs, output):
    append_landing_rows(
        inputs, ad_stats=[ad_fetch(1, 5, {"2026-01-18": "1", None: "1"})]
    )
    assert social_ads_ingest(spark, inputs, output, date_to=jan(1)).isEmpty()
    assert get_last_run(spark, output)["dropped_entries"] == 1


def test_dry_run_export_writes_only_csv_and_round_trips(spark, inputs, output):
    name = ' Аск, "центр"\nюг '
    append_landing_rows(
        inputs,
        ad_objects=[ad(5, name=name)],
        ad_stats=[ad_fetch(1, 5, {"2026-01-18": "0.29"})],
    )
    row = social_ads_export(spark, inputs, output, dry_run=True).first()
    assert (row.ad_name, row.spend_minor) == (name, 29)
    assert read_exported_csvs(output) == [
        [AD_STAGING.schema.names, list(map(str, row))]
    ]
    assert [folder.name for folder in Path(output).iterdir()] == ["exports"]


def test_empty_export_includes_header(spark, inputs, output):
    social_ads_export(spark, inputs, output)
    assert read_exported_csvs(output) == [[AD_STAGING.schema.names]]


def test_search_ads_ingest_maps_columns_by_each_file_header(spark, inputs, output):
    first_report = "Date\tAdId\tCost\n2026-01-17\t1\t5\n18.01.2026\t1\t6\n2026-01-18\t--\t7\nTotal: 3\n"
    second_report = "Cost\tDate\tAdId\tExtra\n8\t2026-01-18\t1\tx\n9\t2026-01-19\t1\tx"
    append_landing_rows(
        inputs,
        report_files=[
            report_file(n, "search_ads", body)
            for n, body in enumerate([first_report, second_report])
        ],
    )
    facts_df = search_ads_ingest(spark, inputs, output, date_to=jan(18))
    assert collect_sorted_tuples(facts_df, "stat_date", "clicks", "spend") == [
        (jan(17), 0, 5),
        (jan(18), 0, 8),
    ]
    assert get_last_run(spark, output)["dropped_lines"] == 2


def test_ad_metadata_changes_propagate_to_dates_not_refetched(spark, inputs, output):
    def update_ad_and_ingest(campaign_id, utm_term, **options):
        overwrite_snapshots(
            inputs,
            ad_objects=[
                ad(5, campaign_id=campaign_id, link_url=f"/?utm_term={utm_term}")
            ],
        )
        facts_df = social_ads_ingest(spark, inputs, output, **options)
        return collect_sorted_tuples(facts_df, "stat_date", "campaign_id", "utm_term")

    append_landing_rows(
        inputs, ad_stats=[ad_fetch(1, 5, {"2026-01-14": "1"}, fetched_at=at(15))]
    )
    update_ad_and_ingest(900, "old")
    append_landing_rows(inputs, ad_stats=[ad_fetch(2, 5, {"2026-01-19": "2"})])
    assert update_ad_and_ingest(901, "new", since=at(20, 0)) == [
        (jan(14), 901, "new"),
        (jan(19), 901, "new"),
    ]
    # The run fails after writing another change to the fact table, and then the ad is reverted.
    with stopping_at(replace(SOCIAL_ADS, name=f"{SOCIAL_ADS.name}_ads"), write_no=2):
        update_ad_and_ingest(902, "brief", since=at(21))
    assert update_ad_and_ingest(901, "new", since=at(21)) == [
        (jan(14), 901, "new"),
        (jan(19), 901, "new"),
    ]
