"""Tests for price loading. All input documents are synthetic, and some are deliberately malformed."""

import csv
import hashlib
import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from fleetledger.operators.pricing import deduplicate_ticks
from fleetledger.plans import prices, prices_sql
from fleetledger.sources.lake import Lake
from tests.clusters import SETTINGS, make_quote
from tests.support import (
    SimulatedJobFailure,
    assert_matches_sql,
    assert_rows,
    parse_utc,
    landed,
    read_rows,
    rows_of,
    fail_before_publishing,
    write_loose_delivery,
    write_lake,
)


def read_problems(spark, output_dir, table: str) -> set[tuple]:
    return {
        (row.source_file, row.position, row.problem)
        for row in Lake(spark, str(output_dir)).read(f"{table}_problems").collect()
    }


def price_list(*products: tuple) -> str:
    entries = [
        {
            "instance_type": "a.big",
            "gpus": gpus,
            "terms": [
                {"market": "reserved", "effective": effective_at, "usd_per_hour": usd}
            ],
        }
        for gpus, effective_at, usd in products
    ]
    return json.dumps(
        {"note": {"ignored": [1]}, "region": "home-1", "products": entries}, indent=1
    )


def test_price_lists_load_valid_terms_and_report_errors(spark, tmp_path):
    day = "2024-03-06T00:00:00Z"
    valid_json = price_list((8, day, "4.0"), (8, day, "4.0"))
    files = [
        landed("good.json", "price_list", valid_json),
        landed(
            "odd.json",
            "price_list",
            price_list(
                (0, day, "1"), (2, "2024-02-30T00:00:00Z", "1"), (2, day, "NaN")
            ),
        ),
        landed("cut.json", "price_list", valid_json[:-1]),
        landed("tail.json", "price_list", valid_json + " and more"),
        landed("quotes.json", "price_list", valid_json.replace('"', "'")),
        landed("altered.json", "price_list", valid_json + " ", digest_of=valid_json),
    ]
    expected_row = (
        "a.big",
        "reserved",
        "home-1",
        parse_utc("2024-03-06"),
        0.5,
        "good.json",
        parse_utc("2024-03-07"),
    )
    output_dir = tmp_path / "out"
    for input_dir in (
        write_lake(tmp_path / "packed", landed_files=files),
        write_loose_delivery(tmp_path / "loose", files),
    ):
        assert_rows(
            prices.load_price_lists(spark, input_dir, str(output_dir)),
            [expected_row, expected_row],
        )
        assert read_problems(spark, output_dir, "list_prices") == {
            ("odd.json", 1, "no_valid_usd_per_gpu_hour"),
            ("odd.json", 2, "no_valid_effective_at"),
            ("odd.json", 3, "no_valid_usd_per_gpu_hour"),
            *[
                (name, None, "not_json")
                for name in ("cut.json", "tail.json", "quotes.json")
            ],
            ("altered.json", None, "mismatch"),
        }
    redelivery_dir = write_lake(
        tmp_path / "later",
        landed_files=[landed("good.json", "price_list", valid_json, "2024-03-08")],
    )
    assert prices.load_price_lists(spark, redelivery_dir, str(output_dir)).count() == 4


def test_rate_cards_normalize_only_whitespace_case_and_thousands_separators(
    spark, tmp_path
):
    lines = [
        "instance_type,market,region,effective,gpus,krw_per_hour",
        ' 가속-A , RESERVED ,Home-1, 2024-02-29 ,2, "3,000" ',
        "",
        "a,spot,r,2024-02-30,1,10",
        "a,spot,r,2024-3-1,1,10",
        "a,spot,r,2024-03-01,1,3,000",
        "a,spot, ,2024-03-01,1,10",
        "a,spot,r,2024-03-01,0,10",
    ]
    input_dir = write_lake(
        tmp_path,
        landed_files=[landed("c", "rate_card", "\r\n".join(lines))],
        cost_settings=SETTINGS,
    )
    expected = [
        (
            "가속-A",
            "reserved",
            "Home-1",
            parse_utc("2024-02-29"),
            1_500.0,
            1.5,
            "c",
            parse_utc("2024-03-07"),
        )
    ]
    assert_rows(prices.load_rate_cards(spark, input_dir, f"{tmp_path}/out"), expected)
    assert read_problems(spark, tmp_path / "out", "rate_card_prices") == {
        ("c", 4, "no_valid_effective_at"),
        ("c", 5, "no_valid_effective_at"),
        ("c", 6, "wrong_field_count"),
        ("c", 7, "empty_field"),
        ("c", 8, "no_valid_krw_per_gpu_hour"),
    }


def test_sample_rate_cards_match_python_csv_reader(spark, large_sample):
    expected = []
    for file in read_rows(large_sample, "landed_files"):
        body = file["body"] or ""
        if (
            file["feed"] != "rate_card"
            or hashlib.sha256(body.encode()).hexdigest() != file["listed_sha256"]
        ):
            continue
        for record in csv.reader(body.splitlines()[1:]):
            try:
                instance_type, market, region, day, gpus, krw = fields = [
                    field.strip(" ") for field in record
                ]
                effective_at, rate = parse_utc(str(date.fromisoformat(day))), float(
                    krw.replace(",", "")
                ) / float(gpus)
            except (ValueError, ZeroDivisionError):
                continue
            if all(fields) and rate > 0:
                lineage = (file["file_name"], file["collected_at"])
                expected.append(
                    (
                        instance_type,
                        market.lower(),
                        region,
                        effective_at,
                        rate,
                        rate / 1_250,
                        *lineage,
                    )
                )
    assert expected
    assert_rows(prices.load_rate_cards(spark, large_sample, usd_krw=1_250), expected)


def make_spot_extract(file_name: str, collected_at: str, **price_by_day: str) -> dict:
    ticks = [
        dict(
            instance_type="a",
            region="home-1",
            effective=f"2024-01-0{day[-1]}T00:00:00Z",
            usd_per_gpu_hour=price,
        )
        for day, price in price_by_day.items()
    ]
    return landed(
        file_name,
        "spot_history",
        "\n".join([*map(json.dumps, ticks), '{"instance_type": "a"']),
        collected_at,
    )


def test_spot_history_upsert_preserves_ticks_and_ignores_stale_updates(
    spark, tmp_path, monkeypatch
):
    existing_quotes = [
        make_quote("a", 1.0, "spot", f"2024-01-0{day}", "2024-02-01")
        for day in (1, 2, 3)
    ]
    first_dir = write_lake(
        tmp_path / "1",
        price_quotes=existing_quotes,
        landed_files=[make_spot_extract("new", "2024-03-01", day2="0.5", day4="4")],
    )
    second_dir = write_loose_delivery(
        tmp_path / "2",
        [
            make_spot_extract(
                "old", "2024-02-01", day2="9", day3="3", day5="5", day6="-1"
            )
        ],
    )
    output_dir = str(tmp_path / "out")

    def merge_and_get_prices(input_dir: str) -> list[float]:
        return [
            row.usd_per_gpu_hour
            for row in prices.merge_spot_history(spark, input_dir, output_dir)
            .orderBy("effective_at")
            .collect()
        ]

    assert merge_and_get_prices(first_dir) == [1, 0.5, 1, 4]
    with monkeypatch.context() as patch, pytest.raises(SimulatedJobFailure):
        fail_before_publishing(patch, "spot_history")
        merge_and_get_prices(second_dir)
    assert Lake(spark, output_dir).read("spot_history").count() == 4
    assert merge_and_get_prices(second_dir) == [1, 0.5, 3, 4, 5]
    assert read_problems(spark, output_dir, "spot_history") == {
        ("old", 4, "no_valid_usd_per_gpu_hour"),
        ("old", 5, "not_json"),
    }
    assert merge_and_get_prices(first_dir) == [1, 0.5, 3, 4, 5]


def test_refresh_publishes_deduplicated_quotes_from_all_feeds(spark, sample, tmp_path):
    tables = {
        name: read_rows(sample, name)
        for name in ("landed_files", "price_quotes", "cost_settings")
    }
    lake_dir = write_lake(tmp_path, **tables)
    quotes_df = prices.refresh_price_quotes(spark, lake_dir, out=lake_dir)
    assert (
        quotes_df.count()
        == quotes_df.distinct().count()
        == prices.refresh_price_quotes(spark, lake_dir, lake_dir).count()
    )
    assert Lake(spark, lake_dir).quotes.count() == quotes_df.count()

    existing_df = Lake(spark, sample).quotes
    for feed, load_feed in [
        ("price_list", prices.load_price_lists),
        ("rate_card", prices.load_rate_cards),
    ]:
        loaded_df = (
            load_feed(spark, sample)
            .withColumn("source_name", F.lit(feed))
            .select(*quotes_df.columns)
        )
        feed_filter = F.col("source_name") == feed
        assert_rows(
            quotes_df.filter(feed_filter),
            rows_of(existing_df.filter(feed_filter).union(loaded_df).distinct()),
        )
    ticks_df = deduplicate_ticks(
        quotes_df.filter("market = 'spot'"), ["instance_type", "cloud_region"]
    )
    assert_matches_sql(ticks_df, sample, prices_sql.MERGE_SPOT_HISTORY)
