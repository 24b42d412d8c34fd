"""Money supply, news topics, suggestions, money flows by board and the direction classifier."""

import math
from datetime import date, datetime

from pyspark.sql import functions as F

from panelspark.plans import flows
from panelspark.plans.inputs import clean_bars, master
from panelspark.sources.tables import raw_schema


def test_growth_spread_reads_both_month_forms(spark, tmp_path):
    rows = [("2025年08月份", "10.5", " 8.0 "), ("2025年08月份", "10.5", " 8.0 "), ("2025-07", "-", "7.0"), (None, "1", "1")]
    spark.createDataFrame(rows, "month string, m2_yoy string, m1_yoy string").write.parquet(f"{tmp_path}/money_supply.parquet")
    got = {r.month: r.spread for r in flows.macro_spread(spark, str(tmp_path)).collect()}
    assert got == {date(2025, 8, 1): -2.5, date(2025, 7, 1): None}


def test_topics_count_titles_once_and_keep_the_rest_in_other(spark):
    # Titles made up for the test.
    at = datetime(2025, 6, 1)
    news = [(1, "600000", at, "Chip maker buys CHIP plant"), (1, "600000", at, "Chip maker buys CHIP plant"), (2, "600000.SH", at, "芯片"), (3, "600001.SH", at, "chip"),
            (4, "600001.SH", datetime(2024, 1, 1), "chip chip chip"), (5, "600001.SH", at, None)]
    news = spark.createDataFrame(news, "news_id long, sec_code string, published_at timestamp_ntz, title string")
    known = spark.createDataFrame([("600000.SH",), ("600001.SH",), ("600002.SH",)], "sec_code string")
    got = {tuple(r) for r in flows.topic_members(news, known, {"chips": ["chip", "芯片"], "a.b": ["a.b"]}).collect()}
    assert got == {("chips", "600000.SH", 3), ("other", "600001.SH", 1), ("other", "600002.SH", 0)}


def test_suggestions_count_an_article_once(spark, tmp_path):
    # Suggestions made up for the test.
    at, stocks = datetime(2025, 6, 1), [("600000", "A"), ("600000.SH", "A"), (None, "B"), None]
    up = [("Chips", "main_tag", stocks), (None, "main_tag", stocks), ("Chips", "sub_tag", None)]
    rows = [(1, "600000.SH", at, "x", up, None), (1, "600001.SH", at, "x", up, None), (2, "600001.SH", at, "y", None, [("Chips", "main_tag", [("000001", "C")])]),
            (3, "600001.SH", datetime(2025, 5, 1), "old", up, None)]
    spark.createDataFrame(rows, raw_schema("news")).write.parquet(f"{tmp_path}/news.parquet")
    assert [tuple(r) for r in flows.suggestion_stats(spark, str(tmp_path)).collect()] == [("Chips", 3, 2)]


def test_board_flows_add_up_to_all_flows(spark, odd):
    boards = flows.index_money_flow(spark, odd).agg(F.sum("main_inflow"), F.sum("securities")).first()
    known = flows.net_money_flow(spark, odd).join(master(spark, odd), "sec_code", "left_semi").agg(F.sum("main_inflow"), F.count("*")).first()
    assert boards[1] == known[1] and math.isclose(boards[0] or 0, known[0] or 0, rel_tol=1e-9, abs_tol=1e-3)


def test_codes_match_after_normalisation_and_none_gives_typed_empty(spark, sf001):
    bars, known = clean_bars(spark, sf001), master(spark, sf001)
    code = bars.agg(F.min("sec_code")).first()[0]
    one = flows.read_records(bars, known, codes=[f" {code.lower()} "])
    assert one.count() == bars.where(F.col("sec_code") == code).count() > 0
    none = flows.read_records(bars, known, codes=[])
    assert none.count() == 0 and none.schema == bars.schema
