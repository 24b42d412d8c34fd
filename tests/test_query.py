"""The read path and the screen operators on small hand-built tables."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from panelspark.sources import query as q

D = [dt.date(2024, 1, d) for d in (2, 3, 4, 5)]


@pytest.fixture(scope="module")
def panel(spark):
    rows = [
        ("A", D[0], 1.0, None), ("A", D[1], 2.0, "x"), ("A", D[2], 3.0, "y"), ("A", D[3], None, "y"),
        ("B", D[0], 5.0, "x"), ("B", D[2], 4.0, None),
        ("C", D[1], 7.0, "z"),
    ]
    return spark.createDataFrame(rows, "sec_code string, trade_date date, close double, tag string")


def test_query_data_conventions(panel):
    assert q.query_data(panel, ids=[]).count() == 0
    assert q.query_data(panel, ids=None).count() == 7
    got = q.query_data(panel, ids=["A", "B"], start=D[1], end=D[2], columns=["close"]).collect()
    assert [(r.sec_code, r.trade_date, r.close) for r in got] == [("A", D[1], 2.0), ("A", D[2], 3.0), ("B", D[2], 4.0)]
    assert got[0].__fields__ == ["sec_code", "trade_date", "close"]
    page = q.query_data(panel, order=[F.col("close").desc_nulls_last(), "sec_code"], limit=2, offset=1).collect()
    assert [r.close for r in page] == [5.0, 4.0]
    tags = q.query_data(panel, columns=["tag"], distinct=True, filters=[F.col("tag").isNotNull()])
    assert tags.count() == 5
    firsts = q.query_data(panel, filters=[F.col("close") > 2], order=["close"]).collect()
    assert [r.close for r in firsts] == [3.0, 4.0, 5.0, 7.0]


def test_long_key_lists_use_a_semi_join(panel):
    keys = ["A"] + [f"Z{i}" for i in range(1005)]
    assert q.filter_keys(panel, "sec_code", keys).count() == 4


def test_json_key_filter(spark):
    df = spark.createDataFrame([(1, '{"a": 1}'), (2, '{"b": 2}'), (3, "not json")], "id int, j string")
    assert [r.id for r in q.filter_json_key(df, "j", "a").collect()] == [1]
    assert sorted(r.id for r in q.filter_json_key(df, "j", "a", present=False).collect()) == [2, 3]


def test_latest_rows_counts_and_calendar(spark, panel):
    last = q.latest_per_entity(panel, 2).collect()
    assert sorted((r.sec_code, r.trade_date) for r in last) == [("A", D[2]), ("A", D[3]), ("B", D[0]), ("B", D[2]), ("C", D[1])]
    counts = {r.tag: r["count"] for r in q.count_group(panel, "tag").collect()}
    assert counts == {None: 2, "x": 2, "y": 2, "z": 1}
    assert q.count_group(panel, filters=[F.col("close") > 3]).first()["count"] == 3
    idx = spark.createDataFrame([("I1", D[0]), ("I1", D[1]), ("I2", D[1]), ("I2", D[3])], "index_code string, trade_date date")
    assert sorted(r.trade_date for r in q.trading_calendar(idx).collect()) == [D[0], D[1], D[3]]
    assert [r.trade_date for r in q.recent_trade_dates(q.trading_calendar(idx, "I2"), 1, D[2]).collect()] == [D[1]]


def test_read_table_merges_drifting_files(spark, tmp_path):
    old = spark.createDataFrame([("A", D[0], 1.0)], "sec_code string, trade_date date, close double")
    new = spark.createDataFrame([("B", D[1], 2.0, 9.0)], "sec_code string, trade_date date, close double, volume double")
    old.write.parquet(os.path.join(tmp_path, "year=2023"))
    new.write.parquet(os.path.join(tmp_path, "year=2024"))
    got = q.read_table(spark, str(tmp_path), start=D[0]).collect()
    assert [(r.sec_code, r.volume, r.year) for r in got] == [("A", None, 2023), ("B", 9.0, 2024)]
    stacked = q.union_panels([old, new]).collect()
    assert sorted((r.sec_code, r.volume) for r in stacked) == [("A", None), ("B", 9.0)]


def test_read_path_pushes_filters_and_prunes_columns(spark, tmp_path):
    rows = [(c, D[i % 4], float(i), float(i) * 2, "x") for i, c in enumerate("ABCDEFGH")]
    spark.createDataFrame(rows, "sec_code string, trade_date date, close double, volume double, note string").write.parquet(str(tmp_path / "bars"))
    df = q.read_table(spark, str(tmp_path / "bars"), ids=["A", "B"], start=D[1], columns=["close"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(sec_code" in plan and "GreaterThanOrEqual(trade_date" in plan
    scan = [line for line in plan.splitlines() if "ReadSchema" in line][0]
    assert "close" in scan and "volume" not in scan and "note" not in scan
    assert [r.sec_code for r in df.collect()] == ["B"]
