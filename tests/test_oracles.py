"""Each job against an independent DuckDB statement of its result, on the
regular data and on the copy with nulls, repeats and repeated keys."""

import importlib

import pytest

from tests.support import compare, data_dir, duck

CASES = [
    ("ingest", "bars_ingest", "ingest", "CLEAN_BARS_SQL", 1e-9),
    ("ingest", "adjust_factors_ingest", "ingest", "FACTOR_TABLE_SQL", 1e-9),
    ("ingest", "securities_ingest", "ingest", "SECURITY_MASTER_SQL", 1e-9),
    ("ingest", "holdings_ingest", "ingest", "HOLDINGS_TABLE_SQL", 1e-9),
    ("ingest", "fills_ingest", "ingest", "FILL_TABLE_SQL", 1e-9),
    ("ingest", "seats_unpivot", "ingest", "SEAT_ROWS_SQL", 1e-9),
    ("ingest", "dividends_ingest", "ingest", "DIVIDEND_TABLE_SQL", 1e-9),
    ("ingest", "statements_ingest", "fundamentals", "REPORT_TABLE_SQL", 1e-9),
    ("market", "adjust_backward", "market", "ADJUSTED_BARS_SQL", 1e-9),
    ("market", "adjust_forward", "market", "FORWARD_ADJUSTED_SQL", 1e-9),
    ("market", "resample_bars", "market", "WEEKLY_MONTHLY_BARS_SQL", 1e-9),
    ("market", "limit_flags", "market", "LIMIT_FLAGS_SQL", 1e-9),
    ("market", "market_breadth", "market", "MARKET_BREADTH_SQL", 1e-9),
    ("market", "advance_decline", "market", "ADVANCE_DECLINE_SQL", 1e-9),
    ("market", "return_buckets", "market", "RETURN_BUCKETS_SQL", 1e-9),
    ("market", "limit_ladder", "market", "LIMIT_LADDER_SQL", 1e-9),
    ("market", "rank_score", "market", "TURNOVER_RATE_RANK_SCORE_SQL", 1e-9),
    ("market", "quantile_score", "market", "TURNOVER_RATE_QUANTILE_SCORE_SQL", 1e-9),
    ("market", "cap_band", "market", "CAP_BAND_SQL", 1e-9),
    ("market", "pack_series", "market", "PACKED_CLOSES_SQL", 1e-9),
    ("market", "pivot_closes", "market", "BOARD_FIRST_CLOSES_SQL", 1e-9),
    ("market", "crossover", "market", "MA5_MA20_CROSSOVER_SQL", 1e-9),
    ("market", "ma_alignment", "market", "MA_STACK_SQL", 1e-9),
    ("market", "drop_repeats", "market", "CLOSE_CHANGE_ROWS_SQL", 1e-9),
    ("market", "top_monthly", "market", "TOP_MONTHLY_TENTH_SQL", 1e-9),
    ("market", "period_score", "market", "YEAR_SCORE_EXTREMES_SQL", 1e-9),
    ("market", "completeness", "market", "DAILY_COMPLETENESS_SQL", 1e-9),
    ("market", "universe_filter", "market", "ELIGIBLE_UNIVERSE_SQL", 1e-9),
    ("indicators", "moving_average", "indicators", "MOVING_AVERAGES_SQL", 1e-9),
    ("indicators", "atr", "indicators", "TRUE_RANGE_SQL", 1e-9),
    ("indicators", "obv", "indicators", "BALANCE_VOLUME_SQL", 1e-9),
    ("indicators", "vwap", "indicators", "RUNNING_VWAP_SQL", 1e-9),
    ("indicators", "williams_r", "indicators", "WILLIAMS_SQL", 1e-9),
    ("fundamentals", "ttm_measures", "fundamentals", "TTM_SQL", 1e-9),
    ("fundamentals", "asof_reports", "fundamentals", "ASOF_REPORTS_SQL", 1e-9),
    ("fundamentals", "dividend_yield", "fundamentals", "DIVIDEND_YIELD_SQL", 1e-9),
    ("fundamentals", "daily_valuation", "fundamentals", "DAILY_VALUATION_SQL", 1e-9),
    ("seats", "seat_event_returns", "seats", "SEAT_EVENT_RETURNS_SQL", 1e-9),
    ("seats", "hot_reasons", "seats", "HOT_REASONS_SQL", 1e-9),
    ("seats", "top_seats", "seats", "TOP_SEATS_SQL", 1e-9),
    ("studies", "bias", "studies", "BIAS_SQL", 1e-9),
    ("studies", "psy", "studies", "PSY_SQL", 1e-9),
    ("studies", "bbi", "studies", "BBI_SQL", 1e-9),
    ("studies", "donchian", "studies", "DONCHIAN_SQL", 1e-9),
    ("studies", "volume_ratio", "studies", "VOLUME_RATIO_SQL", 1e-9),
    ("studies", "cr", "studies", "CR_SQL", 1e-9),
    ("studies", "dpo", "studies", "DPO_SQL", 1e-9),
    ("studies", "brar", "studies", "BRAR_SQL", 1e-9),
    ("studies", "dfma", "studies", "DFMA_SQL", 1e-9),
    ("studies", "momentum", "studies", "MOMENTUM_SQL", 1e-9),
    ("studies", "mfi", "studies", "MFI_SQL", 1e-9),
    ("studies", "asi", "studies", "ASI_SQL", 1e-9),
    ("studies", "vortex", "studies", "VORTEX_SQL", 1e-9),
    ("studies", "cmf", "studies", "CMF_SQL", 1e-9),
    ("studies", "pvt", "studies", "PVT_SQL", 1e-9),
    ("studies", "cmo", "studies", "CMO_SQL", 1e-9),
    ("studies", "ulcer_index", "studies", "ULCER_SQL", 1e-9),
    ("studies", "choppiness", "studies", "CHOPPINESS_SQL", 1e-9),
    ("screens", "band_signal", "screens", "BAND_SIGNAL_SQL", 1e-9),
    ("screens", "fall_below", "screens", "FALL_BELOW_SQL", 1e-9),
    ("screens", "liquid_alignment", "screens", "LIQUID_ALIGNMENT_SQL", 1e-9),
    ("screens", "daily_top_gainers", "screens", "DAILY_TOP_GAINERS_SQL", 1e-9),
    ("screens", "latest_bars", "screens", "LATEST_BARS_SQL", 1e-9),
    ("screens", "trading_days", "screens", "TRADING_DAYS_SQL", 1e-9),
    ("screens", "breakout_by_cap", "screens", "BREAKOUT_BY_CAP_SQL", 1e-9),
    ("screens", "fund_follow_signal", "screens", "FUND_FOLLOW_SQL", 1e-9),
    ("screens", "tag_breadth", "screens", "TAG_BREADTH_SQL", 1e-9),
    ("flows", "query_records", "flows", "RECORDS_SQL", 1e-9),
    ("flows", "liquidity_ranking", "flows", "LIQUIDITY_RANKING_SQL", 1e-9),
    ("flows", "seat_signals", "flows", "SEAT_SIGNALS_SQL", 1e-9),
    ("flows", "net_money_flow", "flows", "NET_MONEY_FLOW_SQL", 1e-9),
    ("flows", "turnover_vs_prior", "flows", "TURNOVER_VS_PRIOR_SQL", 1e-9),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job_module,job,sql_module,sql", [c[:4] for c in CASES], ids=[c[1] for c in CASES])
def test_job_matches_statement(spark, scale, job_module, job, sql_module, sql):
    folder = data_dir(scale)
    fn = getattr(importlib.import_module(f"panelspark.plans.{job_module}"), job)
    statement = getattr(importlib.import_module(f"panelspark.plans.{sql_module}"), sql)
    problems = compare(fn(spark, folder), duck(folder), statement)
    assert not problems, problems


def test_bollinger_matches_statement_up_to_tied_rounding(spark, sf001):
    """Means of two-decimal prices often end in an exact 5 at the fourth
    decimal; which way such a tie rounds depends on summation order, so
    values may differ by one unit in the third decimal."""
    from panelspark.plans import indicators

    got = indicators.bollinger(spark, sf001).toPandas().sort_values(["sec_code", "trade_date"]).reset_index(drop=True)
    want = duck(sf001).execute(indicators.BANDS_SQL).df().sort_values(["sec_code", "trade_date"]).reset_index(drop=True)
    assert len(got) == len(want)
    for c in ("mid", "upper", "lower"):
        diff = (got[c] - want[c]).abs().max()
        assert diff <= 0.0011, c
        assert got[c].isna().equals(want[c].isna())
