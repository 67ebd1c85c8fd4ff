"""Plan shape: no Python in the hot path, pruned scans, top-k without a full sort."""

from marketlens.plans import gainers, series


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, sf001):
    text = plan_text(gainers.top_gainers(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "Adj_Close" not in text.split("ReadSchema")[1].split("\n")[0]


def test_ticker_filter_reaches_both_scans(spark, sf001):
    df = series.price_series(spark, sf001, tickers=["XSOZ"])
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert text.count("XSOZ") >= 2
