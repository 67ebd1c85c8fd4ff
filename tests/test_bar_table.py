"""Jobs that are told to read the typed bar table give the same answers, and refuse one they cannot trust."""

import shutil

import pytest

from marketlens.plans import bars, gainers, inputs, sectors, series
from marketlens.sources.bars import write_bar_table

from compare import same_rows

JOBS = (bars.load_bars, gainers.top_gainers, sectors.sector_summary_range, series.ticker_picklist, bars.bars_in_range)


@pytest.fixture
def use_table(spark):
    yield lambda table: spark.conf.set(inputs.BAR_TABLE_SETTING, table)
    spark.conf.unset(inputs.BAR_TABLE_SETTING)


def test_bar_table_gives_the_same_answers(spark, sf001, tmp_path, use_table):
    parsed = [[tuple(r) for r in job(spark, sf001).collect()] for job in JOBS]
    use_table(bars.build_bar_table(spark, sf001, str(tmp_path / "bars")))
    for job, expected in zip(JOBS, parsed, strict=True):
        assert same_rows(expected, [tuple(r) for r in job(spark, sf001).collect()]) is None, job.__name__
    plan = bars.bars_in_range(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(Date,2024-01-02)" in plan


def test_unfinished_and_outdated_tables_are_refused(spark, sf001, tmp_path, use_table):
    source = str(tmp_path / "daily_bars.parquet")
    shutil.copyfile(f"{sf001}/daily_bars.parquet", source)
    use_table(write_bar_table(inputs.bars(spark, sf001), str(tmp_path / "unfinished")))
    with pytest.raises(RuntimeError, match="never finished"):
        inputs.bars(spark, str(tmp_path))
    use_table(bars.build_bar_table(spark, str(tmp_path), str(tmp_path / "bars")))
    assert inputs.bars(spark, str(tmp_path)).count()
    shutil.copyfile(f"{sf001}/daily_bars.parquet", source)
    with pytest.raises(RuntimeError, match="has changed"):
        inputs.bars(spark, str(tmp_path))
