"""The late report: nothing is lost, and the cut into batches does not matter."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import inputs
from marketlens.session import work_dir
from marketlens.sources.feed import feed_stream, land_feed_files
from marketlens.streaming import lateness
from marketlens.streaming.sinks import run_available

from compare import duck, same_rows


@pytest.mark.parametrize("name, files", [("sf0.01", 1), ("odd", 5)])
def test_counts_and_late_records_make_up_the_feed(spark, data_root, name, files):
    folder, base = f"{data_root}/{name}", work_dir(spark, "lateness-test")
    messages = inputs.messages(spark, folder)
    bounds = messages.agg(F.percentile_approx("seq", [i / files for i in range(1, files)] or [1.0])).first()[0][: files - 1]
    for low, high in zip([None, *bounds], [*bounds, None]):  # one after the other, as a feed arrives
        part = messages if low is None else messages.where(F.col("seq") > low)
        land_feed_files(part if high is None else part.where(F.col("seq") <= high), f"{base}/landing", 1)
    if files > 1:  # copies delivered again once later records are there
        land_feed_files(messages.where("seq % 50 = 0"), f"{base}/again", 1)
    stream = feed_stream(spark, f"{base}/landing", max_files_per_trigger=1)
    run_available(lateness.late_report_writer(stream, f"{base}/out", f"{base}/checkpoint"), spark)
    got = [tuple(r) for r in lateness.read_rates(spark, f"{base}/out").collect()]
    assert same_rows(got, duck(folder).sql(lateness.TICK_RATE_LATE_REPORT_SQL).fetchall()) is None
    late = lateness.read_late_records(spark, f"{base}/out")
    assert late.columns == messages.columns and late.count() == sum(r[2] for r in got) > 0
    assert sum(r[1] for r in got) + late.count() == messages.count()
    if files > 1:
        again = feed_stream(spark, f"{base}/{{landing,again}}", max_files_per_trigger=1)
        run_available(lateness.late_report_writer(again, f"{base}/out2", f"{base}/checkpoint2"), spark)
        repeats = late.where("seq % 50 = 0").count()
        assert lateness.read_late_records(spark, f"{base}/out2").count() == late.count() + repeats
