import tempfile

from orderlens.__main__ import main
from tests.conftest import data_dir


def test_reports_over_a_finished_run(spark):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    assert main(["run", "--data", data_dir("odd"), "--out", f"{base}/run"]) == 0
    assert main(["report", "weekly_revenue", "--data", f"{base}/run", "--out", f"{base}/of_run", "--source", "run"]) == 0
    assert main(["report", "weekly_revenue", "--data", data_dir("odd"), "--out", f"{base}/of_raw"]) == 0
    assert sorted(spark.read.parquet(f"{base}/of_run").collect()) == sorted(spark.read.parquet(f"{base}/of_raw").collect())


def test_streamed_orders_keep_every_row(spark):
    run, data = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run", data_dir("odd")
    sources = [f"{data}/{table}.parquet*" for table in ("shop_orders", "shop_order_batch")]
    assert main(["stream", "--data", data, "--orders", *sources, "--run", run]) == 0
    kept = sum(spark.read.parquet(f"{run}/{table}").count() for table in ("orders_clean", "orders_quarantine"))
    assert kept == sum(spark.read.parquet(s).count() for s in sources)
