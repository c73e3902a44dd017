import glob
import os
import shutil
import tempfile
import time
from decimal import Decimal

import pytest

from orderlens.plans import reports, stages
from orderlens.plans.workspace import FREES_SHUFFLES
from tests.conftest import data_dir


def test_enriched_read_prunes_partitions(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run"
    stages.clean_stage(spark, data_dir("sf0.001"), out)
    stages.enrich_stage(spark, out)
    df = spark.read.parquet(stages.path_of(out, stages.ENRICHED)).where("order_year = 2023 AND order_month = 2")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan
    assert df.select("order_month").distinct().collect()[0].order_month == 2


def test_missing_input_names_the_table(spark):
    with pytest.raises(FileNotFoundError, match="shop_customers"):
        reports.raw_tables(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))


def _shuffle_files():
    root = os.environ.get("SPARK_LOCAL_DIRS", tempfile.gettempdir())
    return set(glob.glob(f"{root}/**/blockmgr-*/*/shuffle_*", recursive=True))


def test_run_leaves_no_shuffle_files(spark):
    before = _shuffle_files()
    kept = spark.range(100).repartition(4, "id")
    assert kept.count() == 100 and (known := _shuffle_files()) > before
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/run"
    stages.clean_stage(spark, data_dir("sf0.001"), out)
    stages.enrich_stage(spark, out)
    stages.kpi_stage(spark, out)
    stages.export_stage(spark, out)
    ends = time.time() + 20  # Files are deleted in the background.
    while (left := _shuffle_files() - known) and time.time() < ends:
        time.sleep(0.2)
    assert not left
    assert spark.conf.get(FREES_SHUFFLES) == "false"
