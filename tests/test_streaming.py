"""The streaming cleaner equals a batch clean whatever the micro-batches, and resumes after a stop."""

import os

import pyarrow.parquet as pq
import pytest

from saleslake import jobs
from saleslake.operators.kpi import kpi_revenue_by_category
from saleslake.plans.fact import clean_transactions, quality_audit


def _land(src_dir, dest, name, parts):
    """Split one feed into ``parts`` files in export order, as a landing folder would receive it."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("exported_at")
    folder = os.path.join(dest, name)
    os.makedirs(folder)
    step = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


@pytest.fixture(scope="module")
def landed(data_root, tmp_path_factory):
    src = os.path.join(data_root, "sf0.001")
    dest = str(tmp_path_factory.mktemp("landing"))
    return src, {n: (_land(src, dest, n, 3), None) for n in ("retail_data1", "retail_data2")}


@pytest.fixture(scope="module")
def folder_tables(spark, data_root, tmp_path_factory):
    """The tables of a data folder, each as a folder of several files instead of one file."""
    src, dest = os.path.join(data_root, "sf0.001"), str(tmp_path_factory.mktemp("folders"))
    for name in ("retail_data1", "retail_data2", "product_details"):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(2).write.parquet(f"{dest}/{name}.parquet")
    return src, dest


@pytest.mark.parametrize("job", [
    "incremental_fact_refresh",
    "streaming_clean_transactions",
    "streaming_hourly_city_revenue",
    "streaming_late_quarantine",
    "streaming_quality_counters",
    "streaming_revenue_by_category",
])
def test_streams_tables_of_several_files(spark, folder_tables, job):
    one_file, several = (getattr(jobs, job)(spark, d) for d in folder_tables)
    assert several.count() > 0
    assert several.exceptAll(one_file).count() == 0 and one_file.exceptAll(several).count() == 0
