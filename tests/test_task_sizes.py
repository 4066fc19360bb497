"""Test that per-task memory use is bounded regardless of session configuration. All records are synthetic."""

from collections.abc import Callable
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from bassin.catalogue import get_all_jobs
from bassin.ingestion.files import ParsedFiles
from bassin.ingestion.landed import FileTable
from bassin.operators import parallelism
from bassin.session import clone_session
from bassin.sources.tables import read_table
from tests.support import LANDED_AT, as_text, offer, rows


def count_input_batches(df: DataFrame) -> int:
    hashes_df = df.select(F.hash(*df.columns))
    hashes_df.collect()
    plan = hashes_df._jdf.queryExecution().executedPlan()
    while plan.nodeName() != "ColumnarToRow":
        plan = plan.children().head()
    return plan.metrics().apply("numInputBatches").value()


def test_pages_and_files_use_small_read_batches_and_row_groups(spark, inputs, settings):
    settings({"spark.sql.parquet.columnarReaderBatchSize": "4096"})
    inputs.responses("offers", *((100 * page, {"results": []}) for page in range(64)))
    assert count_input_batches(read_table(spark, inputs.dir, "api_responses")) >= 8

    for i in range(32):
        inputs.file(
            f"raw/offers/current/{i}.json",
            {"noise": Random(i).randbytes(300_000).hex()},
        )
    file_table = FileTable(spark, inputs.dir)
    chunks_df = ParsedFiles.of(
        file_table.open(file_table.versions()).coalesce(1)
    ).pieces
    assert count_input_batches(chunks_df) >= 4
    assert pq.read_metadata(*chunks_df.inputFiles()).num_row_groups >= 2


def test_cloned_session_inherits_conf_without_modifying_parent(spark, settings):
    default_session = spark.sparkContext.emptyRDD().toDF("x int").sparkSession
    for time_zone in ("Asia/Tokyo", "Europe/Paris"):
        settings({"spark.sql.session.timeZone": time_zone})
        original_conf = spark.conf.getAll
        overrides = {"spark.sql.shuffle.partitions": "3"}
        assert clone_session(spark, overrides).conf.getAll == original_conf | overrides
        assert spark.conf.getAll == original_conf
    assert spark.sparkContext.emptyRDD().toDF("x int").sparkSession is default_session


def test_raw_scan_uses_small_splits_regardless_of_core_count(spark, inputs, settings):
    settings({"spark.sql.files.minPartitionNum": "1"})
    for batch_index in range(6):
        inputs.raw(
            "offers",
            *(
                {"noise": Random(f"{batch_index} {i}").randbytes(50_000).hex()}
                for i in range(24)
            ),
        )
    assert (
        read_table(spark, inputs.dir, "offers_raw")
        .select(spark_partition_id())
        .distinct()
        .count()
        >= 3
    )


@pytest.fixture
def widest_stage(
    spark, inputs, settings, monkeypatch
) -> Callable[[str], tuple[int, int]]:
    """Return a function that runs a job and reports (maximum tasks in any stage, output row count).

    The input is 20 offer cells, each loaded twice, with a target of two rows per task.
    """
    settings(
        {
            "spark.sql.shuffle.partitions": "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(parallelism, "ROWS_PER_TASK", 2)
    inputs.raw("offers", *(offer(str(i // 2)) for i in range(40)))
    tracker = spark.sparkContext.statusTracker()

    def get_job_ids() -> set[int]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(30_000)
        return set(tracker.getJobIdsForGroup())

    def run_job(name: str) -> tuple[int, int]:
        previous_job_ids = get_job_ids()
        result_df = get_all_jobs()[name](spark, inputs.dir)
        assert result_df.sparkSession is spark
        stage_ids = [
            stage_id
            for job_id in get_job_ids() - previous_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        ]
        return (
            max(
                stage.numTasks
                for stage in map(tracker.getStageInfo, stage_ids)
                if stage
            ),
            result_df.count(),
        )

    return run_job


def test_snapshot_diff_parallelism_scales_with_input_size(widest_stage):
    assert widest_stage("snapshot_diff") == (21, 20)


def test_raw_compaction_parallelism_scales_with_input_size(widest_stage):
    assert widest_stage("raw_compaction") == (21, 20)


def test_ndjson_export_limits_arrow_batch_size(spark, inputs, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def check_batch_size(batch):
        if batch.nbytes > 6 << 20:
            raise ValueError(f"a batch has {batch.nbytes} bytes")
        return batch

    def map_in_arrow_with_size_check(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(map(check_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_in_arrow_with_size_check)
    payload = as_text({"filler": "x" * 600_000})
    inputs.add(
        "landed_files",
        [(i, f"raw/offers/current/{i}.json", LANDED_AT, payload) for i in range(32)],
    )
    assert (
        rows(
            get_all_jobs()["ndjson_export"](spark, inputs.dir),
            "line_count",
            "field_count",
        )
        == [(1, 1)] * 32
    )


def test_audit_sample_parallelism_scales_with_input_size(widest_stage):
    assert widest_stage("raw_audit_sample") == (21, 10)


def test_duplicate_detection_parallelism_scales_with_input_size(widest_stage):
    assert widest_stage("duplicate_offer_cells") == (21, 20)


def test_seasonal_adjustment_parallelism_scales_with_input_size(widest_stage):
    assert widest_stage("official_seasonal_adjustment") == (21, 20)
