"""Test the query plan properties that affect performance at scale."""

import re

import pytest

from bassin.catalogue import get_all_jobs
from bassin.datasets import OFFERS
from bassin.models.on_demand import Models
from bassin.operators.parallelism import PARSING_TASKS_SETTING
from bassin.quality import drift
from bassin.sources.tables import read_raw
from tests.support import assert_matches_sql, get_final_plan, offer, rows

JOBS = get_all_jobs()


def test_snapshot_filter_is_pushed_down_and_records_are_parsed_once(spark, sample):
    plan = get_final_plan(Models.over(spark, sample).claimant_series)
    assert "EqualTo(snapshot_date," in plan
    assert "source_file" not in plan and "loaded_at" not in plan
    assert len(re.findall(r"from_json\(\S*annee_mois", plan)) == 1


@pytest.mark.parametrize(
    "name", ["mart_monthly_evolution", "rate_map_classes", "most_strained_territories"]
)
def test_results_match_sql_without_auto_broadcast_or_partition_coalescing(
    spark, sample, settings, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_matches_sql(JOBS[name](spark, sample), sample, name)


def test_marts_scan_offers_once_for_totals_and_names(spark, sample):
    plan = get_final_plan(Models.over(spark, sample).mart_imbalance)
    fallback_parse, primary_parse = re.findall(
        ".*from_json.*type_d_offre_d_emploi", plan
    )
    assert (
        "THEN from_json(StructField" in fallback_parse
        and "from_json(MapType" in primary_parse
    )


def test_field_inventory_sends_one_record_per_schema_to_python(spark, inputs):
    inputs.raw(
        "offers",
        *(offer(str(code)) for code in range(500)),
        {"a": {"b": 1}},
        '{"a": 1, "a": "twice"}'
    )
    inventory_df = drift.field_inventory(read_raw(spark, inputs.dir, OFFERS))
    assert (
        sorted(count for (count,) in rows(inventory_df, "record_count"))
        == [1, 1] + [500] * 10
    )
    assert rows(
        drift.sample_record_per_schema(read_raw(spark, inputs.dir, OFFERS)),
        "record_count",
    ) == [(1,), (1,), (500,)]
    assert re.search(
        r"MapInArrow.*Join.*FileScan", get_final_plan(inventory_df), re.DOTALL
    )


def test_shuffle_before_parsing_is_opt_in_and_session_conf_is_unchanged(
    spark, sample, settings
):
    original_conf = spark.conf.getAll
    assert "hashpartitioning(record_id" not in get_final_plan(
        Models.over(spark, sample).stg_jobseekers
    )
    assert spark.conf.getAll == original_conf
    settings({PARSING_TASKS_SETTING: "3"})
    assert "hashpartitioning(record_id" in get_final_plan(
        Models.over(spark, sample).stg_jobseekers
    )
    assert_matches_sql(JOBS["mart_imbalance"](spark, sample), sample, "mart_imbalance")
