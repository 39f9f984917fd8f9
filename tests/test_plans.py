"""Test the physical plan properties that jobs rely on at scale."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tests.frames import get_physical_plan
from wardlake.analytics import billing, doctors, inpatient
from wardlake.operators.joins import lookup, lookup_non_null_keys
from wardlake.operators.quality import check_rules
from wardlake.plans import cleaned, gold
from wardlake.plans.incremental import get_or_create_silver
from wardlake.plans.silver import silver_visits
from wardlake.plans.specs import APPOINTMENT_FEED
from wardlake.sources.warehouse import Table


def count_plan_nodes(plan, node_name):
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_cleaning_scans_once_and_deduplicates_before_single_shuffle(spark, small_dir):
    plan = get_physical_plan(cleaned.visits(spark, small_dir))
    assert [
        count_plan_nodes(plan, node_name) for node_name in ("Scan", "Exchange")
    ] == [1, 1]
    assert "row_number(), 1, Partial" in plan
    assert "IsNotNull(appointment_id), IsNotNull(doctor_id)" in plan
    assert "Python" not in plan


def test_report_prunes_unused_columns(spark, small_dir):
    plan = get_physical_plan(
        gold.total_categories(cleaned.visits(spark, small_dir), APPOINTMENT_FEED)
    )
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert not set(re.findall(r"(\w+):", read_schema)) & {
        "notes",
        "city",
        "age",
        "visit_date",
    }


def test_full_silver_build_shuffles_once(spark, warehouse, small_dir):
    with patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as mock_write:
        silver_visits(spark, small_dir, warehouse)
    assert (
        count_plan_nodes(get_physical_plan(mock_write.call_args.args[1]), "Exchange")
        == 1
    )


def test_admission_share_uses_single_scan(spark, small_dir):
    plan = get_physical_plan(inpatient.admissions_by_department(spark, small_dir))
    assert count_plan_nodes(plan, "Scan") == 1


def test_null_join_keys_are_distributed_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    df = session.range(800).selectExpr("id", "if(id = 0, id, NULL) AS key")
    joined_df = lookup_non_null_keys(
        df, df.selectExpr("key", "1 AS found"), "key", spread_by=["id"]
    )
    partition_counts = (
        joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.count("found"))
        .collect()
    )
    assert (
        max(row[1] for row in partition_counts) < 200
        and sum(row[2] for row in partition_counts) == 1
    )


def test_quality_gate_checks_all_rules_in_single_scan(spark, small_dir):
    report_df = check_rules(
        cleaned.visits(spark, small_dir), APPOINTMENT_FEED.silver_gate.rules
    )
    assert count_plan_nodes(get_physical_plan(report_df), "Scan") == 1


def test_receivables_aging_pushes_down_unpaid_filter(spark, small_dir):
    plan = get_physical_plan(billing.receivables_aging(spark, small_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "IsNull(paid_on)" in pushed_filters


def test_top_doctors_applies_rank_limit_before_shuffle(spark, small_dir):
    plan = get_physical_plan(doctors.top_doctors_by_department(spark, small_dir))
    assert re.search(r"rank\(revenue#\d+\), 3, Partial", plan)


def test_reading_one_silver_month_prunes_partitions(spark, warehouse, small_dir):
    month_df = get_or_create_silver(spark, small_dir, warehouse).read_partitions(
        [202503]
    )
    assert re.search(
        r"PartitionFilters: \[.*year_month#\d+ = 202503", get_physical_plan(month_df)
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_against_aggregate_splits_skewed_partition(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.expr("if(id % 9 = 0, id, 0)")
    df = session.range(0, 100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = lookup(
        df, df.groupBy("key").agg(F.min("id").alias("first")), ["key"], how
    )
    filtered_df = joined_df.filter("id + first = 1")
    filtered_df.collect()
    assert "skew=true" in get_physical_plan(filtered_df)
