"""Physical-plan checks: pruned scans, pushed filters, no Python in the data path."""

import os

import pytest
from pyspark.sql import functions as F

from daypulse.operators import loads
from daypulse.plans import actions, activity, dashboard, intake, orders

from .helpers import log_messages, startup

READ_ONLY_JOBS = [
    activity.dau_by_day, activity.dau_by_hour, activity.dau_total, activity.new_devices_by_day,
    activity.dau_by_area, activity.wau_rolling, activity.device_retention, activity.drop_seen_devices,
    actions.event_counts_by_day, actions.item_event_top, actions.orphan_events, actions.top_devices_by_logs,
    intake.log_route, intake.intake_volume_by_hour, intake.retried_bodies,
    orders.order_amount_by_hour, orders.order_status_changes, orders.cdc_change_counts,
    dashboard.realtime_total_by_day, dashboard.revenue_per_dau,
]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plan(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.001")))
    assert "EvalPython" not in text and "PythonUDF" not in text


def test_topic_filter_and_columns_reach_the_scan(spark, data_dir):
    text = plan_text(activity.dau_by_day(spark, os.path.join(data_dir, "sf0.001")))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,app_startup)]" in text
    assert "ReadSchema: struct<topic:string,value:string>" in text


def test_order_jobs_do_not_read_unused_columns(spark, data_dir):
    text = plan_text(orders.order_amount_by_hour(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint,kafka_time:timestamp,value:string>" in text


def test_day_reads_of_owned_tables_prune_partitions(spark, scratch):
    rows = [("app_startup", 0, i, "2024-01-0%d 10:00" % d, startup("m%d" % i, "2024-01-0%d 09:00" % d))
            for i, d in enumerate([1, 2, 3])]
    path = os.path.join(scratch, "dau")
    loads.load_dau_table(log_messages(spark, rows), path)
    day = loads.read_dau_table(spark, path).where(F.col("date") == "2024-01-02")
    text = plan_text(day)
    assert "PartitionFilters: [isnotnull(date" in text
    assert day.count() == 1


def test_first_row_per_device_uses_partial_aggregation(spark, data_dir):
    text = plan_text(activity.dau_by_area(spark, os.path.join(data_dir, "sf0.001")))
    assert "partial_min" in text
    assert "Window" not in text


def test_command_line_lists_every_job():
    from daypulse.__main__ import jobs

    names = set(jobs())
    assert {"dau_by_day", "order_capture", "log_intake_fanout", "realtime_total", "event_parse"} <= names
    assert all(not n.startswith("_") for n in names)
