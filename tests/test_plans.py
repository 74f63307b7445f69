"""Physical plans: JVM-only batch operators, pruned scans, reduced exchanges."""

import os

from fleetpulse.plans import live


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_batch_counts_run_without_python_and_prune_the_scan(spark, data_root):
    df = live.total_traffic(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    assert "EvalPython" not in plan and "FlatMapGroupsInPandas" not in plan
    assert "SinglePartition" not in plan
    assert "WindowGroupLimit" in plan


def test_typed_scan_reads_only_the_needed_columns(spark, data_root):
    from fleetpulse.plans import history

    df = history.history_total_traffic(spark, os.path.join(data_root, "sf0.001"))
    scan = [line for line in plan_text(df).splitlines() if "FileScan" in line][0]
    read_schema = scan.split("ReadSchema:")[1]
    assert "vehicleId" in read_schema and "seq" in read_schema
    assert "latitude" not in read_schema and "arrival_ts" not in read_schema


def test_first_sighting_reduces_before_the_exchange(spark, data_root):
    df = live.unique_vehicles(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Partial" in plan and "WindowGroupLimit" in plan


def test_first_seen_flag_broadcasts_a_small_first_sighting_set(spark, data_root):
    from fleetpulse.operators import vehicles

    messages = live.valid_messages(spark, os.path.join(data_root, "sf0.001"))
    small = vehicles.first_seen_flag(messages)
    assert "BroadcastHashJoin" in plan_text(small)
    assert "SortMergeJoin" not in plan_text(small)


def test_running_traffic_spreads_a_pair_over_seq_ranges(spark, data_root):
    df = live.running_traffic(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "_bucket" in plan


BATCH_QUERIES = [
    "telemetry_parse",
    "unique_vehicles",
    "first_seen_flag",
    "first_record_carry",
    "total_traffic",
    "window_traffic",
    "reassigned_vehicles",
    "redelivered_messages",
    "parse_error_quarantine",
    "parse_error_counts",
    "window_batch_parse",
]


def test_batch_queries_stay_in_the_jvm_and_never_funnel_into_one_partition(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    for name in BATCH_QUERIES:
        df = getattr(live, name)(spark, data_dir)
        df.write.format("noop").mode("overwrite").save()
        plan = plan_text(df)
        assert "EvalPython" not in plan and "InPandas" not in plan, name
        assert only_partial_aggregates_funnel(plan), name


def only_partial_aggregates_funnel(plan: str) -> bool:
    """Every single-partition exchange carries partial aggregates (one row per map task), not data rows."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if "HashAggregate" not in below or "partial_" not in below:
                return False
    return True
