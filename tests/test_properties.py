"""Laws of the counts on random inputs, checked against brute-force Python."""

from collections import Counter, defaultdict

from builders import telemetry_frame
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import counts, vehicles

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", "D", "E", "a", "A "]),
        st.sampled_from(["Route-37", "Route-43", None]),
        st.sampled_from(["Bus", "Taxi", "bus", None]),
        st.integers(min_value=0, max_value=400),
    ),
    min_size=1,
    max_size=40,
    unique_by=lambda r: r[3],
)


def brute_force(rows):
    firsts = {}
    for v, r, t, seq in sorted(rows, key=lambda x: x[3]):
        firsts.setdefault(v, (r, t, seq))
    totals = Counter((r, t) for r, t, _ in firsts.values())
    running = {}
    seen = defaultdict(int)
    for r, t, seq in sorted(firsts.values(), key=lambda x: x[2]):
        seen[(r, t)] += 1
        running[seq] = seen[(r, t)]
    return firsts, totals, running


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, buckets=st.sampled_from([1, 3, 256]))
def test_counts_match_brute_force(spark, rows, buckets):
    df = telemetry_frame(spark, [(v, r, t, seq, seq) for v, r, t, seq in rows])
    firsts = vehicles.unique_vehicles(df)
    expected_firsts, expected_totals, expected_running = brute_force(rows)
    assert {r.vehicleId: r.seq for r in firsts.collect()} == {v: s for v, (_, _, s) in expected_firsts.items()}
    totals = {(r.routeId, r.vehicleType): r.vehicle_count for r in counts.total_traffic(firsts).collect()}
    assert totals == dict(expected_totals)
    running = {r.seq: r.vehicle_count for r in counts.running_traffic(firsts, buckets=buckets).collect()}
    assert running == expected_running
    windows = counts.window_traffic(firsts).groupBy("routeId", "vehicleType").sum("vehicle_count").collect()
    assert {(r.routeId, r.vehicleType): r[2] for r in windows} == dict(expected_totals)


def test_repeated_rows_change_nothing(spark):
    rows = [("A", "Route-37", "Bus", 1, 1), ("B", "Route-43", "Taxi", 2, 2), ("A", "Route-43", "Taxi", 3, 3)]
    df = telemetry_frame(spark, rows)
    doubled = df.unionByName(df)
    once = sorted(counts.total_traffic(vehicles.unique_vehicles(df)).collect())
    twice = sorted(counts.total_traffic(vehicles.unique_vehicles(doubled)).collect())
    assert once == twice


def test_running_traffic_continues_from_start_counts(spark):
    df = telemetry_frame(spark, [("X", "Route-37", "Bus", 10, 10), ("Y", "Route-37", "Bus", 11, 11)])
    start = spark.createDataFrame([("Route-37", "Bus", 5)], "routeId string, vehicleType string, vehicle_count long")
    running = {r.seq: r.vehicle_count for r in counts.running_traffic(df, start=start).collect()}
    assert running == {10: 6, 11: 7}


def test_carry_splits_a_hot_vehicle_and_matches_brute_force(spark):
    # One vehicle sends most rows; a large hot share makes it the only hot one.
    rows = [("H", "Route-37", "Bus", seq, seq) for seq in range(200)]
    rows += [(f"v{i}", "Route-43", "Taxi", 1000 + i, 1000 + i) for i in range(20)]
    rows += [("H", "Route-82", "Taxi", 5000, 5000), ("v1", "Route-37", "Bus", 5001, 5001)]
    df = telemetry_frame(spark, rows)
    summary = vehicles.per_vehicle_summary(df)
    splits = {r.vehicleId: r._splits for r in vehicles.hot_splits(summary, hot_share=0.05, min_split_rows=1).collect()}
    assert set(splits) == {"H"} and splits["H"] > 1
    carried = vehicles.first_record_carry(df, hot_share=0.05, min_split_rows=1).collect()
    assert len(carried) == len(rows)
    first_route = {"H": "Route-37", **{f"v{i}": "Route-43" for i in range(20)}}
    assert all(r.routeId == first_route[r.vehicleId] for r in carried)
    assert sorted(r.seq for r in carried) == sorted(r[3] for r in rows)
