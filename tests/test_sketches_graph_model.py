"""Approximate reports against exact answers, sampling properties, graph jobs against brute force,
the delay model against its baseline, and physical-plan checks."""

from __future__ import annotations

import heapq
import math

from pyspark.sql import functions as F

from transitpulse.operators import dashboard, network, trends
from transitpulse.plans import jobs


def test_approx_overview_within_five_percent(spark, sf_small):
    approx = jobs.approx_system_overview_job(spark, sf_small).collect()[0]
    exact = jobs.system_overview_job(spark, sf_small).collect()[0]
    assert approx.total_records == exact.total_records
    assert (approx.avg_delay_minutes, approx.max_delay_minutes) == (exact.avg_delay_minutes, exact.max_delay_minutes)
    for col in ("unique_trips", "active_routes", "stops_tracked"):
        assert abs(approx[col] - exact[col]) <= 0.05 * exact[col]


def test_approx_distinct_trips_by_day(spark, sf_small):
    trips = jobs._trips(spark, sf_small)
    exact = {r.d: r.n for r in trips.groupBy(F.to_date("ingestion_ts").alias("d"))
             .agg(F.count_distinct("trip_id").alias("n")).collect()}
    for r in jobs.approx_distinct_trips_by_day_job(spark, sf_small).collect():
        assert abs(r.approx_trips - exact[r.service_date]) <= 0.05 * exact[r.service_date]


def test_approx_quantiles_are_values_within_rank_error(spark, sf_small):
    trips = jobs._trips(spark, sf_small)
    values = {}
    for r in trips.filter("route_id is not null and arrival_delay is not null").select("route_id", "arrival_delay") \
            .collect():
        values.setdefault(r.route_id, []).append(r.arrival_delay)
    for r in jobs.approx_delay_quantiles_by_route_job(spark, sf_small).collect():
        vals = sorted(values[r.route_id])
        assert r.n == len(vals)
        for p, v in ((0.5, r.p50_delay_s), (0.9, r.p90_delay_s), (0.99, r.p99_delay_s)):
            assert v in vals
            if len(vals) >= 100:
                below = sum(1 for x in vals if x < v) / len(vals)
                upto = sum(1 for x in vals if x <= v) / len(vals)
                assert below <= p + 0.01 and upto >= p - 0.01
            else:
                rank = max(math.ceil(p * len(vals)), 1)
                near = vals[max(rank - 2, 0): rank + 1]
                assert v in near


def test_heavy_hitters_match_exact_top_counts(spark, sf_small):
    trips = jobs._trips(spark, sf_small)
    exact = {r.stop_id: r.c for r in trips.filter("stop_id is not null and arrival_delay > 300")
             .groupBy("stop_id").agg(F.count("*").alias("c")).collect()}
    got = jobs.heavy_hitter_delay_stops_job(spark, sf_small).collect()
    assert len(got) == min(20, len(exact))
    for r in got:
        assert r.est_count == exact[r.stop_id]


def _adjacency(spark, sf):
    return [tuple(r) for r in jobs.stop_adjacency_job(spark, sf).collect()]


def test_components_match_union_find(spark, sf_tiny):
    adj = _adjacency(spark, sf_tiny)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for a, b, *_ in adj:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in list(parent):
        groups.setdefault(find(v), []).append(v)
    want = {v: (min(g), len(g)) for g in groups.values() for v in g}
    got = {r.stop_id: (r.component, r.component_size)
           for r in jobs.stop_network_components_job(spark, sf_tiny).collect()}
    assert got == want


def test_fastest_travel_times_match_dijkstra(spark, sf_tiny):
    adj = _adjacency(spark, sf_tiny)
    trips = jobs._trips(spark, sf_tiny)
    src = network.busiest_stop(trips).collect()[0].stop_id
    graph = {}
    for a, b, _n, w in adj:
        if w is not None and w > 0:
            graph.setdefault(a, []).append((b, w))
    best = {src: (0.0, 0)}
    queue = [(0.0, 0, src)]
    while queue:
        d, h, u = heapq.heappop(queue)
        if (d, h) > best[u]:
            continue
        for v, w in graph.get(u, []):
            cand = (d + w, h + 1)
            if v not in best or cand < best[v]:
                best[v] = cand
                heapq.heappush(queue, (cand[0], cand[1], v))
    got = {r.stop_id: (r.travel_s, r.hops) for r in jobs.fastest_travel_times_job(spark, sf_tiny).collect()}
    assert set(got) == set(best)
    for stop, (d, h) in best.items():
        assert abs(got[stop][0] - d) < 1e-6 and got[stop][1] == h


def test_delay_model_beats_route_baseline(spark, sf_small):
    row = jobs.delay_prediction_model_job(spark, sf_small).collect()[0]
    trips = jobs._trips(spark, sf_small).filter("arrival_delay is not null and arrival_time is not null")
    assert row.train_rows + row.test_rows == trips.count()
    assert row.mae_model <= row.mae_baseline


def test_stop_clusters_cover_every_stop(spark, sf_tiny):
    out = jobs.stop_delay_clusters_job(spark, sf_tiny)
    stops = jobs._trips(spark, sf_tiny).filter("stop_id is not null and arrival_delay is not null "
                                                "and arrival_time is not null").select("stop_id").distinct()
    assert out.count() == stops.count()
    assert out.select("stop_id").distinct().count() == out.count()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_filter_and_pruning_reach_the_scan(spark, sf_small):
    plan = _plan(jobs.route_on_time_job(spark, sf_small))
    assert "PushedFilters: [IsNotNull(ingestion_ts), GreaterThanOrEqual(ingestion_ts" in plan
    assert "vehicle_label" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_reports_run_without_python(spark, sf_small):
    for job in (jobs.system_overview_job, jobs.route_on_time_job, jobs.hourly_profile_job,
                jobs.delay_distribution_job, jobs.alerts_by_route_job, jobs.latest_stop_predictions_job,
                jobs.delay_percentiles_by_route_job, jobs.alert_delay_impact_job):
        plan = _plan(job(spark, sf_small))
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    trips = jobs._trips(spark, sf_small)
    w = dashboard.recent_window(trips, jobs.REPORT_AS_OF)
    a = sorted(map(tuple, dashboard.route_on_time(w).collect()))
    b = sorted(map(tuple, dashboard.route_on_time(w.repartition(3, "trip_id")).collect()))
    assert a == b
    c = sorted(map(tuple, trends.delay_percentiles_by_route(trips.repartition(5)).collect()))
    d = sorted(map(tuple, trends.delay_percentiles_by_route(trips).collect()))
    assert c == d


def test_stop_clusters_explain_more_than_one_cluster(spark, sf_small):
    from transitpulse.models import stop_clusters
    trips = jobs._trips(spark, sf_small)
    profiles = {r.stop_id: [r[f"h{h}"] for h in range(24)] for r in stop_clusters.hourly_profiles(trips).collect()}
    assigned = {r.stop_id: r.cluster for r in stop_clusters.stop_delay_clusters(trips).collect()}
    assert set(assigned) == set(profiles)

    def sse(groups):
        total = 0.0
        for members in groups.values():
            centre = [sum(col) / len(members) for col in zip(*members)]
            total += sum((x - c) ** 2 for m in members for x, c in zip(m, centre))
        return total
    by_cluster = {}
    for stop, cluster in assigned.items():
        by_cluster.setdefault(cluster, []).append(profiles[stop])
    assert len(by_cluster) > 1
    assert sse(by_cluster) < sse({0: list(profiles.values())})
