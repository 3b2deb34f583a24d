"""Reports over Silver and Gold against plain-Python restatements of their definitions."""

import math
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from rideflow.operators.rides import rider_first_ride_funnel
from rideflow.plans import reports
from rideflow.plans.layers import Layers
from rideflow.sources.tables import read_table
from tests import brute


@pytest.fixture(scope="module", params=["sf01", "odd"])
def world(request, spark):
    folder = request.getfixturevalue(request.param)
    rows = [r.asDict() for r in read_table(spark, folder, "events_valid").collect()]
    latest = brute.latest_events(rows)
    events = [brute.extracted(e) for e in latest]
    return folder, rows, latest, events, brute.rides(events)


def _of_type(events, etype):
    return [e for e in events if e["event_type"] == etype]


def _sorted(rows):
    return sorted(rows, key=repr)


def _round(rows):
    return _sorted(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)


def _versions_key(time_col):
    return lambda e: (e[time_col] is not None, e[time_col] or datetime.min, e["event_id"])


def test_rides_with_fare_in_effect(spark, world):
    folder, _, _, events, rides = world
    changes = [e for e in _of_type(events, "fare_changed") if e["service_id"] is not None and e["event_ts"] is not None]
    expected = []
    for r in rides:
        if r["requested_at"] is None or r["service_id"] is None:
            continue
        cands = [c for c in changes if c["service_id"] == r["service_id"] and c["event_ts"] <= r["requested_at"]]
        best = max(cands, key=lambda c: (c["event_ts"], c["event_id"])) if cands else None
        expected.append((r["ride_id"], r["service_id"], r["requested_at"], r["fare"],
                         best["new_fare"] if best else None, best["event_ts"] if best else None))
    got = [tuple(x) for x in reports.rides_with_fare_in_effect(spark, folder).collect()]
    assert _round(got) == _round(expected)


def test_driver_daily_with_profile(spark, world):
    folder, _, _, events, rides = world
    versions = [e for e in _of_type(events, "new_driver") if e["driver_id"] is not None and e["event_ts"] is not None]
    perf = {}
    for r in rides:
        if r["completed_at"] is None:
            continue
        k = (r["completed_at"].date(), r["driver_id"])
        trips, rev = perf.get(k, (0, 0.0))
        perf[k] = (trips + 1, rev + (r["fare"] or 0.0))
    expected = []
    for (day, driver), (trips, rev) in perf.items():
        if driver is None:
            continue
        end = datetime.combine(day + timedelta(days=1), datetime.min.time())
        cands = [v for v in versions if v["driver_id"] == driver and v["event_ts"] < end]
        best = max(cands, key=lambda v: (v["event_ts"], v["event_id"])) if cands else None
        expected.append((day, driver, trips, rev, best["name"] if best else None,
                         best["rating"] if best else None, best["vehicle_id"] if best else None))
    got = [tuple(x) for x in reports.driver_daily_with_profile(spark, folder).collect()]
    assert _round(got) == _round(expected)


def test_current_services(spark, world):
    folder, _, _, events, _ = world
    svc, fares = {}, {}
    for e in _of_type(events, "new_service"):
        if e["service_id"] is not None:
            svc.setdefault(e["service_id"], []).append(e)
    for e in _of_type(events, "fare_changed"):
        if e["service_id"] is not None:
            fares.setdefault(e["service_id"], []).append(e)
    expected = []
    for sid in set(svc) | set(fares):
        s = max(svc[sid], key=_versions_key("event_ts")) if sid in svc else None
        f = max(fares[sid], key=_versions_key("event_ts")) if sid in fares else None
        expected.append((sid, s and s["name"], s and s["service_type"], s and s["event_ts"],
                         f and f["new_fare"], f and f["event_ts"]))
    got = [tuple(x) for x in reports.current_services(spark, folder).collect()]
    assert _round(got) == _round(expected)


def test_payment_reconciliation(spark, world):
    folder, _, _, events, rides = world
    completed = {r["ride_id"]: r for r in rides if r["completed_at"] is not None and r["ride_id"] is not None}
    pays = {}
    for p in _of_type(events, "payment_completed"):
        if p["ride_id"] is not None:
            pays.setdefault(p["ride_id"], []).append(p)
    expected = []
    for rid in set(completed) | set(pays):
        fare = completed[rid]["fare"] if rid in completed else None
        ps = pays.get(rid, [])
        paid = sum(p["amount"] or 0.0 for p in ps) if ps else None
        if rid not in completed:
            status = "payment_without_completed_ride"
        elif not ps:
            status = "missing_payment"
        elif len(ps) >= 2:
            status = "multiple_payments"
        elif fare is None or abs(paid - fare) > 0.005:
            status = "amount_mismatch"
        else:
            status = "matched"
        expected.append((rid, fare, len(ps), paid, status))
    got = [tuple(x) for x in reports.payment_reconciliation(spark, folder).collect()]
    assert _round(got) == _round(expected)


def test_rolling_7day_kpis(spark, world):
    folder, _, _, _, rides = world
    daily = {d: v for d, v in brute.daily_kpis(rides).items() if d is not None}
    expected = []
    for d in daily:
        window = [daily.get(d - timedelta(days=i)) for i in range(7)]
        present = [w for w in window if w]
        rides7, done7, rev7 = sum(w[0] for w in present), sum(w[1] for w in present), sum(w[2] for w in present)
        expected.append((d, rides7, done7, rev7, done7 / rides7, len(present)))
    got = [tuple(x) for x in reports.rolling_7day_kpis(spark, folder).collect()]
    assert _round(got) == _round(expected)


def test_rider_weekly_cohorts(spark, world):
    folder, _, _, _, rides = world
    weeks = {}
    for r in rides:
        if r["completed_at"] is not None and r["rider_id"] is not None:
            d = r["completed_at"].date()
            weeks.setdefault(r["rider_id"], set()).add(d - timedelta(days=d.weekday()))
    cohort = {rider: min(ws) for rider, ws in weeks.items()}
    sizes, counts = {}, {}
    for rider, c in cohort.items():
        sizes[c] = sizes.get(c, 0) + 1
        for w in weeks[rider]:
            k = (c, (w - c).days // 7)
            counts[k] = counts.get(k, 0) + 1
    expected = [(c, off, n, sizes[c]) for (c, off), n in counts.items()]
    got = [tuple(x) for x in reports.rider_weekly_cohorts(spark, folder).collect()]
    assert _sorted(got) == _sorted(expected)


def test_duplicate_event_report(spark, world):
    folder, rows, _, _, _ = world
    groups = {}
    for r in rows:
        p = brute.obj(r["raw_payload"]) or {}
        eid = r["event_id"] if r["event_id"] is not None else brute.text(p.get("event_id"))
        etype = r["event_type"] if r["event_type"] is not None else brute.text(p.get("event_type"))
        groups.setdefault(eid, []).append((r, etype))
    expected = []
    for eid, rs in groups.items():
        if len(rs) < 2:
            continue
        whole = {tuple(sorted(r.items())) for r, _ in rs}
        expected.append((eid, len(rs), len({r["raw_payload"] for r, _ in rs}),
                         len({t for _, t in rs if t is not None}), len({r["source_file"] for r, _ in rs}),
                         len({r["run_id"] for r, _ in rs}), min(r["ingested_at"] for r, _ in rs),
                         max(r["ingested_at"] for r, _ in rs), len(rs) - len(whole)))
    got = [tuple(x) for x in reports.duplicate_event_report(spark, folder).collect()]
    assert _sorted(got) == _sorted(expected)


def test_payload_unknown_keys(spark, world):
    from rideflow.contract import COMMON_FIELDS, REQUIRED_FIELDS

    folder, _, latest, _, _ = world
    typed = [e for e in latest if e["event_type"] is not None]
    totals, counts = {}, {}
    for e in typed:
        totals[e["event_type"]] = totals.get(e["event_type"], 0) + 1
        keys = set((brute.obj(e["raw_payload"]) or {}).keys())
        known = set(COMMON_FIELDS) | set(REQUIRED_FIELDS.get(e["event_type"], ()))
        for k in keys - known:
            counts[(e["event_type"], k)] = counts.get((e["event_type"], k), 0) + 1
    expected = [(t, k, n, n / totals[t]) for (t, k), n in counts.items()]
    got = [tuple(x) for x in reports.payload_unknown_keys(spark, folder).collect()]
    assert _round(got) == _round(expected)


def test_monthly_rollup_totals_add_up(spark, world):
    folder, _, _, _, rides = world
    done = [r for r in rides if r["completed_at"] is not None]
    got = {(r.grain, r.month_start, r.service_id): (r.trips_completed, r.revenue)
           for r in reports.monthly_service_revenue(spark, folder).collect()}
    total = got[("all", None, None)]
    assert total[0] == len(done)
    assert math.isclose(total[1], sum(r["fare"] or 0.0 for r in done))
    months = {k: v for k, v in got.items() if k[0] == "month"}
    assert sum(v[0] for v in months.values()) == total[0]
    for (grain, month, _), (trips, _) in months.items():
        assert trips == sum(v[0] for k, v in got.items() if k[0] == "service" and k[1] == month)


def _history(versions, key, ts):
    by_key = {}
    for v in versions:
        by_key.setdefault(v[key], []).append(v)
    for vs in by_key.values():
        vs.sort(key=lambda v: (v[ts], v["event_id"]))
    return by_key


def test_driver_history_and_rating_changes(spark, world):
    folder, _, _, events, _ = world
    versions = [e for e in _of_type(events, "new_driver") if e["driver_id"] is not None and e["event_ts"] is not None]
    intervals, changes = [], []
    for driver, vs in _history(versions, "driver_id", "event_ts").items():
        for i, v in enumerate(vs):
            nxt = vs[i + 1]["event_ts"] if i + 1 < len(vs) else None
            intervals.append((v["event_id"], driver, v["name"], v["rating"], v["vehicle_id"], v["event_ts"], nxt,
                              i == len(vs) - 1, i + 1))
            if i and not brute.same_number(v["rating"], vs[i - 1]["rating"]):
                prev = vs[i - 1]["rating"]
                delta = None if v["rating"] is None or prev is None else v["rating"] - prev
                changes.append((v["event_id"], driver, v["event_ts"], prev, v["rating"], delta))
    assert _round(map(tuple, reports.driver_history_intervals(spark, folder).collect())) == _round(intervals)
    assert _round(map(tuple, reports.driver_rating_changes(spark, folder).collect())) == _round(changes)


def test_fare_timeline_and_chain_breaks(spark, world):
    folder, _, _, events, _ = world
    changes = [e for e in _of_type(events, "fare_changed") if e["service_id"] is not None and e["event_ts"] is not None]
    timeline, breaks = [], []
    for svc, cs in _history(changes, "service_id", "event_ts").items():
        for i, c in enumerate(cs):
            nxt = cs[i + 1]["event_ts"] if i + 1 < len(cs) else None
            timeline.append((c["event_id"], svc, c["old_fare"], c["new_fare"], c["event_ts"], nxt))
            if i:
                prev = cs[i - 1]["new_fare"]
                if (c["old_fare"] is None) != (prev is None) or (
                        c["old_fare"] is not None and prev is not None and abs(c["old_fare"] - prev) > 0.005):
                    breaks.append((c["event_id"], svc, c["event_ts"], c["old_fare"], prev))
    assert _round(map(tuple, reports.service_fare_timeline(spark, folder).collect())) == _round(timeline)
    assert _round(map(tuple, reports.fare_change_chain_breaks(spark, folder).collect())) == _round(breaks)


def test_sequence_splits_a_hot_key_across_days(spark):
    from rideflow.operators.sequence import sequence

    # Made-up versions of one hot key spread over three days, with a tie in time.
    rows = [("k", f"2026-04-0{d} 0{h}:00:00", f"e{d}{h}", float(d * 10 + h)) for d in (1, 2, 4) for h in (1, 2, 3)]
    rows.append(("k", "2026-04-02 02:00:00", "e2x", 99.0))
    df = spark.createDataFrame(rows, "k string, t string, e string, v double").withColumn("t", F.to_timestamp("t"))
    got = sorted((r.t, r.e, r._position, r._is_last, r._prev.v if r._prev else None, r._next_time)
                 for r in sequence(df, "k", "t", "e", ["v"]).collect())
    ordered = sorted((datetime.fromisoformat(r[1]), r[2], r[3]) for r in rows)
    for i, (t, e, pos, last, prev, nxt) in enumerate(got):
        assert (t, e) == ordered[i][:2]
        assert pos == i + 1 and last == (i == len(got) - 1)
        assert prev == (ordered[i - 1][2] if i else None)
        assert (nxt == ordered[i + 1][0]) if i + 1 < len(got) else nxt is None


def test_hourly_payment_method_mix(spark, world):
    folder, _, _, events, _ = world
    cells, hours = {}, {}
    for p in _of_type(events, "payment_completed"):
        if p["event_ts"] is None:
            continue
        h = p["event_ts"].replace(minute=0, second=0, microsecond=0)
        n, a = cells.get((h, p["payment_method"]), (0, 0.0))
        cells[(h, p["payment_method"])] = (n + 1, a + (p["amount"] or 0.0))
        hours[h] = hours.get(h, 0) + 1
    expected = [(h, m, n, a, n / hours[h]) for (h, m), (n, a) in cells.items()]
    assert _round(map(tuple, reports.hourly_payment_method_mix(spark, folder).collect())) == _round(expected)


def test_driver_utilisation_daily(spark, world):
    folder, _, _, _, rides = world
    groups = {}
    for r in rides:
        if r["completed_at"] is not None and r["driver_id"] is not None:
            groups.setdefault((r["completed_at"].date(), r["driver_id"]), []).append(r)
    expected = []
    for (day, driver), rs in groups.items():
        trips = [(r["completed_at"] - r["started_at"]).total_seconds() for r in rs if r["started_at"] is not None]
        starts = [r["started_at"] for r in rs if r["started_at"] is not None]
        first, last = (min(starts) if starts else None), max(r["completed_at"] for r in rs)
        total = sum(trips) if trips else None
        span = (last - first).total_seconds() if first else None
        expected.append((day, driver, len(rs), total, first, last,
                         total / span if span and span > 0 and total is not None else None))
    assert _round(map(tuple, reports.driver_utilisation_daily(spark, folder).collect())) == _round(expected)


def test_as_of_lookup_with_one_hot_service_day(spark):
    from datetime import timedelta as td

    from rideflow.operators.asof import latest_at

    # Made-up: 5,000 rides of one service in one day, fare changes before and during it.
    base = datetime(2026, 4, 20)
    rides = [(f"r{i}", "svc", base + td(seconds=17 * i)) for i in range(5000)]
    changes = [("c0", "svc", base - td(days=3), 10.0), ("c1", "svc", base + td(hours=2), 11.0),
               ("c2", "svc", base + td(seconds=17 * 700), 12.0), ("c3", "svc", base + td(hours=9), 13.0),
               ("c4", "other", base, 99.0)]
    left = spark.createDataFrame(rides, "ride_id string, service_id string, requested_at timestamp")
    right = spark.createDataFrame(changes, "event_id string, service_id string, valid_from timestamp, new_fare double")
    got = {r.ride_id: r._match.new_fare if r._match else None
           for r in latest_at(left, "requested_at", right, "valid_from", ["service_id"], "event_id",
                              ["new_fare"]).collect()}
    svc = sorted((c for c in changes if c[1] == "svc"), key=lambda c: c[2])
    for rid, _, t in rides:
        inforce = [c for c in svc if c[2] <= t]
        assert got[rid] == (inforce[-1][3] if inforce else None), rid


def test_overlapping_driver_rides(spark, world):
    folder, _, _, _, rides = world
    timed = [r for r in rides if r["driver_id"] is not None and r["started_at"] and r["completed_at"]
             and r["completed_at"] > r["started_at"]]
    by_driver = {}
    for r in sorted(timed, key=lambda r: (r["started_at"], r["ride_id"] or "")):
        by_driver.setdefault(r["driver_id"], []).append(r)
    expected = [
        (d, a["ride_id"], b["ride_id"], b["started_at"], (min(a["completed_at"], b["completed_at"]) - b["started_at"]).total_seconds())
        for d, own in by_driver.items() for i, a in enumerate(own) for b in own[i + 1:] if b["started_at"] < a["completed_at"]
    ]
    assert _round(map(tuple, reports.overlapping_driver_rides(spark, folder).collect())) == _round(expected)


def test_service_fare_vs_actual(spark, world):
    folder, _, _, _, rides = world
    done = {r["ride_id"] for r in rides if r["completed_at"]}
    groups = {}
    for r in reports.rides_with_fare_in_effect(spark, folder).collect():
        if r.ride_id in done:
            groups.setdefault((r.requested_at.date(), r.service_id), []).append((r.fare_in_effect, r.ride_fare))

    def mean(values):
        values = [v for v in values if v is not None]
        return math.fsum(values) / len(values) if values else None

    expected = []
    for key, fares in groups.items():
        announced, actual = mean(f for f, _ in fares), mean(f for _, f in fares)
        expected.append((*key, len(fares), announced, actual, actual / announced if announced and actual is not None else None))
    assert _round(map(tuple, reports.service_fare_vs_actual(spark, folder).collect())) == _round(expected)


def test_rider_first_ride_funnel(spark):
    day = datetime(2026, 4, 20, 12)
    riders = spark.createDataFrame(
        [("a", day), ("a", day + timedelta(days=3)), ("b", day), ("c", day), ("d", None)], "rider_id string, effective_at timestamp")
    trips = spark.createDataFrame([
        ("a", "a1", day, day + timedelta(hours=1)), ("b", "b1", day + timedelta(days=6), day + timedelta(days=7)),
        ("c", "c1", day - timedelta(seconds=1), day), ("d", "d1", day, day),
    ], "rider_id string, ride_id string, requested_at timestamp, completed_at timestamp")
    paid = spark.createDataFrame([("a1", day + timedelta(hours=2)), ("b1", day + timedelta(hours=2))], "ride_id string, event_ts timestamp")
    found = sorted(map(tuple, rider_first_ride_funnel(riders, trips, paid).collect()), key=repr)
    assert found == [(None, 1, 0, 0, 0), (day.date(), 3, 2, 1, 1)]


def test_kpi_settlement_equals_a_rebuild_per_load_day(spark, odd):
    bronze = read_table(spark, odd, "events_valid")
    got = {r[:4]: r.total_revenue for r in reports.kpi_settlement_by_load_day(spark, odd).collect()}
    days = sorted({r[0] for r in bronze.select(F.to_date("ingested_at")).distinct().collect()})
    # The first, the last and some days between.
    tried = {*days[:: max(1, len(days) // 5)], days[-1]}
    wanted = {}
    for day in tried:
        known = Layers(bronze.where(F.to_date("ingested_at") <= F.lit(day))).daily_ride_kpis
        wanted |= {(day, r.business_date, r.total_rides_requested, r.total_rides_completed): r.total_revenue for r in known.collect()}
    assert {k for k in got if k[0] in tried} == set(wanted)
    assert {k[0] for k in got} <= set(days)
    for key, revenue in wanted.items():
        assert got[key] == pytest.approx(revenue, nan_ok=True)
