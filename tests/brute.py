"""Plain-Python restatements of the pipeline rules, used as brute-force oracles."""

from __future__ import annotations

import json
import math
import re
from datetime import datetime, timezone

from rideflow.contract import LOCATION_FIELDS, NUMERIC_FIELDS

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}:\d{2})?)?$")
NUM = re.compile(r"^\s*[+-]?(?:(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|nan|inf|infinity)\s*$", re.IGNORECASE)


def _no_constants(name):
    raise ValueError(f"bare {name} is not JSON")


def loads(text):
    """Strict JSON: one value, no NaN/Infinity constants."""
    return json.loads(text, parse_constant=_no_constants)


def instant(value):
    if not isinstance(value, str) or not ISO.match(value):
        return None
    try:
        ts = datetime.fromisoformat(value.replace("Z", "+00:00"))
    except ValueError:
        return None
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=timezone.utc)
    return ts.astimezone(timezone.utc).replace(tzinfo=None)


def number(value):
    """What a numeric column holds for a JSON value: a number, or a string that spells one."""
    spelled = json.dumps(value) if type(value) in (int, float) else value
    return float(spelled) if isinstance(spelled, str) and NUM.match(spelled) else None


def same_number(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def text(value):
    """Strings as given, other values as JSON text, None when absent or null."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


def obj(payload):
    try:
        v = loads(payload)
    except (ValueError, TypeError):
        return None
    return v if isinstance(v, dict) else None


def latest_events(bronze_rows):
    """dedup_latest_event over dict rows of the stored Bronze table."""
    best = {}
    for r in bronze_rows:
        p = obj(r["raw_payload"]) or {}
        eid = r["event_id"] if r["event_id"] is not None else text(p.get("event_id"))
        etype = r["event_type"] if r["event_type"] is not None else text(p.get("event_type"))
        ets = r["event_ts"] if r["event_ts"] is not None else instant(p.get("event_ts"))
        key = (ets is not None, ets or datetime.min, r["ingested_at"], r["source_file"], r["raw_payload"].encode())
        row = dict(event_id=eid, event_type=etype, event_ts=ets, event_date=r["event_date"],
                   raw_payload=r["raw_payload"], source_file=r["source_file"], run_id=r["run_id"],
                   bronze_ingested_at=r["ingested_at"])
        if eid not in best or key > best[eid][0]:
            best[eid] = (key, row)
    return [row for _, row in best.values()]


def extracted(event):
    p = obj(event["raw_payload"]) or {}
    out = dict(event)
    for name in ("vehicle_id", "model", "license_plate", "service_id", "name", "service_type", "driver_id",
                 "license_number", "rider_id", "email", "phone", "ride_id", "payment_id", "payment_method"):
        out[name] = text(p.get(name))
    out["vehicle_type"] = text(p.get("type"))
    for name in NUMERIC_FIELDS:
        out[name] = number(p.get(name))
    for name in ("started_at", "completed_at"):
        out[name] = instant(p.get(name))
    for which in LOCATION_FIELDS:
        v = p.get(which)
        if isinstance(v, str):
            v = obj(v)
        v = v if isinstance(v, dict) else {}
        out[f"{which}_latitude"] = number(v.get("latitude"))
        out[f"{which}_longitude"] = number(v.get("longitude"))
        out[f"{which}_address"] = text(v.get("address"))
    return out


LOCATION_COLUMNS = ("pickup_latitude", "pickup_longitude", "pickup_address",
                    "dropoff_latitude", "dropoff_longitude", "dropoff_address")


def rides(events):
    """silver_rides over extracted latest events."""
    groups = {}
    for e in events:
        if e["event_type"] in ("ride_requested", "ride_started", "trip_completed"):
            groups.setdefault(e["ride_id"], []).append(e)
    out = []
    for ride_id, evs in groups.items():
        order = sorted(evs, key=lambda e: (e["event_ts"] is None, e["event_ts"] or datetime.min, e["event_id"]))

        def first(col):
            return next((e[col] for e in order if e[col] is not None), None)

        def earliest(etype, col):
            vals = [e[col] if col and e[col] is not None else e["event_ts"] for e in evs if e["event_type"] == etype]
            vals = [v for v in vals if v is not None]
            return min(vals) if vals else None

        def biggest(col):
            vals = [e[col] for e in evs if e[col] is not None]
            return max(vals) if vals else None

        r = dict(ride_id=ride_id, rider_id=first("rider_id"), driver_id=first("driver_id"),
                 service_id=first("service_id"), requested_at=earliest("ride_requested", None),
                 started_at=earliest("ride_started", "started_at"),
                 completed_at=earliest("trip_completed", "completed_at"),
                 distance_km=biggest("distance_km"), fare=biggest("fare"),
                 source_file=biggest("source_file"), run_id=biggest("run_id"),
                 bronze_ingested_at=biggest("bronze_ingested_at"))
        for c in LOCATION_COLUMNS:
            r[c] = first(c)
        r["ride_status"] = "completed" if r["completed_at"] else "started" if r["started_at"] else "requested"
        out.append(r)
    return out


def daily_kpis(ride_rows):
    days = {}
    for r in ride_rows:
        t = r["requested_at"] or r["started_at"] or r["completed_at"]
        d = t.date() if t else None
        days.setdefault(d, []).append(r)
    out = {}
    for d, rs in days.items():
        fares = [r["fare"] for r in rs if r["fare"] is not None]
        dists = [r["distance_km"] for r in rs if r["distance_km"] is not None]
        done = sum(1 for r in rs if r["completed_at"] is not None)
        out[d] = (len(rs), done, sum(r["fare"] or 0.0 for r in rs),
                  sum(fares) / len(fares) if fares else None, sum(dists) / len(dists) if dists else None,
                  done / len(rs))
    return out
