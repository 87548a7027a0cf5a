"""Positions, map assets and the ownership graph on hand-built and landed rows."""

import datetime as dt

import json
import math

from marketlake.operators import geo, ownership
from marketlake.plans import layers
from marketlake.sources import schemas
from tests.conftest import data_dir


def payloads(spark, source, bodies):
    # Payload bodies made up for the test.
    rows = [(source, "u", dt.date(2026, 1, 1), i, {}, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, schemas.FEED_PAYLOADS)


def test_airborne_altitude_and_box(spark):
    ac = {"ac": [
        {"hex": "a", "flight": " KCX1 ", "lat": 45.0, "lon": 60.0, "alt_baro": 10000, "desc": "airbus a-320neo"},
        {"hex": "b", "lat": 45.0, "lon": 60.0, "alt_baro": "ground"},
        {"hex": "c", "lat": 45.0, "lon": 60.0, "alt_baro": "1000"},
        {"hex": "d", "lat": 39.9, "lon": 60.0, "alt_baro": 100},
    ]}
    rows = geo.airborne_flights(payloads(spark, "aircraft", [json.dumps(ac), "{truncated"])).collect()
    assert [(r.hex, r.alt_m, r.callsign, r.name) for r in rows] == [("a", 3048, "KCX1", "Airbus A-320Neo")]


def test_vessels_aliases_and_zero(spark):
    body = json.dumps({"vessels": [{"mmsi": 1, "shipname": "A", "latitude": 43.0, "lon": 50.0, "sog": 3.0},
                                   {"mmsi": 2, "name": "B", "lat": 0, "lon": 50.0}, {"mmsi": 3, "name": "", "shipname": "C", "lat": 1.0, "longitude": 2.0}]})
    rows = geo.vessel_positions(payloads(spark, "vessels", [body, json.dumps([{"mmsi": 4, "lat": 1, "lon": 1}])])).collect()
    assert sorted((r.mmsi, r.name, r.lat, r.lon, r.speed) for r in rows) == [(1, "A", 43.0, 50.0, 3.0), (3, "C", 1.0, 2.0, None), (4, None, 1.0, 1.0, None)]


def test_flight_states_need_numbers(spark):
    body = json.dumps({"states": [["x", " AB1 ", 0, 0, 0, 50.5, 45.5, 1000, 0, 200, 90], ["y", None, 0, 0, 0, None, 45.0], ["z", "Q", 0, 0, 0, "51", 45.0]]})
    rows = geo.flight_states(payloads(spark, "flight_states", [body])).collect()
    assert [(r.id, r.callsign, r.lon, r.heading) for r in rows] == [("x", "AB1", 50.5, 90.0)]


def test_size_classes(spark):
    df = spark.createDataFrame([("mines", "m1", 4000.0), ("mines", "m2", None), ("ports", "p1", 2e7), ("rail", "r1", 10.9)],
                               "layer string, feature_id string, size double")
    got = {r.feature_id: (r.size_used, r.size_class) for r in geo.asset_size_class(df).collect()}
    assert got == {"m1": (4000.0, 1), "m2": (1000.0, 0), "p1": (2e7, 2), "r1": (10.9, 0)}


def brute_force(edges):
    out = {}
    nodes = {a for a, _ in edges} | {b for _, b in edges}
    adj = {}
    for (a, b), w in edges.items():
        adj.setdefault(a, []).append((b, w))

    def walk(start, node, seen, prod, hops):
        for nxt, w in adj.get(node, []):
            if nxt in seen:
                continue
            p = prod * w
            cur = out.get((start, nxt), (0.0, math.inf))
            out[(start, nxt)] = (cur[0] + p, min(cur[1], hops + 1))
            walk(start, nxt, seen | {nxt}, p, hops + 1)

    for n in nodes:
        walk(n, n, {n}, 1.0, 0)
    return {k: (v[0] * 100, v[1]) for k, v in out.items()}


def test_effective_stakes_match_path_enumeration(spark):
    stakes = layers.raw(spark, data_dir("sf0.01"), "owner_stakes")
    edges = {}
    for r in stakes.collect():
        if r.stake is not None and r.from_id != r.to_id:
            edges[(r.from_id, r.to_id)] = edges.get((r.from_id, r.to_id), 0.0) + r.stake / 100.0
    want = brute_force(edges)
    got = {(r.owner_id, r.owned_id): (r.effective_pct, r.min_hops) for r in ownership.effective_stakes(stakes).collect()}
    assert set(got) == set(want)
    for k, (pct, hops) in want.items():
        assert math.isclose(got[k][0], pct, rel_tol=1e-9) and got[k][1] == hops


def test_effective_stakes_cycle(spark):
    # A small graph with a cycle, made up for the test.
    rows = [("a", "b", 50.0, None, None, None), ("b", "c", 50.0, None, None, None), ("c", "a", 10.0, None, None, None),
            ("a", "c", 20.0, None, None, None), ("a", "a", 5.0, None, None, None)]
    got = {(r.owner_id, r.owned_id): round(r.effective_pct, 9) for r in ownership.effective_stakes(spark.createDataFrame(rows, schemas.OWNER_STAKES)).collect()}
    assert got[("a", "c")] == 45.0 and ("a", "a") not in got and got[("b", "a")] == 5.0




def test_geojson_features_round_trip(spark):
    flights = geo.airborne_flights(layers.raw(spark, data_dir("sf0.01"), "feed_payloads"))
    rows = {(r.seq, r.pos): r.asDict() for r in flights.collect()}
    feats = flights.select("seq", "pos", geo.to_features(flights).alias("feature")).collect()
    assert len(feats) == len(rows) > 0
    for f in feats:
        doc = json.loads(f.feature)
        row = rows[(f.seq, f.pos)]
        assert doc["type"] == "Feature" and doc["geometry"] == {"type": "Point", "coordinates": [row["lon"], row["lat"]]}
        assert doc["properties"] == row


def test_flight_enrichment_rules(spark):
    rows = [(1, 0, "x", "KCX12", 45.0, 60.0, 1000, 1.0, 1.0, 500.0, 10.0, "7700", "A"),
            (1, 1, "y", "ZZ9", 45.0, 60.0, 1000, 1.0, 1.0, -100.0, 100.0, "1200", "B"),
            (1, 2, "z", None, 45.0, 60.0, 1000, 1.0, 1.0, -300.0, 4000.0, None, "C")]
    df = spark.createDataFrame(rows, "seq long, pos int, hex string, callsign string, lat double, lon double, alt_m long, gs double, "
                                     "track double, baro_rate double, seen_pos double, squawk string, name string")
    got = {r.hex: (r.airline, r.emergency, r.live, r.age_band, r.vertical, r.ticker) for r in geo.enrich_flights(df).collect()}
    assert got["x"] == ("Kazcargo Express", True, True, "fresh", "climbing", "BRKA")
    assert got["y"] == ("Private", False, False, "stale", "level", None)
    assert got["z"] == (None, False, False, "lost", "descending", None)
