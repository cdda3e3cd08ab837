"""Reports in outlines, against a plain even-odd test; density and yearly scores."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict

import pytest

from curbscope.operators.history import score_history, yearly_spans
from curbscope.operators.location import area_density, locate
from curbscope.operators.segments import kmeans_segments
from curbscope.plans import places
from curbscope.sources import catalog

SHAPE = "feature_id long, geometry_type string, coordinates string, properties map<string,string>"


def in_ring(ring, x, y) -> bool:
    inside = False
    for (x1, y1, *_), (x2, y2, *_) in zip(ring, ring[1:] + ring[:1]):
        if (y1 > y) != (y2 > y) and x < x1 + (x2 - x1) * (y - y1) / (y2 - y1):
            inside = not inside
    return inside


def holder(features, x, y):
    if x is None or y is None or not (math.isfinite(x) and math.isfinite(y)):
        return None
    held = (i for i, parts in features if any(in_ring(p[0], x, y) and not any(in_ring(h, x, y) for h in p[1:]) for p in parts))
    return min(held, default=None)


def parsed(shapes):
    return [(r.feature_id, [c] if r.geometry_type == "Polygon" else c) for r in shapes.collect() for c in [json.loads(r.coordinates)]]


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_reports_lie_in_their_outlines(spark, data_dir, table):
    root = f"{data_dir}/{table}"
    features = parsed(catalog.shapes(spark, root))
    want = [(r.label_id, holder(features, r.longitude, r.latitude)) for r in catalog.reports(spark, root).limit(2500).collect()]
    got = defaultdict(set)
    for r in places.locate_reports(spark, root).collect():
        got[r.label_id].add(r.feature_id)
    assert sum(f is not None for _, f in want) > 1000
    assert [(i, f) for i, f in want if f not in got[i]] == []


def test_holes_parts_and_overlaps(spark):
    square = lambda x, y, a: [[x, y], [x + a, y], [x + a, y + a], [x, y + a], [x, y]]
    star = [[5 + (4 if i % 2 else 1.5) * math.cos(i * 0.7), 5 + (4 if i % 2 else 1.5) * math.sin(i * 0.7)] for i in range(9)]
    shapes = [
        (7, "Polygon", json.dumps([square(0, 0, 10), square(2, 2, 3), square(4, 4, 3)[::-1]]), {"S_HOOD": "a"}),  # overlapping holes
        (3, "MultiPolygon", json.dumps([[square(8, 8, 4)], [square(20, 0, 1), square(20.2, 0.2, 0.5)]]), {"S_HOOD": "b"}),
        (9, "Polygon", json.dumps([star]), {"S_HOOD": "c"}),
    ]
    table, rng = spark.createDataFrame(shapes, SHAPE), random.Random(2)
    points = [(i, rng.uniform(-1, 22), rng.uniform(-1, 13), "x") for i in range(3000)]
    points += [(5000, None, 1.0, "x"), (5001, float("inf"), 1.0, "x"), (5002, float("nan"), 1.0, None), (0, *points[0][1:])]
    features = parsed(table)
    want = {(i, holder(features, x, y)) for i, x, y, _ in points}
    frame = spark.createDataFrame(points, "label_id long, longitude double, latitude double, outlines string")
    for cells in (1, 7, 256):
        found = locate(frame, table, cells)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "Cartesian" not in plan and "NestedLoop" not in plan
        assert {(r.label_id, r.feature_id) for r in found.collect()} == want


def test_density(spark):
    issues = spark.createDataFrame([("A ",)] * 6 + [("b",)] * 2 + [("elsewhere",), (None,)], "neighborhood string")
    areas = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 1.0), ("c", 1.0), (None, 9.0)], "name_norm string, area double")
    got = {r.name_norm: tuple(r)[1:] for r in area_density(issues, areas).collect()}
    assert got == {"a": (6, 2.0, 4.0, 1.5, 1.0), "b": (2, 1.0, 2.0, 1.0, 0.0), "c": (0, 1.0, 2.0, 0.0, pytest.approx(-math.sqrt(2)))}
    assert {r.density_ratio for r in area_density(issues.filter("false"), areas).collect()} == {None}


def test_scores_of_every_year_equal_a_replay(spark):
    rng, when = random.Random(4), lambda: dt.datetime(rng.randint(2019, 2024), rng.choice([1, 7, 12]), rng.choice([1, 31]), 23, 59)
    reports = [(i, rng.choice("AB"), rng.choice(["1", "3", "5", "?", None]), rng.choice(["true", "false"]), when()) for i in range(300)]
    revisions = []
    for k in range(500):
        action = rng.choice(["update", "Update", "update", "delete", "other"])
        revisions.append((k, rng.randrange(330), when(), action, rng.choice([None, "2", "4", "x"]), rng.choice([None, "true", "false"]), None))
    table = spark.createDataFrame(reports, "label_id long, neighborhood string, severity string, is_temporary string, time_created timestamp")
    edits = "revision_id long, label_id long, revised_at timestamp, action string, new_severity string, new_is_temporary string, new_label_type string"
    hotspots = spark.createDataFrame([(i, i % 4 - 1) for i in range(300)], "label_id long, issue_cluster int")
    want = {}
    for year in sorted({r[4].year for r in reports}):
        standing = defaultdict(list)
        for i, area, severity, temporary, created in reports:
            due = sorted((r[2], r[0], r) for r in revisions if r[1] == i and r[2].year <= year and r[3] != "other")
            for *_, r in due:
                if r[3] != "delete":
                    severity, temporary = r[4] or severity, r[5] or temporary
            if created.year <= year and i % 4 and severity not in (None, "?", "x") and not any(r[3] == "delete" for *_, r in due):
                standing[area].append((i % 4, float(severity), temporary == "true"))
        for area, rows in standing.items():
            clusters, severities, flags = zip(*rows)
            want[year, area] = (len(rows), len(set(clusters)), sum(severities) / len(rows), sum(flags) / len(rows))
    got = score_history(table, spark.createDataFrame(revisions + revisions[:50], edits), hotspots).collect()
    assert {(r.year, r.neighborhood) for r in got} == set(want)
    for r in got:
        assert (r.issue_count, r.cluster_count, r.avg_severity, r.temp_issue_ratio) == pytest.approx(want[r.year, r.neighborhood])
    assert yearly_spans(table.filter("false"), spark.createDataFrame(revisions, edits), 2024).count() == 0


def test_segments_of_tied_points(spark):
    rows = spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 2.0)], "name string, x double")
    got = {r.name: r.neighborhood_cluster for r in kmeans_segments(rows, "name", ["x"], 3).collect()}
    assert set(got.values()) == {0, 1, 2} and got["d"] not in (got["a"], got["b"], got["c"])
    same = {r.neighborhood_cluster for r in kmeans_segments(rows.filter("x = 1"), "name", ["x"], 3).collect()}
    assert same == {0, 1, 2}
