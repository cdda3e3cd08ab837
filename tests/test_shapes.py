"""Outline parsing and centroids against plain Python over the parsed
GeoJSON coordinates, and the first feature per name against SQL."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest

from curbscope.plans import maps
from curbscope.plans import reports_sql as Q

from .compare import duck, rows_equal


def _parts(geometry_type, text):
    c = json.loads(text)
    return [c] if geometry_type == "Polygon" else c


def _centroid(parts):
    # Shift to the first vertex so the cross products do not cancel.
    ox, oy = parts[0][0][0]
    parts = [[[(x - ox, y - oy) for x, y in ring] for ring in part] for part in parts]
    x, y, a = _centroid_local(parts)
    return x + ox, y + oy, a


def _centroid_local(parts):
    a_sum = cx = cy = 0.0
    for part in parts:
        for ri, ring in enumerate(part):
            a = sx = sy = 0.0
            for (x0, y0), (x1, y1) in zip(ring, ring[1:] + ring[:1]):
                cr = x0 * y1 - x1 * y0
                a += cr
                sx += (x0 + x1) * cr
                sy += (y0 + y1) * cr
            a /= 2
            if a == 0:
                continue
            rx, ry = sx / (6 * a), sy / (6 * a)
            w = abs(a) if ri == 0 else -abs(a)
            a_sum += w
            cx += w * rx
            cy += w * ry
    if a_sum == 0:
        pts = [v for part in parts for ring in part for v in ring[:-1]]
        return sum(p[0] for p in pts) / len(pts), sum(p[1] for p in pts) / len(pts), 0.0
    return cx / a_sum, cy / a_sum, a_sum


@pytest.fixture(scope="module")
def shapes(data_dir):
    folder = f"{data_dir}/sf0.001"
    return folder, pq.read_table(f"{folder}/area_shapes.parquet").to_pylist()


def test_outline_counts(spark, shapes):
    folder, rows = shapes
    got = {r["feature_id"]: r for r in maps.read_area_shapes(spark, folder).collect()}
    assert len(got) == len(rows)
    for s in rows:
        parts = _parts(s["geometry_type"], s["coordinates"])
        g = got[s["feature_id"]]
        assert g["name"] == dict(s["properties"]).get("S_HOOD")
        assert g["parts"] == len(parts)
        assert g["rings"] == sum(len(p) for p in parts)
        assert g["vertices"] == sum(len(r) for p in parts for r in p)


def test_centroids(spark, shapes):
    folder, rows = shapes
    got = {r["feature_id"]: r for r in maps.polygon_centroids(spark, folder).collect()}
    for s in rows:
        x, y, a = _centroid(_parts(s["geometry_type"], s["coordinates"]))
        g = got[s["feature_id"]]
        assert math.isclose(g["centroid_lon"], x, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g["centroid_lat"], y, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(g["area"], a, rel_tol=1e-6, abs_tol=1e-12)


def test_first_shape_per_name(spark, data_dir):
    for folder in (f"{data_dir}/sf0.001", f"{data_dir}/sf0.01"):
        got = [tuple(r) for r in maps.first_shape_per_name(spark, folder).collect()]
        rows_equal(got, duck(Q.FIRST_SHAPE_PER_NAME_SQL, folder))
