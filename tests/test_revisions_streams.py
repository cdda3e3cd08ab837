"""Revision merging against a step-by-step replay, and the streaming jobs
against the batch results after a stop and restart. All rows are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from curbscope.operators import cleaning as C
from curbscope.operators import revisions as R
from curbscope.operators.exports import latest_exports
from curbscope.operators.severity import exact_split
from curbscope.plans.revisions import current_reports
from curbscope.sources.reports import REPORT_SCHEMA
from curbscope.sources.revisions import REVISION_SCHEMA
from curbscope.streaming import streams, tables

T0 = dt.datetime(2024, 1, 1)


def _report(i, sev, tmp="false", hood="Alpha", lon=-122.3, lat=47.6, agree=0, ltype="Obstacle", t=0):
    return (i, "Feature", "Point", lon, lat, ltype, hood, sev, tmp, None, [], "u1", "p1",
            T0 + dt.timedelta(days=t), agree, 0)


REPORTS = [
    _report(1, "3", agree=1),
    _report(1, "4", agree=2),           # later export of report 1
    _report(1, "4", agree=2),           # exact repeat
    _report(2, " 2 ", "TRUE", hood=" alpha", t=-300),   # late row
    _report(3, "NA", hood="Beta"),       # missing severity: rejected
    _report(4, "5", "1", hood="Beta", lon=float("nan")),  # bad location: rejected
    _report(5, "1.0", "no", hood="Beta", ltype=None),
    _report(6, "2", "yes", hood=None),   # no area: rejected
    _report(7, "3d", hood="Gamma"),      # not a number: rejected
    _report(8, "4", "t", hood="Gamma"),
]


def _rev(rid, label, sec, action, sev=None, tmp=None, ltype=None):
    return (rid, label, T0 + dt.timedelta(seconds=sec), action, sev, tmp, ltype, "e1", "validator", None)


REVISIONS = [
    _rev(10, 1, 50, "update", sev="5"),
    _rev(11, 1, 40, "update", sev="1", tmp="true"),   # earlier edit, arrives later
    _rev(11, 1, 40, "update", sev="1", tmp="true"),   # delivered twice
    _rev(12, 2, 10, "DELETE"),
    _rev(13, 2, 20, "update", sev="4"),               # after the delete: no effect
    _rev(14, 99, 10, "update", sev="4"),              # unknown report
    _rev(15, 5, 10, "Update ", ltype="CurbRamp"),
    _rev(16, 5, 10, "update", ltype="NoSidewalk"),    # same time: higher id wins
    _rev(17, 8, 30, "remove"),
    _rev(18, 8, 5, "bogus", sev="1"),                 # bad action
]


def replay():
    """Apply revisions one by one in (revised_at, revision_id) order."""
    latest = {}
    for r in REPORTS:
        if r[0] not in latest or r[14] >= latest[r[0]][14]:
            latest[r[0]] = r
    state = {i: {"severity": r[7], "is_temporary": r[8], "label_type": r[5], "neighborhood": r[6],
                 "revision_count": 0, "last_revised_at": None} for i, r in latest.items()}
    deleted = set()
    for rid, label, at, action, sev, tmp, ltype, *_ in sorted(set(REVISIONS), key=lambda x: (x[2], x[0])):
        act = action.strip().lower()
        act = "delete" if act == "remove" else act
        if act not in ("update", "delete") or label not in state:
            continue
        s = state[label]
        s["revision_count"] += 1
        s["last_revised_at"] = max(filter(None, [s["last_revised_at"], at]))
        if label in deleted:
            continue
        if act == "delete":
            deleted.add(label)
            continue
        for k, v in (("severity", sev), ("is_temporary", tmp), ("label_type", ltype)):
            if v is not None:
                s[k] = v
    return {i: s for i, s in state.items() if i not in deleted}


def _frames(spark):
    return (spark.createDataFrame(REPORTS, REPORT_SCHEMA), spark.createDataFrame(REVISIONS, REVISION_SCHEMA))


def _as_dict(rows):
    return {r["label_id"]: {k: r[k] for k in r.asDict() if k != "label_id"} for r in rows}


def test_apply_revisions_matches_replay(spark):
    reports, revs = _frames(spark)
    got = _as_dict(R.apply_revisions(reports, revs).collect())
    assert got == replay()


def test_latest_exports_shuffle_each_value_once(spark):
    names = "label_id long, severity string, is_temporary string, label_type string, neighborhood string, agree_count int, disagree_count int"
    rows = [
        (1, "1", "no", "ramp", "a", None, 9), (1, "2", None, None, None, 0, None),  # a null count is lowest
        (2, "", "no", "ramp", "a", 1, 1), (2, None, "yes", "ramp", "a", 1, 1),  # null and empty text rank alike
        (3, None, None, None, None, None, None), (3, None, None, None, None, None, None),
        (None, "5", "", "", "", 2, 2), (None, "4", "", "", "", 2, 2),
    ]
    exports = spark.createDataFrame(rows, names)
    latest = latest_exports(exports)
    want = {(1, "2", None, None, None, 0, None, 2), (2, None, "yes", "ramp", "a", 1, 1, 2), (3, *[None] * 6, 2), (None, "5", "", "", "", 2, 2, 2)}
    assert set(map(tuple, latest.collect())) == want
    assert set(map(tuple, latest_exports(exports.withColumn("note", F.lit("x"))).drop("note").collect())) == want
    assert "max_by" not in latest._jdf.queryExecution().executedPlan().toString()


def test_current_reports_carry_only_what_issues_need(spark, scratch):
    reports, revs = _frames(spark)
    reports.write.parquet(f"{scratch}/access_reports.parquet")
    revs.write.parquet(f"{scratch}/report_revisions.parquet")
    current = current_reports(spark, scratch)
    assert sorted(r.label_id for r in current.collect()) == sorted(replay())
    assert "description" not in current._jdf.queryExecution().executedPlan().toString()


def test_quarantine_reasons(spark):
    reports, revs = _frames(spark)
    got = sorted((r["revision_id"], r["reason"]) for r in R.revision_quarantine(revs, reports).collect())
    assert got == [(11, "repeat"), (14, "unknown_report"), (18, "bad_action")]


def _land(spark, rows, schema, folder, parts):
    """Write rows as several files into a fresh folder."""
    spark.createDataFrame(rows, schema).repartition(parts).write.parquet(folder)


def test_revision_feed_stream_after_restart(spark, scratch):
    reports, _ = _frames(spark)
    first, second = REVISIONS[:5], REVISIONS[5:]
    _land(spark, first, REVISION_SCHEMA, f"{scratch}/landing/a", 2)
    for q in [streams.start_revision_feed(spark, reports, f"{scratch}/landing/*", f"{scratch}/cur", f"{scratch}/ck")]:
        q.awaitTermination()
    _land(spark, second, REVISION_SCHEMA, f"{scratch}/landing/b", 3)
    q = streams.start_revision_feed(spark, reports, f"{scratch}/landing/*", f"{scratch}/cur", f"{scratch}/ck", files_per_trigger=1)
    q.awaitTermination()
    assert _as_dict(streams.read_current_reports(spark, f"{scratch}/cur").collect()) == replay()


def test_intake_and_area_totals_after_restart(spark, scratch):
    raw = spark.createDataFrame(REPORTS, REPORT_SCHEMA)
    clean = C.clean_issues(raw)
    _land(spark, REPORTS[:5], REPORT_SCHEMA, f"{scratch}/landing/a", 2)
    land = f"{scratch}/landing/*"
    for _ in range(2):
        for q in streams.start_report_intake(spark, land, f"{scratch}/t", f"{scratch}/q", f"{scratch}/ck1", files_per_trigger=1):
            q.awaitTermination()
        streams.start_area_totals(spark, land, f"{scratch}/areas", f"{scratch}/ck2", files_per_trigger=1).awaitTermination()
        _land(spark, REPORTS[5:], REPORT_SCHEMA, f"{scratch}/landing/b", 2) if _ == 0 else None
    got = sorted(map(tuple, streams.read_intake(spark, f"{scratch}/t").collect()), key=str)
    want = sorted(map(tuple, clean.distinct().collect()), key=str)
    assert got == want
    rejected = sorted((r["label_id"], r["reason"]) for r in spark.read.parquet(f"{scratch}/q").collect())
    assert rejected == [(3, "no_severity"), (4, "no_longitude"), (6, "no_neighborhood"), (7, "bad_severity")]
    totals = {r["neighborhood"]: tuple(r)[1:] for r in streams.read_area_totals(spark, f"{scratch}/areas").collect()}
    want_totals = {r["neighborhood"]: tuple(r)[1:] for r in streams.area_totals(clean).collect()}
    assert totals == want_totals
    assert totals["Alpha"][0] == 3  # repeats count in the running totals


def test_keyed_table_survives_a_broken_write(spark, scratch):
    table, names = f"{scratch}/table", "id long, name string"
    tables.upsert(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], names), table, 0)
    second = spark.createDataFrame([(2, "new"), (3, "d")], names)
    second.withColumn(tables.TOMBSTONE, F.lit(False)).write.parquet(f"{table}/changes/batch=1/attempt=broken")
    os.remove(f"{table}/changes/batch=1/attempt=broken/_SUCCESS")  # as if the job had died before the end
    read = lambda: sorted(map(tuple, tables.read_keyed(spark, table, "id").collect()), key=str)
    assert read() == [(1, "a"), (2, "b"), (None, "c")]
    for _ in range(2):  # a replay, and one more
        tables.upsert(second, table, 1)
        assert read() == [(1, "a"), (2, "new"), (3, "d"), (None, "c")]
    assert spark.read.parquet(f"{table}/changes/batch=1").count() == 4  # the broken attempt and one whole, no other rows
    tables.compact(spark, table, "id")
    gone = spark.createDataFrame([(1, None, True), (None, "e", False)], f"{names}, {tables.TOMBSTONE} boolean")
    tables.upsert(gone, table, 2)
    assert read() == [(2, "new"), (3, "d"), (None, "e")]


def test_keyed_rows_join_without_another_shuffle(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (None, "b")], "id long, name string")
    tables.upsert(rows, f"{scratch}/t", 0)
    kept = tables.read_keyed(spark, f"{scratch}/t", "id")
    joined = spark.range(9).hint("merge").join(kept, "id", "left")
    assert sorted(map(tuple, joined.where("name IS NOT NULL").collect())) == [(1, "a")]
    plan = joined._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange hashpartitioning") == 2  # the rows of each side, once


def test_replaced_rows_write_only_what_differs(spark, scratch):
    names = "id long, name string"
    tables.replace_rows(spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], names), f"{scratch}/t", "id")
    got = tables.replace_rows(spark.createDataFrame([(1, "a"), (3, "c"), (4, "d")], names), f"{scratch}/t", "id")
    assert sorted(map(tuple, got.collect())) == [(1, "a"), (3, "c"), (4, "d")]
    assert {r.id for r in spark.read.parquet(f"{scratch}/t/changes/batch=1").collect()} == {2, 3, 4}


def test_split_does_not_depend_on_partitioning(spark):
    rows = [(i, f"area {i % 7}", (i % 50) / 10 + 0.1) for i in range(2000)] + [(1, "area 1", 0.2)] * 9001
    issues = spark.createDataFrame(rows, "label_id long, neighborhood string, severity_num double")
    drawn = []
    for parts in (3, 11):
        split = exact_split(issues.repartition(parts))
        drawn.append(sorted(tuple(r) for r in split.where("split = 'test'").collect()))
        assert split.count() == len(rows)
    assert drawn[0] == drawn[1] and len(drawn[0]) == math.ceil(0.2 * len(rows))
    assert 1500 < sum(r[0] == 1 for r in drawn[0]) < 2100  # copies are drawn one by one
