"""Edge cases of scaling, resuming, outlines and delimited files."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

from pyspark.sql import types as T

from curbscope.functions.values import MISSING_TOKENS, parse_number, temporary_flag
from curbscope.operators.cleaning import clean_issues
from curbscope.operators.hotspots import coordinate_zscores, label_hotspots
from curbscope.operators.maps import polygon_centroids
from curbscope.plans import context, reports
from curbscope.plans.files import file_issues
from curbscope.sources.reports import REPORT_SCHEMA, read_report_csv
from curbscope.sources.sinks import read_delimited, write_delimited


def test_constant_axis_scales_to_zero(spark):
    rows = [(-122.33, float(i % 7)) for i in range(1000)]
    df = coordinate_zscores(spark.createDataFrame(rows, "longitude double, latitude double").repartition(5))
    assert {r.z_lon for r in df.collect()} == {0.0}


def test_resumed_run_keeps_every_label(spark, data_dir, scratch):
    issues = reports.clean_reports(spark, f"{data_dir}/sf0.001").select("label_id", "longitude", "latitude").distinct()
    first, again = (
        sorted(tuple(r) for r in label_hotspots(issues.repartition(n), run_dir=f"{scratch}/run").select("label_id", "longitude", "latitude", "issue_cluster").collect())
        for n in (3, 11)
    )
    assert first == again and all(r[3] is not None for r in again)


def test_flat_outline_takes_the_mean_of_its_corners(spark):
    ring = [[-122.4, 47.5], [-122.13, 47.77], [-122.2, 47.7], [-122.13, 47.77], [-122.4, 47.5]]
    rows = [(1, "Polygon", str([ring]), {"S_HOOD": "made up"})]
    shapes = spark.createDataFrame(rows, "feature_id long, geometry_type string, coordinates string, properties map<string,string>")
    got = polygon_centroids(shapes).first()
    assert abs(got.centroid_lon - sum(x for x, _ in ring[:4]) / 4) < 1e-9


def test_delimited_text_reads_back(spark, scratch):
    rows = [(1, 'one\n"two", three'), (2, "  spaces "), (3, "a,b")]
    df = spark.createDataFrame(rows, "id int, name string")
    write_delimited(df, f"{scratch}/out")
    back = read_delimited(spark, f"{scratch}/out", T.StructType(df.schema.fields))
    assert sorted(map(tuple, back.collect())) == rows


def test_csv_reports_with_quotes_and_line_breaks(spark, scratch):
    path = os.path.join(scratch, "reports.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write('label_id,properties/severity,description\n1,3,"he said ""no"", then\nleft"\n2,4,plain\n')
    got = read_report_csv(spark, path).collect()
    assert [(r.label_id, r.severity, r.description) for r in got] == [(1, "3", 'he said "no", then\nleft'), (2, "4", "plain")]


def test_file_issues_check_each_value_once(spark, scratch):
    """Java never compiles a method above 8,000 bytes: one that checks values
    again and again is interpreted, row by row."""
    columns = [f.name for f in REPORT_SCHEMA if f.name != "tags"]
    empty = spark.createDataFrame([], REPORT_SCHEMA).select(columns)
    write_delimited(empty, f"{scratch}/reports")
    stages = file_issues(spark, f"{scratch}/reports")._jdf.queryExecution().debug().codegenToSeq()
    assert max(stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())) <= 8000


def test_file_issues_without_missing_values(spark, scratch):
    # Made up for the test: a good report, then one with each marker in each column.
    good = {"label_id": "1", "longitude": "-122.3", "latitude": "47.6", "neighborhood": "north", "severity": "3", "is_temporary": "true", "time_created": "2024-01-02", "agree_count": "2", "description": "steep"}
    rows = [tuple(good.values())] + [tuple(m if c == column else v for c, v in good.items()) for m in MISSING_TOKENS for column in good]
    spark.createDataFrame(rows, list(good)).write.options(header=True, emptyValue='""').csv(f"{scratch}/reports")
    got, whole = file_issues(spark, f"{scratch}/reports"), clean_issues(read_report_csv(spark, f"{scratch}/reports"), columns=None)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, whole.collect()))
    optional = [c for c in good if c not in ("longitude", "latitude", "neighborhood", "severity")]
    assert got.count() == 1 + len(optional) * len(MISSING_TOKENS)
    assert all(got.where(f"{c} IS NULL").count() == len(MISSING_TOKENS) for c in optional)


def test_reporter_concentration(spark, data_dir):
    folder = f"{data_dir}/odd"
    kept = reports.C.clean_issues(reports.catalog.reports(spark, folder), ("neighborhood", "user_id")).collect()
    areas = defaultdict(Counter)
    for r in kept:
        areas[r.neighborhood.strip().lower()][r.user_id] += 1
    want = {}
    for name, placed in areas.items():
        known = sorted((n for user, n in placed.items() if user is not None), reverse=True)
        want[name] = (placed.total(), len(known), sum(known[:3]) / placed.total(), sum(known[:3]) / placed.total() > 0.5)
    assert {r[0]: tuple(r)[1:] for r in reports.reporter_concentration(spark, folder).collect()} == want


def test_numbers_in_text(spark):
    texts = {"3": 3, " 4.5\u00a0": 4.5, "+.5e1\n": 5, "-0.0": 0, "3d": None, "1e999": None, "-inf": None, "3 4": None, "nan": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", parse_number("text"), temporary_flag("text"))
    assert {t: (v, f) for t, v, f in rows.collect()} == {t: (v, int(bool(v))) for t, v in texts.items()}


def test_cleaning_searches_each_text_few_times(spark):
    issues = clean_issues(spark.createDataFrame([], REPORT_SCHEMA))
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = issues._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert 0 < plan.count("regexp_") <= 8


def test_area_table_is_one_partition(spark, scratch):
    row = "id AS label_id, 'Feature' AS feature_type, 'Point' AS geometry_type, id / 1000D AS longitude, id / 1000D AS latitude"
    rows = spark.range(60).selectExpr(*row.split(", "), "concat('Area ', id % 5) AS neighborhood", "'3' AS severity")
    rows.write.parquet(f"{scratch}/access_reports.parquet")
    table = context.area_table(spark, scratch)
    assert table.count() == 5 and table.rdd.getNumPartitions() == 1
