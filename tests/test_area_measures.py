"""Area measures, labels and classes against SQL over the same hotspot-
labelled issues (the labels themselves are checked against a brute-force
DBSCAN in test_density)."""

from __future__ import annotations

import os

import duckdb
import pytest

from curbscope.plans import areas, context

from .compare import rows_equal

STATS = """
SELECT neighborhood, count(*) AS issue_count, count(DISTINCT issue_cluster) AS cluster_count,
       avg(severity_num) AS avg_severity, avg(is_temporary_num) AS temp_issue_ratio
FROM lab WHERE issue_cluster <> -1 GROUP BY neighborhood
"""

SQL = {
    "area_stats": STATS,
    "accessibility_scores": f"""
        SELECT neighborhood, issue_count,
               0.4 * issue_count + 0.2 * cluster_count + 0.3 * avg_severity + 0.1 * temp_issue_ratio
        FROM ({STATS})""",
    "count_quantiles": f"""
        SELECT quantile_cont(issue_count, 0.33), quantile_cont(issue_count, 0.66) FROM ({STATS})""",
    "issue_level_labels": f"""
        WITH s AS ({STATS}),
        q AS (SELECT quantile_cont(issue_count, 0.33) AS q33, quantile_cont(issue_count, 0.66) AS q66 FROM s)
        SELECT neighborhood, issue_count, temp_issue_ratio,
               CASE WHEN issue_count > q66 THEN 'High Issue' WHEN issue_count > q33 THEN 'Medium Issue'
                    ELSE 'Low Issue' END
               || CASE WHEN temp_issue_ratio > 0.5 THEN ', Mostly Temporary' ELSE '' END
        FROM s, q""",
    "area_type_counts": """
        SELECT neighborhood, label_type, count(*) FROM lab
        WHERE issue_cluster <> -1 AND label_type IS NOT NULL GROUP BY ALL""",
    "main_issue_type": f"""
        WITH t AS (SELECT neighborhood, label_type, count(*) AS n FROM lab
                   WHERE issue_cluster <> -1 AND label_type IS NOT NULL GROUP BY ALL),
        best AS (SELECT neighborhood, label_type, row_number() OVER (
                   PARTITION BY neighborhood ORDER BY n DESC, label_type COLLATE "C") AS r FROM t)
        SELECT s.neighborhood, coalesce(b.label_type, 'Unknown')
        FROM ({STATS}) s LEFT JOIN best b ON b.neighborhood = s.neighborhood AND b.r = 1""",
    "hotspot_sizes": "SELECT issue_cluster, count(*) FROM lab GROUP BY issue_cluster",
    "hotspot_type_mix": """
        WITH m AS (SELECT issue_cluster, label_type, count(*) AS n, avg(severity_num) AS s
                   FROM lab WHERE issue_cluster <> -1 GROUP BY ALL),
        t AS (SELECT issue_cluster, count(*) AS total FROM lab WHERE issue_cluster <> -1 GROUP BY ALL)
        SELECT issue_cluster, label_type, n, s, total, n / total FROM m JOIN t USING (issue_cluster)""",
    "score_classes": f"""
        WITH s AS (SELECT neighborhood,
                          0.4 * issue_count + 0.2 * cluster_count + 0.3 * avg_severity + 0.1 * temp_issue_ratio AS sc
                   FROM ({STATS})),
        r AS (SELECT min(sc) AS lo, max(sc) AS hi FROM s)
        SELECT neighborhood, sc, least(6, 1 + floor(6 * (sc - lo) / (hi - lo)))::INT FROM s, r""",
}


@pytest.fixture(scope="module")
def labelled(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    if not os.path.isdir(folder):
        pytest.skip("no sf0.01 tables")
    lab = context.labelled_issues(spark, folder).toPandas()
    con = duckdb.connect()
    con.register("lab", lab)
    return folder, con


@pytest.mark.parametrize("name", sorted(SQL))
def test_area_measure_matches_sql(spark, labelled, name):
    folder, con = labelled
    got = [tuple(r) for r in getattr(areas, name)(spark, folder).collect()]
    rows_equal(got, con.execute(SQL[name]).fetchall())
