"""Reference SQL (DuckDB dialect) for the report-level jobs, over the raw
tables registered as views under their names. Each constant states what the
job of the same name returns; the tests compare the two."""

from __future__ import annotations

from ..functions.values import MISSING_TOKENS

# Unicode white space as Java's (?U)\s sees it, in RE2 syntax.
_WS = r"[\s\pZ\x0B\x{85}]"

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)

_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _nulled(x: str) -> str:
    return f"CASE WHEN {x} IN ({_TOKENS}) THEN NULL ELSE {x} END"


def _number(x: str) -> str:
    s = _strip(_nulled(x))
    v = f"CASE WHEN regexp_matches({s}, '{_NUMBER}') THEN TRY_CAST({s} AS DOUBLE) END"
    return f"CASE WHEN isfinite({v}) THEN {v} END"


def _flag(x: str) -> str:
    return (
        f"CAST(CASE WHEN lower({_strip(x)}) IN ('true', 't', 'yes', 'y') THEN 1 "
        f"WHEN {_number(x)} <> 0 THEN 1 ELSE 0 END AS INTEGER)"
    )


_PARSED = f"""
parsed AS (
  SELECT label_id,
         CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
         CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
         {_nulled('label_type')} AS label_type,
         {_nulled('neighborhood')} AS neighborhood,
         severity AS raw_severity,
         {_nulled('severity')} AS severity,
         {_number('severity')} AS severity_num,
         {_flag('is_temporary')} AS is_temporary_num,
         time_created
  FROM access_reports
)"""

CLEAN_REPORTS_SQL = f"""
WITH {_PARSED}
SELECT label_id, longitude, latitude, label_type, neighborhood, severity_num,
       is_temporary_num, time_created
FROM parsed
WHERE isfinite(longitude) AND isfinite(latitude) AND neighborhood IS NOT NULL
  AND severity_num IS NOT NULL
"""

REJECTED_REPORTS_SQL = f"""
WITH {_PARSED}
SELECT label_id,
       CASE WHEN longitude IS NULL OR NOT isfinite(longitude) THEN 'no_longitude'
            WHEN latitude IS NULL OR NOT isfinite(latitude) THEN 'no_latitude'
            WHEN neighborhood IS NULL THEN 'no_neighborhood'
            WHEN severity IS NULL THEN 'no_severity'
            ELSE 'bad_severity' END AS reason,
       raw_severity
FROM parsed
WHERE NOT (coalesce(isfinite(longitude), false) AND coalesce(isfinite(latitude), false)
           AND neighborhood IS NOT NULL AND severity_num IS NOT NULL)
"""

SEVERITY_VALUES_SQL = f"""
SELECT severity AS raw_severity, {_number('severity')} AS severity_num, count(*) AS rows
FROM access_reports GROUP BY severity
"""

TEMPORARY_FLAG_VALUES_SQL = f"""
SELECT is_temporary AS raw_flag, {_flag('is_temporary')} AS is_temporary_num, count(*) AS rows
FROM access_reports GROUP BY is_temporary
"""

REGRESSION_METRICS_SQL = f"""
WITH {_PARSED},
clean AS (
  SELECT label_id, label_type, severity_num AS y,
         CASE WHEN label_id % 5 = 0 THEN 'test' ELSE 'train' END AS split
  FROM parsed
  WHERE isfinite(longitude) AND isfinite(latitude) AND neighborhood IS NOT NULL
    AND severity_num IS NOT NULL
),
by_type AS (SELECT label_type, avg(y) AS m FROM clean WHERE split = 'train' GROUP BY label_type),
overall AS (SELECT avg(y) AS m FROM clean WHERE split = 'train'),
scored AS (
  SELECT c.split, c.y, coalesce(t.m, (SELECT m FROM overall)) AS p
  FROM clean c LEFT JOIN by_type t ON c.label_type IS NOT DISTINCT FROM t.label_type
),
agg AS (
  SELECT split, count(*) AS rows, avg(y) AS ybar,
         sum((y - p) * (y - p)) AS ss_res, avg(abs(y - p)) AS mae,
         avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape
  FROM scored GROUP BY split
),
tot AS (
  SELECT s.split, sum((s.y - a.ybar) * (s.y - a.ybar)) AS ss_tot
  FROM scored s JOIN agg a USING (split) GROUP BY s.split
)
SELECT a.split, a.rows,
       CASE WHEN t.ss_tot = 0 THEN (CASE WHEN a.ss_res = 0 THEN 1.0 ELSE 0.0 END)
            ELSE 1 - a.ss_res / t.ss_tot END AS r2,
       sqrt(a.ss_res / a.rows) AS rmse, a.mae, a.mape, 100 * (1 - a.mape) AS accuracy_pct
FROM agg a JOIN tot t USING (split)
"""

READ_REPORTS_SQL = f"""
SELECT label_id,
       CASE WHEN isnan(longitude) THEN NULL ELSE longitude END AS longitude,
       CASE WHEN isnan(latitude) THEN NULL ELSE latitude END AS latitude,
       {_nulled('label_type')} AS label_type,
       {_nulled('neighborhood')} AS neighborhood,
       {_nulled('severity')} AS severity,
       {_nulled('is_temporary')} AS is_temporary,
       {_nulled('user_id')} AS user_id,
       time_created
FROM access_reports
"""

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing_count FROM access_reports"
    for c, cond in [
        ("label_id", "label_id IS NULL"),
        ("feature_type", f"feature_type IS NULL OR feature_type IN ({_TOKENS})"),
        ("geometry_type", f"geometry_type IS NULL OR geometry_type IN ({_TOKENS})"),
        ("longitude", "longitude IS NULL OR isnan(longitude)"),
        ("latitude", "latitude IS NULL OR isnan(latitude)"),
        ("label_type", f"label_type IS NULL OR label_type IN ({_TOKENS})"),
        ("neighborhood", f"neighborhood IS NULL OR neighborhood IN ({_TOKENS})"),
        ("severity", f"severity IS NULL OR severity IN ({_TOKENS})"),
        ("is_temporary", f"is_temporary IS NULL OR is_temporary IN ({_TOKENS})"),
        ("description", f"description IS NULL OR description IN ({_TOKENS})"),
        ("tags", "tags IS NULL"),
        ("user_id", f"user_id IS NULL OR user_id IN ({_TOKENS})"),
        ("pano_id", f"pano_id IS NULL OR pano_id IN ({_TOKENS})"),
        ("time_created", "time_created IS NULL"),
        ("agree_count", "agree_count IS NULL"),
        ("disagree_count", "disagree_count IS NULL"),
    ]
)

AREA_NAME_KEYS_SQL = f"""
WITH names AS (
  SELECT 'report' AS source, neighborhood AS raw_name FROM access_reports
  UNION ALL
  SELECT 'outline' AS source, element_at(properties, 'S_HOOD')[1] AS raw_name FROM area_shapes
)
SELECT source, raw_name, lower({_strip('raw_name')}) AS name_norm, count(*) AS rows
FROM names WHERE raw_name IS NOT NULL GROUP BY source, raw_name
"""

_CLEAN = f"""
WITH {_PARSED},
clean AS (
  SELECT * FROM parsed
  WHERE isfinite(longitude) AND isfinite(latitude) AND neighborhood IS NOT NULL
    AND severity_num IS NOT NULL
)"""

COORDINATE_ZSCORES_SQL = f"""
{_CLEAN},
st AS (
  SELECT avg(longitude) AS mx, stddev_pop(longitude) AS sx, avg(latitude) AS my, stddev_pop(latitude) AS sy
  FROM clean
)
SELECT label_id, longitude, latitude,
       (longitude - mx) / CASE WHEN sx = 0 THEN 1 ELSE sx END AS z_lon,
       (latitude - my) / CASE WHEN sy = 0 THEN 1 ELSE sy END AS z_lat
FROM clean, st
"""

AREA_CONTEXT_SQL = f"""
{_CLEAN}
SELECT label_id, neighborhood, severity_num,
       count(*) OVER (PARTITION BY neighborhood) AS issues_in_neighborhood,
       avg(severity_num) OVER (PARTITION BY neighborhood) AS avg_severity_in_neighborhood
FROM clean
"""

_VALID_REVISIONS = f"""
d AS (SELECT DISTINCT * FROM report_revisions),
v AS (
  SELECT d.*, CASE WHEN lower({_strip('action')}) = 'remove' THEN 'delete'
                   ELSE lower({_strip('action')}) END AS act
  FROM d
  WHERE label_id IN (SELECT label_id FROM access_reports)
),
valid AS (SELECT * FROM v WHERE act IN ('update', 'delete'))"""

DELETED_REPORTS_SQL = f"""
WITH {_VALID_REVISIONS},
first_delete AS (
  SELECT label_id, arg_min(revised_at, (revised_at, revision_id)) AS deleted_at,
         min((revised_at, revision_id)) AS pos
  FROM valid WHERE act = 'delete' GROUP BY label_id
)
SELECT f.label_id, f.deleted_at,
       count(*) FILTER (WHERE (v.revised_at, v.revision_id) > f.pos) AS edits_after
FROM first_delete f JOIN valid v USING (label_id)
GROUP BY f.label_id, f.deleted_at
"""

REVISION_QUARANTINE_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (
      PARTITION BY revision_id, label_id, revised_at, action, new_severity, new_is_temporary,
                   new_label_type, editor_id, source, note) AS copy
  FROM report_revisions
),
judged AS (
  SELECT revision_id, label_id, action,
         CASE WHEN copy > 1 THEN 'repeat'
              WHEN lower({_strip('action')}) NOT IN ('update', 'delete', 'remove') THEN 'bad_action'
              WHEN label_id NOT IN (SELECT label_id FROM access_reports) THEN 'unknown_report'
         END AS reason
  FROM numbered
)
SELECT revision_id, label_id, action, reason FROM judged WHERE reason IS NOT NULL
"""

FIRST_SHAPE_PER_NAME_SQL = f"""
WITH named AS (
  SELECT feature_id, lower({_strip("element_at(properties, 'S_HOOD')[1]")}) AS name_norm FROM area_shapes
)
SELECT name_norm, min(feature_id) AS feature_id, count(*) AS features
FROM named WHERE name_norm IS NOT NULL GROUP BY name_norm
"""

VALIDATION_AGREEMENT_SQL = f"""
WITH r AS (
  SELECT label_id, {_nulled('neighborhood')} AS neighborhood, {_nulled('label_type')} AS label_type,
         agree_count, disagree_count
  FROM access_reports
),
latest AS (
  SELECT label_id, x.neighborhood AS neighborhood, x.label_type AS label_type,
         coalesce(x.agree, 0) AS agree, coalesce(x.disagree, 0) AS disagree
  FROM (SELECT label_id,
               arg_max({{'neighborhood': neighborhood, 'label_type': label_type, 'agree': agree_count, 'disagree': disagree_count}},
                       (agree_count IS NOT NULL, coalesce(agree_count, 0), disagree_count IS NOT NULL,
                        coalesce(disagree_count, 0), coalesce(neighborhood, ''), coalesce(label_type, ''))) AS x
        FROM r GROUP BY label_id)
),
g AS (
  SELECT lower({_strip('neighborhood')}) AS name_norm, label_type, count(*) AS reports,
         sum(agree) AS agree, sum(disagree) AS disagree
  FROM latest GROUP BY ALL
)
SELECT name_norm, label_type, reports, agree, disagree,
       CASE WHEN agree + disagree > 0 THEN agree / (agree + disagree) END AS agreement_rate
FROM g
"""

MONTHLY_AREA_TREND_SQL = f"""
{_CLEAN},
{_VALID_REVISIONS},
removed AS (SELECT DISTINCT label_id FROM valid WHERE act = 'delete')
SELECT neighborhood, strftime(time_created, '%Y-%m') AS month, count(*) AS issues,
       count(r.label_id) AS removed, avg(severity_num) AS avg_severity,
       count(r.label_id) / count(*) AS removed_share
FROM clean c LEFT JOIN removed r USING (label_id)
GROUP BY ALL
"""
