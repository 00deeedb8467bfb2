"""DuckDB statements that state what the weight and snapshot jobs return,
at their default parameters (used as test oracles)."""

_W = """w AS (SELECT DISTINCT ON (run_id, step, param_idx, row_idx) *,
             CASE WHEN starts_with(param, 'transformer.') THEN param ELSE 'transformer.' || param END AS name
      FROM weights)"""

NORMALIZE_PARAMETER_NAMES = """SELECT DISTINCT run_id, step, param,
       CASE WHEN starts_with(param, 'transformer.') THEN param ELSE 'transformer.' || param END AS name,
       NOT starts_with(param, 'transformer.') AS renamed
FROM weights"""

PARAMETER_RMS = f"""WITH {_W}
SELECT run_id, step, name, min(kind) AS kind, sum(len(vals)) AS n_values,
       sqrt(sum(list_sum(list_transform(vals, lambda x: CAST(x AS DOUBLE) * x)))) AS l2,
       sqrt(sum(list_sum(list_transform(vals, lambda x: CAST(x AS DOUBLE) * x)))) / sqrt(sum(len(vals))) AS rms
FROM w GROUP BY ALL"""

_LPQ = f"""{_W},
r AS (SELECT run_id, step, name, len(vals) AS n,
             sqrt(list_sum(list_transform(vals, lambda x: CAST(x AS DOUBLE) * x))) AS rn
      FROM w WHERE kind = 'linear'),
m AS (SELECT run_id, step, name, CAST(count(*) AS INTEGER) AS n_rows, CAST(max(n) AS INTEGER) AS n_cols,
             sqrt(sum(rn * rn)) AS norm
      FROM r GROUP BY ALL)"""

LPQ_NORM = f"WITH {_LPQ}\nSELECT * FROM m"

COMBINE_LAYERS = f"""WITH {_LPQ}
SELECT run_id, step, CAST(count(*) AS INTEGER) AS n_layers,
       CASE WHEN min(norm) > 0 THEN sum(ln(norm)) END AS log_product,
       CASE WHEN min(norm) = 0 THEN 0.0 ELSE exp(sum(ln(norm))) END AS product,
       sum(norm * norm) AS sum_r, sqrt(sum(norm * norm)) AS norm_r, max(norm) AS max_m
FROM m GROUP BY ALL"""

DISTANCE_FROM_INIT = f"""WITH {_W},
l AS (SELECT * FROM w WHERE kind = 'linear'),
z AS (SELECT run_id, name, row_idx, vals AS v0 FROM l WHERE step = 0),
s0 AS (SELECT run_id, name, count(*) AS r0, max(len(v0)) AS c0 FROM z GROUP BY ALL),
d AS (SELECT l.run_id, l.step, l.name, len(l.vals) AS n, z.v0 IS NOT NULL AND len(z.v0) = len(l.vals) AS ok,
             CASE WHEN len(z.v0) = len(l.vals) THEN
               sqrt(list_sum(list_transform(list_zip(l.vals, z.v0), lambda t: (CAST(t[1] AS DOUBLE) - t[2]) ** 2)))
             END AS rn
      FROM l LEFT JOIN z USING (run_id, name, row_idx)),
g AS (SELECT run_id, step, name, count(*) AS r, max(n) AS c, count(*) FILTER (WHERE ok) AS matched,
             sqrt(sum(rn * rn)) AS distance
      FROM d GROUP BY ALL)
SELECT g.run_id, g.step, g.name, g.distance FROM g JOIN s0 USING (run_id, name)
WHERE g.r = s0.r0 AND g.c = s0.c0 AND g.matched = g.r"""

MODEL_SHAPE = f"""WITH {_W},
m AS (SELECT run_id, step, name, min(kind) AS kind, min(param_idx) AS param_idx,
             count(*) AS rows, sum(len(vals)) AS vals
      FROM w GROUP BY ALL)
SELECT run_id, step, CAST(count(*) FILTER (WHERE kind = 'linear') AS INTEGER) AS depth,
       coalesce(list(CAST(rows AS INTEGER) ORDER BY param_idx) FILTER (WHERE kind = 'linear'), []) AS n_hidden,
       CAST(coalesce(sum(vals) FILTER (WHERE kind = 'linear'), 0) AS BIGINT) AS n_linear_weights,
       CAST(sum(vals) AS BIGINT) AS n_params
FROM m GROUP BY ALL"""

_POS = """s AS (SELECT DISTINCT run_id, snap_idx FROM snapshots),
p AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY snap_idx) - 1 AS pos FROM s)"""

TRAILING_WINDOWS = f"""WITH {_POS}
SELECT a.run_id, a.snap_idx AS end_snap, list(b.snap_idx ORDER BY b.snap_idx) AS members
FROM p a JOIN p b ON a.run_id = b.run_id AND b.pos BETWEEN a.pos - 49 AND a.pos
WHERE a.pos + 1 >= 50
GROUP BY a.run_id, a.snap_idx"""

SNAPSHOT_DISTANCES = f"""WITH {_POS},
c AS (SELECT DISTINCT ON (run_id, snap_idx, chunk) run_id, snap_idx, chunk, vals FROM snapshots),
v AS (SELECT run_id, snap_idx, flatten(list(vals ORDER BY chunk)) AS vec FROM c GROUP BY ALL),
pairs AS (SELECT a.run_id, a.snap_idx AS snap_i, b.snap_idx AS snap_j
          FROM p a JOIN p b ON a.run_id = b.run_id AND b.pos > a.pos AND b.pos - a.pos < 50
          WHERE a.run_id IN (SELECT run_id FROM p GROUP BY run_id HAVING count(*) >= 50))
SELECT pairs.run_id, snap_i, snap_j,
       sqrt(list_sum(list_transform(list_zip(vi.vec, vj.vec),
            lambda t: (coalesce(CAST(t[1] AS DOUBLE), 0) - coalesce(CAST(t[2] AS DOUBLE), 0)) ** 2))) AS dist
FROM pairs JOIN v vi ON vi.run_id = pairs.run_id AND vi.snap_idx = snap_i
JOIN v vj ON vj.run_id = pairs.run_id AND vj.snap_idx = snap_j"""

FLATTEN_SNAPSHOTS = f"""WITH {_W},
vec AS (SELECT run_id, step, flatten(list(vals ORDER BY param_idx, row_idx)) AS v FROM w GROUP BY ALL)
SELECT run_id, step, CAST(k AS INTEGER) AS chunk, CAST(len(v) AS BIGINT) AS n_values,
       v[k * 1024 + 1 : least((k + 1) * 1024, len(v))] AS vals
FROM vec, range(0, CAST(ceil(len(v) / 1024.0) AS BIGINT)) t(k)"""
