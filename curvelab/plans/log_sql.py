"""DuckDB statements that state what the series and dense-log jobs return,
at their default parameters (used as test oracles)."""

from curvelab.plans.sweep_sql import CLEAN_LOG_CTE, CONFIGS_CTE

MOVING_AVERAGE = f"""WITH {CLEAN_LOG_CTE},
s AS (SELECT run_id, epoch, accuracy AS y,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 1 AS pos
      FROM clean WHERE side = 'val' AND accuracy IS NOT NULL),
f AS (SELECT run_id, epoch,
             avg(y) OVER (PARTITION BY run_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS value,
             count(y) OVER (PARTITION BY run_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS n
      FROM s)
SELECT run_id, 'val_accuracy' AS metric, epoch, value FROM f WHERE n = 5"""

STOPPING_POINT = f"""WITH {CLEAN_LOG_CTE},
s AS (SELECT run_id, epoch, step, accuracy,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 1 AS pos,
             max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM clean WHERE side = 'val' AND accuracy IS NOT NULL),
i AS (SELECT *, max(CASE WHEN prev_best IS NULL OR accuracy > prev_best THEN pos END)
                  OVER (PARTITION BY run_id ORDER BY pos) AS last_imp
      FROM s),
t AS (SELECT run_id, arg_min(epoch, epoch) FILTER (WHERE accuracy > 98) AS te,
             arg_min(step, epoch) FILTER (WHERE accuracy > 98) AS ts,
             arg_min(epoch, epoch) FILTER (WHERE pos - last_imp >= 50000) AS pe,
             arg_min(step, epoch) FILTER (WHERE pos - last_imp >= 50000) AS ps,
             max(accuracy) AS best_val_accuracy
      FROM i GROUP BY run_id)
SELECT run_id, coalesce(te, pe) AS stop_epoch, CASE WHEN te IS NOT NULL THEN ts ELSE ps END AS stop_step,
       CASE WHEN te IS NOT NULL THEN 'threshold' WHEN pe IS NOT NULL THEN 'patience' END AS reason,
       best_val_accuracy
FROM t"""

_ANY_NAN = " OR ".join(
    f"coalesce(isnan({c}), false)"
    for c in [
        "train_loss", "train_accuracy", "train_perplexity", "learning_rate", "val_loss",
        "val_accuracy", "val_perplexity", "full_train_loss", "full_train_acc", "phdim_0",
        "e_alpha", "len_train_ds", "len_val_ds", "batches_per_epoch", "time_per_epoch",
        "fwd_time_in_epoch",
    ]
)

METRIC_LOG_QUALITY = f"""WITH d AS (SELECT DISTINCT * FROM train_log),
nd AS (SELECT run_id, count(*) AS nd FROM d GROUP BY run_id),
sides AS (
  SELECT run_id, epoch, 'train' AS side FROM d WHERE train_loss IS NOT NULL AND NOT isnan(train_loss)
  UNION ALL
  SELECT run_id, epoch, 'val' FROM d WHERE val_loss IS NOT NULL AND NOT isnan(val_loss)),
rel AS (SELECT run_id, count(*) AS n_relogged FROM
          (SELECT run_id, epoch, side FROM sides GROUP BY 1, 2, 3 HAVING count(*) >= 2)
        GROUP BY run_id),
late AS (SELECT a.run_id, count(*) AS n_late FROM train_log a
         WHERE EXISTS (SELECT 1 FROM train_log b WHERE b.run_id = a.run_id AND b.epoch < a.epoch
                       AND b.logged_at > a.logged_at)
         GROUP BY a.run_id),
base AS (SELECT run_id, count(*) AS n_rows, count(*) FILTER (WHERE {_ANY_NAN}) AS n_nan
         FROM train_log GROUP BY run_id)
SELECT base.run_id, n_rows, n_rows - nd AS n_exact_duplicates, coalesce(n_relogged, 0) AS n_relogged,
       coalesce(n_late, 0) AS n_late, n_nan,
       base.run_id IN (SELECT run_id FROM runs) AS known
FROM base JOIN nd USING (run_id) LEFT JOIN rel USING (run_id) LEFT JOIN late USING (run_id)"""

LEARNING_RATE_COLUMN = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE},
r AS (SELECT run_id, coalesce(max_lr, 1e-3) AS mx, coalesce(warmup_steps, 10) AS wu,
             coalesce(anneal_lr, false) AS an, coalesce(anneal_lr_steps, 100000) AS ans
      FROM valid_configs),
j AS (SELECT c.run_id, c.epoch, c.step, c.learning_rate AS logged_lr,
             CASE WHEN c.step <= r.wu THEN r.mx * c.step / greatest(r.wu, 1)
                  WHEN r.an THEN r.mx / 10 + (r.mx - r.mx / 10)
                       * (1 + cos(pi() * least(1.0, (c.step - r.wu) / r.ans))) / 2
                  ELSE r.mx END AS scheduled_lr
      FROM clean c JOIN r USING (run_id) WHERE c.side = 'train')
SELECT run_id, epoch, step, scheduled_lr, logged_lr, scheduled_lr - logged_lr AS difference FROM j"""

EXPORT_DENSE_LOGS = f"""WITH {CLEAN_LOG_CTE},
t AS (SELECT * FROM clean WHERE side = 'train'),
v AS (SELECT * FROM clean WHERE side = 'val')
SELECT coalesce(t.run_id, v.run_id) AS run_id, coalesce(t.epoch, v.epoch) AS epoch,
       coalesce(t.step, v.step) AS step, t.accuracy AS train_accuracy, t.loss AS train_loss,
       v.accuracy AS val_accuracy, v.loss AS val_loss, t.phdim_0
FROM t FULL JOIN v ON t.run_id = v.run_id AND t.epoch = v.epoch"""

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Accepted dense-log lines, typed by header name per file.
DENSE_CTE = f"""l AS (SELECT file_path, line_no, regexp_replace(line, '\\r$', '') AS text FROM log_lines),
h AS (SELECT file_path, string_split(text, ',') AS header FROM l WHERE line_no = 1),
c AS (SELECT l.file_path, l.line_no, h.header, string_split(l.text, ',') AS cells
      FROM l LEFT JOIN h USING (file_path) WHERE l.line_no > 1 AND trim(l.text) <> ''),
ok AS (SELECT * FROM c WHERE header IS NOT NULL AND len(cells) = len(header)
       AND list_bool_and(list_transform(range(1, len(cells) + 1), lambda i:
             cells[i] = '' OR CASE WHEN header[i] IN ('epoch', 'step')
               THEN regexp_full_match(cells[i], '[+-]?[0-9]+')
               ELSE regexp_full_match(cells[i], '{_NUM}') END))),
dense AS (
  SELECT file_path, CAST(line_no AS INTEGER) AS line_no,
         string_split(file_path, '/')[-2] AS run_name,
         TRY_CAST(nullif(cells[list_position(header, 'epoch')], '') AS BIGINT) AS epoch,
         TRY_CAST(nullif(cells[list_position(header, 'step')], '') AS BIGINT) AS step,
         TRY_CAST(nullif(cells[list_position(header, 'train_accuracy')], '') AS DOUBLE) AS train_accuracy,
         TRY_CAST(nullif(cells[list_position(header, 'train_loss')], '') AS DOUBLE) AS train_loss,
         TRY_CAST(nullif(cells[list_position(header, 'val_accuracy')], '') AS DOUBLE) AS val_accuracy,
         TRY_CAST(nullif(cells[list_position(header, 'val_loss')], '') AS DOUBLE) AS val_loss,
         TRY_CAST(nullif(cells[list_position(header, 'phdim_0')], '') AS DOUBLE) AS phdim_0
  FROM ok)"""

INGEST_DENSE_LOGS = f"WITH {DENSE_CTE}\nSELECT * FROM dense"

CONCAT_LOGS = f"""WITH {DENSE_CTE}
SELECT run_name,
       row_number() OVER (PARTITION BY run_name ORDER BY epoch NULLS LAST, file_path, line_no) AS seq,
       file_path, line_no,
       CAST(count(DISTINCT file_path) OVER (PARTITION BY run_name) AS INTEGER) AS n_fragments,
       epoch, step, train_accuracy, train_loss, val_accuracy, val_loss, phdim_0
FROM dense"""

DIMENSION_PENALTY = f"""WITH {DENSE_CTE},
p AS (SELECT *, coalesce(0.5 * abs(phdim_0 - 4.0), 0.0) AS penalty FROM dense)
SELECT file_path, line_no, epoch, penalty, train_loss + penalty AS penalized_train_loss,
       val_loss + penalty AS penalized_val_loss
FROM p"""

_IQR_CTE = f"""{DENSE_CTE},
q AS (SELECT run_name, quantile_cont(phdim_0, 0.25) AS q25, quantile_cont(phdim_0, 0.75) AS q75
      FROM dense WHERE phdim_0 IS NOT NULL GROUP BY run_name),
kept AS (SELECT d.run_name, d.file_path, d.line_no, d.epoch, d.phdim_0, q.q25, q.q75
         FROM dense d JOIN q USING (run_name)
         WHERE d.phdim_0 >= q.q25 - 1.5 * (q.q75 - q.q25) AND d.phdim_0 <= q.q75 + 1.5 * (q.q75 - q.q25))"""

IQR_FILTER = f"WITH {_IQR_CTE}\nSELECT * FROM kept"

ROLLING_MEDIAN = f"""WITH {_IQR_CTE}
SELECT run_name, file_path, line_no, epoch, phdim_0,
       quantile_cont(phdim_0, 0.5) OVER (PARTITION BY run_name ORDER BY epoch NULLS LAST, file_path, line_no
                                         ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS median
FROM kept"""

EQUAL_COUNT_BINS = f"""WITH {DENSE_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY run_name ORDER BY epoch NULLS LAST, file_path, line_no) - 1 AS pos,
             count(*) OVER (PARTITION BY run_name) AS n
      FROM dense WHERE phdim_0 IS NOT NULL AND phdim_0 >= 0 AND val_accuracy IS NOT NULL),
b AS (SELECT *, n // 10 AS nb, n // (n // 10) AS base, n % (n // 10) AS extra FROM r WHERE n >= 10),
binned AS (SELECT *, CASE WHEN pos < extra * (base + 1) THEN pos // (base + 1)
                     ELSE extra + (pos - extra * (base + 1)) // base END AS bin FROM b)
SELECT run_name, CAST(bin AS INTEGER) AS bin, CAST(count(*) AS INTEGER) AS n_rows,
       arg_min(epoch, pos) AS first_epoch, arg_max(epoch, pos) AS last_epoch,
       avg(phdim_0) AS mean_phdim_0, avg(val_accuracy) AS mean_val_accuracy
FROM binned GROUP BY run_name, bin"""

STREAM_METRIC_UPSERT = f"WITH {CLEAN_LOG_CTE}\nSELECT * FROM clean"

STREAM_RUN_MONITOR = f"""WITH {CLEAN_LOG_CTE},
v AS (SELECT * FROM clean WHERE side = 'val'),
base AS (SELECT run_id, count(*) AS n_val_rows, max(epoch) AS latest_epoch,
                arg_max(accuracy, epoch) AS latest_val_accuracy, max(accuracy) AS best_val_accuracy
         FROM v GROUP BY run_id),
be AS (SELECT v.run_id, min(v.epoch) AS best_epoch FROM v JOIN base b USING (run_id)
       WHERE v.accuracy = b.best_val_accuracy GROUP BY v.run_id),
s AS (SELECT run_id, epoch, accuracy,
             row_number() OVER (PARTITION BY run_id ORDER BY epoch) - 1 AS pos,
             max(accuracy) OVER (PARTITION BY run_id ORDER BY epoch
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_best
      FROM v WHERE accuracy IS NOT NULL),
i AS (SELECT *, max(CASE WHEN prev_best IS NULL OR accuracy > prev_best THEN pos END)
                  OVER (PARTITION BY run_id ORDER BY pos) AS last_imp FROM s),
st AS (SELECT run_id, min(epoch) FILTER (WHERE accuracy > 98) AS te,
              min(epoch) FILTER (WHERE pos - last_imp >= 50000) AS pe
       FROM i GROUP BY run_id)
SELECT base.run_id, n_val_rows, latest_epoch, latest_val_accuracy, best_val_accuracy, best_epoch,
       coalesce(te, pe) AS stop_epoch,
       CASE WHEN te IS NOT NULL THEN 'threshold' WHEN pe IS NOT NULL THEN 'patience' END AS stop_reason
FROM base LEFT JOIN be USING (run_id) LEFT JOIN st USING (run_id)"""
