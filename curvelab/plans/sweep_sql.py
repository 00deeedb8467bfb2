"""DuckDB statements that state what the sweep jobs return.

They are written independently of the Spark code (windows and filters
where the jobs use struct maxima and bucketed prefixes) and serve as the
test oracle of each job at its default parameters.  Tables are views named
like the raw tables.
"""

_NAN = "CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"
_METRICS = [
    "train_loss", "train_accuracy", "train_perplexity", "learning_rate",
    "val_loss", "val_accuracy", "val_perplexity", "full_train_loss",
    "full_train_acc", "phdim_0", "e_alpha",
]

# Clean long log: one row per (run_id, epoch, side), latest logged_at wins.
CLEAN_LOG_CTE = (
    "raw AS (SELECT run_id, epoch, step, logged_at, "
    + ", ".join(_NAN.format(c=c) for c in _METRICS)
    + " FROM train_log),\n"
    """sided AS (
  SELECT run_id, epoch, 'train' AS side, step, logged_at, train_loss AS loss,
         train_accuracy AS accuracy, train_perplexity AS perplexity, learning_rate,
         phdim_0, e_alpha, CAST(NULL AS DOUBLE) AS full_train_loss,
         CAST(NULL AS DOUBLE) AS full_train_acc
  FROM raw WHERE train_loss IS NOT NULL
  UNION ALL
  SELECT run_id, epoch, 'val', step, logged_at, val_loss, val_accuracy, val_perplexity,
         NULL, NULL, NULL, full_train_loss, full_train_acc
  FROM raw WHERE val_loss IS NOT NULL),
ranked AS (
  SELECT *, max(logged_at) OVER (PARTITION BY run_id, epoch, side) AS _last,
         count(*) OVER (PARTITION BY run_id, epoch, side) AS _n
  FROM sided),
clean AS (
  SELECT run_id, epoch, side, max(step) AS step, max(logged_at) AS logged_at,
         max(loss) AS loss, max(accuracy) AS accuracy, max(perplexity) AS perplexity,
         max(learning_rate) AS learning_rate, max(phdim_0) AS phdim_0,
         max(e_alpha) AS e_alpha, max(full_train_loss) AS full_train_loss,
         max(full_train_acc) AS full_train_acc, CAST(max(_n) AS INTEGER) AS n_copies
  FROM ranked WHERE logged_at = _last GROUP BY run_id, epoch, side)"""
)

_INT_KEYS = ["n_layers", "n_heads", "d_model", "operand_length", "random_seed",
             "warmup_steps", "anneal_lr_steps", "max_epochs"]
_DOUBLE_KEYS = ["train_data_pct", "batchsize", "dropout", "max_lr"]
_KNOWN = _INT_KEYS + _DOUBLE_KEYS + ["math_operator", "anneal_lr"]


def _val(k: str) -> str:
    return f"max(CASE WHEN key = '{k}' THEN value END)"


# Parsed run configurations, one row per run, with the valid flag.
CONFIGS_CTE = (
    """lines AS (
  SELECT run_id, unnest(string_split(replace(hparams, chr(13) || chr(10), chr(10)), chr(10))) AS line,
         unnest(range(1, len(string_split(replace(hparams, chr(13) || chr(10), chr(10)), chr(10))) + 1)) AS idx
  FROM runs WHERE hparams IS NOT NULL),
kv0 AS (
  SELECT run_id, idx, trim(substr(line, 1, strpos(line, ': ') - 1)) AS key,
         trim(substr(line, strpos(line, ': ') + 2)) AS v
  FROM lines
  WHERE NOT starts_with(line, '#') AND trim(line) <> '' AND strpos(line, ': ') > 0),
kv1 AS (
  SELECT run_id, idx, key,
         CASE WHEN regexp_matches(v, '^''.*''$') OR regexp_matches(v, '^".*"$')
              THEN substr(v, 2, length(v) - 2) ELSE v END AS u
  FROM kv0),
kv AS (
  SELECT run_id, key, CASE WHEN u = 'null' THEN NULL ELSE u END AS value
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, key ORDER BY idx DESC) AS _r FROM kv1)
  WHERE _r = 1),
piv AS (
  SELECT run_id, """
    + ",\n         ".join(f"{_val(k)} AS {k}" for k in _KNOWN)
    + ",\n         "
    + "coalesce(map_from_entries(list({'key': key, 'value': value}) FILTER (WHERE key NOT IN ("
    + ", ".join(f"'{k}'" for k in _KNOWN)
    + """))), MAP {}::MAP(VARCHAR, VARCHAR)) AS extra
  FROM kv GROUP BY run_id),
configs AS (
  SELECT r.run_id,
         list_filter(string_split(r.run_dir, '/'), lambda x: x <> '')[-1] AS run_name,
         """
    + ",\n         ".join(
        [f"TRY_CAST(p.{k} AS INTEGER) AS {k}" for k in ["n_layers", "n_heads", "d_model"]]
        + ["TRY_CAST(p.train_data_pct AS DOUBLE) AS train_data_pct"]
        + [
            "CASE WHEN regexp_matches(p.math_operator, '^(.*)_noisy_([0-9]+)$') "
            "THEN regexp_extract(p.math_operator, '^(.*)_noisy_([0-9]+)$', 1) "
            "ELSE p.math_operator END AS math_operator",
            "CASE WHEN regexp_matches(p.math_operator, '^(.*)_noisy_([0-9]+)$') "
            "THEN TRY_CAST(regexp_extract(p.math_operator, '^(.*)_noisy_([0-9]+)$', 2) AS INTEGER) "
            "END AS noise_count",
            "TRY_CAST(p.operand_length AS INTEGER) AS operand_length",
            "TRY_CAST(p.batchsize AS DOUBLE) AS batchsize",
            "TRY_CAST(p.random_seed AS INTEGER) AS random_seed",
            "TRY_CAST(p.dropout AS DOUBLE) AS dropout",
            "TRY_CAST(p.max_lr AS DOUBLE) AS max_lr",
            "TRY_CAST(p.warmup_steps AS INTEGER) AS warmup_steps",
            "CASE lower(p.anneal_lr) WHEN 'true' THEN true WHEN 'false' THEN false END AS anneal_lr",
            "TRY_CAST(p.anneal_lr_steps AS INTEGER) AS anneal_lr_steps",
            "TRY_CAST(p.max_epochs AS INTEGER) AS max_epochs",
        ]
    )
    + """,
         p.extra, r.hparams IS NOT NULL AS _has_text
  FROM runs r LEFT JOIN piv p USING (run_id)),
valid_configs AS (
  SELECT * FROM configs
  WHERE _has_text AND n_layers IS NOT NULL AND n_heads IS NOT NULL AND d_model IS NOT NULL
    AND train_data_pct IS NOT NULL AND math_operator IS NOT NULL)"""
)

INGEST_TRAIN_LOG = f"WITH {CLEAN_LOG_CTE}\nSELECT * FROM clean"

INGEST_RUN_CONFIGS = f"""WITH {CONFIGS_CTE}
SELECT run_id, run_name, n_layers, n_heads, d_model, train_data_pct, math_operator,
       noise_count, operand_length, batchsize, random_seed, dropout, max_lr, warmup_steps,
       anneal_lr, anneal_lr_steps, max_epochs, extra,
       coalesce(_has_text AND n_layers IS NOT NULL AND n_heads IS NOT NULL AND d_model IS NOT NULL
         AND train_data_pct IS NOT NULL AND math_operator IS NOT NULL, false) AS valid
FROM configs"""

BEST_WITHIN_BUDGET = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE}
SELECT c.n_layers, c.n_heads, c.d_model, c.train_data_pct,
       max(CASE WHEN l.side = 'train' AND l.epoch <= 50 THEN l.accuracy END) AS best_train_accuracy,
       max(CASE WHEN l.side = 'val' AND l.epoch <= 50 THEN l.accuracy END) AS best_val_accuracy,
       count(DISTINCT l.run_id) AS n_runs
FROM clean l JOIN valid_configs c USING (run_id)
GROUP BY 1, 2, 3, 4"""

BUDGET_SWEEP = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE},
ladder AS (
  SELECT DISTINCT CAST(floor(power(2, i / 10.0) + 0.5) AS BIGINT) AS budget
  FROM range(0, 167) t(i) WHERE power(2, i / 10.0) <= 100000),
grp AS (
  SELECT DISTINCT n_layers, n_heads, d_model, train_data_pct
  FROM clean JOIN valid_configs USING (run_id))
SELECT g.n_layers, g.n_heads, g.d_model, g.train_data_pct, b.budget,
       (SELECT max(l.accuracy) FROM clean l JOIN valid_configs c USING (run_id)
        WHERE l.side = 'train' AND l.epoch <= b.budget AND c.n_layers = g.n_layers
          AND c.n_heads = g.n_heads AND c.d_model = g.d_model
          AND c.train_data_pct = g.train_data_pct) AS best_train_accuracy,
       (SELECT max(l.accuracy) FROM clean l JOIN valid_configs c USING (run_id)
        WHERE l.side = 'val' AND l.epoch <= b.budget AND c.n_layers = g.n_layers
          AND c.n_heads = g.n_heads AND c.d_model = g.d_model
          AND c.train_data_pct = g.train_data_pct) AS best_val_accuracy
FROM grp g, ladder b"""

RUN_EXTREMA = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE},
long AS (
  SELECT run_id, CASE side WHEN 'train' THEN 'train_loss' ELSE 'val_loss' END AS metric, loss AS value FROM clean
  UNION ALL
  SELECT run_id, CASE side WHEN 'train' THEN 'train_accuracy' ELSE 'val_accuracy' END, accuracy FROM clean)
SELECT c.n_layers, c.n_heads, c.d_model, c.train_data_pct, metric,
       max(value) AS max_value, min(value) AS min_value, count(DISTINCT run_id) AS n_runs
FROM long JOIN valid_configs c USING (run_id)
WHERE value IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

FILTER_RUNS = f"""WITH {CONFIGS_CTE}
SELECT run_id, run_name, n_layers, n_heads, d_model, train_data_pct FROM valid_configs
WHERE n_layers BETWEEN 0 AND 1024 AND n_heads BETWEEN 0 AND 1204
  AND d_model BETWEEN 0 AND 2048 AND train_data_pct BETWEEN 0 AND 100"""

METRIC_CURVES = f"""WITH {CLEAN_LOG_CTE},
long AS (
  SELECT run_id, epoch, 'train_loss' AS metric, loss AS y FROM clean WHERE side = 'train'
  UNION ALL SELECT run_id, epoch, 'train_accuracy', accuracy FROM clean WHERE side = 'train'
  UNION ALL SELECT run_id, epoch, 'learning_rate', learning_rate FROM clean WHERE side = 'train'
  UNION ALL SELECT run_id, epoch, 'val_loss', loss FROM clean WHERE side = 'val'
  UNION ALL SELECT run_id, epoch, 'val_accuracy', accuracy FROM clean WHERE side = 'val')
SELECT run_id, metric, epoch AS x, y FROM long WHERE y IS NOT NULL"""

_ORDINALS = """t AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS ordinal
      FROM clean WHERE side = 'train'),
v AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS ordinal
      FROM clean WHERE side = 'val')"""

COMPLETE_RUNS = f"""WITH {CLEAN_LOG_CTE}, {_ORDINALS},
ids AS (SELECT DISTINCT run_id FROM train_log),
n AS (SELECT run_id, count(*) FILTER (WHERE side = 'train') AS n_train,
             count(*) FILTER (WHERE side = 'val') AS n_val FROM clean GROUP BY run_id)
SELECT ids.run_id, coalesce(n_train, 0) AS n_train, coalesce(n_val, 0) AS n_val,
       coalesce(n_train, 0) >= 50 AND coalesce(n_val, 0) >= 50 AS complete,
       CASE WHEN coalesce(n_train, 0) >= 50 AND coalesce(n_val, 0) >= 50 THEN
         (SELECT epoch FROM t WHERE t.run_id = ids.run_id AND t.ordinal = 50) END AS last_kept_epoch
FROM ids LEFT JOIN n USING (run_id)"""

ALIGN_TRAIN_VAL = f"""WITH {CLEAN_LOG_CTE}, {_ORDINALS}
SELECT t.run_id, t.ordinal, t.epoch AS train_epoch, v.epoch AS val_epoch,
       t.loss AS train_loss, t.accuracy AS train_accuracy, v.loss AS val_loss,
       v.accuracy AS val_accuracy
FROM t JOIN v USING (run_id, ordinal)"""

LATEST_VALIDATION = f"""WITH {CLEAN_LOG_CTE}
SELECT t.run_id, t.epoch, t.step, t.accuracy AS train_accuracy,
       (SELECT v.epoch FROM clean v WHERE v.run_id = t.run_id AND v.side = 'val'
          AND v.accuracy IS NOT NULL AND v.step <= t.step
        ORDER BY v.step DESC, v.epoch DESC LIMIT 1) AS latest_val_epoch,
       (SELECT v.accuracy FROM clean v WHERE v.run_id = t.run_id AND v.side = 'val'
          AND v.accuracy IS NOT NULL AND v.step <= t.step
        ORDER BY v.step DESC, v.epoch DESC LIMIT 1) AS latest_val_accuracy
FROM clean t WHERE t.side = 'train'"""

SAMPLE_EPOCHS = f"""WITH RECURSIVE grid(e) AS (
  SELECT CAST(0 AS BIGINT)
  UNION ALL
  SELECT greatest(CAST(floor(1.02e0 * e) AS BIGINT), e + 1) FROM grid
  WHERE e <= (SELECT max(epoch) FROM train_log)),
{CLEAN_LOG_CTE}
SELECT run_id, epoch, side, loss, accuracy FROM clean WHERE epoch IN (SELECT e FROM grid)"""

MOST_INTERESTING_RUN = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE},
per_run AS (
  SELECT c.n_layers, c.n_heads, c.d_model, run_id, max(l.accuracy) AS best_val_accuracy,
         max(l.loss) AS peak_val_loss
  FROM clean l JOIN valid_configs c USING (run_id) WHERE l.side = 'val'
  GROUP BY 1, 2, 3, 4),
cand AS (
  SELECT p.* FROM per_run p
  WHERE (EXISTS (SELECT 1 FROM per_run q WHERE q.n_layers = p.n_layers AND q.n_heads = p.n_heads
                 AND q.d_model = p.d_model AND q.best_val_accuracy >= 95)
         AND p.best_val_accuracy >= 95)
     OR (NOT EXISTS (SELECT 1 FROM per_run q WHERE q.n_layers = p.n_layers AND q.n_heads = p.n_heads
                     AND q.d_model = p.d_model AND q.best_val_accuracy >= 95)
         AND p.best_val_accuracy = (SELECT max(best_val_accuracy) FROM per_run q
                                    WHERE q.n_layers = p.n_layers AND q.n_heads = p.n_heads
                                      AND q.d_model = p.d_model)))
SELECT * FROM cand c
WHERE peak_val_loss = (SELECT max(peak_val_loss) FROM cand d WHERE d.n_layers = c.n_layers
                       AND d.n_heads = c.n_heads AND d.d_model = c.d_model)"""

SWEEP_SUMMARY = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE},
per_run AS (
  SELECT c.n_layers, c.n_heads, c.d_model, c.train_data_pct, run_id,
         count(*) FILTER (WHERE side = 'val') AS n_val,
         count(*) FILTER (WHERE side = 'train') AS n_train
  FROM clean JOIN valid_configs c USING (run_id) GROUP BY 1, 2, 3, 4, 5)
SELECT n_layers, n_heads, d_model, count(*) AS n_runs,
       count(DISTINCT train_data_pct) AS n_train_pcts, min(n_val) AS min_val_rows,
       max(n_val) AS max_val_rows, min(n_val) = max(n_val) AS equal_lengths,
       bool_and(n_val > 0 AND n_train > 0) AS all_sides
FROM per_run GROUP BY 1, 2, 3"""

UPDATES_AXIS = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE}, {_ORDINALS}
SELECT v.run_id, v.epoch, v.ordinal,
       v.ordinal * CAST(ceil(CAST(round_even(9409 * c.train_data_pct / 100, 0) AS BIGINT) / 97.0) AS BIGINT) AS updates,
       v.loss AS val_loss, v.accuracy AS val_accuracy
FROM v JOIN valid_configs c USING (run_id)"""

GENERALIZATION_DELAY = f"""WITH {CLEAN_LOG_CTE}, {CONFIGS_CTE},
ids AS (SELECT DISTINCT run_id FROM train_log),
fit AS (SELECT run_id, min(epoch) AS fit_epoch FROM clean
        WHERE side = 'train' AND accuracy >= 99 GROUP BY run_id),
gen AS (SELECT run_id, min(epoch) AS generalize_epoch FROM clean
        WHERE side = 'val' AND accuracy >= 99 GROUP BY run_id)
SELECT ids.run_id, c.train_data_pct, c.math_operator, fit.fit_epoch,
       (SELECT step FROM clean x WHERE x.run_id = ids.run_id AND x.side = 'train'
          AND x.epoch = fit.fit_epoch) AS fit_step,
       gen.generalize_epoch,
       (SELECT step FROM clean x WHERE x.run_id = ids.run_id AND x.side = 'val'
          AND x.epoch = gen.generalize_epoch) AS generalize_step,
       gen.generalize_epoch - fit.fit_epoch AS delay_epochs
FROM ids LEFT JOIN fit USING (run_id) LEFT JOIN gen USING (run_id)
LEFT JOIN configs c USING (run_id)"""

RUN_DIMENSIONS = """WITH n AS (
  SELECT run_id, list_filter(string_split(run_dir, '/'), lambda x: x <> '')[-1] AS name FROM runs),
f AS (
  SELECT run_id, name, unnest(string_split(name, '_')) AS field FROM n),
kv AS (
  SELECT run_id, name,
         CASE WHEN strpos(field, '-') > 0 THEN substr(field, 1, strpos(field, '-') - 1) ELSE field END AS key,
         CASE WHEN strpos(field, '-') > 0 THEN substr(field, strpos(field, '-') + 1) END AS value
  FROM f)
SELECT n.run_id, n.name,
       CASE WHEN len(string_split(n.name, '_')) >= 3
            THEN array_to_string(string_split(n.name, '_')[1:3], '_') END AS architecture,
       TRY_CAST((SELECT last(value) FROM kv WHERE kv.run_id = n.run_id AND key = 'L') AS INTEGER) AS n_layers,
       TRY_CAST((SELECT last(value) FROM kv WHERE kv.run_id = n.run_id AND key = 'H') AS INTEGER) AS n_heads,
       TRY_CAST((SELECT last(value) FROM kv WHERE kv.run_id = n.run_id AND key = 'D') AS INTEGER) AS d_model,
       TRY_CAST((SELECT last(value) FROM kv WHERE kv.run_id = n.run_id AND key = 'T') AS DOUBLE) AS train_pct,
       TRY_CAST((SELECT last(value) FROM kv WHERE kv.run_id = n.run_id AND key = 'SD') AS INTEGER) AS seed
FROM n"""
