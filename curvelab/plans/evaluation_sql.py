"""DuckDB statements that state what the evaluation jobs return, at their
default parameters (used as test oracles)."""

from curvelab.functions.catalog import vocabulary_tokens

# One row per prediction key with token loss, correctness and margin.
TOKENS_CTE = """p AS (SELECT DISTINCT ON (run_id, epoch, split, example_id, pos) * FROM predictions),
t AS (
  SELECT run_id, epoch, split, example_id, pos, target,
         list_bool_or(list_transform(logits, lambda x: isnan(x))) AS has_nan,
         list_transform(logits, lambda x: CAST(x AS DOUBLE)) AS xs
  FROM p),
tok AS (
  SELECT run_id, epoch, split, example_id, pos, target,
         CASE WHEN NOT has_nan THEN list_max(xs) + ln(list_sum(list_transform(xs, lambda x: exp(x - list_max(xs)))))
              - xs[target + 1] END AS loss,
         CASE WHEN NOT has_nan THEN list_position(xs, list_max(xs)) - 1 END AS predicted_id,
         CASE WHEN NOT has_nan THEN xs[target + 1] - list_max(list_filter(xs, lambda x, i: i - 1 <> target)) END AS margin
  FROM t)"""

SCORES_CTE = f"""{TOKENS_CTE},
scores AS (
  SELECT run_id, epoch, split, example_id, CAST(count(*) AS INTEGER) AS n_positions,
         CASE WHEN count(loss) = count(*) THEN avg(loss) END AS loss,
         CASE WHEN bool_and(coalesce(predicted_id = target, false)) THEN 100.0 ELSE 0.0 END AS accuracy
  FROM tok GROUP BY ALL)"""

EXAMPLE_SCORES = f"WITH {SCORES_CTE}\nSELECT * FROM scores"

EXACT_MATCH_ACCURACY = f"""WITH {SCORES_CTE}
SELECT run_id, epoch, split, count(*) AS n_examples, avg(accuracy) AS accuracy
FROM scores GROUP BY ALL"""

ANSWER_CROSS_ENTROPY = f"""WITH {TOKENS_CTE}
SELECT run_id, epoch, split, count(loss) AS n_tokens, avg(loss) AS loss, exp(avg(loss)) AS perplexity
FROM tok GROUP BY ALL"""

MARGIN_PERCENTILE = f"""WITH {TOKENS_CTE}
SELECT run_id, epoch, split, count(*) AS n_tokens, quantile_cont(margin, 0.05) AS margin_p05,
       min(margin) AS margin_min, quantile_cont(margin, 0.5) AS margin_median
FROM tok WHERE margin IS NOT NULL GROUP BY ALL"""

_VOCAB = "[" + ", ".join("'" + t.replace("'", "''") + "'" for t in vocabulary_tokens()) + "]"

DECODE_PREDICTIONS = f"""WITH {TOKENS_CTE},
w AS (SELECT *, ({_VOCAB})[predicted_id + 1] AS pw, ({_VOCAB})[target + 1] AS tw FROM tok),
e AS (SELECT run_id, epoch, split, example_id,
             CASE WHEN count(predicted_id) = count(*) THEN string_agg(pw, ' ' ORDER BY pos) END AS predicted,
             string_agg(tw, ' ' ORDER BY pos) AS true_answer
      FROM w GROUP BY ALL)
SELECT *, predicted = true_answer AS matches FROM e"""

LOSS_TRAJECTORIES = f"""WITH {SCORES_CTE}
SELECT run_id, split, example_id, list(epoch ORDER BY epoch) AS epochs,
       list(loss ORDER BY epoch) AS losses, list(accuracy ORDER BY epoch) AS accuracies
FROM scores GROUP BY ALL"""

OPERAND_GRID = f"""WITH {SCORES_CTE}
SELECT run_id, epoch, split, CAST(example_id // 97 AS INTEGER) AS a, CAST(example_id % 97 AS INTEGER) AS b,
       loss, accuracy
FROM scores"""

SLICE_METRICS = f"""WITH {SCORES_CTE},
x AS (SELECT s.*, example_id // 97 AS a, example_id % 97 AS b,
             EXISTS (SELECT 1 FROM scores t WHERE t.run_id = s.run_id AND t.epoch = s.epoch
                     AND t.split = 'train' AND t.example_id = (s.example_id % 97) * 97 + s.example_id // 97) AS seen
      FROM scores s),
l AS (SELECT run_id, epoch, split, 'zero' AS slice, a = 0 OR b = 0 AS in_slice, loss, accuracy FROM x
      UNION ALL SELECT run_id, epoch, split, 'diagonal', a = b, loss, accuracy FROM x
      UNION ALL SELECT run_id, epoch, split, 'comm', seen, loss, accuracy FROM x)
SELECT run_id, epoch, split, slice, in_slice, count(*) AS n_examples, avg(loss) AS loss,
       avg(accuracy) AS accuracy, exp(avg(loss)) AS perplexity
FROM l GROUP BY ALL"""

EPOCH_METRICS = """WITH b AS (SELECT DISTINCT * FROM batch_metrics)
SELECT run_id, epoch, split, CAST(count(*) AS INTEGER) AS n_batches, CAST(sum(n_rows) AS BIGINT) AS n_rows,
       sum(n_rows * loss) FILTER (WHERE loss IS NOT NULL) / sum(n_rows) FILTER (WHERE loss IS NOT NULL) AS loss,
       sum(n_rows * accuracy) / sum(n_rows) AS accuracy,
       exp(sum(n_rows * loss) FILTER (WHERE loss IS NOT NULL) / sum(n_rows) FILTER (WHERE loss IS NOT NULL)) AS perplexity,
       arg_min(learning_rate, (batch_id, learning_rate)) AS learning_rate,
       sum(fwd_seconds) AS fwd_seconds
FROM b GROUP BY ALL"""

_CLASSIFIER_CTE = """o AS (SELECT DISTINCT ON (run_id, epoch, image_id) * FROM image_outputs),
j AS (SELECT o.run_id, o.epoch, i.label,
             list_transform(o.outputs, lambda x: CAST(x AS DOUBLE)) AS xs
      FROM o JOIN images i USING (image_id) WHERE i.label BETWEEN 0 AND 9),
r AS (SELECT run_id, epoch,
             list_sum(list_transform(xs, lambda x, k: (x - CASE WHEN k - 1 = label THEN 1.0 ELSE 0.0 END) ** 2)) AS sq,
             CASE WHEN NOT list_bool_or(list_transform(xs, lambda x: isnan(x)))
                  AND list_position(xs, list_max(xs)) - 1 = label THEN 1 ELSE 0 END AS ok
      FROM j),
m AS (SELECT run_id, epoch, count(*) AS n_images, sum(sq) / (10 * count(*)) AS mse,
             100.0 * sum(ok) / count(*) AS accuracy
      FROM r GROUP BY ALL)"""

CLASSIFIER_METRICS = f"WITH {_CLASSIFIER_CTE}\nSELECT * FROM m"

IMAGE_CLASSIFIER_REPORT = f"""WITH {_CLASSIFIER_CTE}
SELECT run_id, CAST(count(*) AS INTEGER) AS n_epochs, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
       max(accuracy) AS best_accuracy, arg_min(epoch, (-accuracy, epoch)) AS best_epoch,
       arg_max(accuracy, epoch) AS final_accuracy, arg_max(mse, epoch) AS final_mse,
       max(n_images) AS n_images_max
FROM m GROUP BY run_id"""

IMAGE_FEATURES = """SELECT image_id,
       list_transform(flatten(pixels), lambda v: v / 255.0) AS features,
       CASE WHEN label BETWEEN 0 AND 9 THEN list_transform(range(10), lambda k: CASE WHEN k = label THEN 1.0 ELSE 0.0 END) END AS one_hot
FROM images
WHERE len(pixels) = 28 AND list_bool_and(list_transform(pixels, lambda r: len(r) = 28))"""

# NaN is tested on the text form: under some scan filters DuckDB's isnan
# misses a NaN loss of the probe table.
SHARPNESS_SCORES = """WITH d AS (SELECT DISTINCT * FROM probe_losses
                   WHERE CAST(loss AS VARCHAR) NOT IN ('nan', '-nan')),
pp AS (SELECT checkpoint, probe_id, avg(loss) AS l FROM d GROUP BY ALL),
c AS (SELECT checkpoint, CAST(count(*) FILTER (WHERE probe_id <> 0) AS INTEGER) AS n_probes,
             max(l) FILTER (WHERE probe_id = 0) AS l0,
             max(l) FILTER (WHERE probe_id <> 0) AS lmax,
             min(l) FILTER (WHERE probe_id <> 0) AS lmin,
             bool_or(probe_id = 0) AS has0
      FROM pp GROUP BY checkpoint),
s AS (SELECT checkpoint, min(seed) AS seed FROM probe_losses GROUP BY checkpoint)
SELECT checkpoint, seed, n_probes, l0, lmax, lmin, 100 * (lmax - l0) / (1 + l0) AS phi,
       CASE WHEN 1 - l0 <> 0 THEN 100 * (l0 - lmin) / (1 - l0) END AS phi_descent
FROM c JOIN s USING (checkpoint) WHERE has0"""

CHECKPOINT_CATALOG = r"""WITH n AS (SELECT DISTINCT checkpoint FROM probe_losses),
m AS (SELECT checkpoint,
             string_split(checkpoint, '/checkpoints/')[1] AS run_path,
             regexp_extract(checkpoint, '(^|/)epoch=([0-9]+)\.ckpt$', 2) AS e1,
             regexp_extract(checkpoint, '(^|/)epoch=([0-9]+)-step=[0-9]+\.ckpt$', 2) AS e2,
             regexp_extract(checkpoint, '(^|/)epoch_([0-9]+)\.ckpt$', 2) AS e3
      FROM n),
k AS (SELECT run_path, CAST(e1 || e2 || e3 AS BIGINT) AS epoch, checkpoint, e1 <> '' AS canon
      FROM m WHERE e1 <> '' OR e2 <> '' OR e3 <> '')
SELECT run_path, epoch, arg_min(checkpoint, (NOT canon, checkpoint)) AS checkpoint,
       CAST(count(DISTINCT checkpoint) AS INTEGER) AS n_names
FROM k GROUP BY ALL"""

OUTPUT_STORE = f"""WITH {SCORES_CTE}
SELECT p.run_id, p.epoch, p.split, p.example_id, p.pos, p.target, p.logits, s.loss, s.accuracy
FROM p JOIN scores s USING (run_id, epoch, split, example_id)"""
