"""DuckDB statements that state what the equation-file jobs return, at
their default parameters (used as test oracles)."""

from curvelab.functions.catalog import OPERATORS, vocabulary_tokens


def _list(values) -> str:
    return "[" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + "]"


_VOCAB = _list(vocabulary_tokens())
_OPS = _list(OPERATORS)

PARSED_CTE = f"""tk AS (SELECT dataset, line_no, text, string_split(text, ' ') AS t FROM equation_lines),
valid AS (
  SELECT *, list_position(t, '=') AS eq FROM tk
  WHERE list_bool_and(list_transform(t, lambda x: list_contains({_VOCAB}, x)))
    AND len(t) >= 2 AND t[1] = '<|eos|>' AND t[-1] = '<|eos|>'
    AND len(list_filter(t, lambda x: x = '=')) = 1),
parts AS (
  SELECT *, t[2:eq - 1] AS lft, t[eq + 1:len(t) - 1] AS rgt,
         list_contains({_OPS}, t[2]) AND eq > 2 AS is_list
  FROM valid),
parsed AS (
  SELECT dataset, line_no,
         CASE dataset WHEN 'muliplication' THEN 'multiplication' ELSE dataset END AS dataset_name,
         CASE WHEN is_list THEN lft[1] ELSE lft[2] END AS op,
         CASE WHEN is_list THEN array_to_string(lft[2:], ' ') ELSE lft[1] END AS a,
         CASE WHEN NOT is_list AND len(lft) > 2 THEN array_to_string(lft[3:], ' ') END AS b,
         array_to_string(rgt, ' ') AS answer,
         CAST(list_transform(t, lambda x: list_position({_VOCAB}, x) - 1) AS INTEGER[]) AS ids
  FROM parts)"""

BUILD_EQUATION_DATASET = f"WITH {PARSED_CTE}\nSELECT * FROM parsed"

TRAINING_PAIRS = f"""WITH {PARSED_CTE},
x AS (SELECT dataset, line_no, ids[1:len(ids) - 1] AS text_ids, ids[2:] AS target_ids FROM parsed)
SELECT dataset, line_no, text_ids, target_ids,
       text_ids[1:list_position(target_ids, 1)] AS prompt_ids,
       target_ids[list_position(target_ids, 1) + 1:] AS answer_ids
FROM x"""

BUILD_VOCABULARY = f"""WITH v AS (SELECT CAST(i - 1 AS INTEGER) AS token_id, ({_VOCAB})[i] AS token
           FROM range(1, len({_VOCAB}) + 1) r(i)),
c AS (SELECT tok, count(*) AS n FROM (SELECT unnest(string_split(text, ' ')) AS tok FROM equation_lines) GROUP BY tok)
SELECT token_id, token, CAST(coalesce(n, 0) AS BIGINT) AS n_occurrences FROM v LEFT JOIN c ON c.tok = v.token"""
