"""Reference SQL (DuckDB dialect) stating what each exact query returns, over the stored tables.

Tests compare the Spark queries with these statements on small tables; tables
are registered as views under their own names.  The statements are written for
clarity, not speed: products join cells and sum them, windows use global
``row_number``.  DuckDB's ``lower`` leaves 'İ' unchanged where Java maps it to
'i' plus a combining dot (U+0307), so text statements map it first.
"""

# Lower-cased ASCII word tokens of a text column.
_TOKENS = "regexp_extract_all(lower(replace({col}, 'İ', 'i' || chr(775))), '[a-z0-9_]+')"

# Signed 32-bit value of a non-negative sum of masked products.
_WRAP = "((({x}) % 4294967296 + 2147483648) % 4294967296 - 2147483648)::INTEGER"

# No null element in a list.
_NO_NULL = "len(list_filter({v}, lambda x: x IS NULL)) = 0"

# Distinct requests (resubmissions repeat the whole row).
_JOBS = "jobs AS (SELECT DISTINCT job_id, kind, left_id, right_id, n, seed FROM product_jobs)"

# Valid matrices of a table of indexed rows: indexes 0..k-1 once each (identical
# rows counted once), one positive width c, no null value.
_VALID = """{name} AS (
  SELECT matrix_id, count(*) AS k, min(len(vals)) AS c
  FROM (SELECT DISTINCT matrix_id, row_idx, vals FROM {table})
  GROUP BY matrix_id
  HAVING count(row_idx) = count(*) AND count(DISTINCT row_idx) = count(*)
     AND min(row_idx) = 0 AND max(row_idx) = count(*) - 1
     AND count(vals) = count(*) AND min(len(vals)) = max(len(vals)) AND min(len(vals)) > 0
     AND max(len(list_filter(vals, lambda x: x IS NULL))) = 0)"""

_RIGHT_VALID = _VALID.format(name="rm_valid", table="right_matrices")
_LEFT_VALID = _VALID.format(name="lr_valid", table="left_rows")

# Cells of the valid right matrices.
_RIGHT_CELLS = """bc AS (
  SELECT d.matrix_id, d.row_idx AS kk, generate_subscripts(d.vals, 1) - 1 AS j, unnest(d.vals) AS y
  FROM (SELECT DISTINCT matrix_id, row_idx, vals FROM right_matrices) d
  WHERE d.matrix_id IN (SELECT matrix_id FROM rm_valid))"""

RIGHT_MATRIX_CHECK = f"""
WITH d AS (SELECT DISTINCT matrix_id, row_idx, vals FROM right_matrices),
per_idx AS (SELECT matrix_id, row_idx, count(*) AS c FROM d GROUP BY ALL),
s AS (SELECT matrix_id, max(c) FILTER (WHERE row_idx IS NOT NULL) AS maxc,
             coalesce(sum(c) FILTER (WHERE row_idx IS NULL), 0) AS nulls,
             min(row_idx) AS lo, max(row_idx) AS hi, sum(c) AS k
      FROM per_idx GROUP BY matrix_id),
v AS (SELECT matrix_id, sum((vals IS NULL)::INTEGER) AS null_rows, min(len(vals)) AS wmin, max(len(vals)) AS wmax,
             max((len(list_filter(vals, lambda x: x IS NULL)) > 0)::INTEGER) AS nv
      FROM d GROUP BY matrix_id),
r AS (SELECT matrix_id, count(*) AS row_count FROM right_matrices GROUP BY matrix_id),
x AS (SELECT r.matrix_id, r.row_count,
             CASE WHEN v.null_rows = 0 AND v.wmin = v.wmax THEN v.wmin END::INTEGER AS width,
             CASE WHEN coalesce(s.maxc, 1) > 1 THEN 'duplicate_index'
                  WHEN s.nulls > 0 OR s.lo <> 0 OR s.hi <> s.k - 1 THEN 'missing_index'
                  WHEN NOT (v.null_rows = 0 AND v.wmin = v.wmax) OR v.wmin = 0 THEN 'ragged'
                  WHEN v.nv > 0 THEN 'null_value'
                  ELSE 'ok' END AS reason
      FROM r JOIN s USING (matrix_id) JOIN v USING (matrix_id))
SELECT matrix_id, row_count, width, reason, reason = 'ok' AS valid FROM x
"""

PRODUCT_JOB_CHECK = f"""
WITH {_JOBS},
{_RIGHT_VALID},
{_LEFT_VALID},
lr AS (SELECT DISTINCT matrix_id FROM left_rows),
ml AS (SELECT DISTINCT file_id FROM matrix_lines),
ra AS (SELECT DISTINCT stream_id FROM row_arrivals),
rm AS (SELECT DISTINCT matrix_id FROM right_matrices)
SELECT job_id, kind, CASE
  WHEN kind = 'seeded' AND (n IS NULL OR n < 1) THEN 'bad_size'
  WHEN kind = 'seeded' AND seed IS NULL THEN 'no_seed'
  WHEN kind = 'power' AND (n IS NULL OR n < 1) THEN 'bad_size'
  WHEN kind = 'power' AND NOT coalesce(left_id IN (SELECT matrix_id FROM lr), false) THEN 'unknown_left'
  WHEN kind = 'power' AND NOT coalesce(left_id IN (SELECT matrix_id FROM lr_valid WHERE k = c), false) THEN 'invalid_left'
  WHEN kind = 'stream' AND (n IS NULL OR n < 1) THEN 'bad_size'
  WHEN kind IN ('table', 'square') AND NOT coalesce(left_id IN (SELECT matrix_id FROM lr), false) THEN 'unknown_left'
  WHEN kind = 'file' AND NOT coalesce(left_id IN (SELECT file_id FROM ml), false) THEN 'unknown_left'
  WHEN kind = 'stream' AND NOT coalesce(left_id IN (SELECT stream_id FROM ra), false) THEN 'unknown_left'
  WHEN kind IN ('table', 'file', 'stream') AND NOT coalesce(right_id IN (SELECT matrix_id FROM rm), false) THEN 'unknown_right'
  WHEN kind = 'square' AND NOT coalesce(right_id IN (SELECT matrix_id FROM lr), false) THEN 'unknown_right'
  WHEN kind IN ('table', 'file', 'stream') AND NOT coalesce(right_id IN (SELECT matrix_id FROM rm_valid), false) THEN 'invalid_right'
  WHEN kind = 'square' AND NOT coalesce(right_id IN (SELECT matrix_id FROM lr_valid), false) THEN 'invalid_right'
  ELSE 'ok' END AS status
FROM jobs
"""

MATRIX_FROM_TABLE = f"""
SELECT matrix_id, row_idx, vals FROM left_rows
WHERE row_idx IS NOT NULL AND vals IS NOT NULL AND {_NO_NULL.format(v='vals')}
"""

MATRIX_CELLS = """
SELECT matrix_id, row_idx, (generate_subscripts(vals, 1) - 1)::INTEGER AS col_idx, unnest(vals) AS val
FROM left_rows WHERE row_idx IS NOT NULL AND vals IS NOT NULL
"""

WRITE_INDEXED = f"""
SELECT matrix_id, row_idx::VARCHAR || ',' || array_to_string(vals, ' ') AS line FROM left_rows
WHERE row_idx IS NOT NULL AND vals IS NOT NULL AND {_NO_NULL.format(v='vals')}
"""

WRITE_DENSE = f"""
WITH r AS (SELECT matrix_id, row_idx, array_to_string(vals, ' ') AS line FROM left_rows
           WHERE row_idx IS NOT NULL AND vals IS NOT NULL AND {_NO_NULL.format(v='vals')})
SELECT matrix_id, row_number() OVER (PARTITION BY matrix_id ORDER BY row_idx, line) - 1 AS pos, row_idx, line FROM r
"""

# Products of left rows by the valid right matrix of each table request.
_TABLE_PRODUCT = f"""
WITH {_JOBS},
{_RIGHT_VALID},
{_RIGHT_CELLS},
a AS (SELECT row_number() OVER () AS rid, j.job_id, j.right_id, l.row_idx, l.vals
      FROM left_rows l JOIN jobs j ON l.matrix_id = j.left_id AND j.kind = 'table'
      JOIN rm_valid v ON v.matrix_id = j.right_id
      WHERE l.row_idx IS NOT NULL AND l.vals IS NOT NULL AND len(l.vals) = v.k AND {_NO_NULL.format(v='l.vals')}),
ac AS (SELECT rid, job_id, right_id, row_idx, generate_subscripts(vals, 1) - 1 AS kk, unnest(vals) AS x FROM a),
p AS (SELECT ac.rid, ac.job_id, ac.row_idx, bc.j, {_WRAP.format(x='sum((ac.x::BIGINT * bc.y) & 4294967295)')} AS v
      FROM ac JOIN bc ON ac.right_id = bc.matrix_id AND ac.kk = bc.kk GROUP BY ac.rid, ac.job_id, ac.row_idx, bc.j),
prod AS (SELECT job_id, row_idx, list(v ORDER BY j) AS vals FROM p GROUP BY rid, job_id, row_idx)
"""

MULTIPLY_BROADCAST = _TABLE_PRODUCT + "SELECT job_id, row_idx, vals FROM prod"
TABLE_PRODUCT_JOB = _TABLE_PRODUCT + "SELECT job_id, row_idx, array_to_string(vals, ' ') AS line FROM prod"

MULTIPLY_TILED = f"""
WITH {_JOBS},
{_LEFT_VALID},
sq AS (SELECT j.job_id, j.left_id, j.right_id, v.k FROM jobs j JOIN lr_valid v ON v.matrix_id = j.right_id WHERE j.kind = 'square'),
bc AS (SELECT sq.job_id, d.row_idx AS kk, generate_subscripts(d.vals, 1) - 1 AS jj, unnest(d.vals) AS y
       FROM (SELECT DISTINCT matrix_id, row_idx, vals FROM left_rows) d JOIN sq ON d.matrix_id = sq.right_id),
a AS (SELECT row_number() OVER () AS rid, sq.job_id, l.row_idx, l.vals FROM left_rows l JOIN sq ON l.matrix_id = sq.left_id
      WHERE l.row_idx IS NOT NULL AND l.vals IS NOT NULL AND len(l.vals) = sq.k AND {_NO_NULL.format(v='l.vals')}),
ac AS (SELECT rid, job_id, row_idx, generate_subscripts(vals, 1) - 1 AS kk, unnest(vals) AS x FROM a),
p AS (SELECT ac.rid, ac.job_id, ac.row_idx, bc.jj, {_WRAP.format(x='sum((ac.x::BIGINT * bc.y) & 4294967295)')} AS v
      FROM ac JOIN bc ON ac.job_id = bc.job_id AND ac.kk = bc.kk GROUP BY ac.rid, ac.job_id, ac.row_idx, bc.jj)
SELECT job_id, row_idx, list(v ORDER BY jj) AS vals FROM p GROUP BY rid, job_id, row_idx
"""

MATRIX_POWER = f"""
WITH RECURSIVE {_JOBS},
{_LEFT_VALID},
pw AS (SELECT j.job_id, j.n, j.left_id FROM jobs j JOIN lr_valid v ON v.matrix_id = j.left_id
       WHERE j.kind = 'power' AND j.n >= 1 AND v.k = v.c),
m AS (SELECT pw.job_id, d.row_idx AS i, generate_subscripts(d.vals, 1) - 1 AS j, unnest(d.vals) AS v
      FROM (SELECT DISTINCT matrix_id, row_idx, vals FROM left_rows) d JOIN pw ON d.matrix_id = pw.left_id),
p(job_id, e, i, j, v) AS (
  SELECT job_id, 1, i, j, v FROM m
  UNION ALL
  SELECT p.job_id, p.e + 1, p.i, m.j, {_WRAP.format(x='sum((p.v::BIGINT * m.v) & 4294967295)')}
  FROM p JOIN m ON p.job_id = m.job_id AND p.j = m.i JOIN pw ON pw.job_id = p.job_id
  WHERE p.e < pw.n GROUP BY p.job_id, p.e, p.i, m.j)
SELECT p.job_id, p.i AS row_idx, p.j::INTEGER AS col_idx, p.v AS val FROM p JOIN pw ON pw.job_id = p.job_id AND p.e = pw.n
"""

# Seeded A and B as cells, from the 48-bit generator run step by step.
_SEEDED_CELLS = """
WITH RECURSIVE sj AS (SELECT DISTINCT job_id, n::BIGINT AS n, seed FROM product_jobs
                      WHERE kind = 'seeded' AND n >= 1 AND seed IS NOT NULL),
g(job_id, n, t, s) AS (
  SELECT job_id, n, -1::BIGINT, (xor(seed, 25214903917) & 281474976710655)::HUGEINT FROM sj
  UNION ALL SELECT job_id, n, t + 1, (s * 25214903917 + 11) % 281474976710656 FROM g WHERE t + 1 < 2 * n * n),
cells AS (
  SELECT job_id, n, CASE t % 2 WHEN 0 THEN 'A' ELSE 'B' END AS side, (t // 2 // n)::BIGINT AS row_idx,
         (t // 2 % n)::INTEGER AS col_idx, ((s // 65536 + 2147483648) % 4294967296 - 2147483648)::INTEGER AS val
  FROM g WHERE t >= 0)
"""

RANDOM_MATRICES = _SEEDED_CELLS + "SELECT job_id, side, row_idx, col_idx, val FROM cells"

GENERATE_INPUTS_JOB = _SEEDED_CELLS + """
SELECT job_id, side, row_idx, row_idx::VARCHAR || ',' || array_to_string(list(val ORDER BY col_idx), ' ') AS line
FROM cells GROUP BY job_id, side, row_idx
"""

_SEEDED_PRODUCT = _SEEDED_CELLS + f""",
c AS (SELECT a.job_id, a.n, a.row_idx, b.col_idx, {_WRAP.format(x='sum((a.val::BIGINT * b.val) & 4294967295)')} AS v
      FROM cells a JOIN cells b ON a.job_id = b.job_id AND a.side = 'A' AND b.side = 'B' AND a.col_idx = b.row_idx
      GROUP BY a.job_id, a.n, a.row_idx, b.col_idx),
lines AS (SELECT job_id, n, row_idx, array_to_string(list(v ORDER BY col_idx), ' ') AS line,
                 sum(v::BIGINT) AS s, list(v ORDER BY col_idx) AS vals FROM c GROUP BY job_id, n, row_idx)
"""

BATCH_PRODUCT_JOB = _SEEDED_PRODUCT + "SELECT job_id, row_idx, line FROM lines"
STREAMING_PRODUCT_JOB = BATCH_PRODUCT_JOB

PRODUCT_DIGEST = _SEEDED_PRODUCT + """
SELECT job_id, n::INTEGER AS n, sum(s)::BIGINT AS cell_sum,
       max(CASE WHEN row_idx = 0 THEN vals[1] END) AS first_cell,
       max(CASE WHEN row_idx = n - 1 THEN vals[-1] END) AS last_cell,
       sum(strlen(line) + 1)::BIGINT AS text_bytes,
       sha256(string_agg(line || chr(10), '' ORDER BY row_idx)) AS sha256
FROM lines GROUP BY job_id, n
"""

# Stream requests and the arrivals that count towards their windows.
_STREAM_ROWS = f"""
WITH {_JOBS},
{_RIGHT_VALID},
sj AS (SELECT j.job_id, j.left_id, j.right_id, j.n, v.k, v.c FROM jobs j JOIN rm_valid v ON v.matrix_id = j.right_id
       WHERE j.kind = 'stream' AND j.n >= 1),
kept AS (SELECT sj.job_id, sj.right_id, sj.n, sj.k, sj.c, a.seq, a.row_idx, a.vals, a.sent_at, a.arrived_at
         FROM row_arrivals a JOIN sj ON a.stream_id = sj.left_id
         WHERE a.row_idx >= 0 AND a.row_idx < sj.n AND a.vals IS NOT NULL AND len(a.vals) = sj.k
           AND {_NO_NULL.format(v='a.vals')}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY seq) - 1 AS r,
                  count(*) OVER (PARTITION BY job_id) AS tot FROM kept),
win AS (SELECT *, r // n AS window_id FROM ranked WHERE r < (tot // n) * n)
"""

COUNT_WINDOWS = _STREAM_ROWS + "SELECT job_id, seq, row_idx, window_id FROM win"
OPEN_WINDOW_ROWS = _STREAM_ROWS + "SELECT job_id, seq, row_idx FROM ranked WHERE r >= (tot // n) * n"

WINDOW_GAPS = _STREAM_ROWS + """,
slots AS (SELECT job_id, window_id, unnest(range(0, n)) AS i
          FROM (SELECT DISTINCT job_id, window_id, n FROM win)),
present AS (SELECT DISTINCT job_id, window_id, row_idx FROM win),
miss AS (SELECT s.job_id, s.window_id, list(s.i ORDER BY s.i) FILTER (WHERE p.row_idx IS NULL) AS missing
         FROM slots s LEFT JOIN present p ON p.job_id = s.job_id AND p.window_id = s.window_id AND p.row_idx = s.i
         GROUP BY s.job_id, s.window_id),
rep AS (SELECT job_id, window_id, (count(*) - count(DISTINCT row_idx))::INTEGER AS replaced FROM win GROUP BY ALL)
SELECT m.job_id, m.window_id, coalesce(m.missing, []::BIGINT[]) AS missing, r.replaced
FROM miss m JOIN rep r USING (job_id, window_id)
"""

_ASSEMBLED = _STREAM_ROWS + """,
latest AS (SELECT job_id, window_id, row_idx, arg_max(vals, seq) AS vals FROM win GROUP BY ALL),
slots AS (SELECT job_id, window_id, k, unnest(range(0, n)) AS i FROM (SELECT DISTINCT job_id, window_id, n, k FROM win)),
filled AS (SELECT s.job_id, s.window_id, s.i,
                  coalesce(l.vals, list_transform(range(0, s.k), lambda x: NULL::INTEGER)) AS row
           FROM slots s LEFT JOIN latest l ON l.job_id = s.job_id AND l.window_id = s.window_id AND l.row_idx = s.i)
"""

ASSEMBLE_MATRICES = _ASSEMBLED + "SELECT job_id, window_id, list(row ORDER BY i) AS matrix FROM filled GROUP BY ALL"
ASSEMBLE_STREAM = ASSEMBLE_MATRICES

RENDER_MATRICES = _ASSEMBLED + """
SELECT job_id, window_id,
       string_agg(array_to_string(list_transform(row, lambda x: coalesce(x::VARCHAR, 'null')), ' ') || chr(10), ''
                  ORDER BY i) AS block
FROM filled GROUP BY ALL
"""

STREAM_PRODUCT_JOB = _STREAM_ROWS + f""",
{_RIGHT_CELLS},
wc AS (SELECT job_id, right_id, window_id, seq, row_idx, generate_subscripts(vals, 1) - 1 AS kk, unnest(vals) AS x FROM win),
p AS (SELECT wc.job_id, wc.window_id, wc.seq, wc.row_idx, bc.j, {_WRAP.format(x='sum((wc.x::BIGINT * bc.y) & 4294967295)')} AS v
      FROM wc JOIN bc ON wc.right_id = bc.matrix_id AND wc.kk = bc.kk GROUP BY ALL),
pr AS (SELECT job_id, window_id, seq, row_idx, list(v ORDER BY j) AS vals FROM p GROUP BY ALL),
latest AS (SELECT job_id, window_id, row_idx, arg_max(vals, seq) AS vals FROM pr GROUP BY ALL),
slots AS (SELECT job_id, window_id, c, unnest(range(0, n)) AS i FROM (SELECT DISTINCT job_id, window_id, n, c FROM win))
SELECT s.job_id, s.window_id, s.i AS row_idx,
       CASE WHEN l.vals IS NULL THEN array_to_string(list_transform(range(0, s.c), lambda x: 'null'), ' ')
            ELSE array_to_string(l.vals, ' ') END AS line
FROM slots s LEFT JOIN latest l ON l.job_id = s.job_id AND l.window_id = s.window_id AND l.row_idx = s.i
"""

MULTIPLY_STREAM = f"""
WITH {_JOBS},
{_RIGHT_VALID},
{_RIGHT_CELLS},
sj AS (SELECT j.job_id, j.left_id, j.right_id, v.k FROM jobs j JOIN rm_valid v ON v.matrix_id = j.right_id WHERE j.kind = 'stream'),
a AS (SELECT sj.job_id, sj.right_id, r.seq, r.row_idx, r.vals FROM row_arrivals r JOIN sj ON r.stream_id = sj.left_id
      WHERE r.row_idx IS NOT NULL AND r.vals IS NOT NULL AND len(r.vals) = sj.k AND {_NO_NULL.format(v='r.vals')}),
ac AS (SELECT job_id, right_id, seq, row_idx, generate_subscripts(vals, 1) - 1 AS kk, unnest(vals) AS x FROM a),
p AS (SELECT ac.job_id, ac.seq, ac.row_idx, bc.j, {_WRAP.format(x='sum((ac.x::BIGINT * bc.y) & 4294967295)')} AS v
      FROM ac JOIN bc ON ac.right_id = bc.matrix_id AND ac.kk = bc.kk GROUP BY ALL)
SELECT job_id, seq, row_idx, list(v ORDER BY j) AS vals FROM p GROUP BY job_id, seq, row_idx
"""

CURRENT_ROWS_UPSERT = """
SELECT stream_id, row_idx, max(seq) AS seq, arg_max(vals, seq) AS vals, arg_max(arrived_at, seq) AS arrived_at
FROM row_arrivals WHERE row_idx IS NOT NULL AND vals IS NOT NULL GROUP BY stream_id, row_idx
"""

# Parse of each file request's lines with k = distinct indexes of its right matrix.
_PARSED_LINES = """
WITH fj AS (SELECT DISTINCT job_id, left_id, right_id FROM product_jobs WHERE kind = 'file'),
kk AS (SELECT matrix_id, count(DISTINCT row_idx) AS k FROM right_matrices GROUP BY matrix_id),
l AS (SELECT fj.job_id, fj.right_id, m.file_id, m.line_no, m.line, kk.k, strpos(m.line, ',') AS cpos
      FROM matrix_lines m JOIN fj ON m.file_id = fj.left_id JOIN kk ON kk.matrix_id = fj.right_id),
q AS (SELECT *, CASE WHEN cpos > 0 THEN substr(line, 1, cpos - 1) END AS itxt,
             CASE WHEN cpos > 0 THEN string_split(split_part(substr(line, cpos + 1), ',', 1), ' ') END AS toks FROM l),
r AS (SELECT *, toks[1:k] AS first FROM q),
parsed AS (SELECT *, CASE
    WHEN cpos = 0 THEN 'no_comma'
    WHEN NOT regexp_full_match(itxt, '[+-]?[0-9]+') OR TRY_CAST(itxt AS BIGINT) IS NULL THEN 'bad_index'
    WHEN len(toks) < k THEN 'too_few_values'
    WHEN len(list_filter(first, lambda t: t = '')) > 0 THEN 'empty_token'
    WHEN len(list_filter(first, lambda t: NOT regexp_full_match(t, '[+-]?[0-9]+') OR TRY_CAST(t AS INTEGER) IS NULL)) > 0
      THEN 'bad_value'
    END AS reason FROM r)
"""

READ_INDEXED_MATRIX = _PARSED_LINES + """
SELECT job_id, file_id, line_no, itxt::BIGINT AS row_idx, list_transform(first, lambda t: t::INTEGER) AS vals
FROM parsed WHERE reason IS NULL
"""

INDEXED_LINE_ERRORS = _PARSED_LINES + "SELECT job_id, file_id, line_no, reason, line FROM parsed WHERE reason IS NOT NULL"

FILE_PRODUCT_JOB = _PARSED_LINES + f""",
{_RIGHT_VALID},
{_RIGHT_CELLS},
g AS (SELECT job_id, right_id, file_id, line_no, itxt::BIGINT AS row_idx, list_transform(first, lambda t: t::INTEGER) AS vals
      FROM parsed WHERE reason IS NULL AND right_id IN (SELECT matrix_id FROM rm_valid)),
gc AS (SELECT job_id, right_id, file_id, line_no, row_idx, generate_subscripts(vals, 1) - 1 AS kk, unnest(vals) AS x FROM g),
p AS (SELECT gc.job_id, gc.file_id, gc.line_no, gc.row_idx, bc.j, {_WRAP.format(x='sum((gc.x::BIGINT * bc.y) & 4294967295)')} AS v
      FROM gc JOIN bc ON gc.right_id = bc.matrix_id AND gc.kk = bc.kk GROUP BY ALL)
SELECT job_id, file_id, line_no, row_idx, row_idx::VARCHAR || ',' || array_to_string(list(v ORDER BY j), ' ') AS line
FROM p GROUP BY job_id, file_id, line_no, row_idx
"""

# Usable quantised embeddings: 64 finite values, each within signed 32 bits after scaling by 2^30.
_EMBEDDING_ROWS = """
a AS (SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 1073741824)::BIGINT) AS q FROM embeddings
      WHERE embedding IS NOT NULL AND len(embedding) = 64
        AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
v AS (SELECT vec_id, list_transform(q, lambda x: x::INTEGER) AS vals FROM a
      WHERE len(list_filter(q, lambda x: x < -2147483648 OR x > 2147483647)) = 0)"""

EMBEDDING_PRODUCT_CELLS = f"""
WITH {_EMBEDDING_ROWS},
b_ok AS (SELECT count(*) = 64 AS ok FROM v WHERE vec_id BETWEEN 0 AND 63),
e AS (SELECT vec_id AS i, generate_subscripts(vals, 1) - 1 AS j, unnest(vals) AS x FROM v)
SELECT a.i AS row_idx, b.j::INTEGER AS col_idx, {_WRAP.format(x='sum((a.x::BIGINT * b.x) & 4294967295)')} AS val
FROM e a JOIN e b ON a.j = b.i AND b.i BETWEEN 0 AND 63
WHERE (SELECT ok FROM b_ok) GROUP BY a.i, b.j
"""

EMBEDDING_ASSEMBLY = f"""
WITH {_EMBEDDING_ROWS},
r AS (SELECT *, row_number() OVER (ORDER BY vec_id) - 1 AS rk, count(*) OVER () AS tot FROM v),
w AS (SELECT rk // 64 AS window_id, ((vec_id % 64) + 64) % 64 AS idx, vec_id, vals FROM r WHERE rk < (tot // 64) * 64),
latest AS (SELECT window_id, idx, arg_max(vals, vec_id) AS vals FROM w GROUP BY ALL),
slots AS (SELECT window_id, unnest(range(0, 64)) AS i FROM (SELECT DISTINCT window_id FROM w))
SELECT s.window_id, s.i AS row_idx,
       CASE WHEN l.vals IS NULL THEN array_to_string(list_transform(range(0, 64), lambda x: 'null'), ' ')
            ELSE array_to_string(l.vals, ' ') END AS line
FROM slots s LEFT JOIN latest l ON l.window_id = s.window_id AND l.idx = s.i
"""

EVENT_COUNT_WINDOWS = """
WITH r AS (SELECT event_id, row_number() OVER (ORDER BY event_id) - 1 AS rk, count(*) OVER () AS tot FROM events)
SELECT event_id, rk // 64 AS window_id FROM r WHERE rk < (tot // 64) * 64
"""

_LINE_TOKENS = f"""
WITH t AS (SELECT file_id, line_no, landed_at, {_TOKENS.format(col='line')} AS toks FROM text_lines),
tok AS (SELECT file_id, line_no, landed_at, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM t)
"""

TOKENIZE = _LINE_TOKENS + "SELECT file_id, line_no, pos::INTEGER AS pos, word FROM tok"
WORD_TOTALS = _LINE_TOKENS + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"
WORD_TOTALS_JOB = WORD_TOTALS
WORD_TOTALS_UPSERT_STREAM = WORD_TOTALS
PRINT_COUNTS = _LINE_TOKENS + """
SELECT word, count(*) AS cnt, '(' || word || ',' || count(*)::VARCHAR || ')' AS record FROM tok GROUP BY word
"""
WORD_COUNT_BY_FILE = _LINE_TOKENS + "SELECT file_id, word, count(*) AS cnt FROM tok GROUP BY file_id, word"
RUNNING_COUNT = _LINE_TOKENS + """
SELECT file_id, line_no, pos::INTEGER AS pos, word,
       row_number() OVER (PARTITION BY word ORDER BY landed_at, file_id, line_no, pos) AS cnt
FROM tok
"""
RUNNING_COUNT_STREAM = _LINE_TOKENS + """,
tot AS (SELECT word, count(*) AS n FROM tok GROUP BY word)
SELECT word, unnest(range(1, n + 1)) AS cnt FROM tot
"""
WORD_COUNT_JOB = _LINE_TOKENS + """,
tot AS (SELECT word, count(*) AS n FROM tok GROUP BY word),
c AS (SELECT word, unnest(range(1, n + 1)) AS cnt FROM tot)
SELECT word, cnt, '(' || word || ',' || cnt::VARCHAR || ')' AS record FROM c
"""

_DOC_TOKENS = f"""
WITH t AS (SELECT doc_id, {_TOKENS.format(col='text')} AS toks FROM documents WHERE text IS NOT NULL),
tok AS (SELECT doc_id, unnest(toks) AS word, generate_subscripts(toks, 1) - 1 AS pos FROM t)
"""

DOCUMENT_WORD_TOTALS = _DOC_TOKENS + "SELECT word, count(*) AS cnt FROM tok GROUP BY word"
DOCUMENT_RUNNING_COUNT = _DOC_TOKENS + """
SELECT doc_id, pos::INTEGER AS pos, word, row_number() OVER (PARTITION BY word ORDER BY doc_id, pos) AS cnt FROM tok
"""

READ_TEXT_LINES = """
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS pos, line AS value
FROM (SELECT DISTINCT file_id, line_no, line FROM text_lines)
"""

WRITE_TEXT_STREAM = "SELECT line AS value FROM text_lines"

STREAM_WINDOW_LATENCY = _STREAM_ROWS + """
SELECT job_id, window_id, count(*) AS rows, min(sent_at) AS first_sent_at, max(arrived_at) AS completed_at,
       floor((epoch_us(max(arrived_at)) - epoch_us(min(sent_at))) / 1000)::BIGINT AS latency_ms
FROM win GROUP BY job_id, window_id
"""

LATE_ROWS = _STREAM_ROWS + """,
prior AS (SELECT job_id, seq, row_idx, sent_at, arrived_at,
                 max(sent_at) OVER (PARTITION BY job_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   AS newer_sent_at
          FROM kept WHERE sent_at IS NOT NULL)
SELECT job_id, seq, row_idx, sent_at, arrived_at, newer_sent_at,
       floor((epoch_us(newer_sent_at) - epoch_us(sent_at)) / 1000)::BIGINT AS lateness_ms
FROM prior WHERE sent_at < newer_sent_at
"""

INVERTED_INDEX_JOB = _LINE_TOKENS + """
SELECT word, file_id, line_no, list(pos::INTEGER ORDER BY pos) AS positions FROM tok GROUP BY word, file_id, line_no
"""

GRAM_MATRIX_JOB = f"""
WITH u AS (SELECT row_number() OVER () AS r, matrix_id, vals FROM left_rows
           WHERE row_idx IS NOT NULL AND vals IS NOT NULL AND {_NO_NULL.format(v='vals')}),
w AS (SELECT matrix_id, len(vals) AS k, row_number() OVER (PARTITION BY matrix_id ORDER BY count(*) DESC, len(vals) DESC) AS place
      FROM u GROUP BY matrix_id, len(vals)),
c AS (SELECT r, u.matrix_id, generate_subscripts(vals, 1) - 1 AS i, unnest(vals)::BIGINT AS x
      FROM u JOIN w ON u.matrix_id = w.matrix_id AND len(vals) = k AND place = 1),
g AS (SELECT a.matrix_id, a.i, b.i AS j, {_WRAP.format(x='sum((a.x * b.x) & 4294967295)')} AS v FROM c a JOIN c b USING (r) GROUP BY ALL)
SELECT matrix_id, i::BIGINT AS row_idx, list(v ORDER BY j) AS vals FROM g GROUP BY matrix_id, i
"""

SPARSE_PRODUCT_JOB = """
WITH d AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL)
SELECT a.p AS part_a, b.p AS part_b, count(*) AS orders FROM d a JOIN d b ON a.o = b.o AND a.p < b.p GROUP BY ALL
"""

PART_RECOMMENDATIONS_JOB = """
WITH d AS (SELECT DISTINCT l_orderkey AS o, l_partkey AS p FROM lineitem WHERE l_partkey IS NOT NULL),
c AS (SELECT a.p, b.p AS q, count(*) AS n FROM d a JOIN d b ON a.o = b.o AND a.p <> b.p GROUP BY ALL),
bought AS (SELECT DISTINCT o_custkey AS c, p FROM orders JOIN d ON o = o_orderkey WHERE o_custkey IS NOT NULL),
s AS (SELECT bought.c, q, sum(n)::BIGINT AS score FROM bought JOIN c USING (p) GROUP BY ALL),
r AS (SELECT s.c, s.q, score, row_number() OVER (PARTITION BY s.c ORDER BY score DESC, s.q) AS place
      FROM s ANTI JOIN bought b ON s.c = b.c AND s.q = b.p)
SELECT c AS custkey, place::INTEGER AS rank, q AS partkey, score FROM r WHERE place <= 10
"""

STORED_ROW_ERRORS = f"""
WITH {_JOBS},
{_RIGHT_VALID},
r AS (SELECT job_id, l.matrix_id, row_idx, vals,
             CASE WHEN row_idx IS NULL THEN 'null_index' WHEN vals IS NULL THEN 'null_row'
                  WHEN len(vals) <> k THEN 'wrong_width' WHEN NOT ({_NO_NULL.format(v='vals')}) THEN 'null_value' END AS reason
      FROM jobs JOIN rm_valid v ON v.matrix_id = right_id JOIN left_rows l ON l.matrix_id = left_id WHERE kind = 'table')
SELECT job_id, matrix_id, row_idx, vals, reason FROM r WHERE reason IS NOT NULL
"""

FILE_KEYWORDS_JOB = _LINE_TOKENS + """,
c AS (SELECT file_id, word, count(*) AS cnt FROM tok GROUP BY ALL),
f AS (SELECT word, count(*) AS n FROM c GROUP BY word),
s AS (SELECT file_id, word, cnt, round(cnt * ln((SELECT count(DISTINCT file_id) FROM c) / n), 6) AS score FROM c JOIN f USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS place FROM s WHERE score > 0)
SELECT file_id, place::INTEGER AS rank, word, cnt, score FROM r WHERE place <= 10
"""

LIVE_PRODUCT_JOB = _STREAM_ROWS + f""",
{_RIGHT_CELLS},
newest AS (SELECT job_id, right_id, row_idx, max(seq) AS seq, arg_max(vals, seq) AS vals FROM kept GROUP BY ALL),
nc AS (SELECT job_id, right_id, row_idx, seq, generate_subscripts(vals, 1) - 1 AS kk, unnest(vals) AS x FROM newest),
p AS (SELECT nc.job_id, nc.row_idx, nc.seq, bc.j, {_WRAP.format(x='sum((nc.x::BIGINT * bc.y) & 4294967295)')} AS v
      FROM nc JOIN bc ON nc.right_id = bc.matrix_id AND nc.kk = bc.kk GROUP BY ALL)
SELECT job_id, row_idx, seq, list(v ORDER BY j) AS vals FROM p GROUP BY job_id, row_idx, seq
"""

_INDEXED_LINE = "SELECT job_id, row_idx, row_idx || ',' || array_to_string(vals, ' ') AS line FROM "
LARGE_STREAM_PRODUCT_JOB = f"{_INDEXED_LINE} ({MULTIPLY_BROADCAST}) UNION ALL {_INDEXED_LINE} ({MULTIPLY_TILED})"

NEAREST_VECTORS = """
WITH scaled AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(x::DOUBLE * 1048576)) AS vals
    FROM embeddings
    WHERE len(embedding) = 64
      AND len(list_filter(embedding, lambda x: x IS NOT NULL AND x::DOUBLE >= -2 AND x::DOUBLE < 2)) = 64
), pairs AS (
    SELECT a.vec_id, b.vec_id AS neighbour_id, list_inner_product(a.vals, b.vals)::BIGINT AS similarity
    FROM scaled a JOIN scaled b ON a.vec_id <> b.vec_id
)
SELECT vec_id, row_number() OVER (PARTITION BY vec_id ORDER BY similarity DESC, neighbour_id) AS rank, neighbour_id, similarity
FROM pairs
QUALIFY rank <= 10
"""
