"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Tests run these over the input tables registered as views under their own
names and compare the results with the jobs. The SQL is written from the
definitions in the job docstrings, independently of the DataFrame code:
whole-table joins and window functions, nothing tuned.

DuckDB lists are 1-based, so count field f is list element f + 1. ``ln`` is
the natural logarithm; sums are cast to BIGINT.
"""

from __future__ import annotations

# Alphabets as RE2 character classes.
HEBREW_CLASS = "[א-ת]"
LATIN_CLASS = "[a-z]"
LETTER_CLASS = r"\p{L}"


def _records(table: str, line_col: str, keys: str, count_field: int) -> str:
    """CTEs ``parsed`` (with reason) and ``records`` (keys, tokens, cnt)."""
    f = count_field + 1
    return f"""
parsed AS (
  SELECT {keys}, {line_col} AS line,
         string_split(regexp_replace({line_col}, '\\t+$', ''), chr(9)) AS f
  FROM {table}
),
typed AS (
  SELECT *,
         CASE WHEN len(f) >= {f} AND regexp_full_match(f[{f}], '[+-]?[0-9]+')
              THEN TRY_CAST(f[{f}] AS BIGINT) END AS cnt,
         string_split(regexp_replace(f[1], ' +$', ''), ' ') AS tokens
  FROM parsed
),
with_reason AS (
  SELECT *,
         CASE WHEN len(f) < {f} THEN 'missing_field'
              WHEN cnt IS NULL THEN 'bad_count' END AS reason
  FROM typed
),
records AS (SELECT {keys}, tokens, cnt FROM with_reason WHERE reason IS NULL)"""


def _valid(char_class: str) -> str:
    """CTE ``valid``: records with ``vlen``, their number of leading valid tokens."""
    return f"""
valid AS (
  SELECT *,
         coalesce(list_position(list_transform(tokens, lambda t: NOT regexp_full_match(t, '{char_class}+')), true),
                  len(tokens) + 1) - 1 AS vlen
  FROM records
)"""


_PREFIXES = """
prefixes AS (
  SELECT * EXCLUDE (tokens, vlen), array_to_string(tokens[1:n], ' ') AS ngram
  FROM (SELECT *, unnest(generate_series(1, vlen)) AS n FROM valid WHERE vlen >= 1)
),
counts AS (SELECT n::INT AS n, ngram, sum(cnt)::BIGINT AS cnt FROM prefixes GROUP BY n, ngram)"""

_EVIDENCE = """
tri AS (
  SELECT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2,
         split_part(ngram, ' ', 3) AS w3, cnt AS n3
  FROM counts WHERE n = 3
),
bi AS (SELECT ngram, cnt FROM counts WHERE n = 2),
uni AS (SELECT ngram, cnt FROM counts WHERE n = 1),
total AS (SELECT sum(cnt)::BIGINT AS c0 FROM counts WHERE n = 1),
evidence AS (
  SELECT t.w1, t.w2, t.w3, total.c0,
         coalesce(u2.cnt, 0)::BIGINT AS c1, coalesce(u3.cnt, 0)::BIGINT AS n1,
         coalesce(b1.cnt, 0)::BIGINT AS c2, coalesce(b2.cnt, 0)::BIGINT AS n2, t.n3
  FROM tri t
  LEFT JOIN bi b1 ON b1.ngram = t.w1 || ' ' || t.w2
  LEFT JOIN bi b2 ON b2.ngram = t.w2 || ' ' || t.w3
  LEFT JOIN uni u2 ON u2.ngram = t.w2
  LEFT JOIN uni u3 ON u3.ngram = t.w3
  CROSS JOIN total
  WHERE total.c0 IS NOT NULL
),
weighted AS (
  SELECT *, (ln(n2 + 1) + 1) / (ln(n2 + 1) + 2) AS k2, (ln(n3 + 1) + 1) / (ln(n3 + 1) + 2) AS k3
  FROM evidence
),
model AS (
  SELECT w1, w2, w3, c0, c1, n1, c2, n2, n3,
         k3 * (n3::DOUBLE / nullif(c2, 0))
         + (1 - k3) * k2 * (n2::DOUBLE / nullif(c1, 0))
         + (1 - k3) * (1 - k2) * (n1::DOUBLE / nullif(c0, 0)) AS p
  FROM weighted
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY round(p, 9) DESC NULLS FIRST, w3)::INT AS rank
  FROM model
)"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(c.strip("\n") for c in ctes) + "\n"


def _rows(count_field: int = 1, char_class: str = HEBREW_CLASS) -> str:
    return _with(_records("gram_rows", "value", "row_key", count_field), _valid(char_class), _PREFIXES, _EVIDENCE)


def _lines(char_class: str = LATIN_CLASS) -> str:
    return _with(_records("gram_lines", "line", "shard, \"offset\"", 1), _valid(char_class), _PREFIXES, _EVIDENCE)


def _documents(pattern: str) -> str:
    docs = f"""
doc_lines AS (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
doc_tokens AS (SELECT regexp_extract_all(lower(line), '{pattern}') AS t FROM doc_lines),
windows AS (
  SELECT t[i] AS w1, t[i + 1] AS w2, t[i + 2] AS w3
  FROM (SELECT t, unnest(generate_series(1, len(t) - 2)) AS i FROM doc_tokens WHERE len(t) >= 3)
),
trigram_records AS (SELECT w1, w2, w3, count(*)::BIGINT AS cnt FROM windows GROUP BY w1, w2, w3),
records AS (SELECT [w1, w2, w3] AS tokens, cnt FROM trigram_records)"""
    return _with(docs, _valid(LETTER_CLASS), _PREFIXES, _EVIDENCE)


PUNCTUATED_PATTERN = r"\p{L}+|[^\p{L} ]+"
WORDS_ONLY_PATTERN = r"\p{L}+"

_MODEL_COLUMNS = "w1, w2, w3, rank, c0, c1, n1, c2, n2, n3, p"

# --- counts of the n-gram rows --------------------------------------------------

NGRAM_COUNTS = _lines() + "SELECT n, ngram, cnt FROM counts"

WORD_COUNTS = _rows() + "SELECT ngram AS w, cnt FROM counts WHERE n = 1"

CONTEXT_COUNTS = _rows() + (
    "SELECT split_part(ngram, ' ', 1) AS w1, split_part(ngram, ' ', 2) AS w2, cnt FROM counts WHERE n = 2"
)

TRIGRAM_COUNTS = _rows() + "SELECT w1, w2, w3, n3 AS cnt FROM tri"

CORPUS_TOTAL = _rows() + "SELECT c0 FROM total"

COUNT_STAGE = _rows() + "SELECT n, ngram, cnt FROM counts"

STAGE_ROUNDTRIP = COUNT_STAGE

NGRAM_COUNTS_ONCE_PER_ROW_KEY = _with(
    "once AS (SELECT DISTINCT ON (row_key) row_key, value FROM gram_rows)",
    _records("once", "value", "row_key", 1),
    _valid(HEBREW_CLASS),
    _PREFIXES,
) + "SELECT n, ngram, cnt FROM counts"

PREFIX_EXPANSION = _with(_records("gram_rows", "value", "row_key", 1), _valid(HEBREW_CLASS)) + """
SELECT row_key, n::INT AS n, array_to_string(tokens[1:n], ' ') AS ngram, cnt, n <= vlen AS valid
FROM (SELECT *, unnest(generate_series(1, len(tokens))) AS n FROM valid)"""

VALID_PREFIXES = _rows() + "SELECT row_key, n, ngram, cnt FROM prefixes"

MALFORMED_SEQ_ROWS = _with(_records("gram_rows", "value", "row_key", 1)) + (
    "SELECT row_key, line AS value, reason FROM with_reason WHERE reason IS NOT NULL"
)

INVALID_TOKEN_REPORT = _with(_records("gram_rows", "value", "row_key", 1)) + f"""
SELECT token, count(*)::BIGINT AS occurrences, sum(cnt)::BIGINT AS weight
FROM (SELECT unnest(tokens) AS token, cnt FROM records)
WHERE NOT regexp_full_match(token, '{HEBREW_CLASS}+')
GROUP BY token"""

# --- lookups and evidence ---------------------------------------------------------

SUBGRAM_KEYS = _rows() + """
SELECT DISTINCT w1, w2, w3, key
FROM (SELECT w1, w2, w3, unnest([w2, w3, w1 || ' ' || w2, w2 || ' ' || w3]) AS key FROM tri)"""

MIDDLE_WORD_LOOKUP = _rows() + "SELECT t.w1, t.w2, t.w3, u.cnt AS c1 FROM tri t LEFT JOIN uni u ON u.ngram = t.w2"

LAST_WORD_LOOKUP = _rows() + "SELECT t.w1, t.w2, t.w3, u.cnt AS n1 FROM tri t LEFT JOIN uni u ON u.ngram = t.w3"

CONTEXT_LOOKUP = _rows() + (
    "SELECT t.w1, t.w2, t.w3, b.cnt AS c2 FROM tri t LEFT JOIN bi b ON b.ngram = t.w1 || ' ' || t.w2"
)

SUFFIX_LOOKUP = _rows() + (
    "SELECT t.w1, t.w2, t.w3, b.cnt AS n2 FROM tri t LEFT JOIN bi b ON b.ngram = t.w2 || ' ' || t.w3"
)

CORPUS_TOTAL_ATTACH = _rows() + "SELECT w1, w2, w3, n3, c0 FROM tri CROSS JOIN total WHERE c0 IS NOT NULL"

TRIGRAM_EVIDENCE = _rows() + "SELECT w1, w2, w3, c0, c1, n1, c2, n2, n3 FROM evidence"

JOIN_STAGE = _rows() + "SELECT w1, w2, w3, c1, n1, c2, n2, n3 FROM evidence"

INTERPOLATION_WEIGHTS = _rows() + "SELECT w1, w2, w3, k2, k3 FROM weighted"

TRIGRAM_PROBABILITY = _rows() + "SELECT w1, w2, w3, p FROM model"

SCORE_STAGE = TRIGRAM_PROBABILITY

UNDEFINED_PROBABILITY = _rows() + "SELECT w1, w2, w3, c1, n2, n3 FROM model WHERE p IS NULL"

MODEL_INVARIANT_VIOLATIONS = _rows() + """
SELECT w1, w2, w3, rule FROM (
  SELECT w1, w2, w3, 'n3_over_c2' AS rule FROM evidence WHERE n3 > c2
  UNION ALL SELECT w1, w2, w3, 'n2_over_c1' FROM evidence WHERE n2 > c1
  UNION ALL SELECT w1, w2, w3, 'n1_over_c0' FROM evidence WHERE n1 > c0
  UNION ALL SELECT w1, w2, w3, 'n3_not_positive' FROM evidence WHERE n3 <= 0
)"""

# --- the model --------------------------------------------------------------------

RANKED_MODEL = _rows() + "SELECT w1, w2, w3, rank, p FROM ranked"

MODEL_BUILD_ROWS = _rows() + f"SELECT {_MODEL_COLUMNS} FROM ranked"

MODEL_BUILD_ROWS_MATCH_COUNT = _rows(count_field=2) + f"SELECT {_MODEL_COLUMNS} FROM ranked"

_COLLAPSED = """,
collapsed AS (
  SELECT w1, w2, min(w3) AS w3, arg_min(p, w3) AS p
  FROM ranked GROUP BY w1, w2, round(p, 9)
),
collapsed_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY round(p, 9) DESC NULLS FIRST, w3)::INT AS rank
  FROM collapsed
)
"""

COLLAPSED_TIES = _rows().rstrip("\n") + _COLLAPSED + "SELECT w1, w2, w3, p FROM collapsed"

MODEL_EXPORT_COLLAPSED = _rows().rstrip("\n") + _COLLAPSED + "SELECT w1, w2, w3, rank, p FROM collapsed_ranked"

MODEL_LOOKUP_MISS_PROFILE = _rows().rstrip("\n") + _COLLAPSED + """
SELECT (SELECT count(*) FROM model)::BIGINT AS trigrams,
       (SELECT count(*) FROM model WHERE n1 = 0)::BIGINT AS n1_zero,
       (SELECT count(*) FROM model WHERE n2 = 0)::BIGINT AS n2_zero,
       (SELECT count(*) FROM model WHERE p IS NULL)::BIGINT AS undefined,
       (SELECT count(*) FROM collapsed)::BIGINT AS after_collapse"""

VOLUME_PROFILE = _rows() + """
SELECT metric, value::BIGINT AS value FROM (
  SELECT 'records' AS metric, (SELECT count(*) FROM records) AS value
  UNION ALL SELECT 'malformed', (SELECT count(*) FROM with_reason WHERE reason IS NOT NULL)
  UNION ALL SELECT 'valid_prefixes', (SELECT count(*) FROM prefixes)
  UNION ALL SELECT 'c0', (SELECT coalesce(c0, 0) FROM total)
  UNION ALL SELECT 'unigrams', (SELECT count(*) FROM counts WHERE n = 1)
  UNION ALL SELECT 'bigrams', (SELECT count(*) FROM counts WHERE n = 2)
  UNION ALL SELECT 'trigrams', (SELECT count(*) FROM counts WHERE n = 3)
  UNION ALL SELECT 'longer', (SELECT count(*) FROM counts WHERE n > 3)
  UNION ALL SELECT 'lookups', (SELECT count(*) FROM (
      SELECT DISTINCT w1, w2, w3, unnest([w2, w3, w1 || ' ' || w2, w2 || ' ' || w3]) FROM tri))
  UNION ALL SELECT 'model_rows', (SELECT count(*) FROM model)
)"""

_TOP = """
SELECT w1, w2, rank, w3, p FROM (
  SELECT w1, w2, w3, p,
         row_number() OVER (PARTITION BY w1, w2 ORDER BY round(p, 9) DESC, w3)::INT AS rank
  FROM {src} WHERE p IS NOT NULL
) WHERE rank <= 5"""

TOP_NEXT_WORDS = _rows() + _TOP.format(src="model")

ROWS_BY_FIRST_WORD = _rows() + """
SELECT w1, pos, w2, w3, p FROM (
  SELECT w1, w2, w3, p,
         row_number() OVER (PARTITION BY w1 ORDER BY w2, round(p, 9) DESC NULLS FIRST, w3)::INT AS pos
  FROM model
) WHERE pos <= 5"""

CONTEXT_CONTINUATIONS = _rows() + """
SELECT r.w1, r.w2, b.cnt AS c2, list(r.w3 ORDER BY r.rank) AS words, list(r.p ORDER BY r.rank) AS probs
FROM ranked r LEFT JOIN bi b ON b.ngram = r.w1 || ' ' || r.w2
GROUP BY r.w1, r.w2, b.cnt"""

CONTEXT_PROBABILITY_MASS = _rows() + """
SELECT w1, w2, count(*)::BIGINT AS trigrams, count(*) FILTER (WHERE p IS NULL)::BIGINT AS undefined,
       sum(p) AS mass
FROM model GROUP BY w1, w2"""

CONTEXT_FANOUT = _rows() + """
SELECT rank, w1, w2, continuations, c2 FROM (
  SELECT w1, w2, count(*)::BIGINT AS continuations, max(c2) AS c2,
         row_number() OVER (ORDER BY count(*) DESC, w1, w2)::INT AS rank
  FROM model GROUP BY w1, w2
) WHERE rank <= 20"""

FIRST_WORD_VOLUME = _rows() + """
SELECT m.w1, count(DISTINCT m.w2)::BIGINT AS contexts, count(*)::BIGINT AS trigrams, u.cnt AS weight,
       count(*) / (SELECT count(*) FROM model) AS share
FROM model m LEFT JOIN uni u ON u.ngram = m.w1
GROUP BY m.w1, u.cnt"""

# --- requests ---------------------------------------------------------------------

_REQUESTS = """,
req_once AS (SELECT DISTINCT ON (request_id) * FROM context_requests),
req AS (
  SELECT request_id,
         regexp_replace(w1, '^[ \\t]+|[ \\t]+$', '', 'g') AS w1,
         regexp_replace(w2, '^[ \\t]+|[ \\t]+$', '', 'g') AS w2,
         coalesce(k, 5) AS k
  FROM req_once
),
req_kind AS (
  SELECT *, CASE WHEN w1 IS NULL OR w1 = '' OR k < 1 THEN 'invalid'
                 WHEN w2 IS NOT NULL AND w2 <> '' THEN 'pair'
                 ELSE 'first_word' END AS kind
  FROM req
),
pair_answers AS (
  SELECT r.request_id, s.rank, s.w3, s.p, r.w2 AS req_w2
  FROM req_kind r JOIN (
    SELECT w1, w2, w3, p, row_number() OVER (PARTITION BY w1, w2 ORDER BY round(p, 9) DESC, w3)::INT AS rank
    FROM {src} WHERE p IS NOT NULL
  ) s ON s.w1 = r.w1 AND s.w2 = r.w2 AND s.rank <= r.k
  WHERE r.kind = 'pair'
),
word_answers AS (
  SELECT r.request_id, s.pos, s.w2, s.w3, s.p
  FROM req_kind r JOIN (
    SELECT w1, w2, w3, p,
           row_number() OVER (PARTITION BY w1 ORDER BY w2, round(p, 9) DESC NULLS FIRST, w3)::INT AS pos
    FROM {src}
  ) s ON s.w1 = r.w1 AND s.pos <= r.k
  WHERE r.kind = 'first_word'
)
"""

REQUEST_ANSWERS = _rows().rstrip("\n") + _REQUESTS.format(src="model") + (
    "SELECT request_id, rank, w3, p FROM pair_answers"
)

REQUEST_ROWS_BY_FIRST_WORD = _rows().rstrip("\n") + _REQUESTS.format(src="model") + (
    "SELECT request_id, pos, w2, w3, p FROM word_answers"
)

REQUEST_COVERAGE = _rows().rstrip("\n") + _REQUESTS.format(src="model") + """
SELECT r.request_id, r.kind,
       (CASE r.kind WHEN 'pair' THEN (SELECT count(*) FROM pair_answers a WHERE a.request_id = r.request_id)
                    WHEN 'first_word' THEN (SELECT count(*) FROM word_answers a WHERE a.request_id = r.request_id)
                    ELSE 0 END)::INT AS answered
FROM req_kind r"""

# --- saved score lines ------------------------------------------------------------

_SAVED = """
saved AS (
  SELECT split_part(split_part(line, chr(9), 1), ' ', 1) AS w1,
         split_part(split_part(line, chr(9), 1), ' ', 2) AS w2,
         split_part(split_part(line, chr(9), 1), ' ', 3) AS w3,
         CASE WHEN isnan(TRY_CAST(split_part(line, chr(9), 2) AS DOUBLE)) THEN NULL
              ELSE TRY_CAST(split_part(line, chr(9), 2) AS DOUBLE) END AS p
  FROM model_lines
)"""

SAVED_MODEL_PARSE = _with(_SAVED) + "SELECT w1, w2, w3, p FROM saved"

SAVED_MODEL_TOP_NEXT_WORDS = _with(_SAVED) + _TOP.format(src="saved")

SAVED_MODEL_CONTEXT_MASS = _with(_SAVED) + """
SELECT w1, w2, count(*)::BIGINT AS trigrams, count(*) FILTER (WHERE p IS NULL)::BIGINT AS undefined,
       sum(p) AS mass
FROM saved GROUP BY w1, w2"""

SAVED_MODEL_REQUEST_ANSWERS = _with(_SAVED).rstrip("\n") + _REQUESTS.format(src="saved") + """
SELECT request_id, rank AS pos, req_w2 AS w2, w3, p FROM pair_answers
UNION ALL SELECT request_id, pos, w2, w3, p FROM word_answers"""

SORT_STAGE = _with(_SAVED) + """
SELECT w1, w2, w3, row_number() OVER (PARTITION BY w1, w2 ORDER BY round(p, 9) DESC NULLS FIRST, w3)::INT AS rank, p
FROM saved"""

# --- documents --------------------------------------------------------------------

DOCUMENT_TRIGRAM_RECORDS = _documents(PUNCTUATED_PATTERN) + "SELECT w1, w2, w3, cnt FROM trigram_records"

DOCUMENT_MODEL_PUNCTUATED = _documents(PUNCTUATED_PATTERN) + f"SELECT {_MODEL_COLUMNS} FROM ranked"

DOCUMENT_MODEL_WORDS_ONLY = _documents(WORDS_ONLY_PATTERN) + f"SELECT {_MODEL_COLUMNS} FROM ranked"

ENTRY_NEXT_WORDS = _documents(PUNCTUATED_PATTERN) + """
SELECT rank, w3, p FROM (
  SELECT w3, p, row_number() OVER (ORDER BY round(p, 9) DESC, w3)::INT AS rank
  FROM model WHERE w1 = 'of' AND w2 = 'the' AND p IS NOT NULL
) WHERE rank <= 5"""

# --- text lines -------------------------------------------------------------------

TEXT_MODEL_TOP_NEXT_WORDS = _lines() + _TOP.format(src="model")

MODEL_BUILD_LINES = _lines() + f"SELECT {_MODEL_COLUMNS} FROM ranked"

GRAM_LINE_RECORDS = _lines() + "SELECT shard, \"offset\", tokens, cnt FROM records"

MALFORMED_TEXT_LINES_TABLE = _with(_records("gram_lines", "line", "shard, \"offset\"", 1)) + (
    "SELECT shard, \"offset\", line, reason FROM with_reason WHERE reason IS NOT NULL"
)

GRAM_ROW_RECORDS = _rows() + "SELECT row_key, tokens, cnt FROM records"

EXPORTED_MODEL_LINES = _rows() + """
SELECT row_number() OVER (ORDER BY w1, w2, rank)::BIGINT AS line_no, w1, w2, w3, p FROM ranked"""
