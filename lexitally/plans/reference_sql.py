"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each constant is a query over the tables registered as views under their own
names.  Scores are summed in dense form (every token of a document against
every candidate class, unseen tokens charged -ln D), independently of the
sparse join the Spark jobs use.
"""

# Shared steps: the current corpus, its split and its whitespace tokens.
_CORPUS = r"""
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) AS rn FROM labelled_docs)
  WHERE rn = 1
),
docs AS (
  SELECT doc_id, label, coalesce(text, '') AS text, source,
         coalesce(is_test, (('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 10000) < 1000) AS is_test
  FROM cur WHERE label IS NOT NULL
),
toks AS (
  SELECT doc_id, label, is_test, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM docs
),
tc AS (SELECT label, term, count(*)::BIGINT AS n FROM toks WHERE NOT is_test GROUP BY label, term),
counts AS (
  SELECT label, count(*)::BIGINT AS n_docs, (count(*) FILTER (WHERE is_test))::BIGINT AS n_test FROM docs GROUP BY label
),
cstats AS (SELECT label, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms FROM tc GROUP BY label),
classes AS (
  SELECT c.label, n_docs, n_test, n_docs - n_test AS n_train,
         ln((n_docs - n_test + 1)::DOUBLE / (sum(n_docs - n_test) OVER () + count(*) OVER ())) AS log_prior,
         coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_terms, 0)::BIGINT AS n_terms,
         (coalesce(n_tokens, 0) + coalesce(n_terms, 0))::BIGINT AS denominator
  FROM counts c LEFT JOIN cstats s USING (label)
)"""

# Dense scoring of held-out documents and the prediction rule.
_PREDICT = r"""
test AS (SELECT doc_id, label FROM docs WHERE is_test),
test_toks AS (SELECT doc_id, term FROM toks WHERE is_test),
cand AS (SELECT label, log_prior, denominator FROM classes WHERE n_tokens > 0 AND denominator > 0),
scores AS (
  SELECT t.doc_id, c.label,
         c.log_prior + coalesce(sum(CASE WHEN tt.term IS NULL THEN NULL
                                         ELSE ln((coalesce(tc.n, 0) + 1)::DOUBLE / c.denominator) END), 0) AS score
  FROM test t CROSS JOIN cand c
  LEFT JOIN test_toks tt ON tt.doc_id = t.doc_id
  LEFT JOIN tc ON tc.label = c.label AND tc.term = tt.term
  GROUP BY t.doc_id, c.label, c.log_prior
),
ranked AS (
  SELECT doc_id, label AS predicted,
         row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 6) DESC, label ASC) AS r
  FROM scores
),
pairs AS (
  SELECT t.doc_id, t.label, r.predicted FROM test t LEFT JOIN ranked r ON r.doc_id = t.doc_id AND r.r = 1
)"""

_CONTINGENCY = r"""
names AS (SELECT label FROM classes UNION SELECT label FROM pairs UNION SELECT predicted FROM pairs WHERE predicted IS NOT NULL),
m AS (SELECT count(*) AS m FROM pairs),
ct AS (
  SELECT n.label,
         (SELECT count(*) FROM pairs p WHERE p.label = n.label AND p.predicted = n.label)::BIGINT AS tp,
         (SELECT count(*) FROM pairs p WHERE p.predicted = n.label AND p.label <> n.label)::BIGINT AS fp,
         (SELECT count(*) FROM pairs p WHERE p.label = n.label AND (p.predicted IS NULL OR p.predicted <> n.label))::BIGINT AS fn
  FROM names n
),
contingency AS (SELECT label, tp, fp, fn, ((SELECT m FROM m) - tp - fp - fn)::BIGINT AS tn FROM ct)"""

CURRENT_CORPUS = f"WITH {_CORPUS} SELECT doc_id, revision, label, text, is_test, source, added_at FROM cur"

HOLDOUT_SPLIT = f"WITH {_CORPUS} SELECT doc_id, label, is_test FROM docs"

DOCS_PER_CLASS = f"WITH {_CORPUS} SELECT label, n_docs FROM counts"

SPLIT_COUNTS = (f"WITH {_CORPUS} SELECT label, n_docs, n_test, n_docs - n_test AS n_train, "
                f"(sum(n_docs - n_test) OVER ())::BIGINT AS n_train_total FROM counts")

SMOOTHED_PRIORS = f"WITH {_CORPUS} SELECT label, n_train, log_prior FROM classes"

TRAINING_TERM_COUNTS = f"WITH {_CORPUS} SELECT label, term, n FROM tc"

CLASS_TOKEN_STATS = f"WITH {_CORPUS} SELECT label, n_tokens, n_terms FROM classes"

FITTED_CLASSES = (f"WITH {_CORPUS} SELECT label, n_docs, n_test, n_train, log_prior, n_tokens, n_terms, "
                  f"denominator FROM classes")

HOLDOUT_PREDICTIONS = f"WITH {_CORPUS}, {_PREDICT} SELECT doc_id, label, predicted FROM pairs"

HOLDOUT_CONFUSION = (f"WITH {_CORPUS}, {_PREDICT} SELECT label, predicted, count(*)::BIGINT AS n "
                     f"FROM pairs GROUP BY label, predicted")

HOLDOUT_CONTINGENCY = f"WITH {_CORPUS}, {_PREDICT}, {_CONTINGENCY} SELECT * FROM contingency"

HOLDOUT_MICRO_AVERAGE = f"""WITH {_CORPUS}, {_PREDICT}, {_CONTINGENCY},
s AS (SELECT sum(tp)::BIGINT tp, sum(fp)::BIGINT fp, sum(fn)::BIGINT fn, sum(tn)::BIGINT tn FROM contingency),
pr AS (SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall FROM s)
SELECT tp, fp, fn, tn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM pr"""

HOLDOUT_MACRO_AVERAGE = f"""WITH {_CORPUS}, {_PREDICT}, {_CONTINGENCY},
pc AS (SELECT tp / nullif(tp + fp, 0) AS p, tp / nullif(tp + fn, 0) AS r FROM contingency),
mean AS (SELECT CASE WHEN count(p) = count(*) THEN avg(p) END AS precision,
                CASE WHEN count(r) = count(*) THEN avg(r) END AS recall FROM pc)
SELECT precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1 FROM mean"""

TOP_TRAINING_TERMS = f"""WITH {_CORPUS},
r AS (SELECT label, term, n, row_number() OVER (PARTITION BY label ORDER BY n DESC, term ASC) AS rank FROM tc)
SELECT label, rank::INTEGER AS rank, term, n FROM r WHERE rank <= 20"""

TRAINING_VOCABULARY = f"""WITH {_CORPUS},
d AS (SELECT DISTINCT doc_id, term FROM toks WHERE NOT is_test),
nd AS (SELECT term, count(*)::BIGINT AS n_docs FROM d GROUP BY term)
SELECT tc.term, sum(tc.n)::BIGINT AS n, count(*)::BIGINT AS n_classes, any_value(nd.n_docs) AS n_docs
FROM tc JOIN nd USING (term) GROUP BY tc.term"""

# The shared multi-language documents, label = lang, hash split only.
_LANG = r"""
docs AS (
  SELECT doc_id, lang AS label, coalesce(text, '') AS text,
         (('0x' || substr(md5('42:' || doc_id::VARCHAR), 1, 8))::BIGINT % 10000) < 1000 AS is_test
  FROM documents
),
toks AS (SELECT doc_id, label, is_test, unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS term FROM docs),
tc AS (SELECT label, term, count(*)::BIGINT AS n FROM toks WHERE NOT is_test GROUP BY label, term),
counts AS (SELECT label, count(*)::BIGINT AS n_docs, (count(*) FILTER (WHERE is_test))::BIGINT AS n_test FROM docs GROUP BY label),
cstats AS (SELECT label, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms FROM tc GROUP BY label),
classes AS (
  SELECT c.label, ln((n_docs - n_test + 1)::DOUBLE / (sum(n_docs - n_test) OVER () + count(*) OVER ())) AS log_prior,
         coalesce(n_tokens, 0) AS n_tokens, coalesce(n_tokens, 0) + coalesce(n_terms, 0) AS denominator
  FROM counts c LEFT JOIN cstats s USING (label)
)"""

LANG_HOLDOUT_PREDICTIONS = f"WITH {_LANG}, {_PREDICT} SELECT doc_id, label, predicted FROM pairs"

REQUEST_LATENESS = r"""
WITH first AS (
  SELECT request_id, min(received_at) AS received_at, any_value(sent_at) AS sent_at, any_value(channel) AS channel,
         count(*) AS n_rows
  FROM score_requests GROUP BY request_id
)
SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, channel, count(*)::BIGINT AS n_requests,
       (count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(sent_at) > 3600000000))::BIGINT AS n_late,
       (count(*) FILTER (WHERE n_rows > 1))::BIGINT AS n_redelivered,
       max(epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS max_delay_seconds
FROM first GROUP BY 1, 2"""

LATEST_REVIEWS = r"""
WITH d AS (SELECT DISTINCT request_id, label, reviewer, labelled_at FROM request_outcomes),
r AS (
  SELECT *, row_number() OVER (PARTITION BY request_id
                               ORDER BY labelled_at DESC, label ASC NULLS LAST, reviewer ASC) AS rn,
         count(*) OVER (PARTITION BY request_id) AS n_reviews
  FROM d
)
SELECT request_id, label, reviewer, labelled_at, n_reviews::BIGINT AS n_reviews FROM r WHERE rn = 1"""

_COUNT_LINES = r"""
tagged AS (
  SELECT path, line_no, line, string_split(path, '/') AS seg, string_split(line, chr(9)) AS f FROM count_lines
),
rel AS (
  SELECT seg[1] AS run, seg[2] AS label, CASE WHEN seg[2] = 'filecount' THEN 'doc' ELSE 'term' END AS kind, f
  FROM tagged WHERE len(seg) = 3 AND starts_with(seg[3], 'part-r')
),
valid AS (
  SELECT run, label, kind, f[1] AS key, TRY_CAST(f[2] AS BIGINT) AS n FROM rel
  WHERE len(f) = 2 AND regexp_full_match(f[2], '[0-9]+') AND TRY_CAST(f[2] AS BIGINT) >= 1
)"""

VALID_TERM_LINES = f"WITH {_COUNT_LINES} SELECT run, label, key AS term, n FROM valid WHERE kind = 'term'"

IMPORTED_RUN_CLASSES = f"""WITH {_COUNT_LINES},
t AS (SELECT run, label, sum(n)::BIGINT AS n_tokens, count(*)::BIGINT AS n_terms FROM valid WHERE kind = 'term' GROUP BY 1, 2),
d AS (SELECT run, key AS label, sum(n)::BIGINT AS n_docs FROM valid WHERE kind = 'doc' GROUP BY 1, 2),
j AS (SELECT coalesce(t.run, d.run) AS run, coalesce(t.label, d.label) AS label,
             coalesce(n_docs, 0) AS n_docs, coalesce(n_tokens, 0) AS n_tokens, coalesce(n_terms, 0) AS n_terms
      FROM t FULL JOIN d ON t.run = d.run AND t.label = d.label)
SELECT run, label, n_docs::BIGINT AS n_docs, n_tokens::BIGINT AS n_tokens, n_terms::BIGINT AS n_terms,
       ln((n_docs + 1)::DOUBLE / (sum(n_docs) OVER (PARTITION BY run) + count(*) OVER (PARTITION BY run))) AS log_prior
FROM j"""

TREE_LISTING = r"""
SELECT path AS doc_id, string_split(path, '/')[-2] AS label FROM corpus_files
WHERE len(string_split(path, '/')) >= 2
  AND NOT starts_with(string_split(path, '/')[-1], '_') AND NOT starts_with(string_split(path, '/')[-1], '.')"""

TREE_FOLDER_COUNTS = f"SELECT label, count(*)::BIGINT AS n_docs FROM ({TREE_LISTING}) GROUP BY label"
