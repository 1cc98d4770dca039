"""Reference SQL for the runs in ``lexis.plans.runs``, written for DuckDB.

Each constant is a standalone query over views named after the tables
(``corpus_files``, ``index_lines``, ``score_lines``, ``term_cells``,
``search_requests``) that states what the run of the same name returns, with
the same defaults (query words, k, write time). The tests compare every run
with its query.

DuckDB lower-cases by the simple one-to-one Unicode mapping, while the engine
follows the full default mapping; the corpus text is first rewritten for the
two cases where they differ (a capital sigma ending a word becomes a final
sigma, and a dotted capital I becomes i with a combining dot above).
"""

from __future__ import annotations

# Runs of letters, marks and digits, the engine's term pattern.
_TERMS = r"'[\p{L}\p{M}\p{N}]+'"
# An unsigned number as the JVM prints a double, and a posting name-tf.
_NUM = r"'[0-9]+(\.[0-9]+(E-?[0-9]+)?)?'"
_SIGNED = r"'-?[0-9]+(\.[0-9]+(E-?[0-9]+)?)?'"
_POSTING = r"'(?s)^(.+?)-([0-9]+(?:\.[0-9]+(?:E-?[0-9]+)?)?)$'"
_FIELDS = r"'[^ \t\n\r\f]+'"
_SEPARATOR = r"'[ \t\n\r\f,]'"

_CORPUS = rf"""
docs AS (
  SELECT path AS doc,
         regexp_extract_all(
           lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)),
                                '(\p{{L}}\p{{M}}*)Σ([^\p{{L}}\p{{M}}]|$)', '\1ς\2', 'g')),
           {_TERMS}) AS terms
  FROM corpus_files
),
tf AS (
  SELECT term, doc, count(*) AS tf FROM (SELECT doc, unnest(terms) AS term FROM docs) GROUP BY term, doc
),
dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term),
postings AS (SELECT term, doc, tf, df FROM tf JOIN dfs USING (term)),
weighted AS (SELECT term, doc, tf, df, tf::DOUBLE / df AS weight FROM postings)
"""

_WIDEST_2 = "(SELECT term FROM weighted GROUP BY term ORDER BY count(*) DESC, term LIMIT 2)"
_WIDEST_3 = "(SELECT term FROM weighted GROUP BY term ORDER BY count(*) DESC, term LIMIT 3)"

_LINES = rf"""
split_lines AS (
  SELECT line_id, line, regexp_extract_all(line, {_FIELDS}) AS f FROM index_lines
),
staged AS (
  SELECT line_id, len(f) AS n,
         CASE WHEN len(f) = 1 THEN ' ' ELSE f[1] END AS term0,
         string_split(regexp_replace(CASE WHEN len(f) = 1 THEN f[1] ELSE f[2] END, ',+$', ''), ',') AS items
  FROM split_lines
),
staged2 AS (
  SELECT line_id, n, term0, items[len(items)] AS df_text, list_slice(items, 1, len(items) - 1) AS post_items
  FROM staged
),
checked AS (
  SELECT line_id, term0, post_items, df_text,
    CASE WHEN n = 0 THEN 'empty'
         WHEN NOT regexp_full_match(df_text, {_NUM}) THEN 'df not numeric'
         WHEN TRY_CAST(df_text AS DOUBLE) <= 0 THEN 'df not positive'
         WHEN len(list_filter(post_items, lambda x: NOT regexp_matches(x, {_POSTING}))) > 0 THEN 'bad posting'
    END AS reject_reason
  FROM staged2
),
parsed AS (
  SELECT line_id,
    CASE WHEN reject_reason IS NULL THEN term0 END AS term,
    CASE WHEN reject_reason IS NULL THEN list_transform(post_items, lambda x: {{
      'doc': regexp_extract(x, {_POSTING}, 1),
      'tf': TRY_CAST(regexp_extract(x, {_POSTING}, 2) AS DOUBLE)}}) END AS postings,
    CASE WHEN reject_reason IS NULL THEN TRY_CAST(df_text AS DOUBLE) END AS df,
    CASE WHEN reject_reason IS NULL THEN df_text END AS df_text,
    CASE WHEN reject_reason IS NULL THEN list_transform(post_items, lambda x: {{
      'doc': regexp_extract(x, {_POSTING}, 1),
      'tf': regexp_extract(x, {_POSTING}, 2)}}) END AS text_postings,
    reject_reason
  FROM checked
),
valid AS (SELECT * FROM parsed WHERE reject_reason IS NULL),
newest AS (SELECT term, max(line_id) AS line_id, count(*) AS lines FROM valid GROUP BY term),
chosen AS (
  SELECT v.term, v.line_id, v.df, v.df_text, v.postings, v.text_postings, n.lines
  FROM valid v JOIN newest n ON v.line_id = n.line_id
),
chosen_items AS (
  SELECT term, line_id, df, unnest(list_transform(text_postings, lambda x, i: {{'doc': x.doc, 'tf_text': x.tf, 'pos': i}})) AS p
  FROM chosen
),
chosen_last AS (
  SELECT term, p.doc AS doc, arg_max(p.tf_text, p.pos) AS tf_text, any_value(df) AS df
  FROM chosen_items GROUP BY term, p.doc
),
chosen_postings AS (SELECT term, doc, CAST(tf_text AS DOUBLE) AS tf, df FROM chosen_last),
index_weighted AS (SELECT term, doc, tf, df, tf / df AS weight FROM chosen_postings)
"""

_STORE = rf"""
current_cells AS (
  SELECT term, family, qualifier, arg_max(value, written_at) AS value, max(written_at) AS written_at,
         count(DISTINCT written_at) AS versions
  FROM term_cells GROUP BY term, family, qualifier
),
df_cells AS (
  SELECT term, value AS df_value, CASE WHEN regexp_full_match(value, {_NUM}) THEN TRY_CAST(value AS DOUBLE) END AS df
  FROM current_cells WHERE family = 'df' AND qualifier = 'value'
),
store AS (
  SELECT c.term, c.qualifier AS doc, TRY_CAST(c.value AS DOUBLE) AS tf, d.df
  FROM current_cells c LEFT JOIN df_cells d ON c.term = d.term
  WHERE c.family = 'tf' AND regexp_full_match(c.value, {_NUM})
),
store_weighted AS (
  SELECT term, doc, tf, df, CASE WHEN df IS NULL OR df = 0 THEN NULL ELSE tf / df END AS weight FROM store
),
searchable AS (SELECT term, doc, weight FROM store_weighted WHERE df > 0)
"""

_REQUESTS = r"""
requests AS (SELECT query_id, any_value(terms) AS terms FROM search_requests GROUP BY query_id),
request_words AS (SELECT DISTINCT query_id, unnest(terms) AS term FROM requests),
word_counts AS (SELECT query_id, coalesce(len(list_distinct(terms)), 0) AS words FROM requests)
"""


def _batch_hits(postings: str) -> str:
    return f"""
qhits AS (
  SELECT w.query_id, p.doc, list_reduce(list(p.weight ORDER BY p.term), lambda a, b: a + b) AS score,
         count(*) AS matched
  FROM request_words w JOIN {postings} p ON p.term = w.term
  WHERE p.weight IS NOT NULL
  GROUP BY w.query_id, p.doc
),
hits AS (
  SELECT q.query_id, q.doc, q.score FROM qhits q JOIN word_counts c ON q.query_id = c.query_id
  WHERE q.matched = c.words
),
ranked_hits AS (
  SELECT query_id, doc, score,
         CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc) AS INTEGER) AS rank
  FROM hits
)
"""


def _single_search(postings: str, words: str) -> str:
    return f"""
scored AS (
  SELECT doc, list_reduce(list(weight ORDER BY term), lambda a, b: a + b) AS score, count(*) AS matched
  FROM {postings} WHERE term IN {words} AND weight IS NOT NULL GROUP BY doc
)
SELECT doc, score, CAST(row_number() OVER (ORDER BY score DESC, doc) AS INTEGER) AS rank
FROM scored WHERE matched = (SELECT count(*) FROM {words})
"""


_WRITE_TIME = "TIMESTAMPTZ '2011-12-31 00:00:00+00'"

TERM_FREQUENCIES_SQL = f"WITH {_CORPUS} SELECT term, doc, tf FROM tf"
DOCUMENT_FREQUENCIES_SQL = f"WITH {_CORPUS} SELECT term, df FROM dfs"
BUILD_NESTED_INDEX_SQL = f"""WITH {_CORPUS}
SELECT term, list({{'doc': doc, 'tf': tf}} ORDER BY doc) AS postings, count(*) AS df FROM tf GROUP BY term"""
TF_IDF_LOG_SQL = f"""WITH {_CORPUS}
SELECT term, doc, tf, df, tf * ln((SELECT count(*) FROM corpus_files)::DOUBLE / df) AS weight FROM postings"""
TERM_STATISTICS_SQL = f"""WITH {_CORPUS}
SELECT term, count(*) AS df, sum(tf)::BIGINT AS occurrences, max(tf) AS max_tf FROM tf GROUP BY term"""
TOP_TERMS_BY_DF_SQL = f"""WITH {_CORPUS}
SELECT term, df, CAST(rank AS INTEGER) AS rank FROM (
  SELECT term, df, row_number() OVER (ORDER BY df DESC, term) AS rank FROM dfs) WHERE rank <= 10"""
DOCUMENT_TERM_COUNTS_SQL = f"""WITH {_CORPUS}
SELECT doc, len(terms)::BIGINT AS tokens, len(list_distinct(terms))::BIGINT AS terms FROM docs"""
CORPUS_SUMMARY_SQL = f"""WITH {_CORPUS}
SELECT (SELECT count(*) FROM docs) AS documents,
       (SELECT count(*) FROM docs WHERE len(terms) = 0) AS empty_documents,
       (SELECT coalesce(sum(len(terms)), 0)::BIGINT FROM docs) AS tokens,
       (SELECT count(*) FROM dfs) AS terms,
       (SELECT count(*) FROM tf) AS postings,
       (SELECT term FROM dfs ORDER BY df DESC, term LIMIT 1) AS top_term,
       (SELECT df FROM dfs ORDER BY df DESC, term LIMIT 1) AS top_df"""
TOP_TERMS_PER_DOCUMENT_SQL = f"""WITH {_CORPUS}
SELECT doc, CAST(rank AS INTEGER) AS rank, term, weight FROM (
  SELECT doc, term, weight, row_number() OVER (PARTITION BY doc ORDER BY weight DESC, term) AS rank FROM weighted)
WHERE rank <= 5"""
POSTINGS_TO_CELLS_SQL = f"""WITH {_CORPUS}
SELECT term, 'tf' AS family, doc AS qualifier, CAST(tf AS VARCHAR) AS value, {_WRITE_TIME} AS written_at FROM tf
UNION ALL
SELECT term, 'df', 'value', CAST(df AS VARCHAR), {_WRITE_TIME} FROM dfs"""
INDEX_CORPUS_FILES_SQL = f"WITH {_CORPUS} SELECT term, doc, tf, df FROM postings"
WEIGH_CORPUS_FILES_SQL = f"WITH {_CORPUS} SELECT term, doc, tf, df, weight FROM weighted"
EXPORT_INDEX_TEXT_SQL = rf"""WITH {_CORPUS},
items AS (
  SELECT term, doc, df, doc || '-' || CAST(tf AS VARCHAR) AS item FROM postings
),
marked AS (
  SELECT term, doc, df, item,
         NOT regexp_matches(doc, {_SEPARATOR}) AND regexp_extract(item, {_POSTING}, 1) = doc AS writable
  FROM items
)
SELECT term, term || chr(9) || CASE WHEN count(*) FILTER (WHERE writable) > 0
    THEN string_agg(item, ',' ORDER BY doc) FILTER (WHERE writable) || ',' || CAST(max(df) AS VARCHAR)
    ELSE CAST(max(df) AS VARCHAR) END AS line
FROM marked GROUP BY term"""
SEARCH_CORPUS_SQL = f"WITH {_CORPUS}, {_single_search('weighted', _WIDEST_2)}"
TOP_K_SEARCH_SQL = f"""WITH {_CORPUS}, {_single_search('weighted', _WIDEST_2).replace('SELECT doc, score, CAST', 'SELECT * FROM (SELECT doc, score, CAST', 1)}) WHERE rank <= 10"""
SCORE_DOCUMENTS_SQL = f"""WITH {_CORPUS}
SELECT doc, list_reduce(list(weight ORDER BY term), lambda a, b: a + b) AS score, count(*) AS matched
FROM weighted WHERE term IN {_WIDEST_3} GROUP BY doc"""


def _intersect(postings: str) -> str:
    return f"""
pair AS (SELECT min(term) AS first, max(term) AS second FROM (
  SELECT term FROM {postings} WHERE weight IS NOT NULL GROUP BY term ORDER BY count(*) DESC, term LIMIT 2)),
a AS (SELECT doc, weight AS first_weight FROM {postings} WHERE weight IS NOT NULL AND term = (SELECT first FROM pair)),
b AS (SELECT doc, weight AS second_weight FROM {postings} WHERE weight IS NOT NULL AND term = (SELECT second FROM pair))
SELECT doc, first_weight, second_weight, first_weight + second_weight AS score FROM a JOIN b USING (doc)
"""


INTERSECT_TERM_HITS_SQL = f"WITH {_CORPUS}, {_intersect('weighted')}"
SEARCH_BATCH_CORPUS_SQL = f"""WITH {_CORPUS}, {_REQUESTS}, {_batch_hits('weighted')}
SELECT query_id, doc, score, rank FROM ranked_hits"""
APPROX_DOCUMENT_FREQUENCIES_SQL = f"WITH {_CORPUS} SELECT term, df AS df_estimate FROM dfs"
APPROX_TOP_TERMS_SQL = f"""WITH {_CORPUS}
SELECT term, df AS df_estimate, CAST(rank AS INTEGER) AS rank FROM (
  SELECT term, df, row_number() OVER (ORDER BY df DESC, term) AS rank FROM dfs) WHERE rank <= 10"""
STREAM_INDEX_CORPUS_FILES_SQL = INDEX_CORPUS_FILES_SQL

PARSE_INDEX_LINES_SQL = f"WITH {_LINES} SELECT line_id, term, postings, df, reject_reason FROM parsed"
INDEX_LINE_REJECTS_SQL = f"""WITH {_LINES}
SELECT reject_reason, count(*) AS lines, min(line_id) AS first_line_id FROM parsed
WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""
EXPLODE_INDEX_LINES_SQL = f"""WITH {_LINES}
SELECT line_id, CAST(p.pos AS INTEGER) AS pos, term, p.doc AS doc, p.tf AS tf, df FROM (
  SELECT line_id, term, df, unnest(list_transform(postings, lambda x, i: {{'doc': x.doc, 'tf': x.tf, 'pos': i}})) AS p
  FROM valid)"""
LATEST_INDEX_LINE_PER_TERM_SQL = f"""WITH {_LINES}
SELECT term, line_id, df, len(list_distinct(list_transform(postings, lambda x: x.doc)))::BIGINT AS postings, lines
FROM chosen"""
INDEX_LINES_TO_CELLS_SQL = f"""WITH {_LINES}
SELECT term, 'df' AS family, 'value' AS qualifier, df_text AS value, {_WRITE_TIME} AS written_at FROM chosen
UNION ALL
SELECT term, 'tf', doc, tf_text, {_WRITE_TIME} FROM chosen_last"""
FILTER_INDEX_TERMS_SQL = f"""WITH {_LINES}
SELECT line_id, term, df, len(postings)::BIGINT AS postings FROM valid
WHERE term IN (SELECT term FROM valid GROUP BY term ORDER BY count(*) DESC, term LIMIT 3)"""
WEIGH_INDEX_POSTINGS_SQL = f"WITH {_LINES} SELECT term, doc, tf, df, weight FROM index_weighted"
SEARCH_INDEX_LINES_SQL = f"""WITH {_LINES}, {_single_search('index_weighted',
    '(SELECT term FROM index_weighted GROUP BY term ORDER BY count(*) DESC, term LIMIT 2)')}"""
SEARCH_INDEX_LINES_BATCH_SQL = f"""WITH {_LINES}, {_REQUESTS}, {_batch_hits('index_weighted')}
SELECT query_id, doc, score, rank FROM ranked_hits"""
LOAD_TERM_STORE_SQL = f"WITH {_LINES} SELECT term, doc, tf, df FROM chosen_postings"
STREAM_LOAD_INDEX_LINES_SQL = LOAD_TERM_STORE_SQL

_SCORES = rf"""
score_fields AS (SELECT line_id, regexp_extract_all(line, {_FIELDS}) AS f FROM score_lines),
parsed_scores AS (
  SELECT line_id,
    CASE WHEN len(f) = 0 THEN 'empty' WHEN len(f) = 1 THEN 'no score'
         WHEN NOT regexp_full_match(f[2], {_SIGNED}) THEN 'bad score' END AS reject_reason, f
  FROM score_fields
),
scores AS (
  SELECT line_id, CASE WHEN reject_reason IS NULL THEN f[1] END AS doc,
         CASE WHEN reject_reason IS NULL THEN TRY_CAST(f[2] AS DOUBLE) END AS score, reject_reason
  FROM parsed_scores
),
latest_scores AS (
  SELECT doc, arg_max(score, line_id) AS score, max(line_id) AS line_id, count(*) AS lines
  FROM scores WHERE reject_reason IS NULL GROUP BY doc
)
"""
PARSE_SCORE_LINES_SQL = f"WITH {_SCORES} SELECT line_id, doc, score, reject_reason FROM scores"
SCORE_LINE_REJECTS_SQL = f"""WITH {_SCORES}
SELECT reject_reason, count(*) AS lines, min(line_id) AS first_line_id FROM scores
WHERE reject_reason IS NOT NULL GROUP BY reject_reason"""
LATEST_SCORE_PER_DOC_SQL = f"WITH {_SCORES} SELECT doc, score, line_id, lines FROM latest_scores"
RANK_SAVED_SCORES_SQL = f"""WITH {_SCORES}
SELECT doc, score, CAST(row_number() OVER (ORDER BY score DESC, doc) AS INTEGER) AS rank FROM latest_scores"""

CURRENT_STORE_CELLS_SQL = f"""WITH {_STORE}
SELECT term, family, qualifier, value, written_at, versions FROM current_cells"""
STORE_POSTINGS_SQL = f"WITH {_STORE} SELECT term, doc, tf, df FROM store"
LOOKUP_STORE_TERMS_SQL = f"""WITH {_STORE}
SELECT term, doc, tf, df FROM store WHERE term IN (
  SELECT term FROM term_cells WHERE family = 'tf' GROUP BY term ORDER BY count(*) DESC, term LIMIT 3)"""
WEIGH_STORE_POSTINGS_SQL = f"WITH {_STORE} SELECT term, doc, tf, df, weight FROM store_weighted"
SEARCH_TERM_STORE_SQL = f"""WITH {_STORE}, {_single_search('searchable',
    '(SELECT term FROM searchable GROUP BY term ORDER BY count(*) DESC, term LIMIT 2)')}"""
INTERSECT_STORE_HITS_SQL = f"WITH {_STORE}, {_intersect('store_weighted')}"
ANSWER_SEARCH_REQUESTS_SQL = f"""WITH {_STORE}, {_REQUESTS}, {_batch_hits('searchable')}
SELECT query_id, doc, score, rank FROM ranked_hits"""
STREAM_ANSWER_SEARCH_REQUESTS_SQL = ANSWER_SEARCH_REQUESTS_SQL
ANSWER_REQUESTS_AS_OF_SQL = f"""WITH asked AS (
  SELECT query_id, any_value(asked_at) AS asked_at, any_value(terms) AS terms FROM search_requests GROUP BY query_id
),
words AS (SELECT DISTINCT query_id, asked_at, unnest(terms) AS term FROM asked),
then_current AS (
  SELECT w.query_id, w.term, c.family, c.qualifier, arg_max(c.value, c.written_at) AS value
  FROM words w JOIN term_cells c ON c.term = w.term AND c.written_at <= w.asked_at
  GROUP BY w.query_id, w.term, c.family, c.qualifier
),
dfs AS (
  SELECT query_id, term, TRY_CAST(value AS DOUBLE) AS df FROM then_current
  WHERE family = 'df' AND qualifier = 'value' AND regexp_full_match(value, {_NUM}) AND TRY_CAST(value AS DOUBLE) > 0
),
scored AS (
  SELECT t.query_id, t.qualifier AS doc, count(*) AS matched,
         list_reduce(list(TRY_CAST(t.value AS DOUBLE) / d.df ORDER BY t.term), lambda a, b: a + b) AS score
  FROM then_current t JOIN dfs d ON t.query_id = d.query_id AND t.term = d.term
  WHERE t.family = 'tf' AND regexp_full_match(t.value, {_NUM})
  GROUP BY t.query_id, t.qualifier
)
SELECT s.query_id, s.doc, s.score,
       CAST(row_number() OVER (PARTITION BY s.query_id ORDER BY s.score DESC, s.doc) AS INTEGER) AS rank
FROM scored s JOIN asked a ON s.query_id = a.query_id WHERE s.matched = len(list_distinct(a.terms))"""
RESCUE_FAILED_REQUESTS_SQL = f"""WITH {_STORE}, {_REQUESTS}, {_batch_hits('searchable')},
failed AS (
  SELECT query_id, words FROM word_counts WHERE words > 0 AND query_id NOT IN (SELECT query_id FROM hits)
),
levels AS (
  SELECT q.*, max(matched) OVER (PARTITION BY query_id) AS most FROM qhits q
),
nearest AS (
  SELECT query_id, doc, score, matched, count(*) OVER (PARTITION BY query_id) AS hits,
         row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc) AS place
  FROM levels WHERE matched = most
)
SELECT f.query_id, f.words::BIGINT AS words, coalesce(n.matched, 0) AS matched, coalesce(n.hits, 0) AS hits, n.doc, n.score
FROM failed f LEFT JOIN nearest n ON n.query_id = f.query_id AND n.place = 1"""
RANKED_LIST_PER_REQUEST_SQL = f"""WITH {_STORE}, {_REQUESTS}, {_batch_hits('searchable')}
SELECT r.query_id, coalesce(l.ranking, 'Nothing relative found') AS ranking
FROM requests r LEFT JOIN (
  SELECT query_id, string_agg(doc, ',' ORDER BY rank) AS ranking FROM ranked_hits GROUP BY query_id) l
ON r.query_id = l.query_id"""
REQUEST_HIT_COUNTS_SQL = f"""WITH {_STORE}, {_REQUESTS}, {_batch_hits('searchable')}
SELECT c.query_id, c.words::BIGINT AS words, coalesce(h.hits, 0)::BIGINT AS hits
FROM word_counts c LEFT JOIN (SELECT query_id, count(*) AS hits FROM ranked_hits GROUP BY query_id) h
ON c.query_id = h.query_id"""
UNKNOWN_REQUEST_TERMS_SQL = f"""WITH {_STORE}, {_REQUESTS}
SELECT query_id, term AS word FROM request_words WHERE term NOT IN (SELECT DISTINCT term FROM searchable)"""
POPULAR_REQUEST_TERMS_SQL = f"""WITH {_STORE}, {_REQUESTS}
SELECT term AS word, count(*) AS requests, term IN (SELECT DISTINCT term FROM searchable) AS in_store
FROM request_words GROUP BY term"""
STORE_DF_MISMATCH_SQL = f"""WITH {_STORE},
per_term AS (
  SELECT term,
         max(CASE WHEN family = 'df' AND qualifier = 'value' THEN value END) AS df_value,
         count(*) FILTER (WHERE family = 'tf' AND regexp_full_match(value, {_NUM})) AS tf_cells
  FROM current_cells GROUP BY term
),
flagged AS (
  SELECT term, df_value, CASE WHEN regexp_full_match(df_value, {_NUM}) THEN TRY_CAST(df_value AS DOUBLE) END AS df, tf_cells
  FROM per_term
)
SELECT term, df_value, df, tf_cells FROM flagged WHERE df IS NULL OR df <= 0 OR df <> tf_cells"""
STORE_CELL_PROBLEMS_SQL = rf"""WITH {_STORE},
per_term AS (
  SELECT term,
    bool_or(family = 'tf' AND NOT regexp_full_match(value, {_NUM})) AS tf_bad,
    bool_or(family = 'df' AND qualifier = 'value') AS has_df,
    bool_or(family = 'df' AND qualifier = 'value' AND NOT regexp_full_match(value, {_NUM})) AS df_bad,
    bool_or(family = 'df' AND qualifier = 'value' AND regexp_full_match(value, {_NUM})
            AND TRY_CAST(value AS DOUBLE) <= 0) AS df_nonpos,
    bool_or(family = 'tf' AND regexp_matches(qualifier, {_SEPARATOR})) AS name_bad
  FROM current_cells GROUP BY term
),
flags AS (
  SELECT 'tf not numeric' AS problem, term FROM per_term WHERE tf_bad
  UNION ALL SELECT 'df missing', term FROM per_term WHERE NOT has_df
  UNION ALL SELECT 'df not numeric', term FROM per_term WHERE df_bad
  UNION ALL SELECT 'df not positive', term FROM per_term WHERE df_nonpos
  UNION ALL SELECT 'blank term', term FROM per_term WHERE regexp_full_match(term, '[ \t\n\r\f]*')
  UNION ALL SELECT 'name not writable', term FROM per_term WHERE name_bad
)
SELECT problem, count(*) AS terms FROM flags GROUP BY problem"""
EXPORT_STORE_INDEX_TEXT_SQL = rf"""WITH {_STORE},
usable_terms AS (
  SELECT term, df_value FROM df_cells
  WHERE regexp_full_match(df_value, {_NUM}) AND TRY_CAST(df_value AS DOUBLE) > 0
    AND NOT regexp_matches(term, '[ \t\n\r\f]') AND NOT regexp_full_match(term, '[ \t\n\r\f]*')
),
cells AS (
  SELECT term, qualifier, qualifier || '-' || value AS item FROM current_cells
  WHERE family = 'tf' AND regexp_full_match(value, {_NUM}) AND NOT regexp_matches(qualifier, {_SEPARATOR})
)
SELECT u.term, u.term || chr(9) || CASE WHEN count(c.item) > 0
    THEN string_agg(c.item, ',' ORDER BY c.qualifier) || ',' || any_value(u.df_value)
    ELSE any_value(u.df_value) END AS line
FROM usable_terms u LEFT JOIN cells c ON u.term = c.term GROUP BY u.term"""

_RELOAD = f"""WITH {_STORE}, {_LINES},
batch_terms AS (SELECT term, df FROM chosen),
"""
RELOAD_STORE_MERGE_SQL = f"""{_RELOAD}
merged AS (
  SELECT coalesce(b.term, o.term) AS term, coalesce(b.doc, o.doc) AS doc, coalesce(b.tf, o.tf) AS tf, o.df AS old_df
  FROM store o FULL OUTER JOIN chosen_postings b ON o.term = b.term AND o.doc = b.doc
)
SELECT m.term, m.doc, m.tf, CASE WHEN t.term IS NOT NULL THEN t.df ELSE m.old_df END AS df
FROM merged m LEFT JOIN batch_terms t ON m.term = t.term"""
RELOAD_STORE_REPLACE_SQL = f"""{_RELOAD}
kept AS (SELECT term, doc, tf, df FROM store WHERE term NOT IN (SELECT term FROM batch_terms))
SELECT term, doc, tf, df FROM kept UNION ALL SELECT term, doc, tf, df FROM chosen_postings"""
RELOAD_PREVIEW_SQL = f"""{_RELOAD}
both_sides AS (
  SELECT coalesce(b.term, o.term) AS term, o.tf AS old_tf, b.tf AS new_tf, o.df AS old_df
  FROM (SELECT * FROM store WHERE term IN (SELECT term FROM batch_terms)) o
  FULL OUTER JOIN chosen_postings b ON o.term = b.term AND o.doc = b.doc
),
counts AS (
  SELECT term,
    count(*) FILTER (WHERE new_tf IS NOT NULL AND old_tf IS NULL) AS added,
    count(*) FILTER (WHERE new_tf IS NOT NULL AND old_tf IS NOT NULL AND new_tf <> old_tf) AS changed,
    count(*) FILTER (WHERE new_tf IS NOT NULL AND old_tf IS NOT NULL AND new_tf = old_tf) AS unchanged,
    count(*) FILTER (WHERE old_tf IS NOT NULL AND new_tf IS NULL) AS kept,
    max(old_df) AS old_df
  FROM both_sides GROUP BY term
)
SELECT t.term, coalesce(c.added, 0) AS added, coalesce(c.changed, 0) AS changed,
       coalesce(c.unchanged, 0) AS unchanged, coalesce(c.kept, 0) AS kept, c.old_df, t.df AS new_df
FROM batch_terms t LEFT JOIN counts c ON t.term = c.term"""


def _answers(version: str, tf_df_rows: str) -> str:
    """The hits of every request over the rows of one store, with ranks, as ``<version>_hits``."""
    return f"""
{version}_rows AS ({tf_df_rows}),
{version}_scored AS (
  SELECT w.query_id, p.doc, count(*) AS matched,
         list_reduce(list(p.tf / p.df ORDER BY p.term), lambda a, b: a + b) AS score
  FROM request_words w JOIN {version}_rows p ON p.term = w.term WHERE p.df > 0 GROUP BY w.query_id, p.doc
),
{version}_hits AS (
  SELECT s.query_id, s.doc, row_number() OVER (PARTITION BY s.query_id ORDER BY s.score DESC, s.doc) AS rank
  FROM {version}_scored s JOIN word_counts c ON s.query_id = c.query_id WHERE s.matched = c.words
),
{version}_counts AS (
  SELECT query_id, count(*) AS hits, max(doc) FILTER (WHERE rank = 1) AS top FROM {version}_hits GROUP BY query_id
)"""


RELOAD_SEARCH_IMPACT_SQL = f"""WITH {_REQUESTS}, {", ".join([
    _answers("now", STORE_POSTINGS_SQL), _answers("merge", RELOAD_STORE_MERGE_SQL),
    _answers("replace", RELOAD_STORE_REPLACE_SQL)])},
lost AS (
  SELECT query_id, count(*) AS lost FROM now_hits n
  WHERE NOT EXISTS (SELECT 1 FROM replace_hits r WHERE r.query_id = n.query_id AND r.doc = n.doc) GROUP BY query_id
)
SELECT q.query_id, coalesce(n.hits, 0) AS hits_now, coalesce(m.hits, 0) AS hits_merge, coalesce(r.hits, 0) AS hits_replace,
       coalesce(l.lost, 0) AS lost_replace, n.top AS top_now, m.top AS top_merge, r.top AS top_replace
FROM requests q LEFT JOIN now_counts n ON n.query_id = q.query_id LEFT JOIN merge_counts m ON m.query_id = q.query_id
LEFT JOIN replace_counts r ON r.query_id = q.query_id LEFT JOIN lost l ON l.query_id = q.query_id"""

DAILY_REQUEST_WORDS_SQL = """
WITH requests AS (SELECT query_id, any_value(terms) AS terms, any_value(asked_at) AS asked_at
                  FROM search_requests GROUP BY query_id),
words AS (SELECT DISTINCT query_id, CAST(timezone('UTC', asked_at) AS DATE) AS day, unnest(terms) AS word FROM requests)
SELECT day, word, count(DISTINCT query_id) AS requests FROM words WHERE word IS NOT NULL GROUP BY day, word"""

REFERENCE_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and isinstance(value, str)
}
