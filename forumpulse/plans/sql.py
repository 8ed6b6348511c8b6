"""Reference SQL (DuckDB dialect) stating what the query jobs return.

Each constant is a complete query over the tables registered as views
under their names; tests run it in DuckDB and compare with the Spark job.
Shared pieces (current posts, search folding, tokens) are built once below
and inlined into each statement as common table expressions.
"""

from __future__ import annotations

AS_OF = "TIMESTAMP '2026-03-15 00:00:00'"

# Current version of every post, in the common post layout, UTC timestamps.
CURRENT_POSTS_CTE = """
post_versions AS (
    SELECT 'S' AS kind, sub_id AS post_id, sub_id, CAST(NULL AS BIGINT) AS parent_id, subreddit, author,
           title AS text, score, timezone('UTC', created_ts) AS created_ts,
           timezone('UTC', retrieved_ts) AS retrieved_ts
    FROM submissions
    UNION ALL
    SELECT 'C', comment_id, sub_id, parent_id, subreddit, author, body, score,
           timezone('UTC', created_ts), timezone('UTC', retrieved_ts)
    FROM comments
),
ranked_versions AS (
    SELECT *, row_number() OVER (PARTITION BY kind, post_id ORDER BY retrieved_ts DESC) AS rn,
           count(DISTINCT retrieved_ts) OVER (PARTITION BY kind, post_id) AS versions
    FROM post_versions
),
posts AS (
    SELECT kind, post_id, sub_id, parent_id, subreddit, author, text, score, created_ts, retrieved_ts, versions
    FROM ranked_versions WHERE rn = 1
)"""


def fold(expr: str) -> str:
    """Search folding of a text expression, padded with spaces."""
    return f"(' ' || trim(regexp_replace(lower({expr}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g')) || ' ')"


def fold_core(expr: str) -> str:
    return f"trim(regexp_replace(lower({expr}), '[^\\p{{L}}\\p{{N}}]+', ' ', 'g'))"


VALID_AUTHOR = "(author IS NOT NULL AND author <> '[deleted]')"

SEARCHES_CTE = """
searches AS (
    SELECT DISTINCT kind, search_term, subreddit FROM watchlist
    WHERE search_term IS NOT NULL AND search_term <> '' AND subreddit IS NOT NULL AND subreddit <> ''
)"""

TERMS_CTE = f"""
terms AS (
    SELECT DISTINCT lower(trim(search_term)) AS search_term FROM watchlist
    WHERE search_term IS NOT NULL AND trim(search_term) <> ''
      AND {fold_core('search_term')} <> ''
)"""

MATCHES_CTE = f"""
search_matches AS (
    SELECT s.kind, s.search_term, s.subreddit, p.post_id, p.created_ts
    FROM searches s JOIN posts p ON p.kind = s.kind AND p.subreddit = s.subreddit
    WHERE p.created_ts > {AS_OF} - INTERVAL 24 HOUR AND p.created_ts <= {AS_OF}
      AND p.text IS NOT NULL AND {fold_core('s.search_term')} <> ''
      AND contains({fold('p.text')}, {fold('s.search_term')})
)"""

TERM_MATCHES_CTE = f"""
term_matches AS (
    SELECT t.search_term, p.*
    FROM terms t JOIN posts p ON p.text IS NOT NULL AND contains({fold('p.text')}, {fold('t.search_term')})
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + body


WATCHLIST_HITS = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, MATCHES_CTE, body="""
SELECT kind, search_term, subreddit, post_id, created_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, search_term, subreddit
                                 ORDER BY created_ts DESC, post_id DESC) AS rn
    FROM search_matches) WHERE rn <= 500""")

WATCHLIST_MISSES = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, MATCHES_CTE, body="""
SELECT kind, search_term, subreddit FROM searches
EXCEPT SELECT kind, search_term, subreddit FROM search_matches""")

SEARCH_COVERAGE = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, MATCHES_CTE, body="""
, kept AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, search_term, subreddit
                                                ORDER BY created_ts DESC, post_id DESC) AS rn
                   FROM search_matches) WHERE rn <= 500)
SELECT s.kind, s.search_term, s.subreddit,
       CAST(coalesce(m.n, 0) AS BIGINT) AS matches, CAST(least(coalesce(m.n, 0), 500) AS BIGINT) AS kept,
       coalesce(m.n, 0) > 500 AS capped, k.newest_ts, k.oldest_ts
FROM searches s
LEFT JOIN (SELECT kind, search_term, subreddit, count(*) AS n FROM search_matches GROUP BY ALL) m
    USING (kind, search_term, subreddit)
LEFT JOIN (SELECT kind, search_term, subreddit, max(created_ts) AS newest_ts, min(created_ts) AS oldest_ts
           FROM kept GROUP BY ALL) k USING (kind, search_term, subreddit)""")

WATCHLIST_PUBLISH = with_ctes(SEARCHES_CTE, body="SELECT kind, search_term, subreddit FROM searches")

POSTS_INGEST = with_ctes(CURRENT_POSTS_CTE, body="""
SELECT kind, post_id, sub_id, parent_id, subreddit, author, text, score, created_ts, retrieved_ts,
       CAST(versions AS BIGINT) AS versions
FROM posts""")

REMOVAL_RATES = with_ctes(CURRENT_POSTS_CTE, body="""
SELECT kind, subreddit, CAST(created_ts AS DATE) AS day, count(*) AS posts,
       count(*) FILTER (WHERE trim(text) = '[deleted]') AS deleted,
       count(*) FILTER (WHERE trim(text) = '[removed]') AS removed,
       (count(*) FILTER (WHERE trim(text) = '[deleted]') + count(*) FILTER (WHERE trim(text) = '[removed]'))
           / count(*) AS removed_share
FROM posts GROUP BY ALL""")

SUBREDDIT_ACTIVITY_DAILY = with_ctes(CURRENT_POSTS_CTE, body=f"""
SELECT subreddit, CAST(created_ts AS DATE) AS day,
       count(*) FILTER (WHERE kind = 'S') AS submissions, count(*) FILTER (WHERE kind = 'C') AS comments,
       count(DISTINCT CASE WHEN {VALID_AUTHOR} THEN author END) AS authors, avg(score) AS mean_score
FROM posts GROUP BY ALL""")

# Tokens: runs of letters and digits joined by an apostrophe or hyphen, or
# single characters that are not letters, digits, separators or controls;
# the group before each token is the separator run preceding it.
TOKEN = "[\\p{L}\\p{N}]+(?:[''’-][\\p{L}\\p{N}]+)*|[^\\p{L}\\p{N}\\p{Z}\\p{Cc}]"
GAP_TOKEN = "([\\p{Z}\\p{Cc}]*)(" + TOKEN + ")"


def normal(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '[^\\p{{L}}]', '', 'g'), '')"


def features(expr: str) -> str:
    """Distinct lower-cased non-null normals of a text."""
    return (f"list_distinct(list_transform(list_filter(list_transform(regexp_extract_all({expr}, '{TOKEN}', 0), "
            f"lambda x: {normal('x')}), lambda x: x IS NOT NULL), lambda x: lower(x)))")


TOKENS_CTE = f"""
token_lists AS (
    SELECT kind, post_id, regexp_extract_all(text, '{GAP_TOKEN}', 1) AS g,
           regexp_extract_all(text, '{GAP_TOKEN}', 2) AS t
    FROM posts WHERE text IS NOT NULL
),
token_rows AS (
    SELECT kind, post_id, generate_subscripts(t, 1) - 1 AS pos, unnest(t) AS token, unnest(g) AS gap
    FROM token_lists
),
tokens AS (
    SELECT kind, post_id, CAST(pos AS INTEGER) AS pos, token, {normal('token')} AS normal,
           CAST(sum(length(gap) + length(token)) OVER w - length(token) AS INTEGER) AS "begin",
           CAST(sum(length(gap) + length(token)) OVER w - 1 AS INTEGER) AS "end"
    FROM token_rows
    WINDOW w AS (PARTITION BY kind, post_id ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)"""

GAZETTEER_CTE = f"""
gaz_norms AS (
    SELECT list_filter(list_transform(regexp_extract_all(trim(phrase), '{TOKEN}', 0), lambda x: {normal('x')}),
                       lambda x: x IS NOT NULL) AS norms, label
    FROM gazetteer WHERE phrase IS NOT NULL AND label IS NOT NULL
),
gaz AS (
    SELECT array_to_string(norms, chr(1)) AS key, min(label) AS label, min(len(norms)) AS n
    FROM gaz_norms WHERE len(norms) > 0 GROUP BY 1
),
kept AS (
    SELECT kind, post_id, pos, normal, "begin", "end",
           row_number() OVER (PARTITION BY kind, post_id ORDER BY pos) - 1 AS k
    FROM tokens WHERE normal IS NOT NULL
),
kept_lists AS (
    SELECT kind, post_id, list(normal ORDER BY k) AS kn FROM kept GROUP BY ALL
),
candidates AS (
    SELECT kl.kind, kl.post_id, kp.k AS s, ns.n,
           array_to_string(list_slice(kl.kn, kp.k + 1, kp.k + ns.n), chr(1)) AS key
    FROM kept_lists kl JOIN kept kp USING (kind, post_id)
    JOIN (SELECT DISTINCT n FROM gaz) ns ON kp.k + ns.n <= len(kl.kn)
),
matches AS (
    SELECT c.kind, c.post_id, c.s, c.n, g.label FROM candidates c JOIN gaz g ON g.key = c.key AND g.n = c.n
),
survivors AS (
    SELECT m.* FROM matches m WHERE NOT EXISTS (
        SELECT 1 FROM matches o
        WHERE o.kind = m.kind AND o.post_id = m.post_id AND o.s <= m.s + m.n - 1 AND o.s + o.n - 1 >= m.s
          AND (o.n > m.n OR (o.n = m.n AND o.s < m.s)))
),
mentions AS (
    SELECT sv.kind, sv.post_id, CAST(a.pos AS INTEGER) AS start_pos, CAST(b.pos AS INTEGER) AS end_pos,
           sv.label, substring(p.text, a."begin" + 1, b."end" - a."begin" + 1) AS phrase, sv.s, sv.n
    FROM survivors sv
    JOIN kept a ON a.kind = sv.kind AND a.post_id = sv.post_id AND a.k = sv.s
    JOIN kept b ON b.kind = sv.kind AND b.post_id = sv.post_id AND b.k = sv.s + sv.n - 1
    JOIN posts p ON p.kind = sv.kind AND p.post_id = sv.post_id
)"""

def model_cte(train_filter: str = "TRUE") -> str:
    """The fitted sentiment model (top 32 features) over training rows passing ``train_filter``."""
    return MODEL_CTE_TEMPLATE.replace("{train_filter}", train_filter)


MODEL_CTE_TEMPLATE = f"""
labelled AS (
    SELECT sample_id, text, lower(trim(sentiment)) AS label FROM sentiment_training
    WHERE text IS NOT NULL AND lower(trim(sentiment)) IN ('positive', 'negative')
),
train AS (SELECT * FROM labelled WHERE {{train_filter}}),
label_counts AS (
    SELECT count(*) FILTER (WHERE label = 'positive') AS n_pos, count(*) FILTER (WHERE label = 'negative') AS n_neg
    FROM train
),
train_features AS (SELECT sample_id, label, unnest({features('text')}) AS feature FROM train),
feature_counts AS (
    SELECT feature, count(*) FILTER (WHERE label = 'positive') AS df_pos,
           count(*) FILTER (WHERE label = 'negative') AS df_neg
    FROM train_features GROUP BY feature HAVING count(*) >= 2
),
feature_stats AS (
    SELECT f.feature, f.df_pos, f.df_neg, c.n_pos, c.n_neg,
           CAST(c.n_pos + c.n_neg AS DOUBLE) AS n, CAST(f.df_pos + f.df_neg AS DOUBLE) AS present
    FROM feature_counts f, label_counts c
),
model AS (
    SELECT feature,
           round(
             (CASE WHEN df_pos > 0 THEN df_pos / n * ln(df_pos * n / (present * n_pos)) ELSE 0 END)
           + (CASE WHEN df_neg > 0 THEN df_neg / n * ln(df_neg * n / (present * n_neg)) ELSE 0 END)
           + (CASE WHEN n_pos - df_pos > 0 THEN (n_pos - df_pos) / n * ln((n_pos - df_pos) * n / ((n - present) * n_pos)) ELSE 0 END)
           + (CASE WHEN n_neg - df_neg > 0 THEN (n_neg - df_neg) / n * ln((n_neg - df_neg) * n / ((n - present) * n_neg)) ELSE 0 END),
           9) AS mi,
           df_pos, df_neg, n_pos, n_neg,
           ln((df_pos + 1) / (n_pos + 2.0)) - ln((df_neg + 1) / (n_neg + 2.0)) AS weight
    FROM feature_stats
    ORDER BY mi DESC, feature ASC LIMIT 32
)"""

MODEL_CTE = model_cte()

SCORED_CTE = f"""
post_features AS (
    SELECT kind, post_id, {features('text')} AS feats FROM posts WHERE text IS NOT NULL
),
post_scores AS (
    SELECT pf.kind, pf.post_id, len(pf.feats) AS nf,
           round(ln((SELECT n_pos FROM label_counts) / (SELECT n_neg FROM label_counts))
                 + coalesce((SELECT sum(m.weight) FROM model m WHERE list_contains(pf.feats, m.feature)), 0), 9)
               AS score
    FROM post_features pf
),
post_sentiment AS (
    SELECT kind, post_id, score,
           CASE WHEN nf = 0 OR score = 0 THEN 'na' WHEN score > 0 THEN 'positive' ELSE 'negative' END AS sentiment,
           CASE WHEN nf = 0 OR score = 0 THEN 0.5 ELSE 1 / (1 + exp(-abs(score))) END AS confidence
    FROM post_scores
)"""

POST_TOKENS = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, body="""
SELECT kind, post_id, pos, token, normal, "begin", "end" FROM tokens""")

ENTITY_MENTIONS = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, GAZETTEER_CTE, body="""
SELECT kind, post_id, start_pos, end_pos, label, phrase FROM mentions""")

SENTIMENT_MODEL_FIT = with_ctes(MODEL_CTE, body="""
SELECT feature, mi, df_pos, df_neg, n_pos, n_neg, weight FROM model""")

POST_SENTIMENT = with_ctes(CURRENT_POSTS_CTE, MODEL_CTE, SCORED_CTE, body="""
SELECT kind, post_id, score, sentiment, confidence FROM post_sentiment""")

ANNOTATIONS_CTE = """
annotated_tags AS (
    SELECT kp.kind, kp.post_id,
           list(CASE WHEN m.s = kp.k THEN 'B-' || m.label WHEN m.s IS NOT NULL THEN 'I-' || m.label ELSE 'O' END
                ORDER BY kp.k) AS tags
    FROM kept kp LEFT JOIN mentions m
      ON m.kind = kp.kind AND m.post_id = kp.post_id AND kp.k BETWEEN m.s AND m.s + m.n - 1
    GROUP BY ALL
),
annotated_chunks AS (SELECT kind, post_id, list(phrase ORDER BY start_pos) AS chunks FROM mentions GROUP BY ALL),
annotations AS (
    SELECT p.kind, p.post_id, p.subreddit, p.created_ts,
           coalesce(t.tags, CAST([] AS VARCHAR[])) AS tags, coalesce(c.chunks, CAST([] AS VARCHAR[])) AS chunks,
           s.sentiment, s.confidence
    FROM posts p JOIN post_sentiment s USING (kind, post_id)
    LEFT JOIN annotated_tags t USING (kind, post_id) LEFT JOIN annotated_chunks c USING (kind, post_id)
    WHERE p.text IS NOT NULL
)"""

POST_ANNOTATIONS = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, GAZETTEER_CTE, MODEL_CTE, SCORED_CTE, ANNOTATIONS_CTE,
                             body="""
SELECT kind, post_id, subreddit, created_ts, tags, chunks, sentiment, confidence FROM annotations""")

REPORT_AGGREGATES = """count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       avg(CASE WHEN sentiment = 'positive' THEN confidence ELSE 0.0 END) AS positive_confidence_avg,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       avg(CASE WHEN sentiment = 'negative' THEN confidence ELSE 0.0 END) AS negative_confidence_avg"""

# The whole watchlist report without its load timestamp.
WATCHLIST_REPORT = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, MATCHES_CTE, TOKENS_CTE, GAZETTEER_CTE, MODEL_CTE,
                             SCORED_CTE, ANNOTATIONS_CTE, body=f"""
, hits AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, search_term, subreddit
                                                ORDER BY created_ts DESC, post_id DESC) AS rn
                   FROM search_matches) WHERE rn <= 500)
SELECT h.kind, h.subreddit, h.search_term AS named_entities, u.entity_type, {REPORT_AGGREGATES}
FROM hits h JOIN annotations a USING (kind, post_id),
     unnest(list_distinct(list_filter(a.tags, lambda x: x <> 'O'))) AS u(entity_type)
WHERE list_contains(a.chunks, h.search_term)
GROUP BY ALL""")

# Report counts for every entity found in recent posts, without the load timestamp.
ENTITY_REPORT_ALL = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, GAZETTEER_CTE, MODEL_CTE, SCORED_CTE,
                              ANNOTATIONS_CTE, body=f"""
SELECT a.kind, a.subreddit, c.named_entities, u.entity_type, {REPORT_AGGREGATES}
FROM annotations a, unnest(list_distinct(a.chunks)) AS c(named_entities),
     unnest(list_distinct(list_filter(a.tags, lambda x: x <> 'O'))) AS u(entity_type)
WHERE a.created_ts > {AS_OF} - INTERVAL 24 HOUR AND a.created_ts <= {AS_OF}
GROUP BY ALL""")

# The external model's report for the watchlist hits, without the load timestamp.
ANNOTATION_REPORT = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, MATCHES_CTE, body="""
, hits AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kind, search_term, subreddit
                                                ORDER BY created_ts DESC, post_id DESC) AS rn
                   FROM search_matches) WHERE rn <= 500),
units AS (
    SELECT h.kind, h.subreddit, h.search_term, t.entity_type, l.sentiment, TRY_CAST(m.meta._2 AS DOUBLE) AS confidence
    FROM hits h JOIN nlp_annotations n USING (kind, post_id),
         unnest(list_distinct(list_filter(n.finished_ner, lambda x: x <> 'O'))) AS t(entity_type),
         unnest(n.finished_result_sentiment) AS l(sentiment),
         unnest(n.finished_result_sentiment_metadata) AS m(meta)
    WHERE list_contains(n.finished_ner_converter, h.search_term)
)
SELECT kind, subreddit, search_term AS named_entities, entity_type,
       count(*) FILTER (WHERE sentiment = 'positive') AS positive_count,
       avg(CASE WHEN sentiment = 'positive' THEN confidence ELSE 0.0 END) AS positive_confidence_avg,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative_count,
       avg(CASE WHEN sentiment = 'negative' THEN confidence ELSE 0.0 END) AS negative_confidence_avg
FROM units GROUP BY ALL""")

# Posts per (kind, term, subreddit) over the 7 days before as_of, without the load timestamp.
TERM_COUNTS = with_ctes(CURRENT_POSTS_CTE, body=f"""
, kind_terms AS (
    SELECT DISTINCT kind, lower(trim(search_term)) AS search_term FROM watchlist
    WHERE search_term IS NOT NULL AND trim(search_term) <> '' AND {fold_core('search_term')} <> ''
)
SELECT p.kind, p.subreddit, t.search_term, count(*) AS mention_count, 'day' AS frequency, '7d' AS time_frame
FROM kind_terms t JOIN posts p ON p.kind = t.kind AND p.text IS NOT NULL
 AND p.created_ts > {AS_OF} - INTERVAL 7 DAY AND p.created_ts <= {AS_OF}
 AND contains({fold('p.text')}, {fold('t.search_term')})
GROUP BY ALL""")

VOCABULARY_RANK = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, body="""
SELECT token, occurrences, posts, row_number() OVER (ORDER BY occurrences DESC, token ASC) - 1 AS rank
FROM (SELECT lower(token) AS token, count(*) AS occurrences, count(DISTINCT (kind, post_id)) AS posts
      FROM tokens WHERE regexp_matches(token, '\\p{L}') GROUP BY 1)""")

VECTOR_COVERAGE = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, body="""
SELECT p.subreddit, count(*) AS tokens, count(v.word) AS known, count(v.word) / count(*) AS coverage
FROM tokens t JOIN posts p USING (kind, post_id)
LEFT JOIN word_vectors v ON v.word = lower(t.token)
WHERE regexp_matches(t.token, '[\\p{L}\\p{N}]') GROUP BY 1""")

DUPLICATE_TEXTS = with_ctes(CURRENT_POSTS_CTE, body=f"""
SELECT text_key, count(*) AS posts, count(DISTINCT CASE WHEN {VALID_AUTHOR} THEN author END) AS authors,
       count(DISTINCT subreddit) AS subreddits, min(created_ts) AS first_ts
FROM (SELECT *, {fold_core('text')} AS text_key FROM posts
      WHERE text IS NOT NULL AND regexp_matches(text, '[^\\p{{Z}}\\p{{Cc}}\\s]')
        AND trim(text) NOT IN ('[deleted]', '[removed]'))
WHERE text_key <> '' GROUP BY text_key HAVING count(*) >= 3""")

ANNOTATED_CTE = """
ann_flags AS (
    SELECT kind, post_id, bool_or(list_contains(finished_result_sentiment, 'positive')) AS has_pos,
           bool_or(list_contains(finished_result_sentiment, 'negative')) AS has_neg
    FROM nlp_annotations GROUP BY ALL
),
annotated AS (
    SELECT p.*, CASE WHEN has_pos AND NOT has_neg THEN 'positive'
                     WHEN has_neg AND NOT has_pos THEN 'negative' ELSE 'none' END AS sentiment
    FROM posts p JOIN ann_flags USING (kind, post_id)
),
ann_entities AS (
    SELECT DISTINCT kind, post_id, unnest(finished_ner_converter) AS entity FROM nlp_annotations
),
annotated_entities AS (SELECT a.*, e.entity FROM annotated a JOIN ann_entities e USING (kind, post_id))"""

SENTIMENT_COUNTS = ("count(*) AS posts, count(*) FILTER (WHERE sentiment = 'positive') AS positive, "
                    "count(*) FILTER (WHERE sentiment = 'negative') AS negative")

ENTITY_MENTION_COUNTS = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body=f"""
SELECT subreddit, entity, count(*) AS posts, count(DISTINCT CASE WHEN {VALID_AUTHOR} THEN author END) AS authors
FROM annotated_entities GROUP BY ALL""")

TOP_ENTITIES_PER_SUBREDDIT = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
SELECT subreddit, CAST(rank AS INTEGER) AS rank, entity, posts FROM (
    SELECT subreddit, entity, count(*) AS posts,
           row_number() OVER (PARTITION BY subreddit ORDER BY count(*) DESC, entity ASC) AS rank
    FROM annotated_entities GROUP BY subreddit, entity) WHERE rank <= 10""")

ENTITY_COOCCURRENCE = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS posts
FROM annotated_entities a JOIN annotated_entities b USING (kind, post_id)
WHERE a.entity < b.entity GROUP BY ALL HAVING count(*) >= 2""")

ENTITY_FIRST_SEEN = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
SELECT entity, subreddit, min(created_ts) AS first_ts, arg_min(post_id, (created_ts, post_id)) AS first_post_id,
       count(*) AS posts
FROM annotated_entities GROUP BY ALL""")

ENTITY_SENTIMENT_DAILY = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body=f"""
SELECT entity, CAST(created_ts AS DATE) AS day, {SENTIMENT_COUNTS},
       (count(*) FILTER (WHERE sentiment = 'positive') - count(*) FILTER (WHERE sentiment = 'negative'))
           / count(*) AS net
FROM annotated_entities GROUP BY ALL""")

ENTITY_SENTIMENT_ROLLING = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-15', INTERVAL 1 DAY) t(d)),
ents AS (SELECT DISTINCT entity FROM annotated_entities)
SELECT e.entity, d.day, count(a.post_id) AS posts,
       count(a.post_id) FILTER (WHERE a.sentiment = 'positive') AS positive,
       count(a.post_id) FILTER (WHERE a.sentiment = 'negative') AS negative,
       CASE WHEN count(a.post_id) FILTER (WHERE a.sentiment IN ('positive', 'negative')) > 0
            THEN count(a.post_id) FILTER (WHERE a.sentiment = 'positive')
                 / count(a.post_id) FILTER (WHERE a.sentiment IN ('positive', 'negative')) END AS positive_share
FROM ents e CROSS JOIN days d
LEFT JOIN annotated_entities a ON a.entity = e.entity
     AND CAST(a.created_ts AS DATE) BETWEEN d.day - INTERVAL 6 DAY AND d.day
GROUP BY ALL""")

SENTIMENT_SHIFT = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
SELECT entity, subreddit, pa / (pa + na) AS share_a, pb / (pb + nb) AS share_b,
       pb / (pb + nb) - pa / (pa + na) AS shift
FROM (SELECT entity, subreddit,
             count(*) FILTER (WHERE sentiment = 'positive' AND created_ts >= TIMESTAMP '2026-03-01' AND created_ts < TIMESTAMP '2026-03-08') AS pa,
             count(*) FILTER (WHERE sentiment = 'negative' AND created_ts >= TIMESTAMP '2026-03-01' AND created_ts < TIMESTAMP '2026-03-08') AS na,
             count(*) FILTER (WHERE sentiment = 'positive' AND created_ts >= TIMESTAMP '2026-03-08' AND created_ts < TIMESTAMP '2026-03-15') AS pb,
             count(*) FILTER (WHERE sentiment = 'negative' AND created_ts >= TIMESTAMP '2026-03-08' AND created_ts < TIMESTAMP '2026-03-15') AS nb
      FROM annotated_entities GROUP BY ALL)
WHERE pa + na >= 5 AND pb + nb >= 5""")

ENTITY_SENTIMENT_BY_KIND = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body=f"""
SELECT entity, kind, {SENTIMENT_COUNTS} FROM annotated_entities GROUP BY ALL""")

AUTHOR_ENTITY_STANCE = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body=f"""
SELECT author, entity, {SENTIMENT_COUNTS} FROM annotated_entities WHERE {VALID_AUTHOR}
GROUP BY ALL HAVING count(*) >= 3""")

THREAD_SENTIMENT = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
SELECT sub_id, count(*) AS comments, count(*) FILTER (WHERE sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment = 'negative') AS negative,
       CASE WHEN count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) > 0
            THEN count(*) FILTER (WHERE sentiment = 'positive')
                 / count(*) FILTER (WHERE sentiment IN ('positive', 'negative')) END AS positive_share
FROM annotated WHERE kind = 'C' GROUP BY sub_id""")

APPROX_ENTITY_COUNTS = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body="""
SELECT c.subreddit, c.entity, CAST(c.posts AS DOUBLE) AS posts_estimate
FROM (SELECT subreddit, entity, count(*) AS posts FROM annotated_entities GROUP BY ALL) c
JOIN (SELECT subreddit, count(DISTINCT (kind, post_id)) AS total FROM annotated_entities GROUP BY ALL) t
  USING (subreddit)
WHERE c.posts >= 0.01 * t.total""")

SENTIMENT_AGREEMENT = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, MODEL_CTE, SCORED_CTE, body="""
SELECT a.kind, a.sentiment AS model_label, s.sentiment AS our_label, count(*) AS posts
FROM annotated a JOIN post_sentiment s USING (kind, post_id) WHERE a.text IS NOT NULL GROUP BY ALL""")

TAGGER_AGREEMENT = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, GAZETTEER_CTE, ANNOTATED_CTE, body="""
, model_sets AS (SELECT kind, post_id, list(DISTINCT entity) AS model FROM ann_entities GROUP BY ALL),
our_sets AS (SELECT kind, post_id, list(DISTINCT phrase) AS ours FROM mentions GROUP BY ALL),
per_post AS (
    SELECT a.kind, coalesce(m.model, []) AS model, coalesce(o.ours, []) AS ours
    FROM annotated a LEFT JOIN model_sets m USING (kind, post_id) LEFT JOIN our_sets o USING (kind, post_id)
    WHERE a.text IS NOT NULL
)
SELECT kind, count(*) AS posts, sum(len(model)) AS model_phrases, sum(len(ours)) AS our_phrases,
       sum(len(list_intersect(model, ours))) AS shared,
       CASE WHEN sum(len(ours)) > 0 THEN sum(len(list_intersect(model, ours))) / sum(len(ours)) END AS precision,
       CASE WHEN sum(len(model)) > 0 THEN sum(len(list_intersect(model, ours))) / sum(len(model)) END AS recall
FROM per_post GROUP BY kind""")

TERM_MENTIONS_BY_PERIOD = with_ctes(CURRENT_POSTS_CTE, TERMS_CTE, TERM_MATCHES_CTE, body="""
SELECT kind, search_term, subreddit, date_trunc('day', created_ts) AS bucket, count(*) AS mentions
FROM term_matches GROUP BY ALL""")

TERM_SHARE_OF_VOICE = with_ctes(CURRENT_POSTS_CTE, TERMS_CTE, TERM_MATCHES_CTE, body="""
SELECT m.search_term, m.subreddit, m.day, m.mentions, t.posts, m.mentions / t.posts AS share
FROM (SELECT search_term, subreddit, CAST(created_ts AS DATE) AS day, count(*) AS mentions
      FROM term_matches GROUP BY ALL) m
JOIN (SELECT subreddit, CAST(created_ts AS DATE) AS day, count(*) AS posts FROM posts GROUP BY ALL) t
  USING (subreddit, day)""")

TERM_MENTION_SPIKES = with_ctes(CURRENT_POSTS_CTE, TERMS_CTE, TERM_MATCHES_CTE, body="""
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-03-15', INTERVAL 1 DAY) t(d)),
used AS (SELECT DISTINCT search_term FROM term_matches
         WHERE CAST(created_ts AS DATE) BETWEEN DATE '2026-03-01' AND DATE '2026-03-14'),
daily AS (
    SELECT u.search_term, d.day,
           (SELECT count(*) FROM term_matches m WHERE m.search_term = u.search_term
              AND CAST(m.created_ts AS DATE) = d.day) AS mentions
    FROM used u CROSS JOIN days d
),
stats AS (
    SELECT search_term, day, mentions,
           avg(mentions) OVER w AS baseline_mean, stddev_pop(mentions) OVER w AS baseline_sd
    FROM daily WINDOW w AS (PARTITION BY search_term ORDER BY day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
)
SELECT search_term, day, mentions, baseline_mean, baseline_sd FROM stats
WHERE day >= DATE '2026-03-08' AND mentions >= 5 AND mentions > baseline_mean + 3 * baseline_sd""")

TOP_SUBREDDITS_PER_TERM = with_ctes(CURRENT_POSTS_CTE, TERMS_CTE, TERM_MATCHES_CTE, body="""
SELECT kind, search_term, CAST(rank AS INTEGER) AS rank, subreddit, mentions FROM (
    SELECT kind, search_term, subreddit, count(*) AS mentions,
           row_number() OVER (PARTITION BY kind, search_term ORDER BY count(*) DESC, subreddit ASC) AS rank
    FROM term_matches GROUP BY kind, search_term, subreddit) WHERE rank <= 10""")

TOP_AUTHORS_PER_TERM = with_ctes(CURRENT_POSTS_CTE, TERMS_CTE, TERM_MATCHES_CTE, body=f"""
SELECT search_term, CAST(rank AS INTEGER) AS rank, author, mentions FROM (
    SELECT search_term, author, count(*) AS mentions,
           row_number() OVER (PARTITION BY search_term ORDER BY count(*) DESC, author ASC) AS rank
    FROM term_matches WHERE {VALID_AUTHOR} GROUP BY search_term, author) WHERE rank <= 10""")

WATCHLIST_GAPS = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, body=f"""
SELECT s.kind, s.search_term, p.subreddit, count(*) AS mentions
FROM (SELECT DISTINCT kind, search_term FROM searches WHERE {fold_core('search_term')} <> '') s
JOIN posts p ON p.kind = s.kind AND p.text IS NOT NULL
 AND p.created_ts > {AS_OF} - INTERVAL 7 DAY AND p.created_ts <= {AS_OF}
 AND contains({fold('p.text')}, {fold('s.search_term')})
WHERE NOT EXISTS (SELECT 1 FROM searches w WHERE w.kind = s.kind AND w.search_term = s.search_term
                  AND w.subreddit = p.subreddit)
GROUP BY ALL HAVING count(*) >= 10""")

REPLY_LATENCY = with_ctes(CURRENT_POSTS_CTE, body="""
SELECT s.post_id AS sub_id, s.subreddit, c.comments, c.first_reply_ts,
       (epoch_us(c.first_reply_ts) - epoch_us(s.created_ts)) / 1e6 AS latency_seconds
FROM (SELECT sub_id, count(*) AS comments, min(created_ts) AS first_reply_ts FROM posts WHERE kind = 'C'
      GROUP BY sub_id) c
JOIN posts s ON s.kind = 'S' AND s.post_id = c.sub_id""")

TRENDING_THREADS = with_ctes(CURRENT_POSTS_CTE, body=f"""
SELECT subreddit, CAST(rank AS INTEGER) AS rank, sub_id, title, comments FROM (
    SELECT s.subreddit, s.post_id AS sub_id, s.text AS title, c.comments,
           row_number() OVER (PARTITION BY s.subreddit ORDER BY c.comments DESC, s.post_id ASC) AS rank
    FROM (SELECT sub_id, count(*) AS comments FROM posts
          WHERE kind = 'C' AND created_ts > {AS_OF} - INTERVAL 24 HOUR AND created_ts <= {AS_OF}
          GROUP BY sub_id) c
    JOIN posts s ON s.kind = 'S' AND s.post_id = c.sub_id) WHERE rank <= 10""")

AUTHOR_BURSTS = with_ctes(CURRENT_POSTS_CTE, body=f"""
SELECT author, date_trunc('hour', created_ts) AS hour, count(*) AS posts, count(DISTINCT subreddit) AS subreddits
FROM posts WHERE {VALID_AUTHOR} GROUP BY ALL HAVING count(*) >= 10""")

SUBREDDIT_AUTHOR_OVERLAP = with_ctes(CURRENT_POSTS_CTE, body=f"""
, active AS (SELECT DISTINCT subreddit, author FROM posts WHERE {VALID_AUTHOR}),
sizes AS (SELECT subreddit, count(*) AS n FROM active GROUP BY 1)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*) AS shared,
       count(*) / (any_value(sa.n) + any_value(sb.n) - count(*)) AS jaccard
FROM active a JOIN active b ON a.author = b.author AND a.subreddit < b.subreddit
JOIN sizes sa ON sa.subreddit = a.subreddit JOIN sizes sb ON sb.subreddit = b.subreddit
GROUP BY 1, 2 HAVING count(*) >= 5""")

POSTS_REJECTS = with_ctes(CURRENT_POSTS_CTE, body="""
SELECT kind, post_id, 'null_text' AS reason FROM posts WHERE text IS NULL
UNION ALL SELECT kind, post_id, 'blank_text' FROM posts
  WHERE text IS NOT NULL AND NOT regexp_matches(text, '[^\\p{Z}\\p{Cc}\\s]')
UNION ALL SELECT kind, post_id, 'removed_text' FROM posts WHERE trim(text) IN ('[deleted]', '[removed]')
UNION ALL SELECT kind, post_id, 'created_after_retrieval' FROM posts WHERE created_ts > retrieved_ts
UNION ALL SELECT c.kind, c.post_id, 'orphan' FROM posts c
  WHERE c.kind = 'C' AND NOT EXISTS (SELECT 1 FROM submissions s WHERE s.sub_id = c.sub_id)
UNION ALL SELECT c.kind, c.post_id, 'early_reply' FROM posts c JOIN posts s ON s.kind = 'S' AND s.post_id = c.sub_id
  WHERE c.kind = 'C' AND c.created_ts < s.created_ts""")

COMMENT_DEPTH = """
WITH RECURSIVE current AS (
    SELECT comment_id, sub_id, parent_id FROM (
        SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_ts DESC) AS rn FROM comments)
    WHERE rn = 1
),
walk(comment_id, depth, root_id) AS (
    SELECT comment_id, 1, comment_id FROM current WHERE parent_id IS NULL
    UNION ALL
    SELECT c.comment_id, w.depth + 1, w.root_id FROM current c JOIN walk w ON c.parent_id = w.comment_id
)
SELECT c.comment_id, c.sub_id, CAST(w.depth AS INTEGER) AS depth, w.root_id
FROM current c LEFT JOIN walk w USING (comment_id)"""


def _valid_json_array(doc: str, path: str) -> str:
    return (f"(json_valid({doc}) AND json_type({doc}) = 'OBJECT' AND json_type({doc}, '{path}') = 'ARRAY' "
            f"AND coalesce(list_bool_and(list_transform(json_extract({doc}, '{path}[*]'), "
            f"lambda e: json_type(e) = 'OBJECT')), TRUE))")


ELEMENT_TEXT = ("CASE kind WHEN 'S' THEN json_extract_string(e, '$.title') "
                "WHEN 'C' THEN json_extract_string(e, '$.body') END")
USABLE_TEXT = "(t IS NOT NULL AND regexp_matches(t, '[^\\p{Z}\\p{Cc}\\s]'))"

PAYLOADS_CTE = f"""
classified AS (
    SELECT *, CASE
        WHEN NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'malformed'
        WHEN json_type(payload, '$.data') IS NULL THEN 'no_data'
        WHEN NOT {_valid_json_array('payload', '$.data')} THEN 'malformed'
        ELSE 'ok' END AS status
    FROM search_payloads
),
elements AS (
    SELECT payload_id, kind, search_term, subreddit AS searched, timezone('UTC', fetched_ts) AS fetched_ts,
           unnest(json_extract(payload, '$.data[*]')) AS e,
           generate_subscripts(json_extract(payload, '$.data[*]'), 1) - 1 AS position
    FROM classified WHERE status = 'ok'
),
payload_posts AS (
    SELECT payload_id, CAST(position AS INTEGER) AS position, kind, json_extract_string(e, '$.subreddit') AS subreddit,
           t AS text, search_term, fetched_ts
    FROM (SELECT *, {ELEMENT_TEXT} AS t FROM elements) WHERE {USABLE_TEXT}
)"""

PAYLOADS_INGEST = with_ctes(PAYLOADS_CTE, body="""
SELECT payload_id, position, kind, subreddit, text, search_term, fetched_ts FROM payload_posts""")

PAYLOAD_MISSES = with_ctes(PAYLOADS_CTE, body="""
SELECT payload_id, kind, search_term, subreddit,
       CASE WHEN status <> 'ok' THEN status
            WHEN json_array_length(payload, '$.data') = 0 THEN 'empty' ELSE 'no_text' END AS reason
FROM classified c
WHERE NOT EXISTS (SELECT 1 FROM payload_posts p WHERE p.payload_id = c.payload_id)""")

BUCKETS_CTE = f"""
count_buckets AS (
    SELECT payload_id, kind, search_term, frequency, time_frame, timezone('UTC', fetched_ts) AS fetched_ts,
           unnest(json_extract(payload, '$.aggs.subreddit[*]')) AS b,
           generate_subscripts(json_extract(payload, '$.aggs.subreddit[*]'), 1) AS pos
    FROM count_payloads WHERE {_valid_json_array('payload', '$.aggs.subreddit')}
),
buckets AS (
    SELECT payload_id, pos, kind, json_extract_string(b, '$.key') AS subreddit,
           CAST(json_extract(b, '$.doc_count') AS BIGINT) AS mention_count, search_term AS raw_term,
           lower(trim(search_term)) AS search_term, frequency, time_frame, fetched_ts
    FROM count_buckets
)"""

# Mention counts from count responses, without the load timestamp.
COUNTS_REPORT = with_ctes(BUCKETS_CTE, body="""
SELECT payload_id, kind, subreddit, mention_count, search_term, frequency, time_frame FROM buckets""")

COUNTS_RECONCILE = with_ctes(CURRENT_POSTS_CTE, BUCKETS_CTE, body=f"""
, windows AS (
    SELECT *, fetched_ts - to_seconds(CAST(regexp_extract(time_frame, '^([0-9]+)', 1) AS BIGINT)
              * CASE right(time_frame, 1) WHEN 's' THEN 1 WHEN 'm' THEN 60 WHEN 'h' THEN 3600 ELSE 86400 END)
              AS start_ts
    FROM buckets WHERE regexp_full_match(time_frame, '[0-9]+[smhd]')
)
SELECT payload_id, subreddit, mention_count AS service_count, post_count, mention_count - post_count AS difference
FROM (SELECT w.*, (SELECT count(*) FROM posts p
                   WHERE p.kind = w.kind AND p.subreddit = w.subreddit AND p.created_ts > w.start_ts
                     AND p.created_ts <= w.fetched_ts AND p.text IS NOT NULL AND {fold_core('w.raw_term')} <> ''
                     AND contains({fold('p.text')}, {fold('w.raw_term')})) AS post_count
      FROM windows w)""")

SERVICE_COUNT_TREND = with_ctes(BUCKETS_CTE, body="""
SELECT kind, search_term, time_frame, subreddit, payload_id, fetched_ts, mention_count,
       lag(mention_count) OVER w AS prev_count, mention_count - lag(mention_count) OVER w AS change
FROM (SELECT kind, search_term, time_frame, subreddit, payload_id, fetched_ts, sum(mention_count) AS mention_count
      FROM buckets GROUP BY ALL)
WINDOW w AS (PARTITION BY kind, search_term, time_frame, subreddit ORDER BY fetched_ts, payload_id)""")

TOKEN_VECTORS = with_ctes(CURRENT_POSTS_CTE, TOKENS_CTE, body="""
SELECT t.kind, t.post_id, t.pos, t.token,
       coalesce(v.vector, list_transform(range((SELECT max(len(vector)) FROM word_vectors)),
                                         lambda x: CAST(0 AS FLOAT))) AS vector,
       v.word IS NOT NULL AS known
FROM tokens t LEFT JOIN word_vectors v ON v.word = lower(t.token)""")

SENTIMENT_MODEL_EVAL = with_ctes(model_cte("sample_id % 5 <> 0"), body=f"""
, test AS (SELECT sample_id, label, {features('text')} AS feats FROM labelled WHERE sample_id % 5 = 0),
scored AS (
    SELECT label, len(feats) AS nf,
           round(ln((SELECT n_pos FROM label_counts) / (SELECT n_neg FROM label_counts))
                 + coalesce((SELECT sum(m.weight) FROM model m WHERE list_contains(feats, m.feature)), 0), 9) AS score
    FROM test
),
predicted AS (
    SELECT label, CASE WHEN nf = 0 OR score = 0 THEN 'na' WHEN score > 0 THEN 'positive' ELSE 'negative' END AS pred
    FROM scored
),
labels AS (SELECT * FROM (VALUES ('positive'), ('negative')) v(label))
SELECT l.label,
       (SELECT count(*) FROM predicted p WHERE p.label = l.label) AS support,
       (SELECT count(*) FROM predicted p WHERE p.pred = l.label) AS predicted,
       (SELECT count(*) FROM predicted p WHERE p.label = l.label AND p.pred = l.label) AS correct,
       CASE WHEN (SELECT count(*) FROM predicted p WHERE p.pred = l.label) > 0
            THEN (SELECT count(*) FROM predicted p WHERE p.label = l.label AND p.pred = l.label)
                 / (SELECT count(*) FROM predicted p WHERE p.pred = l.label) END AS precision,
       CASE WHEN (SELECT count(*) FROM predicted p WHERE p.label = l.label) > 0
            THEN (SELECT count(*) FROM predicted p WHERE p.label = l.label AND p.pred = l.label)
                 / (SELECT count(*) FROM predicted p WHERE p.label = l.label) END AS recall
FROM labels l""")

COMMENT_ROWS_CTE = """
comment_rows AS (
    SELECT comment_id, sub_id, parent_id, subreddit, author, body, score,
           timezone('UTC', created_ts) AS created_ts, timezone('UTC', retrieved_ts) AS retrieved_ts
    FROM comments
)"""

STREAM_POSTS_DEDUPE = with_ctes(COMMENT_ROWS_CTE, body="""
SELECT comment_id, sub_id, parent_id, subreddit, author, body, score, created_ts, retrieved_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_ts DESC) AS rn FROM comment_rows)
WHERE rn = 1""")

STREAM_WATCHLIST_HITS = with_ctes(COMMENT_ROWS_CTE, SEARCHES_CTE, body=f"""
SELECT s.search_term, s.subreddit, c.comment_id, min(c.retrieved_ts) AS first_retrieved_ts
FROM searches s JOIN comment_rows c ON s.kind = 'C' AND c.subreddit = s.subreddit
WHERE c.body IS NOT NULL AND {fold_core('s.search_term')} <> ''
  AND contains({fold('c.body')}, {fold('s.search_term')})
GROUP BY ALL""")

STREAM_TERM_COUNTS = with_ctes(COMMENT_ROWS_CTE, TERMS_CTE, body=f"""
SELECT t.search_term, c.subreddit, count(DISTINCT c.comment_id) AS mentions
FROM terms t JOIN comment_rows c ON c.body IS NOT NULL AND contains({fold('c.body')}, {fold('t.search_term')})
GROUP BY ALL""")

STREAM_TERM_ALERTS = with_ctes(COMMENT_ROWS_CTE, TERMS_CTE, body=f"""
SELECT t.search_term, date_trunc('hour', c.created_ts) AS window_start, count(DISTINCT c.comment_id) AS mentions
FROM terms t JOIN comment_rows c ON c.body IS NOT NULL AND contains({fold('c.body')}, {fold('t.search_term')})
WHERE c.retrieved_ts <= c.created_ts + INTERVAL 6 HOUR
GROUP BY ALL HAVING count(DISTINCT c.comment_id) >= 10""")

STREAM_ENTITY_SENTIMENT_HOURLY = with_ctes(COMMENT_ROWS_CTE, body="""
, on_time AS (SELECT DISTINCT comment_id, date_trunc('hour', created_ts) AS window_start FROM comment_rows
              WHERE retrieved_ts <= created_ts + INTERVAL 6 HOUR),
flags AS (
    SELECT post_id AS comment_id,
           CASE WHEN bool_or(list_contains(finished_result_sentiment, 'positive'))
                 AND NOT bool_or(list_contains(finished_result_sentiment, 'negative')) THEN 'positive'
                WHEN bool_or(list_contains(finished_result_sentiment, 'negative'))
                 AND NOT bool_or(list_contains(finished_result_sentiment, 'positive')) THEN 'negative'
                ELSE 'none' END AS sentiment
    FROM nlp_annotations WHERE kind = 'C' GROUP BY post_id
),
ents AS (SELECT DISTINCT post_id AS comment_id, unnest(finished_ner_converter) AS entity FROM nlp_annotations
         WHERE kind = 'C')
SELECT e.entity, o.window_start, count(*) AS posts, count(*) FILTER (WHERE f.sentiment = 'positive') AS positive,
       count(*) FILTER (WHERE f.sentiment = 'negative') AS negative
FROM on_time o JOIN flags f USING (comment_id) JOIN ents e USING (comment_id)
GROUP BY ALL""")

THREAD_DESCENDANTS = """
WITH RECURSIVE current AS (
    SELECT comment_id, parent_id FROM (
        SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_ts DESC) AS rn FROM comments)
    WHERE rn = 1
),
links AS (SELECT c.comment_id, c.parent_id FROM current c JOIN current p ON p.comment_id = c.parent_id),
walk(comment_id, ancestor, steps) AS (
    SELECT comment_id, parent_id, 1 FROM links
    UNION ALL
    SELECT w.comment_id, l.parent_id, w.steps + 1 FROM walk w JOIN links l ON l.comment_id = w.ancestor
    WHERE w.steps < (SELECT count(*) FROM current)
),
pairs AS (SELECT comment_id, ancestor, min(steps) AS steps FROM walk WHERE comment_id <> ancestor GROUP BY ALL),
counted AS (
    SELECT p.* FROM pairs p
    WHERE NOT EXISTS (SELECT 1 FROM pairs q WHERE q.comment_id = p.ancestor AND q.ancestor = p.comment_id)
)
SELECT c.comment_id, count(k.comment_id) AS descendants, CAST(coalesce(max(k.steps), 0) AS INTEGER) AS levels_below
FROM current c LEFT JOIN counted k ON k.ancestor = c.comment_id GROUP BY c.comment_id"""

AUTHOR_COMMUNITIES = f"""
WITH RECURSIVE current AS (
    SELECT comment_id, parent_id, author FROM (
        SELECT *, row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_ts DESC) AS rn FROM comments)
    WHERE rn = 1
),
edges AS (
    SELECT DISTINCT c.author AS src, p.author AS dst
    FROM current c JOIN current p ON p.comment_id = c.parent_id
    WHERE c.author IS NOT NULL AND c.author <> '[deleted]' AND p.author IS NOT NULL AND p.author <> '[deleted]'
      AND c.author <> p.author
),
links AS (SELECT src, dst FROM edges UNION SELECT dst, src FROM edges),
reach(a, b) AS (
    SELECT src, src FROM links
    UNION
    SELECT r.a, l.dst FROM reach r JOIN links l ON l.src = r.b
),
labels AS (SELECT a AS author, min(b) AS community FROM reach GROUP BY a)
SELECT author, community, count(*) OVER (PARTITION BY community) AS size FROM labels"""

SEARCH_INDEX = with_ctes(CURRENT_POSTS_CTE, body=f"""
SELECT word, kind, post_id, subreddit, created_ts, list(CAST(place - 1 AS INTEGER) ORDER BY place) AS positions
FROM (SELECT kind, post_id, subreddit, created_ts, unnest(words) AS word, generate_subscripts(words, 1) AS place
      FROM (SELECT *, string_split({fold_core('text')}, ' ') AS words FROM posts WHERE text IS NOT NULL))
WHERE word <> ''
GROUP BY word, kind, post_id, subreddit, created_ts
""")

STREAM_NEWEST_HITS = with_ctes(CURRENT_POSTS_CTE, SEARCHES_CTE, body=f"""
SELECT s.search_term, s.subreddit, p.post_id AS comment_id, p.created_ts, p.retrieved_ts
FROM searches s JOIN posts p ON p.kind = 'C' AND s.kind = 'C' AND p.subreddit = s.subreddit
WHERE p.text IS NOT NULL AND {fold_core('s.search_term')} <> '' AND contains({fold('p.text')}, {fold('s.search_term')})
QUALIFY row_number() OVER (PARTITION BY s.search_term, s.subreddit ORDER BY p.created_ts DESC, p.post_id DESC) <= 500
""")

DOWNLOAD_GAPS = with_ctes(PAYLOADS_CTE, body="""
, responses AS (
    SELECT kind, lower(trim(search_term)) AS search_term, subreddit, timezone('UTC', fetched_ts) AS fetched,
           CASE WHEN status = 'ok' THEN json_array_length(payload, '$.data') < 500 ELSE FALSE END AS covers
    FROM classified
),
spans AS (
    SELECT kind, search_term, subreddit, min(fetched) - INTERVAL 24 HOUR AS a, max(fetched) AS b FROM responses GROUP BY ALL
),
covered AS (
    SELECT kind, search_term, subreddit, fetched - INTERVAL 24 HOUR AS a, fetched AS b FROM responses WHERE covers
    UNION ALL SELECT kind, search_term, subreddit, a, a FROM spans
    UNION ALL SELECT kind, search_term, subreddit, b, b FROM spans
)
SELECT kind, search_term, subreddit, before AS gap_start, a AS gap_end
FROM (SELECT *, max(b) OVER (PARTITION BY kind, search_term, subreddit ORDER BY a, b
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM covered)
WHERE before < a""")


def _deleted(table: str, kind: str, key: str, fields: list[str]) -> str:
    """CTEs ``<table>_changed`` (versions changed per post) and ``<table>_gone`` (posts without their text)."""
    def withheld(field: str) -> str:
        return f"trim(c.{field}) IN ('[deleted]', '[removed]')"

    changes = " OR ".join(f"({withheld(f)} AND r.{f} IS DISTINCT FROM c.{f})" for f in fields)
    return f"""
{table}_current AS (
    SELECT * FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY retrieved_ts DESC) = 1
),
{table}_changed AS (
    SELECT '{kind}' AS kind, {key} AS post_id, count(DISTINCT r.retrieved_ts) AS versions
    FROM {table} r JOIN {table}_current c USING ({key}) WHERE {changes} GROUP BY ALL
),
{table}_gone AS (SELECT '{kind}' AS kind, {key} AS post_id FROM {table}_current c WHERE {withheld(fields[0])})"""


DELETIONS_APPLY = with_ctes(_deleted("submissions", "S", "sub_id", ["title", "selftext", "author"]),
                            _deleted("comments", "C", "comment_id", ["body", "author"]), body="""
, changed AS (FROM submissions_changed UNION ALL FROM comments_changed),
dropped AS (
    SELECT kind, post_id, count(*) AS annotations
    FROM nlp_annotations JOIN (FROM submissions_gone UNION ALL FROM comments_gone) USING (kind, post_id) GROUP BY ALL
)
SELECT kind, post_id, coalesce(versions, 0) AS versions, coalesce(annotations, 0) AS annotations
FROM changed FULL JOIN dropped USING (kind, post_id)""")

EMERGING_PHRASES = with_ctes(CURRENT_POSTS_CTE, body=f"""
, worded AS (
    SELECT kind, post_id, subreddit, CASE WHEN {VALID_AUTHOR} THEN author END AS author,
           created_ts > {AS_OF} - INTERVAL 24 HOUR AS is_new, list_filter(string_split({fold_core('text')}, ' '), lambda w: w <> '') AS words
    FROM posts
    WHERE text IS NOT NULL AND regexp_matches(text, '[^\\p{{Z}}\\p{{Cc}}\\s]') AND trim(text) NOT IN ('[deleted]', '[removed]')
      AND created_ts > {AS_OF} - INTERVAL 8 DAY AND created_ts <= {AS_OF}
),
totals AS (
    SELECT subreddit, count(*) FILTER (WHERE is_new) AS r, count(*) FILTER (WHERE NOT is_new) AS b FROM worded GROUP BY ALL
),
placed AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM worded),
found AS (
    SELECT DISTINCT kind, post_id, subreddit, author, is_new, array_to_string(words[place:place + n - 1], ' ') AS phrase
    FROM placed, range(1, 4) lengths(n) WHERE place + n - 1 <= len(words)
),
counted AS (
    SELECT subreddit, phrase, count(*) FILTER (WHERE is_new) AS recent, count(*) FILTER (WHERE NOT is_new) AS before,
           count(DISTINCT author) FILTER (WHERE is_new) AS authors
    FROM found GROUP BY ALL
),
grown AS (
    SELECT subreddit, phrase, recent, before, authors, round(((recent + 1) / (r + 1)) / ((before + 1) / (b + 1)), 9) AS growth
    FROM counted JOIN totals USING (subreddit) WHERE authors >= 5
)
SELECT subreddit, row_number() OVER (PARTITION BY subreddit ORDER BY growth DESC, phrase) AS rank,
       phrase, recent, before, authors, growth
FROM grown WHERE growth > 1 QUALIFY rank <= 20""")

SENTIMENT_DRIVERS = with_ctes(CURRENT_POSTS_CTE, ANNOTATED_CTE, body=f"""
, judged AS (
    SELECT entity, sentiment = 'positive' AS good, {features('text')} AS words, {features('entity')} AS own
    FROM annotated_entities WHERE text IS NOT NULL AND sentiment <> 'none'
),
entities AS (
    SELECT entity, count(*) FILTER (WHERE good) AS n_pos, count(*) FILTER (WHERE NOT good) AS n_neg
    FROM judged GROUP BY ALL HAVING n_pos >= 5 AND n_neg >= 5
),
words AS (
    SELECT entity, word, count(*) FILTER (WHERE good) AS df_pos, count(*) FILTER (WHERE NOT good) AS df_neg
    FROM (SELECT entity, good, own, unnest(words) AS word FROM judged) WHERE NOT list_contains(own, word)
    GROUP BY ALL HAVING count(*) >= 2
),
cells AS (
    SELECT *, n_pos + n_neg AS n, unnest([df_pos, df_neg, n_pos - df_pos, n_neg - df_neg]) AS joint,
           unnest([df_pos + df_neg, df_pos + df_neg, n - df_pos - df_neg, n - df_pos - df_neg]) AS with_word,
           unnest([n_pos, n_neg, n_pos, n_neg]) AS with_label
    FROM words JOIN entities USING (entity)
),
weighed AS (
    SELECT entity, word, round(sum(CASE WHEN joint > 0 THEN joint / n * ln(joint * n / (with_word * with_label)) ELSE 0 END), 9) AS mi,
           df_pos, df_neg, ln((df_pos + 1) / (n_pos + 2)) - ln((df_neg + 1) / (n_neg + 2)) AS weight
    FROM cells GROUP BY entity, word, df_pos, df_neg, n_pos, n_neg
)
SELECT entity, row_number() OVER (PARTITION BY entity ORDER BY mi DESC, word) AS rank, word, mi, df_pos, df_neg, weight
FROM weighed QUALIFY rank <= 10""")
