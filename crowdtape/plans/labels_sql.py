"""DuckDB reference queries for the `labels` plans."""

LABELS = "('negative', 'neutral', 'positive')"
COMMENT_BODIES = "SELECT id, 'body' AS text_column, body AS text FROM post_comments"


def post_texts_sql(posts: str = "posts") -> str:
    """Build SQL that unpivots each post's title and text into rows of `id`, `text_column` and `text`."""
    return f"""
    SELECT id, 'title' AS text_column, title AS text FROM {posts}
    UNION ALL SELECT id, 'post_text', post_text FROM {posts}"""


def _tokenize_sql(text: str) -> str:
    return rf"""[word FOR word IN [regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
        FOR piece IN regexp_split_to_array({text}, '[\t-\r\x85\pZ]')] IF length(word) > 1]"""


def _mask_urls_sql(text: str) -> str:
    return f"array_to_string([if(piece LIKE 'http%', 'http', piece) FOR piece IN string_split({text}, ' ')], ' ')"


def _argmax_label_sql(neg: str, neu: str, pos: str) -> str:
    return f"""CASE WHEN {neg} > greatest({neu}, {pos}) THEN 'negative'
        WHEN {pos} > greatest({neu}, {neg}) THEN 'positive' WHEN {neu} IS NOT NULL THEN 'neutral' END"""


def lexicon_scores_sql(texts_query: str) -> str:
    """Build SQL for the lexicon's sentiment proportions and label, given a query of `id`, `text_column` and `text`."""
    modifier_template = """SELECT * REPLACE (CASE {0} WHEN 'booster' THEN v + 0.293 * {1} * sign(v)
        WHEN 'dampener' THEN v - 0.293 * {1} * sign(v) WHEN 'negator' THEN v * -0.74 ELSE v END AS v)"""
    return rf"""
    WITH texts AS ({texts_query}),
    split AS (SELECT *, {_tokenize_sql("text")} AS words FROM texts),
    tokens AS (
        SELECT id, text_column, regexp_matches(text, '\p{{Ll}}') AS mixed, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM split),
    own AS (
        SELECT id, text_column, place, lag(kind, 1) OVER w AS k1, lag(kind, 2) OVER w AS k2,
               lag(kind, 3) OVER w AS k3,
               min(place) FILTER (lower(word) = 'but') OVER (PARTITION BY id, text_column) AS but,
               coalesce(valence + if(mixed AND word = upper(word) AND word != lower(word), 0.733, 0)
                                  * sign(valence), 0) AS v
        FROM tokens LEFT JOIN lexicon ON token = lower(word)
        WINDOW w AS (PARTITION BY id, text_column ORDER BY place)),
    one_back AS ({modifier_template.format("k1", 1)} FROM own),
    two_back AS ({modifier_template.format("k2", 0.95)} FROM one_back),
    three_back AS ({modifier_template.format("k3", 0.9)} FROM two_back),
    contrasted AS (
        SELECT id, text_column, v * CASE WHEN place < but THEN 0.5 WHEN place > but THEN 1.5 ELSE 1 END AS v
        FROM three_back),
    sums AS (
        SELECT id, text_column, text, sum(if(v > 0, v + 1, 0)) AS p, sum(if(v < 0, 1 - v, 0)) AS n,
               count(*) FILTER (v = 0) AS z, len(string_split(text, '?')) - 1 AS questions,
               0.292 * least(len(string_split(text, '!')) - 1, 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions ELSE 0 END AS extra
        FROM texts LEFT JOIN contrasted USING (id, text_column) GROUP BY id, text_column, text),
    shares AS (
        SELECT id, text_column, p + if(p > n + 1e-9, extra, 0) AS p2, n + if(n > p + 1e-9, extra, 0) AS n2,
               CASE WHEN text IS NULL THEN NULL WHEN p2 + n2 + z = 0 THEN 1 ELSE p2 + n2 + z END AS total,
               n2 / total AS neg, z / total AS neu, p2 / total AS pos
        FROM sums)
    SELECT id, text_column, neg, neu, pos, {_argmax_label_sql("round(neg, 3)", "round(neu, 3)", "round(pos, 3)")} AS label
    FROM shares"""


def model_scores_sql(texts_query: str, truncate: bool = False) -> str:
    """Build SQL for the classifier's probabilities, label and error, given a query of `id`, `text_column` and `text`."""
    return f"""
    WITH split AS (
        SELECT id, text_column, text, regexp_extract_all({_mask_urls_sql("text")}, '[A-Za-z0-9]+') AS tokens
        FROM ({texts_query})),
    classes AS (
        SELECT list(string_split(line, chr(9))[2] ORDER BY line_no) AS names
        FROM class_names WHERE contains(line, chr(9))),
    weights AS (
        SELECT token, logits[list_position(names, 'negative')] AS a, logits[list_position(names, 'neutral')] AS b,
               logits[list_position(names, 'positive')] AS c
        FROM model_weights, classes),
    sums AS (
        SELECT id, text_column, sum(a) AS a, sum(b) AS b, sum(c) AS c
        FROM (SELECT id, text_column, lower(unnest(tokens[1:512])) AS token FROM split) JOIN weights USING (token)
        GROUP BY ALL),
    odds AS (
        SELECT id, text_column, if(text IS NULL, NULL, len(tokens))::INT AS num_tokens,
               CASE WHEN text IS NULL THEN 'null_text' WHEN num_tokens > 512 AND NOT {truncate} THEN 'too_long'
               END AS error,
               exp(coalesce(a - greatest(a, b, c), 0)) AS ea, exp(coalesce(b - greatest(a, b, c), 0)) AS eb,
               exp(coalesce(c - greatest(a, b, c), 0)) AS ec, if(error IS NULL, ea + eb + ec, NULL) AS total
        FROM split LEFT JOIN sums USING (id, text_column))
    SELECT id, text_column, num_tokens, ea / total AS neg, eb / total AS neu, ec / total AS pos,
           {_argmax_label_sql("neg", "neu", "pos")} AS label, error
    FROM odds"""


def combined_labels_sql(texts_query: str, truncate: bool = False) -> str:
    """Build SQL for both scorers' labels (both null on error), given a query of `id`, `text_column` and `text`."""
    return f"""
    SELECT id, text_column, if(error IS NULL, l.label, NULL) AS vader_score, m.label AS roberta_score, error,
           num_tokens > 512 AS truncated
    FROM ({lexicon_scores_sql(texts_query)}) l JOIN ({model_scores_sql(texts_query, truncate)}) m USING (id, text_column)"""


def labelled_posts_sql(posts_query: str) -> str:
    """Build SQL that returns all rows of `posts_query` with the pending posts labelled."""
    return f"""
    WITH given AS ({posts_query}),
    fresh AS ({combined_labels_sql(post_texts_sql("(FROM given WHERE vader_score_title IS NULL)"))})
    SELECT p.* REPLACE (
        coalesce(t.vader_score, vader_score_title) AS vader_score_title,
        coalesce(t.roberta_score, roberta_score_title) AS roberta_score_title,
        coalesce(b.vader_score, vader_score_post_text) AS vader_score_post_text,
        coalesce(b.roberta_score, roberta_score_post_text) AS roberta_score_post_text)
    FROM given p
    LEFT JOIN (FROM fresh WHERE text_column = 'title') t ON t.id = p.id
    LEFT JOIN (FROM fresh WHERE text_column = 'post_text') b ON b.id = p.id"""


def labelled_comments_sql(comments_query: str) -> str:
    """Build SQL that relabels all rows of `comments_query` and adds a `failed` flag."""
    return f"""
    WITH given AS ({comments_query})
    SELECT given.* REPLACE (coalesce(vader_score, vader_score_body) AS vader_score_body,
                            coalesce(roberta_score, roberta_score_body) AS roberta_score_body),
           error IS NOT NULL AS failed
    FROM given JOIN ({combined_labels_sql("SELECT id, 'body' AS text_column, body AS text FROM given")}) USING (id)"""


MASK_URLS = f"""
SELECT id, if(body IS NULL, NULL, {_mask_urls_sql("body")}) AS masked_body,
       len([piece FOR piece IN string_split(body, ' ') IF piece LIKE 'http%'])::INT AS num_masked
FROM post_comments"""

LEXICON_SENTIMENT = (
    f"SELECT * EXCLUDE (text_column) FROM ({lexicon_scores_sql(COMMENT_BODIES)})"
)

MODEL_SENTIMENT = (
    f"SELECT * EXCLUDE (text_column) FROM ({model_scores_sql(COMMENT_BODIES)})"
)

SCORE_TEXT_COLUMNS = (
    f"SELECT * EXCLUDE (truncated) FROM ({combined_labels_sql(post_texts_sql())})"
)

SCORE_POSTS = f"SELECT id, COLUMNS('_score_') FROM ({labelled_posts_sql('FROM posts')})"

SCORE_COMMENTS = f"SELECT id, COLUMNS('_score_'), failed FROM ({labelled_comments_sql('FROM post_comments')})"

LABEL_STORE = f"""
WITH texts AS (
    SELECT id, 'title' AS text_column, title AS text, vader_score_title AS a, roberta_score_title AS b,
           vader_score_title IS NULL AS wanted FROM posts
    UNION ALL SELECT id, 'post_text', post_text, vader_score_post_text, roberta_score_post_text,
                     vader_score_title IS NULL FROM posts
    UNION ALL SELECT id, 'body', body, vader_score_body, roberta_score_body, true FROM post_comments)
SELECT id, text_column, coalesce(vader_score, a) AS vader_score, coalesce(roberta_score, b) AS roberta_score,
       if(wanted, coalesce(error, 'labelled'), 'skipped') AS outcome
FROM texts LEFT JOIN ({combined_labels_sql("SELECT id, text_column, text FROM texts WHERE wanted")}) USING (id, text_column)"""

_UNLABELLED_TEXTS = """
SELECT id, 'title' AS text_column, title AS text FROM posts
WHERE title IS NOT NULL AND (vader_score_title IS NULL OR roberta_score_title IS NULL)
UNION ALL
SELECT id, 'post_text', post_text FROM posts
WHERE post_text IS NOT NULL AND (vader_score_post_text IS NULL OR roberta_score_post_text IS NULL)"""

RETRY_FAILED_LABELS = f"SELECT * EXCLUDE (error) FROM ({combined_labels_sql(_UNLABELLED_TEXTS, truncate=True)})"

UNSCORED_POSTS = """
SELECT id, row_number() OVER (ORDER BY created_at NULLS LAST, id) AS queue_pos, title, post_text, created_at
FROM posts WHERE vader_score_title IS NULL"""

SCORER_AGREEMENT = f"""
WITH pairs AS (
    SELECT 'title' AS text_column, created_at, vader_score_title AS a, roberta_score_title AS b FROM posts
    UNION ALL SELECT 'post_text', created_at, vader_score_post_text, roberta_score_post_text FROM posts
    UNION ALL SELECT 'body', created_at, vader_score_body, roberta_score_body FROM post_comments),
months AS (
    SELECT text_column, date_trunc('month', created_at)::DATE AS month_start, count(*) AS n,
           count(*) FILTER (list_sort([a, b]) = ['negative', 'positive']) AS num_opposite,
           avg((a = b)::INT) AS agreement,
           avg((a = 'negative')::INT) * avg((b = 'negative')::INT)
           + avg((a = 'neutral')::INT) * avg((b = 'neutral')::INT)
           + avg((a = 'positive')::INT) * avg((b = 'positive')::INT) AS chance
    FROM pairs WHERE a IN {LABELS} AND b IN {LABELS} GROUP BY ALL)
SELECT * EXCLUDE (chance), (agreement - chance) / nullif(1 - chance, 0) AS kappa FROM months"""

LEARN_FORUM_LEXICON = f"""
WITH used AS (
    SELECT body, roberta_score_body = 'positive' AS good FROM post_comments
    WHERE body IS NOT NULL AND roberta_score_body IN ('positive', 'negative')),
counts AS (
    SELECT token, count(*) FILTER (good) AS num_positive, count(*) FILTER (NOT good) AS num_negative
    FROM (SELECT good, unnest(list_distinct([lower(w) FOR w IN {_tokenize_sql("body")}])) AS token FROM used)
    GROUP BY token HAVING count(*) >= 5)
SELECT *, ln((num_positive + 1) / (SELECT count(*) + 2 FROM used WHERE good))
          - ln((num_negative + 1) / (SELECT count(*) + 2 FROM used WHERE NOT good)) AS valence,
       token IN (SELECT token FROM lexicon) AS in_lexicon
FROM counts"""
