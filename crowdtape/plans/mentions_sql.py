"""DuckDB reference queries for the `mentions` plans."""

from crowdtape.plans.labels_sql import COMMENT_BODIES, post_texts_sql


def mention_links_sql(texts_query: str) -> str:
    """Build SQL that extracts mentions as distinct (`id`, `symbol`) pairs, given a query of `id` and `text`."""
    return rf"""
    WITH tokens AS (SELECT id, unnest(regexp_extract_all(text, '\$?\w+')) AS token FROM ({texts_query}))
    SELECT id, symbol FROM tokens JOIN stocks ON symbol = ltrim(token, '$') WHERE token != 'TODAY'
    UNION SELECT id, symbol FROM tokens JOIN stocks ON '$' || symbol = upper(token)"""


TAG_POST_MENTIONS = (
    f"FROM ({mention_links_sql(post_texts_sql())}) EXCEPT FROM posts_stocks_xref"
)

TAG_COMMENT_MENTIONS = mention_links_sql(COMMENT_BODIES)

APPROX_UNLISTED_CASHTAGS = r"""
SELECT upper(token[2:]) AS symbol, count(*) AS approx_count
FROM (SELECT unnest(regexp_extract_all(body, '\$\w+')) AS token FROM post_comments)
WHERE regexp_full_match(token, '.[A-Za-z]{1,5}') AND upper(token[2:]) NOT IN (SELECT symbol FROM stocks)
GROUP BY 1 QUALIFY count(*) > sum(count(*)) OVER () / 100"""

CO_MENTION_BASKETS = """
WITH RECURSIVE named AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS size
    FROM (SELECT DISTINCT id, symbol FROM posts_stocks_xref JOIN stocks USING (symbol) WHERE id IS NOT NULL)),
joins AS (
    SELECT a.symbol, b.symbol AS other FROM named a JOIN named b ON a.id = b.id AND a.symbol != b.symbol
    GROUP BY a.symbol, b.symbol, a.size, b.size
    HAVING count(*) >= 2 AND 20 * count(*) >= a.size + b.size - count(*)),
reached AS (
    SELECT symbol, symbol AS other FROM stocks
    UNION SELECT r.symbol, j.other FROM reached r JOIN joins j ON j.symbol = r.other)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
       (SELECT count(*) FROM joins j WHERE j.symbol = reached.symbol) AS num_neighbours
FROM reached GROUP BY symbol"""

TOP_SYMBOLS_PER_DAY = """
WITH daily AS (
    SELECT created_at::DATE AS created_date, symbol, name, count(DISTINCT id) AS num_posts
    FROM posts JOIN posts_stocks_xref USING (id) JOIN stocks USING (symbol)
    WHERE created_at IS NOT NULL GROUP BY ALL)
SELECT created_date, symbol, name,
       row_number() OVER (PARTITION BY created_date ORDER BY num_posts DESC, symbol)::INT AS day_rank, num_posts,
       (SELECT coalesce(sum(e.num_posts), 0)::BIGINT FROM daily e
        WHERE e.symbol = d.symbol AND d.created_date - e.created_date BETWEEN 1 AND 7) AS prior_week_posts
FROM daily d QUALIFY day_rank <= 5"""
