"""DuckDB SQL reference queries for `reports`."""

from crowdtape.plans.collection_sql import LOADABLE_POSTS
from crowdtape.plans.labels_sql import labelled_posts_sql, post_texts_sql
from crowdtape.plans.mentions_sql import mention_links_sql
from crowdtape.plans.prices_sql import FIELDS, PRICE_CSV_SCAN, ROLLING_FIELDS, bars_sql
from crowdtape.plans.sentiment_and_price_sql import panel_sql, pearson_matrix_sql
from crowdtape.plans.signals_sql import daily_scores_sql, encoded_mentions_sql

_PANEL = panel_sql(
    daily_scores_sql(mentions=encoded_mentions_sql("loaded", "links")),
    bars_sql(2, "scanned"),
    "2022-01-01",
)

DUMPS_TO_CORRELATION = f"""
WITH loaded AS ({labelled_posts_sql(LOADABLE_POSTS)}),
links AS ({mention_links_sql(post_texts_sql("loaded"))}),
scanned AS ({PRICE_CSV_SCAN})
SELECT symbol, y AS price_column, n, corr
FROM ({pearson_matrix_sql(_PANEL, "symbol", ("score", *FIELDS, *ROLLING_FIELDS))}) WHERE x = 'score' AND y != 'score'"""
