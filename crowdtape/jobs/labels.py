"""Write sentiment labels to the stored posts and comments, and link them to the symbols that they mention.

Rows are scored as their files are rewritten, so no text is shuffled, and only the daily partitions with
rows to label are rewritten. The labelling jobs return one row for each text they attempted.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.operators import labelling
from crowdtape.operators.labelling import Scorers
from crowdtape.operators.partitioning import repartition_if_small
from crowdtape.operators.tagging import SymbolTagger
from crowdtape.schemas import (
    COMMENT_LINKS,
    COMMENT_TEXT_COLUMNS,
    COMMENTS,
    LABEL_FAILURES,
    POST_LINKS,
    POST_TEXT_COLUMNS,
    POSTS,
    Table,
)
from crowdtape.sources.store import Store, Transaction


def label_table(
    store: Store,
    table: Table,
    scorers: Scorers,
    conditions: Mapping[str, Column],
    truncate: bool = False,
) -> DataFrame:
    """Label each text column of a stored table where its entry in `conditions` is true, and record failures."""
    with store.transaction() as txn:
        labelled_df = txn.update(
            table,
            lambda df: scorers.label(df, conditions, truncate),
            reduce(or_, conditions.values()),
            scorers.shuffles,
        )
        attempts = labelling.extract_label_attempts(labelled_df, list(conditions))
        record_failures(txn, table, attempts)
    return attempts


def record_failures(txn: Transaction, table: Table, attempts: DataFrame) -> None:
    """Upsert failed attempts into the failures table, and delete the entries of texts that have now succeeded."""
    attempted_keys = attempts.select(
        F.lit(table.name).alias("table_name"), "id", "text_column"
    )

    def replace_failures(existing_df: DataFrame) -> DataFrame:
        return existing_df.join(
            attempted_keys, attempted_keys.columns, "left_anti"
        ).unionByName(build_failure_records(table, attempts))

    txn.merge(LABEL_FAILURES, attempted_keys, replace_failures)


def build_failure_records(table: Table, attempts: DataFrame) -> DataFrame:
    """Return the failed labelling attempts as rows of the failures table."""
    return attempts.dropna(subset="error").select(
        F.lit(table.name).alias("table_name"),
        "id",
        "text_column",
        F.col("error").alias("reason"),
    )


def label_pending_posts(store: Store, scorers: Scorers) -> DataFrame:
    """Label the title and text of posts whose title has no lexicon label yet."""
    return label_table(
        store,
        POSTS,
        scorers,
        dict.fromkeys(POST_TEXT_COLUMNS, labelling.is_pending_post()),
    )


def relabel_comments(store: Store, scorers: Scorers) -> DataFrame:
    """Label every comment, whether or not it was labelled before."""
    return label_table(
        store, COMMENTS, scorers, labelling.select_all_texts(COMMENT_TEXT_COLUMNS)
    )


def label_forum(store: Store, scorers: Scorers) -> tuple[DataFrame, DataFrame]:
    """Label the pending posts, then all comments. Each table is committed atomically, so the job is safe to retry."""
    return label_pending_posts(store, scorers), relabel_comments(store, scorers)


def retry_unlabelled_posts(store: Store, scorers: Scorers) -> DataFrame:
    """Label every post text that still lacks a label, truncating input that exceeds the classifier's limit."""
    return label_table(
        store,
        POSTS,
        scorers,
        labelling.select_unlabelled_texts(POST_TEXT_COLUMNS),
        truncate=True,
    )


def correct_post_labels(store: Store, corrections: DataFrame) -> None:
    """Merge a batch of corrections into the stored posts. See `labelling.apply_corrections` for the format."""
    with store.transaction() as txn:
        batch = txn.scratch.save(corrections)
        post_ids = batch.select("id").distinct()
        txn.merge(
            POSTS,
            post_ids,
            lambda posts: labelling.apply_corrections(posts, batch, POST_TEXT_COLUMNS),
            adds_rows=False,
        )


def tag_posts(store: Store, tagger: SymbolTagger) -> DataFrame:
    """Extract symbol links from the post texts, then append and return those that aren't stored yet."""
    with store.transaction() as txn:
        links = txn.scratch.save(
            tagger.links(repartition_if_small(txn.read(POSTS), "id"), POST_TEXT_COLUMNS)
        )
        return txn.append_missing(POST_LINKS, links)


def tag_comments(store: Store, tagger: SymbolTagger) -> DataFrame:
    """Rebuild the symbol links of all comments, and return them."""
    with store.transaction() as txn:
        return txn.replace(
            COMMENT_LINKS,
            tagger.links(
                repartition_if_small(txn.read(COMMENTS), "id"), COMMENT_TEXT_COLUMNS
            ),
        )
