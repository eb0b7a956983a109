"""Query plans for scoring text sentiment, storing the labels and training on previously stored labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.functions.text import count_links, mask_links
from crowdtape.jobs import labels, training
from crowdtape.operators import labelling
from crowdtape.operators.idioms import IdiomScorer
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.partitioning import (
    with_global_row_number,
    repartition_if_small,
)
from crowdtape.schemas import (
    CHAT_MESSAGES,
    CLASS_NAMES,
    COMMENT_LABEL_COLUMNS,
    COMMENT_TEXT_COLUMNS,
    COMMENTS,
    LABEL_FAILURES,
    LEXICON,
    LEXICON_PHRASES,
    POST_LABEL_COLUMNS,
    POST_TEXT_COLUMNS,
    POSTS,
    Table,
    get_label_columns,
)
from crowdtape.sources.raw_files import restored_class_file
from crowdtape.sources.scorers import load_classifier, load_scorers, load_transformer
from crowdtape.sources.store import Store
from crowdtape.sources.tables import TableFolder


def mask_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each comment with its URLs masked for the classifier, along with the number of masked URLs."""
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    body = F.col("body")
    return comments.select(
        "id",
        mask_links(body).alias("masked_body"),
        count_links(body).alias("num_masked"),
    )


def lexicon_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lexicon's sentiment proportions and label for each comment."""
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    lexicon = spark.read.schema(LEXICON.schema).parquet(f"{data_dir}/lexicon.parquet")
    scored = LexiconScorer(lexicon).score(
        repartition_if_small(comments, "id"), "body", "sentiment"
    )
    return scored.select("id", "sentiment.*")


def lexicon_sentiment_idioms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sentiment proportions and a label for each title, post text and comment, using idiom and emoticon rules."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    lexicon = spark.read.schema(LEXICON.schema).parquet(f"{data_dir}/lexicon.parquet")
    phrases = spark.read.schema(LEXICON_PHRASES.schema).parquet(
        f"{data_dir}/lexicon_phrases.parquet"
    )
    return labelling.score_forum_texts(posts, comments, IdiomScorer(lexicon, phrases))


def model_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classifier's probabilities and label, or the scoring error, for each comment."""
    tables = TableFolder(spark, data_dir)
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    class_names = spark.read.schema(CLASS_NAMES.schema).parquet(
        f"{data_dir}/class_names.parquet"
    )
    with restored_class_file(class_names) as class_file:
        classifier = load_classifier(tables, class_file=class_file)
    scored = classifier.score(repartition_if_small(comments, "id"), "body", "verdict")
    return scored.select("id", "verdict.*").drop("over_long")


def transformer_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transformer's probabilities and label, or the scoring error, for each title, post text and comment."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    classifier = load_classifier(tables, load_transformer(tables))
    return labelling.score_forum_texts(posts, comments, classifier).drop("over_long")


def chat_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each live chat message with both the lexicon (including emoticons and idioms) and the transformer."""
    tables = TableFolder(spark, data_dir)
    messages = spark.read.schema(CHAT_MESSAGES.schema).parquet(
        f"{data_dir}/chat_messages.parquet"
    )
    lexicon = spark.read.schema(LEXICON.schema).parquet(f"{data_dir}/lexicon.parquet")
    phrases = spark.read.schema(LEXICON_PHRASES.schema).parquet(
        f"{data_dir}/lexicon_phrases.parquet"
    )
    scorers = labelling.Scorers(
        IdiomScorer(lexicon, phrases), load_classifier(tables, load_transformer(tables))
    )
    return (
        scorers.score(repartition_if_small(messages, "id"), "message", "outcome")
        .select("id", "outcome.*")
        .drop("truncated")
    )


def score_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each post's title and text with both scorers, returning null labels and the error on failure."""
    tables = TableFolder(spark, data_dir)
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    texts = labelling.unpivot_texts(
        repartition_if_small(posts, "id"), POST_TEXT_COLUMNS
    )
    scored = load_scorers(tables).score(texts, "text", "outcome")
    return scored.select("id", "text_column", "outcome.*").drop("truncated")


def score_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the pending posts and return the labels of all posts."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(tables, POSTS)
    labels.label_pending_posts(store, load_scorers(tables))
    return store.read(POSTS).select("id", *POST_LABEL_COLUMNS)


def score_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relabel all comments and return their labels with a `failed` flag. Failed comments keep their previous labels."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(tables, COMMENTS)
    labels.relabel_comments(store, load_scorers(tables))
    joined = store.read(COMMENTS).join(store.read(LABEL_FAILURES), "id", "left")
    return joined.select(
        "id", *COMMENT_LABEL_COLUMNS, F.isnotnull("reason").alias("failed")
    )


def label_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run labelling over the whole store and return each text's labels and its `outcome` for this run."""
    tables = TableFolder(spark, data_dir)
    store = Store.temporary(tables, POSTS, COMMENTS)
    post_attempts, comment_attempts = labels.label_forum(store, load_scorers(tables))

    def build_outcomes(
        table: Table, text_columns: Sequence[str], attempts: DataFrame
    ) -> DataFrame:
        label_pairs = store.read(table).select(
            "id",
            *(F.array(*get_label_columns(name)).alias(name) for name in text_columns),
        )
        attempt_outcomes = attempts.select(
            "id", "text_column", F.coalesce("error", F.lit("labelled")).alias("outcome")
        )
        return (
            label_pairs.unpivot("id", list(text_columns), "text_column", "pair")
            .join(attempt_outcomes, ["id", "text_column"], "left")
            .withColumns(
                {"vader_score": F.col("pair")[0], "roberta_score": F.col("pair")[1]}
            )
            .select("id", "text_column", "vader_score", "roberta_score", "outcome")
            .fillna({"outcome": "skipped"})
        )

    return build_outcomes(POSTS, POST_TEXT_COLUMNS, post_attempts).union(
        build_outcomes(COMMENTS, COMMENT_TEXT_COLUMNS, comment_attempts)
    )


def retry_failed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the unlabelled post texts that the regular job does not reprocess, and return their new labels."""
    tables = TableFolder(spark, data_dir)
    return labels.retry_unlabelled_posts(
        Store.temporary(tables, POSTS), load_scorers(tables)
    ).drop("error")


def unscored_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts pending labelling with their queue positions, numbered oldest first."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    pending = posts.filter(labelling.is_pending_post()).select(
        "id", *POST_TEXT_COLUMNS, "created_at"
    )
    queue = with_global_row_number(
        pending, [F.asc_nulls_last("created_at"), "id"], "queue_pos"
    )
    return queue.select("id", "queue_pos", *POST_TEXT_COLUMNS, "created_at")


def scorer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two scorers' stored labels per text column and month."""
    posts = spark.read.schema(POSTS.schema).parquet(f"{data_dir}/posts.parquet")
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    return labelling.scorer_agreement(posts, comments)


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lightweight classifier on the earlier labelled comments and predict labels for the rest."""
    tables = TableFolder(spark, data_dir)
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    return training.distil_classifier(Store.temporary(tables), comments)


def learn_forum_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a valence for each frequent token in the comments from the classifier's stored labels."""
    tables = TableFolder(spark, data_dir)
    comments = spark.read.schema(COMMENTS.schema).parquet(
        f"{data_dir}/post_comments.parquet"
    )
    lexicon = spark.read.schema(LEXICON.schema).parquet(f"{data_dir}/lexicon.parquet")
    return training.extend_lexicon(Store.temporary(tables), comments, lexicon)
