"""Label texts with both scorers. Each text gets either both labels, or neither and a failure reason."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.dates import month_start
from crowdtape.functions.statistics import snap_to_zero
from crowdtape.functions.text import LABELS, is_valid, mask_links, alphanumeric_tokens
from crowdtape.operators.classifier import BagOfWords, Classifier
from crowdtape.operators.lexicon import LexiconScorer
from crowdtape.operators.partitioning import repartition_if_small
from crowdtape.operators.vocabulary import Vocabulary
from crowdtape.schemas import COMMENT_TEXT_COLUMNS, POST_TEXT_COLUMNS, get_label_columns


@dataclass(frozen=True)
class Scorers:
    """The lexicon scorer, which populates the `vader_` labels, and the classifier, which populates the `roberta_` ones."""

    lexicon: LexiconScorer
    classifier: Classifier

    @property
    def shuffles(self) -> bool:
        """Whether labelling requires a shuffle, which happens only when a vocabulary is too large to inline."""
        return bool(self._joined_lookups(F.lit("")))

    def score(
        self,
        df: DataFrame,
        text: Column | str,
        output_column: str,
        truncate: bool = False,
    ) -> DataFrame:
        """Add `output_column`, a struct of `vader_score`, `roberta_score`, `error` and `truncated`."""
        scored = self.classifier.score(
            self.lexicon.score(df, text, "_lexicon"), text, "_model", truncate
        )
        outcome = F.struct(
            F.when(F.isnull("_model.error"), F.col("_lexicon.label")).alias(
                "vader_score"
            ),
            F.col("_model.label").alias("roberta_score"),
            F.col("_model.error").alias("error"),
            (F.col("_model.over_long") & F.lit(truncate)).alias("truncated"),
        )
        return scored.select(*df.columns, outcome.alias(output_column))

    def label(
        self, df: DataFrame, conditions: Mapping[str, Column], truncate: bool = False
    ) -> DataFrame:
        """Set both labels of each text column where its entry in `conditions` is true. `id` must be unique in `df`.

        A text that fails scoring keeps its existing labels. An `outcome_` column is also added for each text
        column; use `extract_label_attempts` to read the results.
        """
        flag_columns = {
            text_column: f"_wanted_{text_column}" for text_column in conditions
        }
        df = flagged = df.withColumns(
            {
                flag_columns[text_column]: condition
                for text_column, condition in conditions.items()
            }
        )
        for text_column, flag_column in flag_columns.items():
            # Large vocabularies are looked up separately and joined back. Every join is on id, so rows shuffle only once.
            lookups = self._joined_lookups(F.col(text_column))
            for vocabulary, tokens in lookups.items():
                df = df.join(
                    vocabulary.look_up(
                        flagged.filter(F.col(flag_column)), "id", tokens
                    ),
                    "id",
                    "left",
                )
            scored = self.score(
                df, F.when(F.col(flag_column), F.col(text_column)), "_outcome", truncate
            )
            vader_column, roberta_column = get_label_columns(text_column)
            df = scored.withColumns(
                {
                    vader_column: F.coalesce("_outcome.vader_score", vader_column),
                    roberta_column: F.coalesce(
                        "_outcome.roberta_score", roberta_column
                    ),
                    f"outcome_{text_column}": F.when(
                        F.col(flag_column), F.col("_outcome")
                    ),
                }
            ).drop(
                "_outcome", flag_column, *(vocabulary.column for vocabulary in lookups)
            )
        return df

    def _joined_lookups(self, text: Column) -> dict[Vocabulary, Column]:
        """Map each vocabulary that is too large to inline to the tokens of `text` to look up in it."""
        lookups = self.lexicon.lookups(text)
        model = self.classifier.model
        if isinstance(model, BagOfWords):
            lookups[model.vocabulary] = alphanumeric_tokens(mask_links(text))
        return {
            vocabulary: tokens
            for vocabulary, tokens in lookups.items()
            if not vocabulary.is_inline
        }


def select_all_texts(text_columns: Sequence[str]) -> dict[str, Column]:
    """Return `Scorers.label` conditions that select every text in every row."""
    return dict.fromkeys(text_columns, F.lit(True))


def is_pending_post() -> Column:
    """Check whether a post has yet to be labelled by the labelling job."""
    return F.col("vader_score_title").isNull()


def select_unlabelled_texts(text_columns: Sequence[str]) -> dict[str, Column]:
    """Return `Scorers.label` conditions that select non-null texts missing either label."""
    return {
        text_column: F.col(text_column).isNotNull()
        & reduce(or_, map(F.isnull, get_label_columns(text_column)))
        for text_column in text_columns
    }


def extract_label_attempts(
    labelled: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    """Return one row per text processed by `Scorers.label`, with its `text_column` and outcome."""
    outcomes = labelled.select(
        "id",
        *(
            F.col(f"outcome_{text_column}").alias(text_column)
            for text_column in text_columns
        ),
    )
    return (
        unpivot_texts(outcomes, text_columns)
        .dropna(subset="text")
        .select("id", "text_column", "text.*")
    )


def unpivot_texts(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per `id` and `text_column`, with that column's value as `text`."""
    return df.unpivot("id", list(text_columns), "text_column", "text")


def score_forum_texts(
    posts: DataFrame, comments: DataFrame, scorer: LexiconScorer | Classifier
) -> DataFrame:
    """Score every title, post text and comment body with one scorer, keyed by `id` and `text_column`."""
    texts = unpivot_texts(posts, POST_TEXT_COLUMNS).union(
        unpivot_texts(comments, COMMENT_TEXT_COLUMNS)
    )
    return scorer.score(repartition_if_small(texts, "id"), "text", "result").select(
        "id", "text_column", "result.*"
    )


def apply_corrections(
    df: DataFrame, corrections: DataFrame, text_columns: Sequence[str]
) -> DataFrame:
    """Overwrite labels from `corrections`, which has `id`, `text_column`, `vader_score` and `roberta_score`.

    Unknown ids are ignored. If a text has several corrections the maximum is used, so row order does not matter.
    """
    label_pair = F.struct("vader_score", "roberta_score")
    corrections_by_id = corrections.groupBy("id").agg(
        *(
            F.max(F.when(F.col("text_column") == text_column, label_pair)).alias(
                f"_new_{text_column}"
            )
            for text_column in text_columns
        )
    )
    corrected_columns = {
        name: F.when(F.isnull(f"_new_{text_column}"), F.col(name)).otherwise(
            F.col(f"_new_{text_column}")[field]
        )
        for text_column in text_columns
        for name, field in zip(
            get_label_columns(text_column), ("vader_score", "roberta_score")
        )
    }
    return (
        df.join(corrections_by_id, "id", "left")
        .withColumns(corrected_columns)
        .select(*df.columns)
    )


def scorer_agreement(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Compute the agreement rate and Cohen's kappa between the two stored labels, per text column and month."""

    def explode_label_pairs(df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
        label_arrays = [
            F.array(F.lit(text_column), *get_label_columns(text_column))
            for text_column in text_columns
        ]
        exploded = df.select(
            month_start(), F.explode(F.array(*label_arrays)).alias("cell")
        )
        return exploded.withColumns(
            {
                name: F.col("cell")[index]
                for index, name in enumerate(("text_column", "a", "b"))
            }
        )

    vader = F.col("a")
    roberta = F.col("b")
    n = F.count("*")
    chance_agreement = F.col("chance")
    monthly_stats = (
        explode_label_pairs(posts, POST_TEXT_COLUMNS)
        .unionByName(explode_label_pairs(comments, COMMENT_TEXT_COLUMNS))
        .filter(is_valid("a", "b"))
        .groupBy("text_column", "month_start")
        .agg(
            n.alias("n"),
            F.count_if(
                (vader != roberta) & (vader != "neutral") & (roberta != "neutral")
            ).alias("num_opposite"),
            (F.count_if(vader == roberta) / n).alias("agreement"),
            sum(
                (F.count_if(vader == label) / n) * (F.count_if(roberta == label) / n)
                for label in LABELS
            ).alias("chance"),
        )
    )
    kappa = F.try_divide(F.col("agreement") - chance_agreement, 1 - chance_agreement)
    return monthly_stats.withColumn("kappa", snap_to_zero(kappa)).drop("chance")
