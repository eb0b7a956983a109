"""Train models and save them as store tables, along with their evaluation reports."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.text import is_valid
from crowdtape.operators import learning
from crowdtape.operators.partitioning import repartition_if_small
from crowdtape.schemas import LEXICON, MODEL_WEIGHTS, Table
from crowdtape.sources.store import Store, Transaction
from crowdtape.studies.prediction import Forecast

LEARNED_LEXICON = Table("learned_lexicon", LEXICON.schema, LEXICON.key)
DISTILLED_WEIGHTS = Table("distilled_weights", MODEL_WEIGHTS.schema, MODEL_WEIGHTS.key)

_TEACHER_LABEL_COLUMN = "roberta_score_body"

log = logging.getLogger(__name__)


def extend_lexicon(store: Store, comments: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Learn word valences from labelled comments, and save those missing from `lexicon` to `LEARNED_LEXICON`."""
    valences = learning.learn_valences(
        repartition_if_small(comments, "id"), "body", _TEACHER_LABEL_COLUMN, lexicon
    )
    with store.transaction() as txn:
        txn.replace(LEARNED_LEXICON, learning.find_new_lexicon_entries(valences))
    return valences


def distil_classifier(
    store: Store, comments: DataFrame, holdout_start: date = settings.HOLDOUT_START
) -> DataFrame:
    """Train on the labelled comments before `holdout_start`, and return predictions for all other comment bodies.

    Predictions are computed from the saved weights, and are stored with their confusion matrix and accuracy.
    """
    texts_df = repartition_if_small(comments.filter(F.isnotnull("body")), "id")
    is_training = F.coalesce(
        (F.col("created_at") < holdout_start) & is_valid(_TEACHER_LABEL_COLUMN),
        F.lit(False),
    )
    with store.transaction() as txn:
        weights = learning.train_naive_bayes(
            texts_df.filter(is_training), "body", _TEACHER_LABEL_COLUMN
        )
        classifier = learning.load_naive_bayes(txn.replace(DISTILLED_WEIGHTS, weights))
        scored_df = classifier.score(
            texts_df.filter(~is_training), "body", "verdict"
        ).select(
            "id",
            F.col(_TEACHER_LABEL_COLUMN).alias("stored_label"),
            "verdict.neg",
            "verdict.neu",
            "verdict.pos",
            "verdict.label",
        )
        predictions = txn.put("distilled_predictions", scored_df)
        confusion_matrix = txn.put(
            "distilled_confusion",
            learning.confusion_counts(predictions, "stored_label", "label"),
        )
        _report(
            txn,
            "distilled_report",
            learning.accuracy(confusion_matrix, "stored_label", "label"),
        )
    return predictions


def save_forecast(store: Store, name: str, forecast: Forecast) -> DataFrame:
    """Save a forecast's model and report as `<name>_model` and `<name>_report`, and return its predictions."""
    with store.transaction() as txn:
        txn.put(f"{name}_model", forecast.model.to_table(store.spark))
        _report(txn, f"{name}_report", forecast.report)
    return forecast.predictions


def _report(txn: Transaction, table_name: str, metrics_df: DataFrame) -> None:
    saved_df = txn.put(table_name, metrics_df)
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %s", table_name, saved_df.first().asDict())
