"""Score toxicity from the clauses matched by the grammar in `clause_grammar`.

Training on labelled documents learns three things: corpus-specific insults, in any language; the grammar's arc
weights, such as the discount for a negation or quotation; and a logistic model from total match weight to probability.
"""

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    to_list_array,
    lists_to_matrix,
    ragged_sums,
    lengths_to_offsets,
    lists_to_ragged,
    split_words,
    text_udf,
)
from crowdtape.llm.clause_grammar import (
    GRAMMAR,
    HARM,
    INSULT,
    MISHAP,
    OPEN_QUOTE,
    PRIOR_WEIGHTS,
    SEED_TOKENS,
    WORD,
    CompiledTransducer,
    Transducer,
    compose,
)
from crowdtape.llm.supervised import sample_labelled_documents, probability
from crowdtape.scratch import Scratch

log = logging.getLogger(__name__)

# A learnt insult is either a whole word or a stem of one of these lengths, matched as a prefix.
STEM_LENGTHS = range(3, 9)
_WORD_END = " "
_SEED_TOKEN_SYMBOLS = {
    token: symbol for symbol, tokens in SEED_TOKENS.items() for token in tokens.split()
}
# Applied in order: normalise opening quotes, then closing quotes, blank out non-token characters, pad punctuation.
_TOKENISER_REPLACEMENTS = {
    r'^\(?["“„]': "«",
    r'["“”]': "»",
    r"[^\pL\pM\pN'«»,:.!?;¶]+": " ",
    r"[«»,:.!?;¶]": r" \0 ",
}
# L2 regularisation strengths that shrink the log arc weights and the coefficients towards their defaults.
_WEIGHT_PULL, _COEFFICIENT_PULL = 0.5, 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A grammar and its learnt parameters. The defaults apply when no labels are available."""

    learnt_insults: Mapping[str, float] = field(default_factory=dict)
    """Weight of each stem, at most 1. A stem with a trailing space matches only the whole word."""
    arc_weights: Mapping[str, float] = field(default_factory=PRIOR_WEIGHTS.copy)
    coefficients: Sequence[float] = (-4.0, 4.0, 0.5)
    """Logistic regression intercept, then the coefficients for total match weight and weight per hundred words."""
    grammar: Sequence[Transducer] = GRAMMAR

    def parameters(self) -> np.ndarray:
        """Return the parameter vector: the log arc weights followed by the coefficients."""
        return np.array(
            [
                *(math.log(self.arc_weights[name]) for name in PRIOR_WEIGHTS),
                *self.coefficients,
            ]
        )


def score(docs: DataFrame, model: ToxicityModel = ToxicityModel()) -> DataFrame:
    """Add `score` (the probability that the whole `text` is toxic), `matched_clauses` and `clause_weight` columns.

    Null or empty texts have no matches and get the lowest score. All rows are kept, including duplicates, and empty
    input gives empty output. Existing columns with these names are overwritten.
    """
    transducer = compose(model.grammar)
    parameters = model.parameters()

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        matches, matched_clauses, n_words = extract_match_features(
            texts, transducer, model.learnt_insults
        )
        log_odds, clause_weights, _ = _log_odds(
            parameters, matches, transducer.exponents(), n_words
        )
        return [probability(log_odds), matched_clauses, clause_weights]

    score_udf = text_udf(
        score_batch, "score double, matched_clauses long, clause_weight double"
    )
    scored = docs.withColumn("score", score_udf("text"))
    return scored.withColumns(
        {
            name: scored["score"][name]
            for name in ("score", "matched_clauses", "clause_weight")
        }
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_insults: int = 200_000,
) -> ToxicityModel:
    """Train a model on the `text` of documents whose `doc_id` has a `toxic` label of 0 or 1 in `labels`.

    At most `max_examples` documents are sampled, by a hash of their id. `max_insults` caps the size of the model sent
    to every task; if more stems qualify, those with the least evidence are dropped and a warning is logged.

    Null labels and ids are ignored, documents are deduplicated, and conflicting labels resolve to toxic. Returns the
    default model unless both classes are present.
    """
    transducer = compose(GRAMMAR)
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_documents(
            docs, labels, "toxic", max_examples
        ).withColumnRenamed("label", "toxic")
        examples, metrics = scratch.save_and_measure(sample, toxic_share=F.avg("toxic"))
        if metrics["toxic_share"] in (None, 0, 1):
            return ToxicityModel()
        insults = _learn_insults(examples, max_insults, scratch)

        def featurise(texts: pa.Array) -> list[pa.Array | np.ndarray]:
            matches, _, n_words = extract_match_features(texts, transducer, insults)
            return [to_list_array(matches), n_words]

        features = examples.withColumn(
            "found", text_udf(featurise, "matches array<double>, n_words long")("text")
        )
        rows = features.select("doc_id", "toxic", "found.*").toArrow().sort_by("doc_id")
    matches = lists_to_matrix(rows["matches"].combine_chunks())
    return fit_weights(
        ToxicityModel(insults),
        matches,
        rows["n_words"].to_numpy(),
        rows["toxic"].to_numpy(),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out a quarter of the labels to evaluate accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return score(docs, train(docs, labels.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "matched_clauses",
    )


def tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split texts into lowercase words and the punctuation the grammar uses, in the format of `split_words`.

    Every text ends with an end-of-line token.
    """
    lines = pc.replace_substring(
        pc.binary_join_element_wise(texts, "", "\n"), "\n", " ¶ "
    )
    words, word_indexes, word_offsets = split_words(lines)
    words = pc.replace_substring(pc.utf8_lower(words), "’", "'")
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    non_alpha_words = words.filter(has_non_alpha)
    for pattern, replacement in _TOKENISER_REPLACEMENTS.items():
        non_alpha_words = pc.replace_substring_regex(
            non_alpha_words, pattern, replacement
        )
    tokens, indexes, offsets = split_words(
        pc.replace_with_mask(words, has_non_alpha, non_alpha_words)
    )
    tokens = pc.utf8_trim(tokens, "'")
    is_token = pc.binary_length(tokens).to_numpy()[indexes] > 0
    tokens_by_word = pa.ListArray.from_arrays(
        lengths_to_offsets(is_token)[offsets], indexes[is_token]
    )
    indexes, offsets = lists_to_ragged(tokens_by_word.take(word_indexes))
    return tokens, indexes, offsets[word_offsets]


def extract_match_features(
    texts: pa.Array, transducer: CompiledTransducer, learnt_insults: Mapping[str, float]
) -> list[np.ndarray]:
    """Return a matrix of match counts by text and kind, plus each text's matched clause count and word count.

    A learnt insult counts as a fractional match equal to its weight. An end-of-line token resets the transducer to
    its start state, so all texts are processed as one sequence. Texts with no token that could match are skipped.
    """
    tokens, indexes, offsets = tokenise(texts)
    symbols, token_weights = _look_up_tokens(tokens, learnt_insults)
    n_words = ragged_sums((symbols < OPEN_QUOTE).astype(np.int64)[indexes], offsets)
    may_match = ragged_sums(np.isin(symbols, (INSULT, HARM, MISHAP))[indexes], offsets)
    indexes = indexes[np.repeat(may_match, np.diff(offsets))]
    offsets = lengths_to_offsets(np.diff(offsets) * may_match)

    positions, clause_ends, kinds = transducer.run(symbols[indexes])
    matches = np.zeros((len(texts), len(transducer.kinds)))
    np.add.at(
        matches,
        (np.searchsorted(offsets, positions, side="right") - 1, kinds),
        token_weights[indexes[positions]],
    )
    return [matches, np.diff(np.searchsorted(np.unique(clause_ends), offsets)), n_words]


def fit_weights(
    model: ToxicityModel, matches: np.ndarray, n_words: np.ndarray, labels: np.ndarray
) -> ToxicityModel:
    """Fit the arc weights and coefficients to `extract_match_features` output by penalised maximum likelihood.

    Uses Gauss-Newton with a backtracking line search. The model's current values are both the starting point and the
    centre of the L2 penalty, so a weight with no evidence in the examples stays unchanged.
    """
    exponents = compose(model.grammar).exponents()
    prior = model.parameters()
    penalties = np.repeat(
        [_WEIGHT_PULL, _COEFFICIENT_PULL], [len(PRIOR_WEIGHTS), len(model.coefficients)]
    )

    def loss(parameters: np.ndarray) -> float:
        log_odds, *_ = _log_odds(parameters, matches, exponents, n_words)
        return (
            np.logaddexp(0, log_odds) - labels * log_odds
        ).sum() + penalties @ np.square(parameters - prior) / 2

    best = prior
    for _ in range(100):
        log_odds, _, jacobian = _log_odds(best, matches, exponents, n_words)
        predicted = probability(log_odds)
        gradient = jacobian.T @ (predicted - labels) + penalties * (best - prior)
        step = np.linalg.solve(
            jacobian.T * (predicted * (1 - predicted)) @ jacobian + np.diag(penalties),
            gradient,
        )
        step, loss_threshold = step / max(np.abs(step).max() / 4, 1), loss(best) - 1e-6
        candidates = (best - step / 2**halvings for halvings in range(10))
        accepted = next(
            (candidate for candidate in candidates if loss(candidate) < loss_threshold),
            None,
        )
        if accepted is None:
            break
        best = accepted
    log_weights, coefficients = np.split(best, [len(PRIOR_WEIGHTS)])
    arc_weights = dict(zip(PRIOR_WEIGHTS, np.exp(log_weights).tolist(), strict=True))
    return replace(
        model, arc_weights=arc_weights, coefficients=tuple(coefficients.tolist())
    )


def _log_odds(
    parameters: np.ndarray,
    matches: np.ndarray,
    exponents: np.ndarray,
    n_words: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's log odds of being toxic, its total match weight, and the Jacobian of the log odds.

    Weight per hundred words is a feature alongside total weight, because long texts can match by chance.
    """
    log_weights, (_, weight_coef, density_coef) = np.split(
        parameters, [len(PRIOR_WEIGHTS)]
    )
    weighted = matches * np.exp(exponents @ log_weights)
    weights = weighted.sum(axis=1)
    length_norm = (n_words + 100) / 100
    features = np.column_stack(
        [np.ones(len(weights)), np.log1p(weights), np.log1p(weights / length_norm)]
    )
    weight_gradient = weight_coef / (1 + weights) + density_coef / (
        length_norm + weights
    )
    jacobian = np.hstack([weight_gradient[:, None] * (weighted @ exponents), features])
    return features @ parameters[len(log_weights) :], weights, jacobian


def _distinct_words(texts: pa.Array) -> pa.Array:
    """Return each text's distinct tokens, excluding seed tokens, which already have a grammar symbol."""
    tokens, indexes, offsets = tokenise(texts)
    encoded = tokens.dictionary_encode()
    words = encoded.dictionary
    indexes = encoded.indices.to_numpy()[indexes]
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    is_unknown = _look_up_tokens(words, {})[0] == WORD
    pairs = np.unique(
        (text_ids << 32 | indexes)[is_unknown[indexes]], return_counts=True
    )[0]
    return pa.ListArray.from_arrays(
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
        words.take(pairs % 2**32),
    )


def _learn_insults(
    examples: DataFrame, limit: int, scratch: Scratch
) -> dict[str, float]:
    """Return weights for the words and stems with a high, statistically significant lift in toxic texts."""
    words = text_udf(_distinct_words, "array<string>")("text")
    word_counts, totals = scratch.save_and_measure(
        examples.select("toxic", F.explode(words).alias("word"))
        .groupBy("word")
        .agg(
            F.sum("toxic").alias("in_toxic"),
            F.sum(1 - F.col("toxic")).alias("in_clean"),
        ),
        in_toxic=F.sum("in_toxic"),
        in_clean=F.sum("in_clean"),
        words=F.count("*"),
    )
    if not totals["in_toxic"] or not totals["in_clean"]:
        return {}

    whole_word = F.concat("word", F.lit(_WORD_END))
    stems = F.array_distinct(
        F.array(
            whole_word, *(F.substring(whole_word, 1, length) for length in STEM_LENGTHS)
        )
    )
    stem_count = F.col("in_toxic") + F.col("in_clean")
    total_count = totals["in_toxic"] + totals["in_clean"]
    # Log-likelihood ratio against equal frequency in both classes. Among n stems, chance alone reaches about log(n).
    evidence = sum(
        F.coalesce(
            F.col(column)
            * F.log(F.col(column) / stem_count * total_count / totals[column]),
            F.lit(0),
        )
        for column in ("in_toxic", "in_clean")
    )
    lift = (
        F.col("in_toxic")
        / (F.col("in_clean") + 1)
        * totals["in_clean"]
        / totals["in_toxic"]
    )
    candidates = (
        word_counts.withColumn("stem", F.explode(stems))
        .groupBy("stem")
        .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
        .select("stem", evidence.alias("evidence"), lift.alias("lift"))
        .filter(
            (F.col("lift") >= 10)
            & (F.col("evidence") >= math.log(totals["words"] * len(STEM_LENGTHS)))
        )
        .orderBy(F.desc("evidence"), F.desc(F.length("stem")), "stem")
        .take(limit + 1)
    )
    if len(candidates) > limit:
        log.warning(
            "over %d stems mark toxic texts; those with the least evidence are left out",
            limit,
        )

    # Skip prefixes of higher-ranked stems: they qualify through the longer stem and would also match harmless words.
    insults, covered_prefixes = {}, set()
    for stem, _, stem_lift in candidates[:limit]:
        if stem not in covered_prefixes:
            insults[stem] = stem_lift / (stem_lift + 10)
            covered_prefixes.update(stem[:length] for length in STEM_LENGTHS)
    return insults


def _look_up_tokens(
    tokens: pa.Array, learnt_insults: Mapping[str, float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's grammar symbol and weight, from the seed tokens and the learnt insults."""

    def look_up(
        keys: pa.Array, table: Mapping[str, float], default: float
    ) -> np.ndarray:
        indexes = pc.index_in(keys, pa.array(list(table), pa.string())).fill_null(
            len(table)
        )
        return np.array([*table.values(), default])[indexes.to_numpy()]

    symbols = look_up(tokens, _SEED_TOKEN_SYMBOLS, WORD)
    whole_words = pc.binary_join_element_wise(tokens, "", _WORD_END)
    prefixes = whole_words, *(
        pc.utf8_slice_codeunits(whole_words, 0, length) for length in STEM_LENGTHS
    )
    learnt_weights = np.max(
        [look_up(stems, learnt_insults, 0.0) for stems in prefixes], axis=0
    )
    is_learnt = (symbols == WORD) & (learnt_weights > 0)
    return np.where(is_learnt, INSULT, symbols), np.where(
        is_learnt, learnt_weights, 1.0
    )
