"""Identify the language of documents with unigram models over the subword pieces of a public tokenizer.

Each language is a probability distribution over the same fixed vocabulary. A word has many possible
tokenizations, and its probability is the sum over all of them, computed with the forward algorithm on the
word's lattice. The distributions are trained by expectation maximisation (EM) on the same lattices.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    hash_strings,
    ragged_sums,
    map_batches,
    lengths_to_offsets,
    ragged_positions,
    split_words,
    strings_to_ragged_bytes,
    iter_text_slices,
    text_udf,
    translate,
)
from crowdtape.llm.model_files import read_arrays, write_arrays
from crowdtape.llm.sentence_pieces import Vocabulary, load_vocabulary
from crowdtape.scratch import Scratch

log = logging.getLogger(__name__)

UNDETERMINED_LANGUAGE = "und"
# To avoid underflow, probabilities are multiplied over at most this many pieces before being rescaled.
SEGMENT_LENGTH = 32
# Weight of the uniform distribution mixed into every language, so that an unseen piece favours no language.
_UNIFORM_SMOOTHING_WEIGHT = 0.01
# Bytes of words per lattice, chosen so that a lattice fits in the CPU cache.
_LATTICE_BYTES = 2**16
# Approximate number of characters whose edges are held in memory at once, at about 500 bytes per character.
_WINDOW_CHARACTERS = 2**17
# Number of likelihoods cached per task, one for each language and recent word.
_REMEMBERED_LIKELIHOODS = 2**21
# The lattice's normalisation of ASCII characters. Applying it to whole texts first leaves far fewer distinct words.
_ASCII_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class PieceTrie:
    """A trie of vocabulary pieces. Node 0 is the root, and arc i leads to node i + 1."""

    arcs: pd.Index
    """The key of each arc, encoded as `node << 32 | code point`."""
    pieces: np.ndarray
    """The id of the piece that ends at each node, or -1."""
    unknown: int
    """The last piece id, used for out-of-vocabulary characters."""
    longest: int
    """The length of the longest piece, in characters."""

    def matches(
        self, characters: np.ndarray, is_word_start: np.ndarray
    ) -> list[np.ndarray]:
        """Return the start, length and id of every piece in the words, walking the trie from all positions at once."""
        starts = np.arange(len(characters))
        nodes = np.zeros(len(characters), np.int64)
        length = 0
        results = []
        is_boundary = np.append(is_word_start, True)
        while len(starts) or not results:
            nodes = self.arcs.get_indexer(nodes << 32 | characters[starts + length]) + 1
            length += 1
            pieces = self.pieces[nodes]
            if length == 1:
                pieces[pieces < 0] = self.unknown
            matched = np.flatnonzero(pieces >= 0)
            results.append(
                (starts[matched], np.full(len(matched), length), pieces[matched])
            )
            can_extend = (nodes > 0) & ~is_boundary[starts + length]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return [np.concatenate(parts) for parts in zip(*results, strict=True)]


@dataclass(frozen=True)
class LanguageModels:
    """Each language's prior (its fraction of the labelled documents) and piece probabilities."""

    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray
    trie: PieceTrie


class SegmentGraph:
    """The tokenization graph of consecutive segments, with states between characters and an edge per matching piece.

    A checkpoint is a position at which a tokenization can enter a segment. Each checkpoint has its own subgraph,
    which sums the path probabilities to the next checkpoints, starting from 1. `crossings` holds the source and
    target positions of every such transition between checkpoints.
    """

    def __init__(
        self,
        characters: np.ndarray,
        is_word_start: np.ndarray,
        segment_offsets: np.ndarray,
        trie: PieceTrie,
    ):
        base = segment_offsets[0]
        offsets = segment_offsets - segment_offsets[0]
        size = offsets[-1]
        segment_positions = ragged_positions(offsets)
        segment_starts = np.arange(size) - segment_positions
        segment_ends = np.repeat(offsets[1:], np.diff(offsets))
        context = slice(max(base - trie.longest, 0), base + size + trie.longest)
        starts, lengths, pieces = trie.matches(
            characters[context], is_word_start[context]
        )
        starts += context.start - base
        ends = starts + lengths

        is_checkpoint = np.zeros(size + trie.longest, bool)
        is_checkpoint[0] = is_word_start[base]
        is_checkpoint[ends[(starts < 0) & (ends >= 0)]] = True
        in_window = (starts >= 0) & (starts < size)
        starts = starts[in_window]
        ends = ends[in_window]
        pieces = pieces[in_window]
        is_checkpoint[ends[ends >= segment_ends[starts]]] = True
        checkpoints = np.flatnonzero(is_checkpoint[:size])
        checkpoints_before = lengths_to_offsets(is_checkpoint[:size])
        subgraph_ends = (
            segment_ends[checkpoints]
            + trie.longest * ~is_word_start[base + segment_ends[checkpoints]]
        )
        state_offsets = lengths_to_offsets(subgraph_ends - checkpoints + 1)
        shifts = state_offsets[:-1] - checkpoints
        self._entries = state_offsets[:-1]
        self._num_states = state_offsets[-1]

        # An edge belongs to the subgraph of every checkpoint in its segment at or before the edge's start.
        subgraph_counts = checkpoints_before[1:] - checkpoints_before[segment_starts]
        shared_edges = np.flatnonzero(subgraph_counts[starts] > 1)
        extra_copies = subgraph_counts[starts[shared_edges]] - 1
        edges = np.concatenate(
            [np.arange(len(starts)), np.repeat(shared_edges, extra_copies)]
        )
        edge_subgraphs = checkpoints_before[1:][starts[edges]] - 1
        edge_subgraphs[len(starts) :] -= 1 + ragged_positions(
            lengths_to_offsets(extra_copies)
        )
        order, self._layers = _group_edges_by_depth(
            segment_positions.astype(np.uint8)[starts[edges]]
        )
        edges = edges[order]
        edge_shifts = shifts[edge_subgraphs[order]]
        self._tails = starts[edges] + edge_shifts
        self._heads = ends[edges] + edge_shifts
        self._pieces = pieces[edges]

        state_subgraphs = np.repeat(np.arange(len(checkpoints)), np.diff(state_offsets))
        state_positions = np.arange(self._num_states) - shifts[state_subgraphs]
        is_past_segment = state_positions >= segment_ends[checkpoints][state_subgraphs]
        self._exits = np.flatnonzero(
            is_past_segment & (np.bincount(self._heads, minlength=self._num_states) > 0)
        )
        self.crossings = base + np.stack(
            [checkpoints[state_subgraphs[self._exits]], state_positions[self._exits]]
        )

    def log_sums(self, distributions: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log of each transition's total path probability under each distribution."""
        return np.log(
            [
                self._forward(probabilities[self._pieces])[self._exits]
                for probabilities in distributions
            ]
        )

    def expected_counts(
        self, probabilities: np.ndarray, outside_weights: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, scaling the path probabilities of each transition by `outside_weights`."""
        weights = probabilities[self._pieces]
        backward = np.zeros(self._num_states)
        backward[self._exits] = outside_weights
        for layer in reversed(self._layers):
            np.add.at(
                backward,
                self._tails[layer],
                weights[layer] * backward[self._heads[layer]],
            )
        edge_counts = (
            self._forward(weights)[self._tails] * weights * backward[self._heads]
        )
        return np.bincount(self._pieces, edge_counts, len(probabilities))

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        """Return each state's forward probability, summed over all paths from its subgraph's checkpoint."""
        forward = np.zeros(self._num_states)
        forward[self._entries] = 1
        for layer in self._layers:
            np.add.at(
                forward,
                self._heads[layer],
                weights[layer] * forward[self._tails[layer]],
            )
        return forward


class Lattice:
    """All possible tokenizations of a batch of words.

    Words are lowercased, and any character other than a letter or mark is treated as a space. A word without
    letters has no edges and has probability 1 in every language.

    Words are split into segments, and a `SegmentGraph` is built for one window of characters at a time. Only the
    transitions between checkpoints are retained, and they are combined in log space. This covers every tokenization,
    avoids underflow, and needs little more memory than the characters themselves, regardless of word length.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        normalised = _normalise_words(words)
        characters = np.frombuffer(
            strings_to_ragged_bytes(normalised)[0]
            .tobytes()
            .decode()
            .encode("utf-32-le"),
            np.uint32,
        )
        self.lengths = pc.utf8_length(normalised).to_numpy()
        offsets = lengths_to_offsets(self.lengths)
        segment_counts = -(-self.lengths // SEGMENT_LENGTH)
        is_word_start = np.zeros(len(characters) + 1, bool)
        is_word_start[offsets] = True
        depths = ragged_positions(lengths_to_offsets(segment_counts))
        segment_offsets = np.append(
            np.repeat(offsets[:-1], segment_counts) + SEGMENT_LENGTH * depths,
            len(characters),
        )
        split_points = np.searchsorted(
            segment_offsets,
            range(_WINDOW_CHARACTERS, len(characters), _WINDOW_CHARACTERS),
        )
        self._windows = list(pairwise([0, *split_points, len(depths)]))

        @lru_cache(maxsize=1)
        def build_graph(start: int, end: int) -> SegmentGraph:
            return SegmentGraph(
                characters, is_word_start, segment_offsets[start : end + 1], trie
            )

        transitions = [build_graph(*window).crossings for window in self._windows]
        self._passages = build_graph
        self._crossing_offsets = lengths_to_offsets(
            [part.shape[1] for part in transitions]
        )
        sources, targets = np.hstack(transitions)
        checkpoints = sources[np.diff(sources, prepend=-1) > 0]
        self._order, self._layers = _group_edges_by_depth(
            depths[np.searchsorted(segment_offsets, sources, side="right") - 1]
        )
        # Word ends are indexed after all checkpoints so that they don't collide with the next word's start.
        self._tails = np.searchsorted(checkpoints, sources)[self._order]
        self._heads = (
            np.searchsorted(checkpoints, targets)
            + len(checkpoints) * is_word_start[targets]
        )[self._order]
        checkpoints_before = np.searchsorted(checkpoints, offsets)
        self._first_gates, self._last_gates = checkpoints_before[
            :-1
        ], checkpoints_before[1:] + len(checkpoints) * (self.lengths > 0)
        self._num_gates = 2 * len(checkpoints) + 1

    def log_likelihoods(self, *distributions: np.ndarray) -> list[np.ndarray]:
        """Return each word's log likelihood under each distribution, marginalised over all tokenizations."""
        return [
            self._forward(log_transitions)[self._last_gates]
            for log_transitions in self._log_sums(distributions)
        ]

    def expected_counts(
        self, probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count across the words, weighted by `word_counts`."""
        (log_transitions,) = self._log_sums([probabilities])
        log_forward = self._forward(log_transitions)
        log_backward = np.full(self._num_gates, -np.inf)
        log_backward[self._last_gates] = np.where(
            self.lengths > 0,
            np.log(word_counts) - log_forward[self._last_gates],
            -np.inf,
        )
        for layer in reversed(self._layers):
            np.logaddexp.at(
                log_backward,
                self._tails[layer],
                log_transitions[layer] + log_backward[self._heads[layer]],
            )
        outside_weights = np.empty_like(log_transitions)
        outside_weights[self._order] = np.exp(
            log_forward[self._tails] + log_backward[self._heads]
        )
        window_weights = zip(
            self._windows,
            np.split(outside_weights, self._crossing_offsets[1:-1]),
            strict=True,
        )
        return sum(
            self._passages(*window).expected_counts(probabilities, weights)
            for window, weights in window_weights
        )

    def _log_sums(self, distributions: Sequence[np.ndarray]) -> Iterator[np.ndarray]:
        by_window = [
            self._passages(*window).log_sums(distributions) for window in self._windows
        ]
        return (
            np.concatenate(sums)[self._order] for sums in zip(*by_window, strict=True)
        )

    def _forward(self, log_transitions: np.ndarray) -> np.ndarray:
        """Return each checkpoint's log forward probability, summed over all paths from the start of its word."""
        log_forward = np.full(self._num_gates, -np.inf)
        log_forward[self._first_gates] = 0
        for layer in self._layers:
            np.logaddexp.at(
                log_forward,
                self._heads[layer],
                log_transitions[layer] + log_forward[self._tails[layer]],
            )
        return log_forward


class TextScorer:
    """Scores the texts of one task, caching the likelihoods of recent words in a fixed-size hash table."""

    def __init__(self, models: LanguageModels):
        self._models = models

    def __call__(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return the `lang_pred`, `score` and `fit` columns for `identify_languages`."""
        models = self._models
        predictions = np.full(len(texts), len(models.languages))
        scores = np.zeros(len(texts))
        fits = np.zeros(len(texts))
        if models.languages:
            words, indexes, offsets = split_words(
                translate(texts, _ASCII_NORMALISATION_TABLE)
            )
            totals = np.column_stack(
                [
                    ragged_sums(column[indexes], offsets)
                    for column in self._measure(words).T.copy()
                ]
            )
            has_letter = totals[:, -1] > 0
            log_likelihoods, (uniform_baseline, lengths) = (
                totals[has_letter, :-2],
                totals[has_letter, -2:].T,
            )
            log_joint = log_likelihoods + np.log(models.priors)
            predictions[has_letter] = log_joint.argmax(axis=1)
            scores[has_letter] = 1 / np.exp(
                log_joint - log_joint.max(axis=1, keepdims=True)
            ).sum(axis=1)
            fits[has_letter] = (
                log_likelihoods.max(axis=1) - uniform_baseline
            ) / lengths
        return [
            pa.array([*models.languages, UNDETERMINED_LANGUAGE]).take(predictions),
            scores,
            fits,
        ]

    @cached_property
    def _memory(self) -> tuple[np.ndarray, np.ndarray]:
        num_columns = len(self._models.languages) + 2
        num_slots = _REMEMBERED_LIKELIHOODS // num_columns
        return np.zeros(num_slots, np.uint64), np.zeros((num_slots, num_columns))

    def _measure(self, words: pa.Array) -> np.ndarray:
        """Return each word's log likelihood under every language and the uniform distribution, then its length."""
        cached_hashes, cached_stats = self._memory
        hashes = hash_strings(words)
        slots = (hashes % len(cached_stats)).view(np.int64)
        stats = cached_stats[slots]
        misses = np.flatnonzero(cached_hashes[slots] != hashes)
        trie = self._models.trie
        distributions = [*self._models.probabilities, _uniform_distribution(trie)]
        for chunk in iter_text_slices(words.take(misses), _LATTICE_BYTES):
            lattice = Lattice(chunk, trie)
            rows = misses[: len(chunk)]
            misses = misses[len(chunk) :]
            stats[rows] = np.column_stack(
                [*lattice.log_likelihoods(*distributions), lattice.lengths]
            )
            cached_hashes[slots[rows]], cached_stats[slots[rows]] = (
                hashes[rows],
                stats[rows],
            )
        return stats


def build_trie(vocabulary: Vocabulary) -> PieceTrie:
    """Build a trie of a tokenizer's regular pieces, preserving their ids."""
    nodes, arcs = {"": 0}, []
    for piece in vocabulary.pieces:
        for length in range(1, len(piece) + 1):
            if piece[:length] not in nodes:
                arcs.append(nodes[piece[: length - 1]] << 32 | ord(piece[length - 1]))
                nodes[piece[:length]] = len(arcs)
    pieces = np.array([vocabulary.pieces.get(prefix, -1) for prefix in nodes])
    return PieceTrie(
        pd.Index(arcs),
        pieces,
        int(pieces.max()) + 1,
        max(map(len, vocabulary.pieces), default=1),
    )


def save(spark: SparkSession, models: LanguageModels, path: str) -> None:
    """Write the models to a new file. The trie is included, so inference doesn't need the tokenizer."""
    params = {
        "languages": models.languages,
        "priors": models.priors,
        "probabilities": models.probabilities,
    }
    write_arrays(spark, path, **params, **vars(models.trie))


def load(spark: SparkSession, path: str) -> LanguageModels:
    """Load models written by `save`."""
    arrays = read_arrays(spark, path)
    trie = PieceTrie(
        pd.Index(arrays["arcs"]),
        arrays["pieces"],
        int(arrays["unknown"]),
        int(arrays["longest"]),
    )
    return LanguageModels(
        arrays["languages"].tolist(), arrays["priors"], arrays["probabilities"], trie
    )


def train(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    documents_per_language: int = 5000,
    max_languages: int = 500,
    iterations: int = 3,
) -> LanguageModels:
    """Train one model per language from `text` and `lang`, skipping rows where either is null.

    Two limits bound the training data and the size of the model sent to every task. A language with more than
    `documents_per_language` rows is downsampled to about that many by a hash of the text. Rows outside the
    `max_languages` most frequent values of `lang` are treated as unlabelled, and a warning is logged.

    A word is counted once per row, and duplicate rows each count. With no labelled rows, the result has no languages.
    """
    labelled_docs = labelled_docs.select("lang", "text").dropna()
    top_languages = (
        labelled_docs.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(top_languages) > max_languages:
        log.warning(
            "lang has over %d values; %r and all rarer ones are not learnt",
            max_languages,
            top_languages[-1][0],
        )
    counts_by_lang = dict(sorted(top_languages[:max_languages]))
    trie = build_trie(vocabulary)
    doc_counts = np.array(list(counts_by_lang.values()), float)
    probabilities = np.tile(_uniform_distribution(trie), (len(counts_by_lang), 1))
    if not counts_by_lang:
        return LanguageModels([], doc_counts, probabilities, trie)

    lang_index = (
        F.array_position(F.lit(list(counts_by_lang)), F.col("lang")) - 1
    ).cast("int")
    is_sampled = (
        F.pmod(
            F.xxhash64("text"), F.get(F.lit(list(counts_by_lang.values())), lang_index)
        )
        < documents_per_language
    )
    with Scratch(labelled_docs.sparkSession) as scratch:
        word_counts = scratch.save(
            labelled_docs.where(is_sampled)
            .select(
                lang_index.alias("language"),
                F.explode(F.array_distinct(F.split("text", r"\s+"))).alias("word"),
            )
            .groupBy("language", "word")
            .count()
        )
        for _ in range(iterations):
            probabilities = _run_em_step(word_counts, probabilities, trie)
    return LanguageModels(
        list(counts_by_lang), doc_counts / doc_counts.sum(), probabilities, trie
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add the most likely language of the whole `text` (`lang_pred`), its posterior probability (`score`), and `fit`.

    `fit` is the per-character log-likelihood ratio of the best language to a uniform distribution over pieces.
    It is negative for gibberish and unknown scripts, even when `score` is high.

    Texts that are null or have no letters get `und`, 0 and 0, as do all texts if `models` has no languages. Ties go
    to the language that sorts first. All rows are preserved, including duplicates, and empty input gives empty
    output. Existing columns with these names are overwritten.
    """
    predict_udf = text_udf(
        TextScorer(models), "lang_pred string, score double, fit double"
    )
    scored = docs.withColumn("lang_pred", predict_udf("text"))
    return scored.withColumns(
        {name: scored["lang_pred"][name] for name in ("lang_pred", "score", "fit")}
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a third out of training to measure accuracy."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    models = train(docs.where(~F.col("held_out")), load_vocabulary())
    return identify_languages(docs, models).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _normalise_words(words: pa.Array) -> pa.Array:
    """Keep each word's runs of letters and marks, lowercased and prefixed with a space; empty if it has no letters."""
    lowered = pc.utf8_lower(words)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(words))
    non_alpha_words = lowered.filter(has_non_alpha)
    cleaned = pc.utf8_trim(
        pc.replace_substring_regex(non_alpha_words, r"[^\pL\pM]+", " "), " "
    )
    letters = pc.replace_with_mask(
        lowered,
        has_non_alpha,
        pc.if_else(pc.match_substring_regex(non_alpha_words, r"\pL"), cleaned, None),
    )
    return pc.binary_join_element_wise("", letters, " ").fill_null("")


def _uniform_distribution(trie: PieceTrie) -> np.ndarray:
    return np.full(trie.unknown + 1, 1 / (trie.unknown + 1))


def _group_edges_by_depth(depths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the indexes that sort edges by depth, and the slice of the sorted edges for each depth."""
    return np.argsort(depths, kind="stable"), [
        slice(*bounds) for bounds in pairwise(lengths_to_offsets(np.bincount(depths)))
    ]


def _run_em_step(
    word_counts: DataFrame, probabilities: np.ndarray, trie: PieceTrie
) -> np.ndarray:
    """Run one EM iteration. At most one row per language and piece is collected to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, np.ndarray]]:
        piece_counts = np.zeros_like(probabilities)
        for batch in batches:
            for lang_index in batch["language"].unique().to_pylist():
                lang_batch = batch.filter(pc.equal(batch["language"], lang_index))
                counts = lang_batch["count"].to_numpy()
                for words in iter_text_slices(lang_batch["word"], _LATTICE_BYTES):
                    chunk_counts, counts = np.split(counts, [len(words)])
                    piece_counts[lang_index] += Lattice(words, trie).expected_counts(
                        probabilities[lang_index], chunk_counts
                    )
        flat_indexes = np.flatnonzero(piece_counts)
        yield {"cell": flat_indexes, "uses": piece_counts.ravel()[flat_indexes]}

    totals = (
        map_batches(word_counts, compute_expected_counts, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses"))
        .toArrow()
    )
    piece_counts = np.full_like(probabilities, 1e-9)
    piece_counts.ravel()[totals[0].to_numpy()] += totals[1].to_numpy()
    return (1 - _UNIFORM_SMOOTHING_WEIGHT) * piece_counts / piece_counts.sum(
        axis=1, keepdims=True
    ) + _UNIFORM_SMOOTHING_WEIGHT / piece_counts.shape[1]
