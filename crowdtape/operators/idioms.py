"""The full lexicon scorer, with support for emoticons, idioms and special phrases."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.functions.arrays import let
from crowdtape.functions.text import is_all_caps, lowercase_tokens, matches
from crowdtape.operators.lexicon import (
    BOOSTER_INCREMENT,
    CAPS_EMPHASIS,
    DISTANCE_DECAY,
    NEGATION_FACTOR,
    LexiconScorer,
    TokenizedText,
)
from crowdtape.operators.vocabulary import MAX_INLINE_TOKENS, Vocabulary

# Phrases from the published VADER rules: idioms with their valence, and two-word dampeners.
IDIOMS = {
    "the shit": 3.0,
    "the bomb": 3.0,
    "bad ass": 1.5,
    "yeah right": -2.0,
    "cut the mustard": 2.0,
    "kiss of death": -1.5,
    "hand to mouth": -2.0,
}
DAMPENING_PHRASES = ("just enough", "kind of", "sort of")
# "never so good" and "never this good" intensify rather than negate. These are the multipliers at distances 2 and 3.
NEVER_SO_NEAR, NEVER_SO_FAR = 1.5, 1.25

# Candidate phrase spans as (first, last) offsets from the scored word, in order of precedence.
_IDIOM_SPANS = ((0, 2), (0, 1), (-1, 0), (-2, 0), (-2, -1), (-3, -1), (-3, -2))
_DAMPENER_SPANS = ((-2, -1), (-3, -2))
# Searching for each scored word's first occurrence is quadratic, so texts with more words than this are sorted instead.
_MAX_SEARCHED_WORDS = 512


class IdiomScorer(LexiconScorer):
    """A lexicon scorer with extended rules and a table of `phrase`, `kind` (emoticon, idiom or hedge) and `valence`.

    - Emoticons match case-insensitively, keep their punctuation and take their valence from the phrase table.
    - Only a word without its own valence can modify a later word. All caps also strengthens boosters and dampeners.
    - "never so good" intensifies, and "least" negates unless it follows "at" or "very".
    - If the word three positions back can be a modifier, an idiom containing or just before the scored word replaces
      its valence, and a preceding hedge adds to it. These phrases must match exactly, including case.
    - A repeated word is scored in the context of its first occurrence.

    If no phrase table is given, the published VADER phrases and the lexicon's own emoticons are used.
    """

    def __init__(
        self,
        lexicon: DataFrame,
        phrases: DataFrame | None = None,
        max_inline_tokens: int = MAX_INLINE_TOKENS,
    ):
        phrases = (
            _build_default_phrases(lexicon) if phrases is None else phrases
        ).withColumnRenamed("phrase", "token")
        emoticons = phrases.filter(F.col("kind") == "emoticon")
        super().__init__(
            lexicon.join(emoticons, "token", "left_anti").unionByName(emoticons),
            max_inline_tokens,
        )
        valence_columns = [
            F.when(F.col("kind") == kind, F.col("valence")).alias(kind)
            for kind in ("idiom", "hedge")
        ]
        self._phrases = Vocabulary(
            phrases.select("token", *valence_columns),
            "_phrase_entries",
            max_inline_tokens,
        )
        self._emoticons = Vocabulary(
            emoticons.select("token", "kind"), "_emoticon_entries", max_inline_tokens
        )

    def lookups(self, text: Column) -> dict[Vocabulary, Column]:
        return (
            self._word_lookups(text)
            if self._emoticons.is_inline
            else {self._emoticons: lowercase_tokens(_pieces(text))}
        )

    def _word_lookups(self, text: Column) -> dict[Vocabulary, Column]:
        """Return the lookups that depend on which raw tokens are emoticons."""
        return super().lookups(text) | {
            self._phrases: let(self._split(text), _phrases_of)
        }

    def _prepare(self, rows: DataFrame, text: Column) -> DataFrame:
        rows = self._emoticons.prepare(rows, lowercase_tokens(_pieces(text)))
        for vocabulary, tokens in self._word_lookups(text).items():
            rows = vocabulary.prepare(rows, tokens)
        return rows

    def _split(self, text: Column) -> Column:
        def normalize_token(piece: Column, index: Column) -> Column:
            emoticon = self._emoticons.entry(F.lower(piece), index)
            return F.when(
                _has_outer_punctuation(piece) & emoticon.isNull(),
                _strip_punctuation(piece),
            ).otherwise(piece)

        return F.filter(
            F.transform(_pieces(text), normalize_token),
            lambda token: F.length(token) >= 2,
        )

    def _facts(self, text: Column, written: Column) -> list[Column]:
        first_indices = F.when(
            F.size(written) > _MAX_SEARCHED_WORDS, _first_places(written)
        )
        return [*super()._facts(text, written), first_indices.alias("first_places")]

    def _in_context(
        self, tokenized: TokenizedText, index: Column, valence: Column
    ) -> Column:
        searched_index = (
            F.array_position(tokenized.written, tokenized.written[index]).cast("int")
            - 1
        )
        first_index = F.coalesce(tokenized.facts["first_places"][index], searched_index)
        adjusted_valence = let(
            first_index,
            lambda first: _WordContext(tokenized, first, self._phrases).valence(),
        )
        return F.when(valence != 0, adjusted_valence).otherwise(0.0)


def _build_default_phrases(lexicon: DataFrame) -> DataFrame:
    rows = [(phrase, "idiom", valence) for phrase, valence in IDIOMS.items()]
    rows += [(phrase, "hedge", -BOOSTER_INCREMENT) for phrase in DAMPENING_PHRASES]
    builtin_phrases = lexicon.sparkSession.range(1).select(
        F.inline(F.array(*(F.struct(*map(F.lit, row)) for row in rows)))
    )
    emoticons = lexicon.filter(
        (F.col("token") != _strip_punctuation(F.col("token"))) & F.isnotnull("valence")
    )
    return builtin_phrases.union(
        emoticons.select("token", F.lit("emoticon"), "valence")
    ).toDF("phrase", "kind", "valence")


def _pieces(text: Column) -> Column:
    """Split the text on whitespace, keeping raw tokens of at least two characters."""
    return matches(text, r"\P{IsWhite_Space}{2,}+")


def _has_outer_punctuation(piece: Column) -> Column:
    punctuation = F.lit(string.punctuation)
    return punctuation.contains(F.substring(piece, 1, 1)) | punctuation.contains(
        F.substring(piece, -1, 1)
    )


def _strip_punctuation(piece: Column) -> Column:
    return F.btrim(piece, F.lit(string.punctuation))


def _phrases_of(words: Column) -> Column:
    """Return the bigram and trigram starting at each word, in order; null where one runs past the end of the text."""

    def build_ngrams(word: Column, index: Column) -> Column:
        bigram = F.concat(word, F.lit(" "), F.get(words, index + 1))
        return F.array(bigram, F.concat(bigram, F.lit(" "), F.get(words, index + 2)))

    return F.flatten(F.transform(words, build_ngrams))


def _first_places(words: Column) -> Column:
    """Return the index of each word's first occurrence. Sorting groups equal words into runs in O(n log n)."""

    def find_first_indices(sorted_words: Column) -> Column:
        def expand_runs(boundaries: Column) -> Column:
            starts = F.slice(boundaries, 1, F.size(boundaries) - 1)
            ends = F.slice(boundaries, 2, F.size(boundaries))
            runs = F.zip_with(
                starts,
                ends,
                lambda start, end: F.array_repeat(
                    sorted_words[start]["place"], end - start
                ),
            )
            index_pairs = F.zip_with(
                sorted_words,
                F.flatten(runs),
                lambda word, first: F.struct(
                    word["place"].alias("own"), first.alias("first")
                ),
            )
            return F.sort_array(index_pairs)["first"]

        def mark_run_start(word: Column, index: Column) -> Column:
            return F.when(
                ~word["word"].eqNullSafe(F.get(sorted_words, index - 1)["word"]), index
            )

        starts = F.array_compact(F.transform(sorted_words, mark_run_start))
        return let(F.concat(starts, F.array(F.size(sorted_words))), expand_runs)

    indexed_words = F.transform(
        words, lambda word, index: F.struct(word.alias("word"), index.alias("place"))
    )
    return let(F.sort_array(indexed_words), find_first_indices)


class _WordContext:
    """Column expressions for the lexicon word at `index` and its context window, addressed by offset."""

    def __init__(self, tokenized: TokenizedText, index: Column, phrases: Vocabulary):
        self._place = index
        self._facts = tokenized.facts
        self._phrases = phrases
        self._written, self._lowered, self._entry = (
            {offset: F.get(array, index + offset) for offset in range(-3, 3)}
            for array in (tokenized.written, tokenized.lowered, tokenized.entries)
        )

    def valence(self) -> Column:
        """Return the word's valence, adjusted for capitalization, the three preceding words and phrases."""
        base_valence = self._entry[0]["valence"]
        valence = base_valence + F.signum(base_valence) * self._caps_emphasis(0)
        for distance, decay in enumerate(DISTANCE_DECAY, start=1):
            valence = self._modified(valence, distance, decay)
        is_negated_by_least = self._is(-1, "least") & ~self._is(-2, "at", "very")
        return let(valence, self._with_phrases) * F.when(
            is_negated_by_least, NEGATION_FACTOR
        ).otherwise(1.0)

    def _is(self, offset: int, *words: str) -> Column:
        return F.coalesce(self._lowered[offset], F.lit("")).isin(*words)

    def _phrase(self, first: int, last: int) -> Column:
        """Look up the phrase spanning offsets `first` to `last`. The index follows the layout of `_phrases_of`."""
        suffix_parts = (
            part
            for offset in range(first + 1, last + 1)
            for part in (F.lit(" "), self._written[offset])
        )
        phrase = F.concat(self._written[first], *suffix_parts)
        return self._phrases.entry(
            phrase, 2 * (self._place + first) + (last - first - 1)
        )

    def _caps_emphasis(self, offset: int) -> Column:
        return F.when(
            self._facts["caps_stand_out"] & is_all_caps(self._written[offset]),
            CAPS_EMPHASIS,
        ).otherwise(0.0)

    def _may_modify(self, distance: int) -> Column:
        """Check that the word `distance` positions back exists and has no valence, so it can be a modifier."""
        return (self._place >= distance) & self._entry[-distance]["valence"].isNull()

    def _modified(self, valence: Column, distance: int, decay: float) -> Column:
        modifier = self._entry[-distance]
        boost = F.zeroifnull(
            modifier["boost"]
            + F.signum(modifier["boost"]) * self._caps_emphasis(-distance)
        )
        factor = F.when(modifier["negates"], NEGATION_FACTOR).otherwise(1.0)
        is_never_so = (self._written[-distance] == "never") & self._written[
            1 - distance
        ].isin("so", "this")
        if distance == 2:
            factor = F.when(is_never_so, NEVER_SO_NEAR).otherwise(factor)
        if distance == 3:
            factor = F.when(
                is_never_so | self._written[-1].isin("so", "this"), NEVER_SO_FAR
            ).otherwise(factor)

        def apply_modifier(v: Column) -> Column:
            boosted = v + F.signum(v) * boost * decay
            return F.when(self._may_modify(distance), boosted * factor).otherwise(v)

        return let(valence, apply_modifier)

    def _with_phrases(self, valence: Column) -> Column:
        idiom_valence = F.coalesce(
            *(self._phrase(*span)["idiom"] for span in _IDIOM_SPANS), valence
        )
        hedge_valence = F.coalesce(
            *(self._phrase(*span)["hedge"] for span in _DAMPENER_SPANS), F.lit(0.0)
        )
        return F.when(self._may_modify(3), idiom_valence + hedge_valence).otherwise(
            valence
        )
