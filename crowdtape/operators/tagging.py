"""Extract ticker symbols from text. A token is a maximal run of ASCII letters, digits and underscores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdtape import settings
from crowdtape.functions.text import matches
from crowdtape.schemas import MAX_SYMBOL_LENGTH

_TOKEN_PATTERN = r"\w+"
_UPPERCASE_TOKEN_PATTERN = r"[A-Z](?<!\w.)[A-Z]*+(?!\w)"
_DOLLAR_TOKEN_PATTERN = r"\$(\w+)"
_CASHTAG_PATTERN = rf"\$([A-Za-z]{{1,{MAX_SYMBOL_LENGTH}}})(?!\w)"


class SymbolTagger:
    """Finds the symbols of `stocks` in text, as exact matches or as case-insensitive cashtags.

    Symbols in `cashtag_only` are also ordinary words, so they only match with a leading dollar sign.
    """

    def __init__(
        self, stocks: DataFrame, cashtag_only: Sequence[str] = settings.CASHTAG_ONLY
    ):
        self._symbols = stocks.select("symbol")
        self._cashtag_only = list(cashtag_only)
        # Symbols are usually all uppercase, in which case about 95% of tokens can be dropped before the join.
        all_uppercase = self._symbols.filter(F.col("symbol").rlike("[^A-Z]")).isEmpty()
        self._plain_token = (
            _UPPERCASE_TOKEN_PATTERN if all_uppercase else _TOKEN_PATTERN
        )

    def tag(self, df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
        """Explode each row into one row per distinct `symbol` mentioned in its text columns."""
        text = F.concat_ws(" ", *text_columns)
        plain_tokens = F.filter(
            matches(text, self._plain_token),
            lambda token: ~token.isin(self._cashtag_only),
        )
        case_variants = F.transform(
            matches(text, _DOLLAR_TOKEN_PATTERN, 1),
            lambda tag: F.array(tag, F.upper(tag)),
        )
        cashtags = F.when(text.contains("$"), F.flatten(case_variants)).otherwise(
            F.array()
        )
        candidates_df = df.withColumn(
            "symbol", F.explode(F.array_union(plain_tokens, cashtags))
        )
        return candidates_df.join(self._symbols, "symbol", "left_semi")

    def links(self, df: DataFrame, text_columns: Sequence[str]) -> DataFrame:
        """Return the distinct (`id`, `symbol`) pairs. Assumes `id` is unique in `df`."""
        return self.tag(df, text_columns).select("id", "symbol")


def find_unlisted_cashtags(
    df: DataFrame, text_column: str, stocks: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return the cashtags not in `stocks` that account for more than 1 / `inverse_support` of all unlisted occurrences.

    Cashtags have low cardinality, so exact counts with map-side aggregation are as cheap as a sketch.
    """
    counts = (
        df.filter(F.col(text_column).contains("$"))
        .select(
            F.explode(matches(F.col(text_column), _CASHTAG_PATTERN, 1)).alias("cashtag")
        )
        .groupBy(F.upper("cashtag").alias("symbol"))
        .agg(F.count("*").alias("occurrences"))
        .join(stocks, "symbol", "left_anti")
    )
    return counts.filter(
        F.col("occurrences") * inverse_support
        > counts.agg(F.sum("occurrences")).scalar()
    )
