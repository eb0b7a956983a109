"""Vocabulary lookups for tokenized text."""

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType

from crowdtape.schemas import STRING

# Vocabularies of up to this many tokens (a few megabytes) are inlined in the query plan as a literal.
MAX_INLINE_TOKENS = 20_000
_TOKENS_PER_BUCKET = 2


class Vocabulary:
    """A lookup table with a unique `token` column; the remaining columns form that token's entry.

    Scorer vocabularies are usually small enough to inline, which makes the lookup a projection with no
    shuffle, regardless of input size. A vocabulary larger than `max_inline_tokens` falls back to a join,
    which stores each row's entries in the intermediate column `entries_column`.
    """

    def __init__(
        self,
        df: DataFrame,
        entries_column: str,
        max_inline_tokens: int = MAX_INLINE_TOKENS,
    ):
        entry_fields = [name for name in df.columns if name != "token"]
        self._entries = df.select("token", F.struct(*entry_fields).alias("entry"))
        head_rows = self._entries.take(max_inline_tokens + 1)
        self.column = entries_column
        self.is_inline = len(head_rows) <= max_inline_tokens
        if self.is_inline:
            # Spark map lookups are linear scans, so hash the tokens into many small buckets.
            self._num_buckets = len(head_rows) // _TOKENS_PER_BUCKET + 1
            buckets = [{} for _ in range(self._num_buckets)]
            for token, entry in head_rows:
                buckets[zlib.crc32(token.encode()) % self._num_buckets][
                    token
                ] = entry.asDict()
            bucket_type = MapType(STRING, self._entries.schema["entry"].dataType)
            self._buckets = F.from_json(
                F.lit(json.dumps(buckets)), ArrayType(bucket_type)
            )

    def look_up(self, df: DataFrame, key_column: str, tokens: Column) -> DataFrame:
        """Return the key and token entries of each row that has tokens. `key_column` must be unique.

        Only keys and tokens are shuffled. Adaptive query execution handles join skew from frequent tokens.
        """
        return (
            df.select(key_column, F.posexplode(tokens).alias("place", "token"))
            .join(self._entries, "token", "left")
            .groupBy(key_column)
            .agg(
                F.sort_array(F.collect_list(F.struct("place", "entry")))["entry"].alias(
                    self.column
                )
            )
        )

    def prepare(self, df: DataFrame, tokens: Column) -> DataFrame:
        """Prepare `df` for `entries(tokens)`, joining entries on a hash of the tokens unless inlined or present."""
        if self.is_inline or self.column in df.columns:
            return df
        keyed_df = df.withColumn("_digest", F.sha2(F.to_json(tokens), 256))
        distinct_df = keyed_df.select("_digest", tokens.alias("tokens")).distinct()
        return keyed_df.join(
            self.look_up(distinct_df, "_digest", F.col("tokens")).hint("rebalance"),
            "_digest",
            "left",
        )

    def entries(self, tokens: Column) -> Column:
        """Map each element of the `tokens` array to its entry, or to null if it is out of vocabulary."""
        if not self.is_inline:
            return F.coalesce(self.column, F.when(tokens.isNotNull(), F.array()))

        def get_entry(token: Column) -> Column:
            return self._buckets[F.crc32(token.cast("binary")) % self._num_buckets][
                token
            ]

        return F.transform(tokens, get_entry)

    def entry(self, token: Column, index: Column) -> Column:
        """Return the entry for `token` at `index` of the prepared tokens. Use when only a few entries are needed."""
        return (
            self.entries(F.array(token))[0]
            if self.is_inline
            else F.get(self.column, index)
        )
