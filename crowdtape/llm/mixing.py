"""Mix corpus sources to target weights using Webster (Sainte-Lague) apportionment of fixed-size word blocks.

1. Convert the weights to a target word count per source, capped by how often a source may be repeated.
2. Treat the mix as a sequence of equal-sized blocks and allocate each to the source with the highest quotient
   `target / (2 * allocated blocks + 1)`. Allocations are never revoked, so splitting the sequence into
   shards gives each shard integer quotas, and every shard has the same proportions as the overall mix.
3. Concatenate each source's documents in a seeded order and split them into blocks. The source's quotas consume
   these blocks sequentially, wrapping around when they run out.

Only IDs and sizes are shuffled, and a source's documents are never collected into a single task.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdtape.operators.partitioning import with_global_row_number
from crowdtape.scratch import Scratch, materialize

# Cumulative sums over a source's seeded order are computed independently in 2 ** 12 hash ranges.
_RANGE_BITS = 12
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix."""

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    """Weights by source (0 if unlisted), or a sequence cycled over the sources in code point order, nulls last."""
    budget: float = 1.0
    """Word count of the mix, as a fraction of the corpus word count."""
    max_repeats: int = 3
    block_words: int = 2048
    min_blocks_per_source: int | None = None
    """If set, shrink blocks until the smallest target spans this many, which keeps its rounding error negligible."""
    shard_words: int = 2**27
    """Words per shard, rounded down to whole blocks."""
    seed: int = 0


# Weights cycle through 5, 2, 1. Every source, however small, ends up within a fraction of a percent of its target.
DEFAULT_MIX_CONFIG = MixConfig(
    weights=(5, 2, 1), budget=1.0, max_repeats=3, min_blocks_per_source=500
)


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix. Positions are word offsets in a source's seeded order, continuing across repeats."""

    documents: DataFrame
    """`doc_id`, `source`, `source_id`, `size`, `source_size`, `target`, the `start` offset and the words `taken`."""
    quotas: DataFrame
    """`shard`, `source_id`, the number of `blocks`, and the offset range [`first_word`, `end_word`) that fills them."""
    repeated_ids: DataFrame
    """The `doc_id` of each document with duplicate rows."""
    seed: int


def plan_mix(docs: DataFrame, config: MixConfig = MixConfig()) -> MixPlan:
    """Compute how many words to sample from each document, using only `doc_id`, `source` and `text`.

    A document's size is its word count. Null or empty texts have size 0 and are never sampled. A null source is
    treated as a separate source. Rows with a null ID are dropped, and the rest are deduplicated on ID, source and size.
    Documents are sampled a whole number of times, except for the one in each source where the last block ends.
    The plan is deterministic for the given rows and config, and empty input gives an empty plan.
    """
    doc_sizes = materialize(
        docs.filter(F.isnotnull("doc_id"))
        .groupBy("doc_id", "source", _size().alias("size"))
        .agg(F.count("*").alias("rows"))
        .withColumn("draw", _seeded_doc_hash(config.seed))
        .withColumn("stretch", F.shiftright("draw", 64 - _RANGE_BITS))
    )
    # Structs with null fields compare equal, so a struct join key is null-safe for the null source.
    doc_sizes = doc_sizes.withColumn("key", F.struct("source", "stretch"))
    hash_ranges = materialize(
        doc_sizes.groupBy("key").agg(F.sum("size").alias("words"))
    )
    targets = compute_source_targets(
        hash_ranges.groupBy("key.source").agg(F.sum("words").alias("source_size")),
        config,
    )
    quotas = materialize(allocate_block_quotas(targets, config))

    max_words = config.max_repeats * F.col("source_size")
    sources = targets.join(
        quotas.groupBy("source_id").agg(F.max("end_word").alias("end_word")),
        "source_id",
        "left",
    )
    sources = sources.withColumn(
        "selected", F.least(F.coalesce("end_word", F.lit(0)), max_words)
    )
    source_window = Window.partitionBy("source_id").orderBy("key.stretch")
    hash_ranges = (
        hash_ranges.join(sources, F.col("key.source").eqNullSafe(F.col("source")))
        .withColumn(
            "stretch_start", F.sum("words").over(source_window) - F.col("words")
        )
        .drop("source")
    )

    hash_range_window = Window.partitionBy("key").orderBy("draw", "doc_id", "size")
    source_size = F.greatest("source_size", F.lit(1))
    last_pass_words = F.col("selected") % source_size
    full_passes = ((F.col("selected") - last_pass_words) / source_size).cast("long")
    documents = (
        doc_sizes.join(hash_ranges, "key")
        .withColumn(
            "start",
            F.col("stretch_start")
            + F.sum("size").over(hash_range_window)
            - F.col("size"),
        )
        .withColumn(
            "in_last_pass",
            F.least("size", F.greatest(last_pass_words - F.col("start"), F.lit(0))),
        )
        .withColumn("taken", full_passes * F.col("size") + F.col("in_last_pass"))
        .select(
            "doc_id",
            "source",
            "source_id",
            "size",
            "source_size",
            "target",
            "start",
            "taken",
        )
    )
    duplicate_ids = doc_sizes.filter(F.col("rows") > 1).select("doc_id")
    return MixPlan(documents, quotas, duplicate_ids, config.seed)


def compute_source_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `source_id` and the `target` word count to a DataFrame of `source` and `source_size`.

    The budget is split across sources by weight. Each target is capped at `max_repeats` times the source's size,
    and the excess is redistributed among the other sources until no target exceeds its cap.
    """
    indexed_sources = with_global_row_number(
        sources, [F.asc_nulls_last("source")], "source_id"
    )
    if isinstance(config.weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in config.weights.items()
        )
        weight = F.coalesce(*cases, F.lit(0.0))
    else:
        weight = F.lit([float(value) for value in config.weights])[
            (F.col("source_id") - 1) % len(config.weights)
        ]
    max_words = (config.max_repeats * F.col("source_size")).cast("double")

    # Water-filling: each iteration raises the words per unit of weight, until no additional source exceeds its cap.
    words_per_weight, num_capped = 0.0, -1
    while True:
        is_capped = words_per_weight * weight > max_words
        stats = indexed_sources.agg(
            F.count_if(is_capped).alias("overflowing"),
            (
                config.budget * F.sum("source_size")
                - F.sum(F.when(is_capped, max_words).otherwise(0))
            ).alias("free_words"),
            F.sum(F.when(~is_capped, weight)).alias("free_weight"),
        ).first()
        if stats.overflowing <= num_capped or not stats.free_weight:
            return indexed_sources.withColumn(
                "target", F.least(words_per_weight * weight, max_words)
            )
        words_per_weight = stats.free_words / stats.free_weight
        num_capped = stats.overflowing


def allocate_block_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Apportion each shard's blocks among the sources, breaking quotient ties by lowest `source_id`.

    Blocks are not allocated sequentially. After h blocks have been allocated to n sources, a source with share p has
    between p * (h - n / 2) and p * (h + n / 2) of them, rounded. Only a few candidate blocks per source therefore
    need ranking at each shard boundary, and all shards can be computed in parallel.
    """
    positive_targets = targets.filter(F.col("target") > 0).select("source_id", "target")
    num_sources, total_target, min_target = positive_targets.agg(
        F.count("*"), F.sum("target"), F.min("target")
    ).first()
    block_words = config.block_words
    if min_target and config.min_blocks_per_source:
        block_words = max(
            1, min(block_words, int(min_target / config.min_blocks_per_source))
        )
    num_blocks = round(round(total_target or 0) / block_words)
    blocks_per_shard = max(1, config.shard_words // block_words)
    last_shard = max(math.ceil(num_blocks / blocks_per_shard) - 1, 0)

    share = F.col("target") / (total_target or 1)
    slack = num_sources / 2 + 1
    candidates = (
        positive_targets.withColumn(
            "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last_shard)))
        )
        .withColumn(
            "dealt", F.least((F.col("shard") + 1) * blocks_per_shard, F.lit(num_blocks))
        )
        .withColumn(
            "certain",
            F.greatest(F.floor(share * (F.col("dealt") - slack) + 0.5), F.lit(0)),
        )
        .withColumn(
            "contested",
            F.col("dealt") - F.sum("certain").over(Window.partitionBy("shard")),
        )
        .withColumn(
            "held",
            F.explode(
                F.sequence("certain", F.floor(share * (F.col("dealt") + slack) + 0.5))
            ),
        )
    )
    quotient_window = Window.partitionBy("shard").orderBy(
        F.desc(F.col("target") / (2 * F.col("held") + 1)), "source_id"
    )
    prev_allocated = F.lag("held", default=0).over(
        Window.partitionBy("source_id").orderBy("shard")
    )
    return (
        candidates.withColumn(
            "wins", F.row_number().over(quotient_window) <= F.col("contested")
        )
        .groupBy("shard", "source_id")
        .agg((F.max("certain") + F.count_if("wins")).alias("held"))
        .select(
            "shard",
            "source_id",
            (F.col("held") - prev_allocated).alias("blocks"),
            (prev_allocated * block_words).alias("first_word"),
            (F.col("held") * block_words).alias("end_word"),
        )
        .filter(F.col("blocks") > 0)
    )


def apply_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return one row per sampled copy of each document in `docs`, adding or replacing the `shard` column.

    Documents are never split: each copy is assigned to the block containing its middle word. Rows are
    deduplicated by ID, and rows with a null ID are dropped.
    """
    # Bin the offsets by the width of the source's largest quota to turn the range join into an equi-join.
    bin_widths = plan.quotas.groupBy("source_id").agg(
        F.max(F.col("end_word") - F.col("first_word")).alias("width")
    )
    bins = F.sequence(
        F.floor(F.col("first_word") / F.col("width")),
        F.floor(F.col("end_word") / F.col("width")),
    )
    quotas = plan.quotas.join(bin_widths, "source_id").withColumn(
        "cell", F.explode(bins)
    )
    midpoint = (
        F.col("repeat") * F.col("source_size")
        + F.col("start")
        + F.floor(F.col("size") / 2)
    )
    copies = (
        plan.documents.filter(F.col("taken") > 0)
        .withColumn(
            "repeat",
            F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1)),
        )
        .join(bin_widths.hint("rebalance"), "source_id")
        .select(
            "doc_id",
            "source_id",
            midpoint.alias("middle"),
            F.floor(midpoint / F.col("width")).alias("cell"),
        )
        .join(quotas, ["source_id", "cell"])
        .filter(
            (F.col("middle") >= F.col("first_word"))
            & (F.col("middle") < F.col("end_word"))
        )
        .select("doc_id", "shard")
    )
    return docs.drop("shard").dropDuplicates(["doc_id"]).join(copies, "doc_id")


def apply_mix_unsharded(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Return the rows of `apply_mix` without shard assignments, which avoids shuffling the texts.

    All documents in a source get the same base number of copies, plus one more up to a cutoff in the seeded order.
    A row's copy count therefore depends only on its ID and those two per-source values. Only duplicates are shuffled.
    """
    size = F.col("size")
    taken = F.col("taken")
    sort_key = F.struct(_seeded_doc_hash(plan.seed).alias("draw"), "doc_id")
    has_extra_copy = taken % size > F.floor(size / 2)
    copies = plan.documents.filter(size > 0).withColumn(
        "copies", F.floor(taken / size) + has_extra_copy.cast("long")
    )
    copy_rules = copies.groupBy(F.struct("source").alias("key")).agg(
        F.min("copies").alias("fewest"),
        F.max(F.struct("copies", sort_key.alias("until"))).alias("most"),
    )
    copy_rules, duplicate_ids = Scratch(docs.sparkSession).save_all(
        copy_rules, plan.repeated_ids.distinct()
    )

    valid_docs = docs.filter(
        F.isnotnull("doc_id") & F.col("text").rlike(_WORD_PATTERN)
    ).select(
        "doc_id",
        F.struct("source").alias("key"),
        _size().alias("size"),
        F.struct("*").alias("row"),
    )
    deduplicated = valid_docs.join(duplicate_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id", "key", "size"]
    )
    num_copies = F.when(
        sort_key <= F.col("most.until"), F.col("most.copies")
    ).otherwise(F.col("fewest"))
    return (
        valid_docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .join(copy_rules, "key")
        .select(F.inline(F.array_repeat("row", num_copies.cast("int"))))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    plan = plan_mix(
        spark.read.parquet(f"{data_dir}/documents.parquet"), DEFAULT_MIX_CONFIG
    )
    return plan.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def _size() -> Column:
    return F.coalesce(F.regexp_count("text", F.lit(_WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def _seeded_doc_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id")
