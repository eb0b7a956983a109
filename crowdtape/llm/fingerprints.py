"""SimHash document fingerprints and neighbour search within a Hamming radius.

The fingerprint follows Charikar (2002); the search uses the permuted block tables of Manku, Jain and
Das Sarma (2007). Both use only built-in Spark functions.
"""

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdtape.operators.graphs import connected_components
from crowdtape.scratch import Scratch, materialize

FINGERPRINT_BITS = 64
MAX_TERM_WEIGHT = 16
# Each bucket of a block table is split into lists of about this many fingerprints, regardless of skew.
NEIGHBOUR_LIST_SIZE = 512


def simhash(docs_df: DataFrame) -> DataFrame:
    """Return `doc_id` and the 64-bit SimHash `fingerprint` of the full `text`; other columns are ignored.

    The terms are a text's distinct lowercased words. Each term is weighted by its length, capped at
    `MAX_TERM_WEIGHT`: long words tend to be rare, and unlike document frequency this weight keeps a
    fingerprint valid when the corpus changes. Each bit is a weighted majority vote over the term hashes.
    A tie clears the bit, so a null or empty text gets 0. Duplicate rows collapse into one without affecting
    the fingerprint. Different texts produce separate rows, even if their ids are equal or null.
    """
    texts_df = docs_df.select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    ).withColumn("version", F.xxhash64("text"))
    terms_df = texts_df.withColumn(
        "term", F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+")))
    ).withColumns(
        {
            "hash": F.xxhash64("term"),
            "weight": F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT)),
        }
    )

    # The counters for bits b and b + 32 are packed into the two halves of one sum. A document's terms are
    # adjacent, so map-side aggregation reduces them to one row per document before the shuffle.
    half_width = FINGERPRINT_BITS // 2
    bit_pairs = [
        F.shiftrightunsigned("hash", bit).bitwiseAND(2**half_width + 1)
        for bit in range(half_width)
    ]
    weight_sums_df = terms_df.groupBy("doc_id", "version").agg(
        F.sum("weight").alias("total"),
        F.array(*(F.sum(pair * F.col("weight")) for pair in bit_pairs)).alias("sums"),
    )
    set_bit_weights = F.concat(
        F.transform("sums", lambda packed: packed.bitwiseAND(2**half_width - 1)),
        F.transform("sums", lambda packed: F.shiftrightunsigned(packed, half_width)),
    )
    fingerprint = F.aggregate(
        F.reverse(set_bit_weights),
        F.lit(0).cast("long"),
        lambda acc, weight: F.shiftleft(acc, 1).bitwiseOR(
            (weight > F.col("total") - weight).cast("long")
        ),
    )
    return weight_sums_df.select("doc_id", fingerprint.alias("fingerprint"))


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits in two fingerprints: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - F.bit_count(left.bitwiseXOR(right)) / FINGERPRINT_BITS


def block_masks(radius: int, num_fingerprints: int) -> list[int]:
    """Return one bitmask per permuted table, selecting the fingerprint bits that form its key.

    With `radius + k` blocks, two fingerprints within the radius match on at least k whole blocks, so one table per
    combination of k blocks finds every pair. k only trades table count against bucket size: it is increased until
    there are about as many possible keys as fingerprints.
    """
    if not 0 <= radius <= FINGERPRINT_BITS // 4:
        raise ValueError(f"the radius must lie between 0 and {FINGERPRINT_BITS // 4}")
    key_bits = math.log2(max(num_fingerprints, 2))
    num_key_blocks = next(
        k
        for k in range(1, FINGERPRINT_BITS)
        if FINGERPRINT_BITS * k / (radius + k) >= key_bits
    )
    num_blocks = radius + num_key_blocks
    blocks = [
        2 ** (FINGERPRINT_BITS * (i + 1) // num_blocks)
        - 2 ** (FINGERPRINT_BITS * i // num_blocks)
        for i in range(num_blocks)
    ]
    return [
        int.from_bytes(sum(key_blocks).to_bytes(8), signed=True)
        for key_blocks in combinations(blocks, num_key_blocks)
    ]


def find_neighbours_within_radius(
    entries_df: DataFrame,
    scratch: Scratch,
    radius: int = 3,
    list_size: int = NEIGHBOUR_LIST_SIZE,
) -> DataFrame:
    """Return each row as `entry`, with a list `near` of the other rows within the Hamming radius.

    The input must be materialised and unique on `fingerprint`. An entry may appear in several output rows, whose
    lists together contain each neighbour exactly once. Entries without neighbours are omitted. Hot buckets are
    salted into several lists so that different tasks can search them.
    """
    masks = block_masks(radius, entries_df.count())
    keys = F.array(*(F.col("fingerprint").bitwiseAND(mask) for mask in masks))
    keyed_df = entries_df.select(
        F.struct(*entries_df.columns).alias("entry"),
        F.posexplode(keys).alias("table", "key"),
    )
    bucket_sizes_df = (
        keyed_df.groupBy("table", "key").count().filter(F.col("count") > 1)
    )
    candidates_df = scratch.save(
        keyed_df.join(bucket_sizes_df.hint("rebalance"), ["table", "key"]).withColumn(
            "lists", F.ceil(F.col("count") / list_size)
        )
    )

    entry_fingerprint = F.col("entry.fingerprint")
    salted_lists_df = candidates_df.groupBy(
        "table",
        "key",
        F.pmod(F.xxhash64(entry_fingerprint), F.col("lists")).alias("list"),
    ).agg(F.collect_list("entry").alias("others"))
    probes_df = candidates_df.withColumn(
        "list", F.explode(F.sequence(F.lit(0), F.col("lists") - 1))
    )

    def is_neighbour_in_first_matching_table(other: Column) -> Column:
        differing_bits = entry_fingerprint.bitwiseXOR(other["fingerprint"])
        first_table = F.coalesce(
            *(
                F.when(differing_bits.bitwiseAND(mask) == 0, table)
                for table, mask in enumerate(masks)
            )
        )
        return F.bit_count(differing_bits).between(1, radius) & (
            first_table == F.col("table")
        )

    # Explode an array of at most one list to drop empty results; a row filter would evaluate the search twice.
    neighbour_lists = F.filter(
        F.array(F.filter("others", is_neighbour_in_first_matching_table)),
        lambda matches: F.size(matches) > 0,
    )
    return probes_df.join(salted_lists_df, ["table", "key", "list"]).select(
        "entry", F.explode(neighbour_lists).alias("near")
    )


def count_neighbours(
    fingerprints_df: DataFrame, radius: int = 3, list_size: int = NEIGHBOUR_LIST_SIZE
) -> DataFrame:
    """Add `n_near`, the number of other rows within the Hamming radius, to a materialised `simhash` result.

    Ids are only passed through, so null ids and duplicate rows count like any other row. All texts without words are
    neighbours of each other. Other columns are ignored; empty input gives an empty result.
    """
    scratch = Scratch(fingerprints_df.sparkSession)
    distinct_df = scratch.save(
        fingerprints_df.groupBy("fingerprint").agg(F.count("*").alias("copies"))
    )
    neighbour_copies = F.aggregate(
        "near", F.lit(0).cast("long"), lambda acc, neighbour: acc + neighbour["copies"]
    )
    counts_df = (
        find_neighbours_within_radius(distinct_df, scratch, radius, list_size)
        .select("entry.fingerprint", neighbour_copies.alias("copies"))
        .unionByName(distinct_df)
        .groupBy("fingerprint")
        .agg((F.sum("copies") - 1).alias("n_near"))
    )
    return fingerprints_df.select("doc_id", "fingerprint").join(
        counts_df.hint("rebalance"), "fingerprint"
    )


def near_duplicate_classes(
    fingerprints_df: DataFrame, radius: int = 3, list_size: int = NEIGHBOUR_LIST_SIZE
) -> DataFrame:
    """Add `class_id`, the smallest id in each row's connected component, to a materialised `simhash` result.

    Rows within the Hamming radius are connected, but the pairs are never materialised. Each iteration merges every
    class with its lowest-id adjacent class, which at least halves the number of classes that still have a neighbour.

    Rows with a null id are dropped, and duplicate rows are preserved. All texts without words form one class. Other
    columns are ignored; empty input gives an empty result.
    """
    fingerprints_df = fingerprints_df.filter(F.isnotnull("doc_id"))
    with Scratch(fingerprints_df.sparkSession) as scratch:
        classes_df = scratch.save(
            fingerprints_df.groupBy("fingerprint").agg(
                F.min("doc_id").alias("class_id")
            )
        )
        while True:
            entry_class_id = F.col("entry.class_id")
            edges_df, metrics = scratch.save_and_measure(
                find_neighbours_within_radius(classes_df, scratch, radius, list_size)
                .groupBy(entry_class_id.alias("source"))
                .agg(
                    F.min(
                        F.array_min(F.array_remove("near.class_id", entry_class_id))
                    ).alias("target")
                )
                .filter(F.col("target").isNotNull()),
                edges=F.count("*"),
            )
            if not metrics["edges"]:
                docs_df = fingerprints_df.select("doc_id", "fingerprint")
                return materialize(
                    docs_df.join(classes_df.hint("rebalance"), "fingerprint")
                )
            merged_df = classes_df.join(
                connected_components(edges_df),
                F.col("class_id") == F.col("node"),
                "left",
            )
            classes_df = scratch.save(
                merged_df.select(
                    "fingerprint", F.coalesce("component", "class_id").alias("class_id")
                )
            )
