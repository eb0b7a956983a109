"""Detect and redact credentials, using a trigram index to skip most regex evaluations.

Each pattern is compiled to a Boolean query over the trigrams that a match must contain (Cox 2012, "Regular
Expression Matching with a Trigram Index"). The index is partitioned by document, as in a search engine:
each task builds posting lists for its own texts, evaluates the query by set intersection and union, and
runs the pattern on the candidates only. A pattern with no required trigrams scans every text. Text is
never shuffled, and each additional indexed rule adds negligible cost.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from re import _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import strings_to_ragged_bytes, text_udf


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Reports `group` of each leftmost non-overlapping match, if at least `min_length` long.

    With `whole_match`, the span covers the entire match (such as a secret with its key name), while `min_length`
    still applies to `group`. Patterns use Python's `re` syntax in ASCII mode.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identifiable by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z0-9+/=]{16,}+)*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\b(?:gh[opsu]_[A-Za-z0-9]{36,}|github_pat_\w{22,})"),
    SecretRule("slack_token", r"\bxox[abpr]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_(?:live|test)_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[\w-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)authorization: *bearer +([\w.~+/=-]+)", 1, 16),
    SecretRule("url_password", r"://[^\s:/@]+:([^\s/@]+)@", 1, 3),
)
RULES = BASE_RULES + FORMAT_RULES

# The (kind, start, end) of a detected secret.
Span = tuple[str, int, int]
# A query is a trigram, or an "and"/"or" operator with a tuple of subqueries. An empty "and" matches every text.
TrigramQuery = bytes | tuple[str, tuple]
MATCH_ALL: TrigramQuery = ("and", ())
# Stop enumerating the exact strings that a subpattern matches once there are more than this many.
_MAX_EXACT_STRINGS = 32


def scan_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Add a `secrets` column with the `kind`, `start` and `end` of every secret in the full `text`.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by rule order; spans
    of different kinds may overlap. Null or empty text has no spans. All rows are kept, including duplicates,
    and empty input returns no rows. An existing `secrets` column is replaced.
    """
    search = _make_searcher(rules)
    secrets_udf = text_udf(
        lambda texts: search(texts)[1],
        "array<struct<kind: string, start: int, end: int>>",
    )
    return docs.withColumn("secrets", secrets_udf("text"))


def redact(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret that `scan_secrets` finds in `text`; adjacent or overlapping spans share one placeholder.

    Text without secrets, including null, is left unchanged. Adds or replaces a `redacted` column that flags
    the modified rows. All rows are kept, including duplicates.
    """
    search = _make_searcher(rules)

    def redact_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start > cursor or not parts:
                parts += [text[cursor:start], placeholder]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array) -> list[str | None]:
        return [
            redact_spans(text, spans) if spans else None
            for text, spans in zip(*search(texts), strict=True)
        ]

    result = docs.withColumn("redacted", text_udf(redact_batch, "string")("text"))
    return result.withColumns(
        {
            "text": F.coalesce(result["redacted"], "text"),
            "redacted": result["redacted"].isNotNull(),
        }
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts and a digest of the base rule matches.

    An assignment is reported in full, starting at its keyword, whereas `redact` replaces only its value.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    base_rules = tuple(replace(rule, whole_match=True) for rule in BASE_RULES)
    base_kinds = [rule.kind for rule in base_rules]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets,
            lambda secret: F.concat_ws(
                ":", secret["kind"], secret["start"], secret["end"]
            ),
        )
        return F.concat_ws(",", spans)

    return scan_secrets(docs, base_rules + FORMAT_RULES).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def _make_searcher(
    rules: Sequence[SecretRule],
) -> Callable[[pa.Array], tuple[list[str], list[list[Span]]]]:
    """Build a function that scans a batch of texts and returns the texts and the sorted spans of each."""
    compiled_rules = [
        (rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern))
        for rule in rules
    ]
    trigrams = sorted(
        {
            trigram
            for _, _, query in compiled_rules
            for trigram in _collect_trigrams(query)
        }
    )

    def search(texts: pa.Array) -> tuple[list[str], list[list[Span]]]:
        postings = _build_postings(texts, trigrams)
        strings = texts.to_pylist()
        spans_by_row = [[] for _ in strings]
        for rule, pattern, query in compiled_rules:
            span_group = 0 if rule.whole_match else rule.group
            for row in _find_candidate_rows(query, postings, len(strings)):
                spans_by_row[row] += [
                    (rule.kind, *match.span(span_group))
                    for match in pattern.finditer(strings[row])
                    if match.end(rule.group) - match.start(rule.group)
                    >= rule.min_length
                ]
        return strings, [
            sorted(spans, key=lambda span: span[1]) for spans in spans_by_row
        ]

    return search


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, over its ASCII-lowercased UTF-8 bytes."""
    return _analyse_sequence(_parser.parse(pattern, re.ASCII))[1]


def _analyse_sequence(sequence: Sequence) -> tuple[set[bytes] | None, TrigramQuery]:
    """Return the exact strings that a sequence of parsed regex items matches (None if too many) and its query."""
    required, current_strings, is_exact = [], {b""}, True
    for opcode, argument in sequence:
        exact_strings, query = _analyse_item(opcode.name, argument)
        if (
            exact_strings is not None
            and len(current_strings) * len(exact_strings) <= _MAX_EXACT_STRINGS
        ):
            current_strings = {
                prefix + suffix
                for prefix in current_strings
                for suffix in exact_strings
            }
        else:
            required += [_exact_strings_query(current_strings), query]
            current_strings, is_exact = exact_strings or {b""}, False
    return current_strings if is_exact else None, _all_of(
        [*required, _exact_strings_query(current_strings)]
    )


def _analyse_item(opcode: str, argument) -> tuple[set[bytes] | None, TrigramQuery]:
    """Analyse one item for `_analyse_sequence`. Unsupported items fall back to `MATCH_ALL`, which is always safe."""
    match opcode, argument:
        case "LITERAL", code if code < 128:
            return {bytes([code]).lower()}, MATCH_ALL
        case "IN", members if all(
            kind.name == "LITERAL" and code < 128 for kind, code in members
        ):
            return {bytes([code]).lower() for _, code in members}, MATCH_ALL
        case "AT" | "ASSERT" | "ASSERT_NOT", _:
            return {b""}, MATCH_ALL
        case "SUBPATTERN", (*_, subpattern):
            return _analyse_sequence(subpattern)
        case "BRANCH", (_, branches):
            exact_strings, queries = zip(*map(_analyse_sequence, branches), strict=True)
            return (
                None if None in exact_strings else set().union(*exact_strings)
            ), _any_of(queries)
        case "MAX_REPEAT" | "MIN_REPEAT" | "POSSESSIVE_REPEAT", (
            min_count,
            max_count,
            subpattern,
        ):
            exact_strings, query = _analyse_sequence(subpattern)
            if (min_count, max_count) == (0, 1) and exact_strings is not None:
                return exact_strings | {b""}, MATCH_ALL
            return None, query if min_count else MATCH_ALL
    return None, MATCH_ALL


def _exact_strings_query(exact_strings: set[bytes]) -> TrigramQuery:
    return _any_of(
        [
            _all_of([literal[i : i + 3] for i in range(len(literal) - 2)])
            for literal in sorted(exact_strings)
        ]
    )


def _all_of(queries: Sequence[TrigramQuery]) -> TrigramQuery:
    clauses = tuple(dict.fromkeys(query for query in queries if query != MATCH_ALL))
    return clauses[0] if len(clauses) == 1 else ("and", clauses)


def _any_of(queries: Sequence[TrigramQuery]) -> TrigramQuery:
    if MATCH_ALL in queries:
        return MATCH_ALL
    return queries[0] if len(queries) == 1 else ("or", tuple(queries))


def _collect_trigrams(query: TrigramQuery) -> set[bytes]:
    return (
        {query}
        if isinstance(query, bytes)
        else set().union(*map(_collect_trigrams, query[1]))
    )


def _build_postings(
    texts: pa.Array, trigrams: Sequence[bytes]
) -> dict[bytes, set[int]]:
    """Map each trigram to the indices of the rows that contain it, in a single pass over the bytes."""
    data, offsets = strings_to_ragged_bytes(pc.ascii_lower(texts))
    indexed_codes = np.array(
        [int.from_bytes(trigram) for trigram in trigrams], np.int64
    )
    is_indexed_prefix = np.zeros(2**16, bool)
    is_indexed_prefix[indexed_codes >> 8] = True
    bigrams = data[:-2].astype(np.uint16) << 8 | data[1:-1]
    starts = np.flatnonzero(is_indexed_prefix.take(bigrams))
    codes = bigrams[starts].astype(np.int64) << 8 | data[starts + 2]
    is_indexed = np.isin(codes, indexed_codes)
    rows = np.searchsorted(offsets, starts[is_indexed], side="right") - 1

    entries = np.unique(codes[is_indexed] << 32 | rows)
    bounds = np.searchsorted(
        entries, np.column_stack([indexed_codes, indexed_codes + 1]) << 32
    )
    return {
        trigram: set((entries[start:end] & 0xFFFFFFFF).tolist())
        for trigram, (start, end) in zip(trigrams, bounds, strict=True)
    }


def _find_candidate_rows(
    query: TrigramQuery, postings: dict[bytes, set[int]], num_rows: int
) -> set[int]:
    """Return the indices of the rows that satisfy the query."""
    if query == MATCH_ALL:
        return set(range(num_rows))
    if isinstance(query, bytes):
        return postings[query]
    operator, subqueries = query
    combine = set.intersection if operator == "and" else set.union
    return reduce(
        combine,
        (_find_candidate_rows(subquery, postings, num_rows) for subquery in subqueries),
    )
