"""Column expressions for text: link masking, tokenization, and sentiment labelling from three class scores."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a space-delimited token that starts with "http". Other whitespace characters are not delimiters.
_LINK_PATTERN = r"http(?<![^ ]http)[^ ]*"

# Matches a whitespace-delimited token, excluding leading and trailing ASCII punctuation.
_WORD_PATTERN = (
    r"[^\p{IsWhite_Space}\p{Punct}]\P{IsWhite_Space}*[^\p{IsWhite_Space}\p{Punct}]"
)

# The only non-ASCII characters that produce ASCII letters when lowercased.
_CHARS_WITH_ASCII_LOWERCASE = "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"

LABEL_SCORES = {"negative": -1.0, "neutral": 0.0, "positive": 1.0}
LABELS = tuple(LABEL_SCORES)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Extract all matches of a regular expression, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), group)


def mask_links(text: Column) -> Column:
    """Replace every link with "http" to match the classifier's training data."""
    return F.when(
        text.contains("http"), F.regexp_replace(text, _LINK_PATTERN, "http")
    ).otherwise(text)


def count_links(text: Column) -> Column:
    """Count the links that `mask_links` would replace."""
    return F.regexp_count(text, F.lit(_LINK_PATTERN))


def words(text: Column) -> Column:
    """Split on whitespace, strip outer punctuation and keep tokens of two or more characters, preserving case."""
    return matches(text, _WORD_PATTERN)


def lowercase_tokens(tokens: Column) -> Column:
    """Lowercase each string in an array."""
    return F.transform(tokens, lambda token: F.lower(token))


def alphanumeric_tokens(text: Column) -> Column:
    """Extract runs of ASCII letters and digits as lowercase tokens."""
    for char in _CHARS_WITH_ASCII_LOWERCASE:
        text = F.replace(text, F.lit(char), F.lit(" "))
    return matches(F.lower(text), r"\p{Alnum}++")


def is_all_caps(word: Column) -> Column:
    """Check whether a word has at least one uppercase letter and no lowercase letters."""
    return (word == F.upper(word)) & (word != F.lower(word))


def extract_after_prefix(value: Column, prefix: str) -> Column:
    """Return the substring after `prefix`, or null if the value doesn't start with it."""
    return F.when(value.startswith(prefix), F.substr(value, F.lit(len(prefix) + 1)))


def is_valid(*label_columns: str) -> Column:
    """Check whether every column holds one of `LABELS`. Null labels evaluate to null, so filters drop those rows."""
    return reduce(and_, (F.col(name).isin(*LABELS) for name in label_columns))


def is_complete(label_columns: Sequence[str]) -> Column:
    """Check whether a post or comment has the author, timestamp and valid labels that the analyses require."""
    return F.isnotnull("author") & F.isnotnull("created_at") & is_valid(*label_columns)


def label_score(label_column: str) -> Column:
    """Map negative, neutral and positive to -1, 0 and 1, and any other value to null."""
    label = F.col(label_column)
    return F.coalesce(
        *(F.when(label == name, score) for name, score in LABEL_SCORES.items())
    )


def argmax_label(neg: Column, neu: Column, pos: Column) -> Column:
    """Return the label with the strictly highest score, neutral on a tie, or null if any score is null."""
    return (
        F.when((neg > neu) & (neg > pos), "negative")
        .when((pos > neu) & (pos > neg), "positive")
        .when((neg + neu + pos).isNotNull(), "neutral")
    )


def softmax(*logits: Column) -> list[Column]:
    """Convert logits to class probabilities. Subtracting the maximum logit prevents overflow on long texts."""
    max_logit = F.greatest(*logits)
    weights = [F.exp(logit - max_logit) for logit in logits]
    total = sum(weights[1:], weights[0])
    return [weight / total for weight in weights]
