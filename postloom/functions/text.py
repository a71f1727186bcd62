"""Unicode-aware text expressions for trimming, case conversion, hashtags and mentions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    initcap,
    lit,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
)

from postloom.functions.columns import ColumnOrName, as_column

SPACE = r"\p{IsWhite_Space}"
CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"


def anchor_pattern(pattern: str) -> str:
    """Anchor `pattern` to the entire string. Unlike `$`, this doesn't allow a trailing newline."""
    return rf"\A(?:{pattern})\z"


def full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check whether all of `text` matches the regular expression."""
    return as_column(text).rlike(anchor_pattern(pattern))


def strip(text: ColumnOrName) -> Column:
    """`text` without outer white space of any kind, tabs and no-break spaces included."""
    return regexp_extract(text, rf"(?s)[^{SPACE}](?:.*[^{SPACE}])?", 0)


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def title_case(text: ColumnOrName) -> Column:
    """Capitalise each sequence of cased letters, including after a hyphen or apostrophe."""
    segments = regexp_extract_all(text, lit(f"[{CASED}]+|[^{CASED}]+"), 0)
    return array_join(transform(segments, lambda segment: initcap(segment)), "")


def split_hashtags(hashtags: ColumnOrName = "hashtags") -> Column:
    """Split `hashtags` on commas, trimming whitespace and dropping empty entries."""
    return regexp_extract_all(hashtags, lit(rf"[^,{SPACE}](?:[^,]*[^,{SPACE}])?"), 0)


def has_hashtag(hashtags: ColumnOrName = "hashtags") -> Column:
    """Check whether `hashtags` contains anything other than commas and whitespace."""
    return as_column(hashtags).rlike(f"[^,{SPACE}]")


def extract_mentions(text: ColumnOrName = "text") -> Column:
    """Extract the handles that follow an '@' in `text`, preserving case."""
    return regexp_extract_all(text, lit("@([A-Za-z0-9_]+)"), 1)
