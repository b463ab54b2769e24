"""Text normalisation and keyword tagging as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markup-like spans: "<" up to the next ">" with no ">" or line break inside.
TAG_PATTERN = r"<[^>\n]*>"
# Runs of anything other than ASCII letters and digits.
NON_ALNUM_PATTERN = r"[^a-zA-Z0-9]+"


def clean_text(text: Column) -> Column:
    """Null to empty; drop tags; non-alphanumeric runs to one space; trim; lowercase."""
    no_tags = F.regexp_replace(F.coalesce(text, F.lit("")), TAG_PATTERN, "")
    spaced = F.regexp_replace(no_tags, NON_ALNUM_PATTERN, " ")
    return F.lower(F.trim(spaced))


def contains_any(text: Column, terms: Sequence[str]) -> Column:
    """True when the lowercased text contains one of the terms; null text gives false."""
    lowered = F.lower(text)
    hit = F.lit(False)
    for term in terms:
        hit = hit | lowered.contains(term)
    return F.coalesce(hit, F.lit(False))


def first_label(text: Column, rules: Sequence[tuple[str, str]], default: str) -> Column:
    """Label of the first ``(substring, label)`` rule the text contains, else ``default``."""
    result = F.lit(default)
    for term, label in reversed(rules):
        result = F.when(text.contains(term), F.lit(label)).otherwise(result)
    return result


# Word characters: Unicode letters, decimal digits and underscore.
WORD_CHAR = r"[\p{L}\p{Nd}_]"


def _word_pattern(term: str) -> str:
    escaped = "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in term)
    return f"(?<!{WORD_CHAR})" + escaped + f"(?!{WORD_CHAR})"


def whole_word_terms(text: Column, terms: Sequence[str]) -> Column:
    """Sorted distinct terms occurring as whole words in the lowercased text.

    Never null: null or empty text gives an empty array.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    found = [F.when(lowered.rlike(_word_pattern(t)), F.lit(t)) for t in sorted(set(terms))]
    return F.array_sort(F.array_compact(F.array(*found)))
