"""Licence detection by sentence matching (German, Manabe and Inoue, ASE 2010).

Each text is split into sentences. Licence-related sentences are normalised and mapped to the
identifiers of known licence sentences, and ordered rules then map identifier sequences to licences.
Everything uses row-level built-in functions, so there are no shuffles or Python UDFs.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    concat,
    exists,
    flatten,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    trim,
    when,
)

from trackcast.llm.frames import sanitize_text
from trackcast.llm.license_rules import (
    CATEGORIES,
    CUE_PHRASES,
    CUES,
    RULES,
    SENTENCES,
    LicenseRule,
    SentencePattern,
)

# Placeholder identifiers for unrelated sentences and for unrecognised licence-related sentences.
OTHER, UNKNOWN = "OTHER", "UNKNOWN"

# End punctuation followed by whitespace (except after "v" or a clause number), or a line with no
# letters or digits.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)(?<!\n[\W_]{0,8}\d\.)\s+|\n[^\p{L}\p{N}\n]{0,200}\n"

# (pattern, replacement) pairs, applied in order to a lowercased sentence.
_NORMALISATION_RULES = (
    (r"licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<=gpl)v?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"[^\p{L}\p{N}.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r"\b(?:version|ver|v) *(?=\d)", ""),
    (r" +", " "),
)


def scan_licenses(
    docs: DataFrame,
    patterns: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
    cues: Sequence[str] = CUES,
    text_col: str = "text",
    cue_phrases: Sequence[str] = CUE_PHRASES,
) -> DataFrame:
    """Add each document's ``licenses``, their strictest ``license_category``, and the evidence.

    Licences are deduplicated and listed in order of appearance. ``license_sentences`` holds every
    licence-related sentence with its ``identifiers``. "All rights reserved" immediately before a
    licence is treated as part of that licence's notice.

    Texts without a licence, including null and empty texts, get empty arrays and a null category.
    Rows are processed independently, so duplicates get identical results. Existing columns with the
    output names are replaced, and an empty input produces an empty output.
    """
    text = sanitize_text(text_col)

    def is_license_text(col: Column) -> Column:
        return _has_cue(col, cues) | _has_phrase(col, cue_phrases)

    def tag_sentence(sentence: Column) -> Column:
        identifiers = when(
            is_license_text(sentence),
            _match_identifiers(_normalise(sentence), patterns),
        )
        identifiers = identifiers.otherwise(array(lit(OTHER)))
        return struct(
            trim(sentence).alias("sentence"), identifiers.alias("identifiers")
        )

    parts = when(is_license_text(text), split(text, _SENTENCE_END)).otherwise(array())
    sentences = F.filter(parts, lambda sentence: sentence.rlike(r"\p{L}"))
    tagged = F.col("license_sentences")
    rule_indices = F.col("licenses")
    names = lit([rule.license for rule in rules])
    strictness = lit([CATEGORIES.index(rule.category) for rule in rules])
    max_strictness = array_max(transform(rule_indices, lambda i: get(strictness, i)))
    return (
        docs.withColumn("license_sentences", transform(sentences, tag_sentence))
        .withColumn("licenses", _apply_rules(flatten(tagged["identifiers"]), rules))
        .withColumns(
            {
                "license_sentences": F.filter(
                    tagged, lambda x: x["identifiers"][0] != OTHER
                ),
                "licenses": array_distinct(
                    transform(rule_indices, lambda i: get(names, i))
                ),
                "license_category": get(lit(list(CATEGORIES)), max_strictness),
            }
        )
    )


def _has_cue(text: Column, cues: Sequence[str]) -> Column:
    """Check whether the text contains any cue, ignoring case.

    The single-element array ensures the text is lowercased once rather than once per cue.
    """
    return exists(
        array(lower(text)),
        lambda lowered: reduce(operator.or_, map(lowered.contains, cues)),
    )


def _has_phrase(text: Column, phrases: Sequence[str]) -> Column:
    if not phrases:
        return lit(False)
    any_phrase = "|".join(phrases).replace(" ", r"(?:[^\p{L}\p{N}]++)")
    return lower(text).rlike(
        rf"(?<![\p{{L}}\p{{N}}])(?:{any_phrase})(?![\p{{L}}\p{{N}}])"
    )


def _normalise(sentence: Column) -> Column:
    """Normalise a sentence and pad it with one space at each end."""
    padded = concat(lit(" "), lower(sentence), lit(" "))
    return reduce(
        lambda text, rule: regexp_replace(text, *rule), _NORMALISATION_RULES, padded
    )


def _match_identifiers(sentence: Column, patterns: Sequence[SentencePattern]) -> Column:
    """Return the identifiers of the patterns found in a normalised sentence, from left to right.

    Patterns are applied in order, replacing each match with its identifier. Identifiers are upper
    case, which distinguishes them from the remaining text.
    """
    for identifier, pattern in patterns:
        sentence = regexp_replace(sentence, f"(?<= ){pattern}(?= )", identifier)
    identifiers = regexp_extract_all(sentence, lit(r"([A-Z]\w*)"))
    return coalesce(nullif(identifiers, array().cast("array<string>")), lit([UNKNOWN]))


def _apply_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the indices of the matching rules. Each rule replaces its matches with its index."""
    joined = array_join(identifiers, " ")
    for index, rule in enumerate(rules):
        joined = regexp_replace(
            joined, rf"\b(?:RESERVED )?{rule.sequence}\b", f"#{index}"
        )
    return regexp_extract_all(joined, lit(r"#(\d+)")).cast("array<int>")
