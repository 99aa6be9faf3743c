"""Detect credentials in text using known regex patterns and a Markov randomness model.

The scan uses only Spark SQL expressions, so it runs in a single pass with no shuffle or Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from starkeep.llm.markov import RandomnessModel
from starkeep.llm.tasks import sanitised_text


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags the full `regex` match if `group` has at least `min_length` characters."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, AWS access keys, and long hexadecimal strings.
KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", r"[0-9a-f]{24,}"),
)

# Candidate tokens for the Markov models. Shorter tokens cannot be classified reliably.
RANDOM_TOKEN_PATTERN = SecretPattern("random", r"[A-Za-z0-9+/_-]{16,}")


def scan_secrets(
    docs_df: DataFrame,
    model: RandomnessModel,
    min_log_ratio: float = 8.0,
    patterns: Sequence[SecretPattern] = KNOWN_PATTERNS,
) -> DataFrame:
    """Add a `secrets` array of (`kind`, `start`, `end`) structs, sorted by start, then pattern.

    Offsets are zero-based code points, with exclusive ends. Patterns are matched independently,
    so spans of different kinds may overlap. A token is flagged as `random` if its log-likelihood
    ratio is at least `min_log_ratio`; the default corresponds to odds of about 3,000 to 1.

    Null and empty texts yield no secrets. Duplicate rows are preserved, and an existing
    `secrets` column is overwritten.
    """
    known_spans = [
        _find_match_spans(sanitised_text(), pattern, rank)
        for rank, pattern in enumerate(patterns)
    ]
    random_spans = F.filter(
        _find_match_spans(sanitised_text(), RANDOM_TOKEN_PATTERN, len(patterns)),
        lambda span: model.log_likelihood_ratio(span["value"]) >= min_log_ratio,
    )
    secrets = transform(
        sort_array(concat(*known_spans, random_spans)),
        lambda span: struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        ),
    )
    return docs_df.withColumn("secrets", secrets)


def _find_match_spans(text: Column, pattern: SecretPattern, rank: int) -> Column:
    """Return the leftmost non-overlapping matches as structs that sort by start and rank.

    Spark doesn't expose match offsets, so they are derived from cumulative match and gap lengths.
    """

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - match["length"],
            "rank": lit(rank),
            "end": end,
            "kind": lit(pattern.kind),
            "value": match["value"],
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def build_match_struct(match: Column, value: Column) -> Column:
        return struct(length(match).alias("length"), value.alias("value"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        values = extract_all(pattern.group) if pattern.group else matches
        ends = _prefix_sums(offset_deltas, size(matches))
        spans = zip_with(
            zip_with(matches, values, build_match_struct), ends, build_span
        )
        valid_spans = F.filter(
            spans, lambda span: length(span["value"]) >= pattern.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    def extract_all(group: int) -> Column:
        return regexp_extract_all(text, lit(pattern.regex), group)

    # Bind the matches to a lambda argument so the search runs once, not once per reference.
    return transform(array(extract_all(0)), locate_matches)[0]


def _prefix_sums(values: Column, count: Column) -> Column:
    """Compute prefix sums in log2(count) passes, doubling the stride on each pass.

    Appending one sum at a time would take quadratic time on texts with many secrets.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(
            sums, lambda total, i: total + zeroifnull(get(sums, i - stride))
        )

    return aggregate(sequence(lit(0), log2(count).cast("int")), values, scan_step)
