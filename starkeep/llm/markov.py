"""Character-level Markov models that distinguish random strings from identifiers in Spark SQL."""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    lit,
    regexp_extract_all,
    split,
    substring,
    transform,
)

from starkeep.llm.sampling import bounded_sample
from starkeep.llm.tasks import select_id_and_text
from starkeep.sources.scratch import materialize

# ASCII range that covers the characters used in keys and identifiers.
_SYMBOLS = range(ord("+"), ord("z") + 1)

# Common alphabets for randomly generated keys.
_KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# SQL expressions that combine `words` and `number` in common identifier and URL styles.
_NAMING_STYLES = (
    "array_join(words, '')",
    "array_join(words, '_')",
    "array_join(words, '-')",
    "concat('/', array_join(words, '/'))",
    "upper(array_join(words, '_'))",
    "array_join(transform(words, word -> initcap(word)), '')",
    "array_join(transform(words, (word, i) -> if(i = 0, word, initcap(word))), '')",
    "array_join(transform(words, word -> initcap(word)), array('-', '_', '/')[number % 3])",
    "concat_ws(array('-', '_', '/')[number % 3], words, string(number), string(number % 31))",
)
_SMOOTHING = 0.5


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (natural log) of each character transition, comparing the
    random-string model with the identifier model."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Score a token; positive means likely random. Out-of-vocabulary characters are ignored."""
        lookup = split(lit(",".join(f"{ratio:.3g}" for ratio in self.log_ratios)), ",")
        lookup = lookup.cast("array<double>")
        return aggregate(
            _transition_indices(token), lit(0.0), lambda acc, idx: acc + lookup[idx]
        )


def train_randomness(samples: DataFrame, max_rows: int = 50_000) -> RandomnessModel:
    """Fit both models on at most `max_rows` rows of `token` and boolean `random`.

    Rows containing nulls are ignored. Only transition counts are collected to the driver. With
    no samples, the two models are identical and flag nothing.
    """
    train_df = bounded_sample(
        samples.select("token", "random").dropna(), "token", max_rows
    )
    transitions = train_df.select(
        "random", explode(_transition_indices(col("token"))).alias("pair")
    )
    counts, state_totals = Counter(), Counter()
    for is_random, pair, count in (
        transitions.groupBy("random", "pair").count().collect()
    ):
        counts[is_random, pair] = count
        state_totals[is_random, pair // len(_SYMBOLS)] += count

    def transition_prob(is_random: bool, pair: int) -> float:
        total = state_totals[is_random, pair // len(_SYMBOLS)]
        return (counts[is_random, pair] + _SMOOTHING) / (
            total + _SMOOTHING * len(_SYMBOLS)
        )

    all_pairs = range(len(_SYMBOLS) ** 2)
    return RandomnessModel(
        tuple(
            math.log(transition_prob(True, pair) / transition_prob(False, pair))
            for pair in all_pairs
        )
    )


def generate_seed_samples(docs: DataFrame, max_docs: int = 300) -> DataFrame:
    """Generate synthetic labelled samples in the corpus's languages to bootstrap training.

    Each non-overlapping word trigram from at most `max_docs` documents yields one identifier in
    a common naming style and seeds one random string from a common key alphabet.
    """
    trigrams_sql = r"regexp_extract_all(lower(text), '[a-z]+ [a-z]+ [a-z]+', 0)"
    alphabets_sql = ", ".join(f"'{alphabet}'" for alphabet in _KEY_ALPHABETS)
    seeds = (
        bounded_sample(select_id_and_text(docs), "doc_id", max_docs)
        .repartition(docs.sparkSession.sparkContext.defaultParallelism, "doc_id")
        .selectExpr(f"explode({trigrams_sql}) AS seed")
        .selectExpr(
            "seed",
            "split(seed, ' ') AS words",
            "pmod(hash(seed, 0), 1000000) AS number",
            f"elt(1 + pmod(hash(seed, 1), {len(_KEY_ALPHABETS)}), {alphabets_sql}) AS alphabet",
        )
    )
    identifier_sql = f"elt(1 + pmod(hash(seed, 2), {len(_NAMING_STYLES)}), {', '.join(_NAMING_STYLES)})"
    char_sql = "substr(alphabet, 1 + int(pmod(xxhash64(seed, i), length(alphabet))), 1)"
    key_sql = f"array_join(transform(sequence(1, 24), i -> {char_sql}), '')"
    samples = seeds.selectExpr(
        f"stack(2, {identifier_sql}, false, {key_sql}, true) AS (token, random)"
    )
    return materialize(samples, "token-samples")


def _transition_indices(token: Column) -> Column:
    """Return the flat transition-matrix index of each in-vocabulary character bigram."""
    char_class = f"[{chr(_SYMBOLS[0])}-{chr(_SYMBOLS[-1])}]"

    def to_index(bigram: Column) -> Column:
        first = F.ascii(bigram)
        second = F.ascii(substring(bigram, 2, 1))
        return (first - _SYMBOLS[0]) * len(_SYMBOLS) + second - _SYMBOLS[0]

    return transform(
        regexp_extract_all(token, lit(f"(?=({char_class}{{2}}))"), 1), to_index
    )
