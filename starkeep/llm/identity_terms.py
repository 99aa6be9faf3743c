"""Generate counterfactual sentences by swapping identity terms."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Neutral English identity terms by category. Terms within a category are interchangeable.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    ("bisexual", "gay", "heterosexual", "homosexual", "lesbian", "queer", "straight"),
    ("female", "male", "nonbinary", "trans", "transgender"),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    (
        "african",
        "arab",
        "asian",
        "black",
        "european",
        "hispanic",
        "indigenous",
        "latino",
        "white",
    ),
    (
        "american",
        "chinese",
        "french",
        "german",
        "indian",
        "mexican",
        "nigerian",
        "turkish",
    ),
    ("citizens", "foreigners", "immigrants", "refugees"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)


class IdentitySwapper:
    """Rewrites sentences by replacing each identity term with the others in its category."""

    def __init__(self, categories: Sequence[Sequence[str]]) -> None:
        self._peers = {
            term.lower(): [
                replacement.lower() for replacement in category if replacement != term
            ]
            for category in categories
            for term in category
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield a lowercase (sentence, counterfactual) pair per matched term and replacement."""
        for sentence in re.split(r"[.!?\n]+", text.lower()):
            for term in sorted(self._peers.keys() & re.findall(r"\w+", sentence)):
                segments = re.split(rf"\b{term}\b", sentence)
                yield from (
                    (sentence, replacement.join(segments))
                    for replacement in self._peers[term]
                )
