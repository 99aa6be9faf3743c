"""Pure Python reference implementations of the corpus operators, favouring clarity over speed."""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import cache
from itertools import combinations

from pyspark.sql import Row
from tokenizers import Tokenizer

from starkeep.llm.queries import tokenizer_file


@cache
def normalise_text(text: str | None) -> str:
    return re.sub(r"[ \t-\r]+", " ", text or "")


def shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def connected_components(
    texts: Mapping[int, str | None], shingle_size: int, threshold_pct: int
) -> dict[int, int]:
    """Map each document ID to the minimum ID in its component, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: doc_id for doc_id in texts}
    for a, b in combinations(texts, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted((components[a], components[b]))
            components = {
                doc_id: low if label == high else label
                for doc_id, label in components.items()
            }
    return components


def find_known_secrets(text: str | None) -> list[tuple[str, int, int]]:
    keyword_regex = r"(?:password|passwd|secret|token|api_?key)"
    patterns = {
        "assign": (
            rf"""(?ai){keyword_regex}["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        "access": (r"(AKIA[A-Z0-9]+)", 20),
        "hex": (r"([0-9a-f]+)", 24),
    }
    spans = [
        (kind, *match.span())
        for kind, (regex, min_length) in patterns.items()
        for match in re.finditer(regex, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def assert_packed(
    chunks: Sequence[Row], texts: Mapping[int, str | None], max_seq_length: int
) -> None:
    """Assert that chunks reconstruct each document's token IDs and are packed without gaps."""
    tokenizer = Tokenizer.from_file(tokenizer_file())
    expected = {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }
    token_ids = defaultdict(list)
    seq_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        assert chunk.start == len(token_ids[chunk.doc_id]) and chunk.length > 0
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        token_ids[chunk.doc_id] += struct.unpack(f"<{chunk.length}I", chunk.ids)
    assert token_ids == expected
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (
            chunk.offset
            == seq_lengths[chunk.sequence_id]
            <= max_seq_length - chunk.length
        )
        seq_lengths[chunk.sequence_id] += chunk.length
