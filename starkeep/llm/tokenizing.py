"""Batch tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import string
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from starkeep.llm.tasks import iter_slices
from starkeep.llm.words import encode_utf8

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Possible UTF-8 lead bytes of Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"
_WORD_END_BYTES = b".,\n"

# Latin and Cyrillic characters, which are classified identically in all Unicode versions.
_PLAIN_TEXT_PATTERN = r"^[\n -~\x{a1}-\x{17f}\x{400}-\x{45f}]*$"
_SEPARATOR, _SEPARATOR_ID = "\0", 2**31 - 1


class Encoder:
    """Produces the same token IDs as a `tokenizers` definition, 10x faster for byte-level BPE.

    Byte-level BPE never merges a letter with following punctuation, or preceding text with a
    word's leading space. Texts are split at these boundaries and each distinct piece is encoded
    once, using tiktoken with the same merges for plain text. Other tokenizers encode whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(self._tokenizer.to_str())
        self._added = [token["content"] for token in config["added_tokens"]]
        self._merger = (
            _merger(config["model"]) if _is_plain_byte_level(config) else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token IDs and each text's bounds, without adding special tokens."""
        if self._merger is None:
            ids = self._tokenize(texts.fill_null(""))
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        pieces, bounds = _pretokenize(texts)
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return ids.values.to_numpy(), ids.offsets.to_numpy()[bounds]

    def _ids_of(self, pieces: pa.Array) -> pa.LargeListArray:
        is_plain = pc.match_substring_regex(pieces, _PLAIN_TEXT_PATTERN)
        for token in self._added:
            is_plain = pc.and_not(is_plain, pc.match_substring(pieces, token))
        fallback_ids = self._tokenize(pieces.filter(pc.invert(is_plain)))
        ids = pa.concat_arrays([fallback_ids, self._merge(pieces.filter(is_plain))])
        return ids.take(pc.subtract(pc.rank(is_plain, tiebreaker="first"), 1))

    def _merge(self, pieces: pa.Array) -> pa.LargeListArray:
        padded = pa.concat_arrays([pieces, pa.array([""], pieces.type)])
        piece_list = pa.ListArray.from_arrays([0, len(padded)], padded)
        (joined,) = pc.binary_join(piece_list, pa.scalar(_SEPARATOR, pieces.type))
        ids = self._merger.encode_to_numpy(joined.as_py(), allowed_special="all")
        ends = np.flatnonzero(ids == _SEPARATOR_ID)
        bounds = np.append(0, ends - np.arange(len(ends)))
        return pa.LargeListArray.from_arrays(bounds, np.delete(ids, ends))

    def _tokenize(self, texts: pa.Array) -> pa.LargeListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for row_slice in iter_slices(texts):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


@lru_cache(maxsize=1)
def get_encoder(definition: str) -> Encoder:
    """Return the encoder for a tokenizer's JSON definition, cached per process."""
    return Encoder(definition)


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split at guaranteed byte-level BPE token boundaries; return pieces and per-text bounds."""
    data, text_bounds = encode_utf8(texts)

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = match_bytes(b" ")[:-1] & ~match_bytes(_WHITESPACE_LEAD_BYTES)[1:]
    # A trailing space must not be treated as the start of the next text's first word.
    is_boundary[text_bounds[1:] - 1] = False
    is_boundary[1:-1] |= (
        match_bytes(string.ascii_letters.encode())[:-1]
        & match_bytes(_WORD_END_BYTES)[1:]
    )
    is_boundary[text_bounds] = True
    offsets = np.flatnonzero(is_boundary)
    pieces = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return pieces, np.searchsorted(offsets, text_bounds)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer is byte-level BPE with no option that breaks the fast path."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model["type"] != "BPE"
        or definition["normalizer"]
    ):
        return False
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    added_tokens_span_pieces = any(
        token["lstrip"]
        or token["rstrip"]
        or {*token["content"].encode()} & {*_WORD_END_BYTES, *b" "}
        for token in definition["added_tokens"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in model["merges"]]
    return (
        pre_tokenizer["use_regex"]
        and not (
            pre_tokenizer["add_prefix_space"]
            or added_tokens_span_pieces
            or any(map(model.get, unsupported_options))
        )
        and _build_char_to_byte_map().keys() <= model["vocab"].keys()
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
    )


def _merger(model: dict) -> tiktoken.Encoding:
    char_to_byte = _build_char_to_byte_map()
    tokens = [*char_to_byte, *(left + right for left, right in model["merges"])]
    ranks = {
        bytes(char_to_byte[char] for char in token): model["vocab"][token]
        for token in tokens
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={_SEPARATOR: _SEPARATOR_ID},
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes are unchanged; others start at U+0100."""
    printable = {chr(byte): byte for byte in range(33, 256) if chr(byte).isprintable()}
    remapped = [byte for byte in range(256) if chr(byte) not in printable]
    return printable | {chr(256 + i): byte for i, byte in enumerate(remapped)}
