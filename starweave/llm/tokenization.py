"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are serialized as little-endian uint32 bytes. This is the format trainers read, and Spark can slice and
concatenate it without decoding.
"""

import codecs
import json
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starweave.llm.text import map_texts

ID_BYTES = 4

_CACHE_BYTES = 12 << 20
_SLICE_BYTES = 4 << 20
# Latin, Greek and Cyrillic letters, with an optional leading space.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ]+$"
# Byte-level vocabularies map visible characters to themselves and all other bytes to code points starting at U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
]
_BYTE_ALPHABET = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Encode each text as token ids without adding special tokens. A null text produces an empty sequence."""
    return map_texts(
        text,
        _CachingEncoder(Path(tokenizer_file).read_text("utf-8")),
        "binary",
        _SLICE_BYTES,
    )


def tokenize_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return (doc_id, ids) for every document, with ``end_id`` appended. Null and empty texts produce only ``end_id``."""
    ids = token_ids(F.col("text"), tokenizer_file)
    return docs.select(
        "doc_id", F.concat(ids, F.lit(end_id.to_bytes(ID_BYTES, "little"))).alias("ids")
    )


def tokenize_instructions(
    pairs: DataFrame, tokenizer_file: str, end_id: int
) -> DataFrame:
    """Return (doc_id, ids, prompt_tokens) for each (doc_id, prompt, response) row. Nulls are treated as empty strings.

    ``ids`` concatenates the prompt ids, the response ids and ``end_id``. Only the prompt tokens are masked from the loss.
    """
    prompt_ids, response_ids = (
        token_ids(F.col(col_name), tokenizer_file)
        for col_name in ("prompt", "response")
    )
    return pairs.select(
        "doc_id", prompt_ids.alias("prompt"), response_ids.alias("response")
    ).select(
        "doc_id",
        F.concat(
            "prompt", "response", F.lit(end_id.to_bytes(ID_BYTES, "little"))
        ).alias("ids"),
        (F.length("prompt") / ID_BYTES).cast("long").alias("prompt_tokens"),
    )


class _CachingEncoder:
    """Encode texts using a per-task cache of token ids for each distinct word.

    A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across those boundaries. A text's
    ids are therefore the concatenation of its words' ids, provided it is split only where the regex is guaranteed to
    split. For other tokenizers, and for texts containing a special token, the whole text is treated as one word.
    """

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self._definition = tokenizer_json
        self._is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space", True)
            and not any(
                config.get(step) for step in ("normalizer", "truncation", "padding")
            )
        )
        self._specials = "|".join(
            rf"\Q{token['content']}\E" for token in config.get("added_tokens", [])
        )
        self._tokenizer = None
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: list[bytes]) -> pa.Array:
        self._tokenizer = self._tokenizer or Tokenizer.from_str(self._definition)
        if self._words.nbytes > _CACHE_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        words, list_offsets = self._split(texts)
        # Cached words come first and are distinct, so their dictionary indices are stable.
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        # Otherwise Arrow retains the memory of the large dictionary-encoding hash table for the worker's lifetime.
        pa.default_memory_pool().release_unused()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(dict_encoded.dictionary[len(self._words) :])]
        )
        ids = self._ids.take(dict_encoded.indices[len(self._words) :])
        self._words = dict_encoded.dictionary
        return pc.binary_join(pa.ListArray.from_arrays(list_offsets, ids), b"")

    def _is_ordinary(self, texts: pa.Array) -> np.ndarray:
        if not self._is_byte_level or not self._specials:
            return np.full(len(texts), self._is_byte_level)
        return ~pc.match_substring_regex(texts, self._specials).to_numpy(False)

    def _split(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_letter = (data | 0x20) - ord("a") < 26
        # In UTF-8, non-ASCII whitespace starts with the byte C2, E1, E2 or E3.
        is_visible = (data > ord(" ")) & (data != 0xC2) & (data - 0xE1 > 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = (data[:-1] == ord(" ")) & is_visible[1:]
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        is_boundary[2:-1] |= (
            is_visible[:-2]
            & (data[:-2] < 0x80)
            & (data[1:-1] == ord("\n"))
            & is_visible[2:]
        )
        is_boundary[:-1] &= np.repeat(
            self._is_ordinary(_to_binary_array(text_offsets, joined)),
            np.diff(text_offsets),
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return _to_binary_array(word_offsets, joined), np.searchsorted(
            word_offsets, text_offsets
        ).astype(np.int32)

    def _encode(self, words: pa.Array) -> pa.Array:
        """Encode each word. Letter-only words need no pre-tokenization, so they go directly to the tokenizer model."""
        plain_mask = pc.match_substring_regex(
            words.view(pa.string()), _PLAIN_WORD_PATTERN
        ).to_numpy(False)
        tokenize = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        ids, offsets = array("I"), [0]
        for word, is_plain in zip(
            words.to_numpy(False), (plain_mask & self._is_ordinary(words)).tolist()
        ):
            if is_plain:
                ids.fromlist(
                    [
                        token.id
                        for token in tokenize(
                            codecs.charmap_decode(word, "strict", _BYTE_ALPHABET)[0]
                        )
                    ]
                )
            else:
                ids.fromlist(
                    encode(word.decode(errors="replace"), add_special_tokens=False).ids
                )
            offsets.append(len(ids))
        return _to_binary_array(
            ID_BYTES * np.array(offsets), np.array(ids, "<u4").tobytes()
        )


def _to_binary_array(offsets: np.ndarray, data: bytes) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
