"""Encode texts as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sponsorlens.llm import arrays
from sponsorlens.llm.words import WHITE_SPACE, Words, byte_mask, split_words
from sponsorlens.llm.workers import ship_package
from sponsorlens.sources.files import SharedPath

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1

# Number of words whose token ids each worker caches; an entry takes about 130 bytes.
WORD_CACHE_SIZE = 690_000
_WORDS_PER_CALL = 4096

# With these settings, no token depends on whitespace or case, or spans a letter followed by punctuation.
_PUNCTUATION = b".,;:!?"
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition broadcast to executors, and the end-of-document token id."""

    definition: Broadcast
    end_id: int
    largest_id: int

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, end_id: int = END_ID
    ) -> "Encoding":
        """Load a tokenizer from a URI or a local path, by default from the folder `$TOKENIZER_DIR`."""
        ship_package(spark)
        path = str(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
        definition = SharedPath(
            spark, path if ":" in path else f"file:{os.path.abspath(path)}"
        ).read_bytes()
        largest_id = max(
            end_id, *Tokenizer.from_buffer(definition).get_vocab().values()
        )
        return cls(spark.sparkContext.broadcast(definition), end_id, largest_id)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` appended to each text, and the per-text bounds."""
        token_ids, bounds = _get_encoder(self.definition.value).encode(texts)
        return np.insert(token_ids, bounds[1:], self.end_id), bounds + np.arange(
            len(bounds)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: bytes) -> "_Encoder":
    return _Encoder(definition)


def encodes_word_by_word(config: dict) -> bool:
    """Check whether encoding whitespace-separated words individually is known to match encoding the full text."""
    normaliser = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalisers = normaliser.get("normalizers", [normaliser])
    first_pre_tokenizer, *other_pre_tokenizers = pre_tokenizer.get("pretokenizers") or [
        pre_tokenizer
    ]
    return (
        all(step in _WORDWISE_NORMALISERS for step in normalisers)
        and {"type": "Lowercase"} in normalisers
        and first_pre_tokenizer in _WORDWISE_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in other_pre_tokenizers)
        and set(WHITE_SPACE + _PUNCTUATION).isdisjoint(b"".join(_added_tokens(config)))
        and not config["model"].get("dropout")
    )


def _added_tokens(config: dict) -> list[bytes]:
    return [token["content"].encode().lower() for token in config["added_tokens"]]


class _Encoder:
    """A tokenizer wrapper that caches token ids per word when doing so does not change the output."""

    def __init__(self, definition: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._word_by_word = encodes_word_by_word(config)
        self._added_tokens = _added_tokens(config)
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._word_by_word:
            words = self._plain_words(*arrays.flatten_bytes(texts))
            encoded = words.values.dictionary_encode()
            data, bounds = arrays.flatten_bytes(
                self._word_ids(encoded.dictionary).take(encoded.indices)
            )
            bounds = bounds[words.bounds]
        else:
            encoded_texts = self._ids(texts.fill_null(b"").to_pylist())
            data, bounds = arrays.flatten_bytes(
                pa.array(encoded_texts, pa.large_binary())
            )
        return data.view(np.uint32), bounds // 4

    def _plain_words(self, data: np.ndarray, bounds: np.ndarray) -> Words:
        """Split into lowercase words and separate their punctuation, which leaves far fewer distinct words.

        Case is preserved before a non-ASCII byte, which may start a combining accent, and in any batch
        that may contain an added token, since those are case-sensitive.
        """
        lowercase_bytes = data.tobytes().lower()
        lowercase_data = np.frombuffer(lowercase_bytes, np.uint8)
        if not any(token in lowercase_bytes for token in self._added_tokens):
            data = np.where(np.roll(data, -1) < 128, lowercase_data, data)
        punctuation_idx = np.flatnonzero(byte_mask(data, _PUNCTUATION))
        split_points = punctuation_idx[
            byte_mask(lowercase_data[punctuation_idx - 1], ascii_lowercase.encode())
        ]
        return split_words(data, bounds, cuts=split_points)

    def _word_ids(self, distinct_words: pa.Array) -> pa.Array:
        words = distinct_words.to_numpy(False)
        token_ids = np.fromiter(map(self._remembered.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(token_ids, None))
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            batch_idx = cache_misses[start : start + _WORDS_PER_CALL]
            token_ids[batch_idx] = np.fromiter(self._ids(words[batch_idx]), object)
            if len(self._remembered) < WORD_CACHE_SIZE:
                self._remembered.update(zip(words[batch_idx], token_ids[batch_idx]))
        return pa.array(token_ids, pa.large_binary())

    def _ids(self, texts) -> list[bytes]:
        decoded = [text.decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
