"""Batch encoding of texts into token ids using a public tokenizer.

Ids are serialized as little-endian unsigned 32-bit integers.
"""

import hashlib
import json
import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from routeledger.llm.batches import limit_batch_bytes

BYTES_PER_ID = 4

Encoder = Callable[[pa.Array], pa.Array]

_MAX_CACHED_WORDS = 170_000
_MAX_CACHED_WORD_LENGTH = 32
# Tokenizer pipeline steps known to process each word independently.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRETOKENIZERS = (
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    },
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_LATIN_WORD = re.compile(f" ?[{_LATIN_LETTERS}]+")


def _binary_array_from_offsets(offsets: np.ndarray, data: pa.Buffer) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), data]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _offsets_and_data(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    _, offsets, data = values.buffers()
    return np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset), data


def id_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _per_text_encoder(encode: Callable[[str], list[int]]) -> Encoder:
    return lambda texts: pa.array(
        map(id_bytes, map(encode, texts.to_pylist())), pa.large_binary()
    )


def _byte_lookup_table(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _supports_wordwise_encoding(config: dict) -> bool:
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and (pre_tokenizer.get("pretokenizers") or [pre_tokenizer])[0]
        in _WORDWISE_PRETOKENIZERS
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or token["normalized"]
            or re.search(r"\s", token["content"])
            for token in config["added_tokens"]
        )
    )


class _WordIdCache(dict):
    """Lazily maps words to token ids. Caches the first words seen, which tend to be common ones."""

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        super().__init__()
        self._encode = tokenizer.encode
        self._merge = tokenizer.model.tokenize

        def preprocess(word: str) -> str:
            word = (
                tokenizer.normalizer.normalize_str(word)
                if tokenizer.normalizer
                else word
            )
            return tokenizer.pre_tokenizer.pre_tokenize_str(word)[0][0]

        # Preprocessing dominates the cost but maps Latin words letter by letter, so precompute it.
        self._prepared = {ord(letter): preprocess(letter) for letter in _LATIN_LETTERS}
        self._prepared[ord(" ")] = preprocess(" a").removesuffix("a")

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if _LATIN_WORD.fullmatch(text):
            ids = id_bytes(
                [token.id for token in self._merge(text.translate(self._prepared))]
            )
        else:
            ids = id_bytes(self._encode(text, add_special_tokens=False).ids)
        if len(word) <= _MAX_CACHED_WORD_LENGTH and len(self) < _MAX_CACHED_WORDS:
            self[word] = ids
        return ids


class WordwiseEncoder:
    """Encodes full texts, calling the tokenizer at most once per distinct word in a batch.

    Texts are split only where the tokenizer is guaranteed to split too: before a space that starts
    a word, between a letter and punctuation, and on either side of a single newline.
    """

    def __init__(self, tokenizer: tokenizers.Tokenizer):
        added = [
            token.content.encode()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._starts_word = ~_byte_lookup_table(
            [*_WHITESPACE_LEAD_BYTES, *(token[0] for token in added)]
        )
        self._is_sign = _byte_lookup_table(
            string.punctuation.encode()
        ) & ~_byte_lookup_table(b"".join(added))
        self._is_letter = _byte_lookup_table(string.ascii_letters.encode())
        self._is_visible = _byte_lookup_table(range(0x21, 0x7F))
        self._ids = _WordIdCache(tokenizer)

    def _cuts(self, text_offsets: np.ndarray, data: pa.Buffer) -> np.ndarray:
        start, end = text_offsets[0], text_offsets[-1]
        text = np.frombuffer(data, np.uint8)[start:end]
        starts_word = self._starts_word[text]
        single_newline = (
            self._is_visible[text[:-2]] & (text[1:-1] == ord("\n")) & starts_word[2:]
        )
        is_boundary = np.zeros(len(text) + 1, bool)
        is_boundary[:-2] = (text[:-1] == ord(" ")) & starts_word[1:]
        is_boundary[1:-1] |= self._is_letter[text[:-1]] & self._is_sign[text[1:]]
        is_boundary[1:-2] |= single_newline
        is_boundary[2:-1] |= single_newline
        is_boundary[text_offsets - start] = True
        return start + np.flatnonzero(is_boundary)

    def __call__(self, texts: pa.Array) -> pa.Array:
        text_offsets, data = _offsets_and_data(texts.cast(pa.large_string()))
        boundaries = self._cuts(text_offsets, data)
        words = _binary_array_from_offsets(boundaries, data).dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        word_ids = pa.array(
            [self._ids[word] for word in distinct_words], pa.large_binary()
        )
        id_offsets, ids = _offsets_and_data(word_ids.take(words.indices))
        return _binary_array_from_offsets(
            id_offsets[np.searchsorted(boundaries, text_offsets)], ids
        )


def _json_encoder(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if _supports_wordwise_encoding(json.loads(content)):
        return WordwiseEncoder(tokenizer)
    return _per_text_encoder(
        lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    )


def _sentencepiece_encoder(content: bytes) -> Encoder:
    return _per_text_encoder(
        sentencepiece.SentencePieceProcessor(model_proto=content).encode
    )


_TOKENIZER_BACKENDS = {
    ".json": (tokenizers, _json_encoder),
    ".model": (sentencepiece, _sentencepiece_encoder),
}


class TokenizerFile:
    """A Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

    Texts are encoded without truncation, padding or added special tokens. The file is read on the
    driver, so executors do not need access to it.
    """

    def __init__(self, path: str | os.PathLike):
        path = Path(path)
        if path.suffix not in _TOKENIZER_BACKENDS:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        library, self._make_encoder = _TOKENIZER_BACKENDS[path.suffix]
        self._content = path.read_bytes()
        versioned_content = library.__version__.encode() + self._content
        self.version_digest = hashlib.sha256(versioned_content).hexdigest()

    def encoder(self) -> Encoder:
        return self._make_encoder(self._content)

    def shared(self, spark: SparkSession) -> Encoder:
        """Return a broadcast-backed encoder, built once per worker and reused across tasks."""
        limit_batch_bytes(spark)
        broadcast = spark.sparkContext.broadcast({"content": self._content})
        make_encoder = self._make_encoder

        def encode(texts: pa.Array) -> pa.Array:
            worker_cache = broadcast.value
            if "encoder" not in worker_cache:
                worker_cache["encoder"] = make_encoder(worker_cache["content"])
            return worker_cache["encoder"](texts)

        return encode
