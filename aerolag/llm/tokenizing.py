"""Pretrained tokenizers, read once on the driver and applied on the executors."""

import json
import os
from collections.abc import Callable, Iterable
from hashlib import sha256
from importlib.metadata import version
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from aerolag.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    byte_buffer,
    index_in,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Large enough that most words in a batch are duplicates.
TEXT_BATCH_BYTES = 4 << 20

# Maps a batch of texts to their concatenated token ids and each text's offsets into those ids.
Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_REMEMBERED_WORDS = 1 << 20
_WORDS_PER_TEXT = 256
# The library's Encoding objects use far more memory than their ids, so keep batches small.
_TEXTS_PER_CALL = 16
# Every character classified as whitespace in any Unicode version.
_WHITESPACE = [
    chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
] + ["\u180e"]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    """Resolve a tokenizer file name against the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A Hugging Face (``.json``) or SentencePiece (``.model``) tokenizer for use in Spark tasks.

    The file is broadcast, so it only needs to exist on the driver. Texts are encoded without added
    special tokens, truncation or padding. ``digest`` identifies the file and library version.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        path = path or tokenizer_path()
        library_by_extension = {".json": "tokenizers", ".model": "sentencepiece"}
        self._library = library_by_extension.get(os.path.splitext(path)[1])
        if not self._library:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        with open(path, "rb") as file:
            contents = file.read()
        library_version = f"{self._library} {version(self._library)}\n"
        self.digest = sha256(library_version.encode() + contents).hexdigest()
        self._shared = spark.sparkContext.broadcast({"file": contents})

    def encoder(self) -> Encoder:
        """Return this Python worker's encoder, cached in the broadcast value across tasks."""
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = load_encoder(self._library, worker_cache["file"])
        return worker_cache["encoder"]


def load_encoder(library: str, contents: bytes) -> Encoder:
    """Load the fastest encoder that produces exactly the same token ids as the library."""
    if library == "sentencepiece":
        processor = SentencePieceProcessor(model_proto=contents)
        return lambda texts: _flatten_token_ids(
            processor.encode(texts.to_pylist(), num_threads=1)
        )

    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(contents)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_token_ids(
            encoding.ids
            for batch in batched(texts.to_pylist(), _TEXTS_PER_CALL)
            for encoding in tokenizer.encode_batch_fast(
                list(batch), add_special_tokens=False
            )
        )

    config = json.loads(contents)
    return (
        _WordCachingEncoder(encode, _token_sizes(config))
        if _supports_word_caching(config)
        else encode
    )


def _flatten_token_ids(sequences: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    arrays = [np.array(token_ids, "<u4") for token_ids in sequences]
    return np.concatenate([np.zeros(0, "<u4"), *arrays]), lengths_to_offsets(
        list(map(len, arrays))
    )


def _supports_word_caching(config: dict) -> bool:
    """Check for a plain byte-level BPE, which never merges a word with the following space."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in unsupported_options)
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            " " in token["content"]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            for token in config.get("added_tokens", ())
        )
    )


def _token_sizes(config: dict) -> np.ndarray:
    """Return the byte length of each token in a byte-level vocabulary, indexed by token id."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        t["id"]: len(t["content"].encode()) for t in config.get("added_tokens", ())
    }
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])


class _WordCachingEncoder:
    """Encoder that tokenizes each distinct word once and builds its output from the cached ids.

    A word ends at a space preceded by a non-whitespace character. No token spans that boundary and
    later text cannot affect earlier tokens, so the ids match those from encoding the whole text.
    """

    def __init__(self, encode: Encoder, token_sizes: np.ndarray):
        self._encode = encode
        self._token_sizes = token_sizes
        self._ends_white_space = np.zeros((256, 256), bool)
        for *prefix, last_byte in map(str.encode, _WHITESPACE):
            self._ends_white_space[prefix[-1] if prefix else slice(None), last_byte] = (
                True
            )
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = byte_buffer(texts)
        is_boundary = self._word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        cache_indices = self._places(words.dictionary)
        word_ids = words.indices.to_numpy()
        starts = self._bounds[cache_indices][word_ids]
        sizes = np.diff(self._bounds)[cache_indices][word_ids]
        return (
            self._ids[concat_ranges(starts, sizes)],
            lengths_to_offsets(sizes)[np.searchsorted(boundaries, offsets)],
        )

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero(data[2:] == ord(" "))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[spaces + 2] = ~self._ends_white_space[
            data[spaces], data[spaces + 1]
        ]
        return is_word_start

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache indices of the given distinct words, adding any that are missing."""
        if len(self._words) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newer half.
            self._words = self._words[: _REMEMBERED_WORDS // 2]
            self._bounds = self._bounds[: len(self._words) + 1]
            self._ids = self._ids[: self._bounds[-1]]
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[index_in(self._words, words)] = np.arange(len(self._words))
        cache_misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        self._learn(words.take(cache_misses))
        return cache_indices[:-1]

    def _learn(self, words: pa.Array) -> None:
        """Encode words in concatenated batches and cache the ids, split per word by byte length."""
        data, offsets = byte_buffer(words)
        is_text_boundary = ~self._word_starts(data)[offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode(
            binary_array(data, offsets[is_text_boundary]).cast(pa.large_string())
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_sizes[ids]), offsets[1:]
        )
        self._words = pa.concat_arrays([self._words, words])
        self._bounds = np.concatenate((self._bounds, len(self._ids) + end_offsets))
        self._ids = np.concatenate((self._ids, ids))
