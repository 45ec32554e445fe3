"""A byte-level BPE vocabulary with batched word encoding."""

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallycast.llm import arrays

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

_WORDS_PER_CALL = 256

# Bytes that cannot start a UTF-8 whitespace or control character.
_IS_NON_SPACE_START_BYTE = np.array(
    [b > 0x20 and b not in b"\xc2\xe1\xe2\xe3" for b in range(256)]
)


@dataclass(frozen=True)
class WordSplitter:
    """Splits texts into words, so tasks that only split do not need to load the tokenizer.

    Attributes:
        is_plain: Lookup table of the bytes that cannot start whitespace or a special token.
    """

    is_plain: np.ndarray

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return a ragged array of words with their leading space. No token spans two words."""
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = self.sure_cuts(data, offsets)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return arrays.binary_array(data, bounds).dictionary_encode(), np.searchsorted(
            bounds, offsets
        )

    def sure_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the spaces and line feeds followed by plain text in the same row.

        These are guaranteed token boundaries. Before a special token, the same byte could instead
        end a whitespace run.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = ((data[:-1] == 0x20) | (data[:-1] == 0x0A)) & self.is_plain[
            data[1:]
        ]
        is_boundary[offsets - 1] = False
        return is_boundary


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer and the bytes of each token id. About the same size as the tokenizer file."""

    tokenizer: Tokenizer
    pieces: pa.Array

    @classmethod
    def load(cls, path: str | Path | None = None) -> "Vocabulary":
        """Load a ``tokenizers`` file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

        Words can be encoded independently only if the tokenizer splits on whitespace and leaves
        bytes unchanged, so any other tokenizer raises ``ValueError``.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_VOCABULARY_FILE)
        source = path.read_text(encoding="utf-8")
        if not _is_plain_byte_level(json.loads(source)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        tokenizer = Tokenizer.from_str(source)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return cls(tokenizer, _build_token_bytes(tokenizer))

    def broadcast(self, spark: SparkSession) -> Callable[[], "Vocabulary"]:
        """Broadcast the vocabulary to the executors and return a getter for use in tasks."""
        broadcast_var = spark.sparkContext.broadcast((self.tokenizer, self.pieces))
        return lambda: Vocabulary(*broadcast_var.value)

    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each non-empty word, as if encoded independently.

        Call overhead dominates for short words, so words are concatenated across guaranteed token
        boundaries, and the ids are split back into words using the tokens' byte lengths.
        """
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        data, offsets = arrays.flatten_bytes(words)
        is_chunk_start = ~self.splitter().sure_cuts(data, offsets)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = arrays.binary_array(data, offsets[is_chunk_start]).cast(pa.string())
        ids = np.concatenate(
            [np.zeros(0, np.int32), *map(self._encode, chunks.to_pylist())]
        )
        token_sizes = np.diff(arrays.flatten_bytes(self.pieces)[1])
        return arrays.list_array(
            ids, np.searchsorted(arrays.sizes_to_offsets(token_sizes[ids]), offsets)
        )

    def splitter(self) -> WordSplitter:
        is_plain = _IS_NON_SPACE_START_BYTE.copy()
        for token in self.tokenizer.get_added_tokens_decoder().values():
            is_plain[token.content.encode()[0]] = False
        return WordSplitter(is_plain)

    def encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' token ids as a ragged array, encoding each distinct word once."""
        words, offsets = self.splitter().split(texts)
        ids, word_offsets = arrays.flat_values(
            self.encode_words(words.dictionary).take(words.indices)
        )
        return ids, word_offsets[offsets]

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or any(map(str.isspace, token["content"]))
            for token in config["added_tokens"]
        )
    )


def _build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    # Visible Latin-1 bytes map to themselves; the rest map to consecutive code points from U+0100.
    remapped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    to_latin_1 = dict(enumerate(remapped_bytes, start=0x100))
    added_tokens = tokenizer.get_added_tokens_decoder()
    id_to_token = {token_id: token for token, token_id in tokenizer.get_vocab().items()}
    return pa.array(
        (
            id_to_token[token_id].encode()
            if token_id in added_tokens
            else id_to_token.get(token_id, "").translate(to_latin_1).encode("latin-1")
        )
        for token_id in range(max(id_to_token) + 1)
    )
