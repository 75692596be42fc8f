"""Tokenizer file broadcasting and a common interface to sentencepiece and tokenizers."""

import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from tillsight.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    to_python_list,
    run_start_mask,
    run_sums,
    unpack_binary,
)
from tillsight.llm.words import SPLIT_ON_WHITESPACE, Words

MAX_FILE_BYTES = 64 * 2**20
WORDS_PER_CALL = 500
MAX_REMEMBERED_BYTES = 16 * 2**20
WORD_BOUNDARY_MARKER = "▁"

# Maps each string to its list of token ids.
Encoder = Callable[[pa.Array], pa.ListArray]


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Resolve a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def parse_sentencepiece_model(content: bytes) -> Any:
    """Parse a SentencePiece model file into a protobuf of its pieces and settings."""
    # The generated class cannot be pickled, so each process must import it locally.
    from sentencepiece.sentencepiece_model_pb2 import ModelProto

    return ModelProto.FromString(content)


@dataclass(frozen=True)
class TokenizerFile:
    """A broadcast tokenizer file: ``.model`` for sentencepiece or ``.json`` for tokenizers."""

    shared: Broadcast
    is_json: bool

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "TokenizerFile":
        """Read the file on the driver and broadcast it, so executors need no local copy."""
        if not path.endswith((".json", ".model")):
            raise ValueError(f"{path} is neither a .json nor a .model file")
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is larger than {MAX_FILE_BYTES:,} bytes")
        with open(path, "rb") as file:
            broadcast = spark.sparkContext.broadcast({"content": file.read()})
        return cls(broadcast, path.endswith(".json"))

    @property
    def content(self) -> bytes:
        return self.shared.value["content"]

    def open(self) -> "JsonTokenizer | PieceTokenizer":
        """Return one shared tokenizer per process, since discarded instances leak their caches."""
        cache = self.shared.value
        if "tokenizer" not in cache:
            cache["tokenizer"] = (
                JsonTokenizer if self.is_json else SentencePieceTokenizer
            )(self.content)
        return cache["tokenizer"]


@dataclass(frozen=True)
class TokensWithOffsets:
    """Tokens with their character offsets.

    ``decisive`` flags anchor tokens. If two encodings of overlapping text share a token that is an
    anchor in both, concatenating the first up to that token with the second from that token onwards
    gives the encoding of the full text.
    """

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    decisive: np.ndarray


class SentencePieceTokenizer:
    """Encodes with sentencepiece, without BOS or EOS tokens."""

    def __init__(self, content: bytes) -> None:
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        trainer_spec = parse_sentencepiece_model(content).trainer_spec
        self._merges_pairs = trainer_spec.model_type == trainer_spec.BPE
        self.size = self._library.vocab_size()

    def encoder(self) -> Encoder:
        return lambda texts: _to_list_array(
            [*map(self._library.encode, to_python_list(texts))]
        )

    def locate(self, text: str) -> TokensWithOffsets:
        """Encode one text with offsets.

        With BPE, every token is an anchor: a sequence of pieces is a valid encoding if and only if
        each adjacent pair is the encoding of its own text. Other models anchor at word starts.
        """
        encoding = self._library.encode_as_offset_mapping(text)
        starts, ends = np.array(encoding["offsets"], np.int64).reshape(-1, 2).T
        is_anchor = np.ones(len(starts), bool)
        if not self._merges_pairs:
            pieces = encoding["pieces"]
            is_anchor[1:] = [
                curr[0] == WORD_BOUNDARY_MARKER != prev[-1]
                for prev, curr in zip(pieces, pieces[1:])
            ]
        return TokensWithOffsets(
            np.array(encoding["ids"], np.int64), starts, ends, is_anchor
        )


class JsonTokenizer:
    """Encodes with Hugging Face tokenizers, without added special tokens, truncation or padding."""

    def __init__(self, content: bytes) -> None:
        # Spark gives each task one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_truncation()
        self._library.no_padding()
        self.size = self._library.get_vocab_size()
        probe = " One  two,\tthree's\r\n4 (five)\nsix\vseven\feight 九 "
        self._drops_blanks = self._ids(probe) == [
            *chain(*map(self._ids, probe.split()))
        ]
        added_tokens = self._library.get_added_tokens_decoder().values()
        self._folds_words = self._ids("Ones. TWOé, Ünd.") == self._ids(
            "ones . twoé , Ünd ."
        )
        self._folds_words &= all(token.content[0] in "<[" for token in added_tokens)

    def encoder(self) -> Encoder:
        """Return an encoder, caching token ids per word if the tokenizer discards whitespace."""
        if not self._drops_blanks:
            return lambda texts: _to_list_array(
                [*map(self._ids, to_python_list(texts))]
            )
        cached_encoder = CachedWordEncoder()

        def encode(texts: pa.Array) -> pa.ListArray:
            words = Words.of(_folded(texts) if self._folds_words else texts)
            return cached_encoder.spell(words, self._encode_words)

        return encode

    def locate(self, text: str) -> TokensWithOffsets:
        """Encode one text with offsets.

        Words are encoded independently, so the first token of each is an anchor. The two words at
        either end are excluded, because surrounding text could change how they are split.
        """
        encoding = self._library.encode(text, add_special_tokens=False)
        starts, ends = np.array(encoding.offsets, np.int64).reshape(-1, 2).T
        word_ids = np.array(encoding.word_ids, np.int64)
        is_anchor = (
            run_start_mask(word_ids)
            & (word_ids >= 2)
            & (word_ids <= word_ids.max(initial=0) - 2)
        )
        return TokensWithOffsets(
            np.array(encoding.ids, np.int64), starts, ends, is_anchor
        )

    def _ids(self, text: str) -> list[int]:
        return self._library.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in delimited batches, or one by one if the delimiter is ambiguous."""
        delimiter_ids = self._ids("~")
        encoded_batches = [_to_list_array([])]
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = to_python_list(words[start : start + WORDS_PER_CALL])
            ids = np.array(self._ids(" ~ ".join(batch) + " ~"), np.int32)
            delimiter_positions = (
                np.flatnonzero(ids == delimiter_ids[0])
                if len(delimiter_ids) == 1
                else []
            )
            if len(delimiter_positions) == len(batch):
                encoded_batches.append(
                    to_list_array(
                        np.delete(ids, delimiter_positions),
                        np.diff(delimiter_positions, prepend=-1) - 1,
                    )
                )
            else:
                encoded_batches.append(
                    _to_list_array([self._ids(word) for word in batch])
                )
        return pa.concat_arrays(encoded_batches)


class CachedWordEncoder:
    """Encodes texts from cached per-word token ids, calling the tokenizer only on cache misses.

    When the cache is full, it keeps the oldest half, which tends to include the frequent words.
    """

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = _to_list_array([])

    def spell(self, words: Words, encode: Encoder) -> pa.ListArray:
        """Return the token ids of each text."""
        while self._words.nbytes + self._ids.nbytes > MAX_REMEMBERED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        vocab_indices = (
            pc.index_in(self._words, words.vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        uncached_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._ids = pa.concat_arrays([self._ids, encode(uncached_words)])
        ids_per_word = self._ids.take(cache_indices).take(words.ids)
        lengths = run_sums(ids_per_word.value_lengths().to_numpy(), words.lengths)
        return to_list_array(ids_per_word.flatten(), lengths)


def _folded(texts: pa.Array) -> pa.Array:
    """Lowercase initials and split off trailing periods and commas to reduce distinct words."""
    data, sizes = unpack_binary(
        pc.binary_join_element_wise(" ", texts, " ", ""), np.uint8
    )
    upper_positions = np.flatnonzero((data >= ord("A")) & (data <= ord("Z")))
    punct_positions = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    # A combining accent may compose differently with an uppercase letter than with a lowercase one.
    initial_positions = upper_positions[
        (data[upper_positions - 1] <= ord(" ")) & (data[upper_positions + 1] < 0xCC)
    ]
    follows_letter = (data[punct_positions - 1] >= ord("a")) & (
        data[punct_positions - 1] <= ord("z")
    )
    punct_positions = punct_positions[
        follows_letter & (SPLIT_ON_WHITESPACE[data[punct_positions + 1]] == 0)
    ]
    data = data.copy()
    data[initial_positions] += ord("a") - ord("A")
    sizes = sizes + np.diff(punct_positions.searchsorted(lengths_to_offsets(sizes)))
    return pack_binary(np.insert(data, punct_positions, ord(" ")), sizes)


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    return pa.array(ids, pa.list_(pa.int32()))
