"""SentencePiece encoding and decoding that matches the library's output.

Pieces never cross word boundaries, so each task segments its distinct words only once, in sorted
order (see ``Lattice``), and then reassembles the texts from the encoded words.
"""

import codecs

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    pack_binary,
    to_python_list,
    run_lengths,
    run_sums,
    unpack_binary,
)
from tillsight.llm.batches import BATCH_BYTES, computed, text_or_empty
from tillsight.llm.piece_lattice import Lattice
from tillsight.llm.vocabularies import (
    WORD_BOUNDARY_MARKER,
    TokenizerFile,
    CachedWordEncoder,
    parse_sentencepiece_model,
)
from tillsight.llm.words import Words

# Larger chunks put more words in one trie, which gives longer common prefixes.
TRIE_CHUNK_BYTES = 2 * BATCH_BYTES
MAX_CACHE_SIZE = 400_000
# Sentinel for the word boundary marker during word splitting; this byte never occurs in UTF-8.
MARK_BYTE = b"\xff"


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``ids``, the piece ids of ``text`` under a unigram or BPE model, without BOS or EOS.

    Null or empty text has no ids; texts and words may be of any length. All rows, including
    duplicates, and all other columns are preserved; an existing ``ids`` column is replaced. Empty
    input returns an empty DataFrame.
    """
    model_file = _read_model(docs, model_path)
    ids = computed(
        text_or_empty(),
        lambda: _Encoder(model_file.content),
        "array<int>",
        TRIE_CHUNK_BYTES,
    )
    return docs.withColumn("ids", ids)


def decode_pieces(
    encoded: DataFrame, model_path: str, output_col: str = "text"
) -> DataFrame:
    """Decode ``ids`` to text, adding or replacing the column ``output_col``.

    Decoding reverses encoding, except that the word boundary marker U+2581 becomes a space and the
    model's normalisation is not undone. Control ids produce no text, and invalid UTF-8 bytes become
    U+FFFD. A null or empty list decodes to an empty string, and a null or unknown id to the model's
    ``unk_surface``. All rows and other columns are preserved.
    """
    model_file = _read_model(encoded, model_path)
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array().cast("array<int>"))
    return encoded.withColumn(
        output_col, computed(ids, lambda: _Decoder(model_file.content), "string")
    )


def _read_model(df: DataFrame, path: str) -> TokenizerFile:
    model_file = TokenizerFile.read(df.sparkSession, path)
    if model_file.is_json:
        raise ValueError(f"{path} is not a SentencePiece model")
    model = parse_sentencepiece_model(model_file.content)
    if model.trainer_spec.model_type not in (
        model.trainer_spec.UNIGRAM,
        model.trainer_spec.BPE,
    ):
        raise ValueError(f"{path} is neither a unigram nor a BPE model")
    for entry in model.pieces:
        spans_words = (
            entry.type == entry.NORMAL
            and WORD_BOUNDARY_MARKER in entry.piece.lstrip(WORD_BOUNDARY_MARKER)
        )
        if spans_words or entry.type in (entry.USER_DEFINED, entry.UNUSED):
            raise ValueError(
                f"{path}: pieces such as {entry.piece!r} are not supported"
            )
    return model_file


class _Encoder:
    def __init__(self, content: bytes) -> None:
        model = parse_sentencepiece_model(content)
        entries = list(enumerate(model.pieces))
        self._library = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._lattice = Lattice(
            {
                piece_id: entry.piece
                for piece_id, entry in entries
                if entry.type == entry.NORMAL
            },
            [entry.score for entry in model.pieces],
            model.trainer_spec.model_type == model.trainer_spec.BPE,
        )
        self._byte_ids = {
            int(e.piece[1:-1], 16): i for i, e in entries if e.type == e.BYTE
        }
        self._memory = CachedWordEncoder()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        self._lattice.forget(MAX_CACHE_SIZE)
        return self._memory.spell(self._marked_words(texts), self._encode_words)

    def _marked_words(self, texts: pa.Array) -> Words:
        """Normalise the texts and split them before each run of word boundary markers."""
        normalised = [
            self._library.normalize(text).encode() for text in to_python_list(texts)
        ]
        normalised = [
            text.replace(WORD_BOUNDARY_MARKER.encode(), MARK_BYTE)
            for text in normalised
        ]
        data, sizes = unpack_binary(pa.array(normalised, pa.binary()), np.uint8)
        is_word_start = data == MARK_BYTE[0]
        is_word_start[1:] &= data[:-1] != MARK_BYTE[0]
        is_word_start[lengths_to_offsets(sizes)[:-1][sizes > 0]] = True
        words = pack_binary(data, run_lengths(is_word_start)).dictionary_encode()
        vocabulary = pc.replace_substring(
            words.dictionary, MARK_BYTE, WORD_BOUNDARY_MARKER.encode()
        )
        return Words(
            vocabulary.cast(pa.string()),
            words.indices.to_numpy(),
            run_sums(is_word_start, sizes),
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids, lengths = [], []
        for path in self._lattice.segment(to_python_list(words.take(order))):
            if str in map(type, path):
                path = self._with_fallback(path)
            ids += path
            lengths.append(len(path))
        return to_list_array(np.array(ids, np.int32), lengths).take(np.argsort(order))

    def _with_fallback(self, path: list[int | str]) -> list[int]:
        """Encode unknown characters with byte fallback if available, else one UNK id per run."""
        ids, unk_id = [], self._library.unk_id()
        for piece in path:
            if not isinstance(piece, str):
                ids.append(piece)
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            elif ids[-1:] != [unk_id]:
                ids.append(unk_id)
        return ids


class _Decoder:
    def __init__(self, content: bytes) -> None:
        model = parse_sentencepiece_model(content)
        unk_surface = model.trainer_spec.unk_surface.encode()

        def get_surface(entry) -> bytes:
            if entry.type == entry.BYTE:
                return bytes([int(entry.piece[1:-1], 16)])
            if entry.type == entry.NORMAL:
                return entry.piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            return unk_surface if entry.type == entry.UNKNOWN else b""

        surfaces = [*map(get_surface, model.pieces), unk_surface]
        self._size = len(surfaces)
        # The second half holds the forms used at the start of a text, without the leading space.
        self._surfaces = pa.array(
            surfaces + [text[1:] for text in surfaces], pa.binary()
        )
        spec = model.normalizer_spec
        blank_surfaces = (b"", b" ") if spec.remove_extra_whitespaces else (b"",)
        self._opens_text = np.array([text not in blank_surfaces for text in surfaces])
        strip_leading_space = spec.add_dummy_prefix or spec.remove_extra_whitespaces
        has_marker = [
            entry.piece.startswith(WORD_BOUNDARY_MARKER) for entry in model.pieces
        ]
        self._loses_mark = np.array([*has_marker, False]) & strip_leading_space
        codecs.register_error("replace-each-byte", lambda error: ("�", error.start + 1))

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        lengths = id_lists.value_lengths().to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= self._size), self._size - 1, ids)
        nonblank_cumsum = lengths_to_offsets(self._opens_text[ids])
        is_leading = nonblank_cumsum[:-1] == np.repeat(
            nonblank_cumsum[lengths_to_offsets(lengths)[:-1]], lengths
        )
        ids[is_leading] += self._size * self._loses_mark[ids[is_leading]]
        texts = pc.binary_join(to_list_array(self._surfaces.take(ids), lengths), b"")
        texts = [
            text.decode(errors="replace-each-byte") for text in to_python_list(texts)
        ]
        return pa.array(texts, pa.string())
