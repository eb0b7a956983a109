"""SentencePiece byte-pair encoding (BPE) and decoding, with results identical to the sentencepiece library.

The library is only used to read the model file. Each task splits its texts into words and concatenates the distinct
words into one symbol array. Each round merges every word's best pair at all its occurrences, left to right,
vectorised across words. The array is then compacted, dropping words with no mergeable pair. No shuffle is needed.

Words are split between any two symbols that are never adjacent within a piece, since no merge can cross there. This
also applies to merged symbols, so a long run of letters splits within a few rounds into parts that merge in parallel.
"""

import os
import re
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdtape.llm.batches import (
    lengths_to_offsets,
    ragged_positions,
    strings_to_ragged_bytes,
    text_udf,
)

MODEL_FILE = "piece_bpe_32k.model"
SPACE_MARK = "▁"
_NO_MERGE = 2**30
# Sentinel pair index that marks the end of a word.
_WORD_END = -1


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece model as lookup arrays. The size depends on the model file, not on the corpus."""

    pieces: dict[str, int]
    """Maps each normal piece to its id, with the space mark replaced by a plain space."""
    character_ids: np.ndarray
    """Piece id by code point, or -1 if there is none. The last entry (-1) covers all higher code points."""
    byte_ids: np.ndarray
    adjacent_bytes: np.ndarray
    """Indexed by `left << 8 | right`: whether the two bytes are adjacent within some piece or character."""
    pairs: pd.Index
    """Keys of the form `left << 32 | right` for every two ids whose pieces are adjacent within a longer piece."""
    pair_ids: np.ndarray
    pair_ranks: np.ndarray
    """Lower ranks merge first; pairs that do not form a whole piece never merge. The last entry is for word ends."""
    surfaces: pa.Array
    """The decoded bytes of each id, followed by each id's variant for the start of a text."""
    is_control: np.ndarray
    space_block: int = 0
    """The length of the equal-sized pieces that a long run of spaces splits into, or 0 if there is no such length."""


@cache
def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a BPE model with byte fallback and no normalisation. Defaults to the model in `$TOKENIZER_DIR`."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    ids = list(range(model.get_piece_size()))
    is_control = model.is_control(ids)
    pieces = {}
    byte_ids = {}
    surfaces = []
    initial_surfaces = []
    for piece_id, raw_piece, is_byte in zip(
        ids, model.id_to_piece(ids), model.is_byte(ids), strict=True
    ):
        if is_byte:
            byte_ids[int(raw_piece[1:-1], 16)] = piece_id
            surface = initial_surface = bytes([int(raw_piece[1:-1], 16)])
        elif is_control[piece_id] or piece_id == model.unk_id():
            surface = initial_surface = model.decode([piece_id]).encode()
        else:
            piece = raw_piece.replace(SPACE_MARK, " ")
            pieces[piece] = piece_id
            surface = piece.encode()
            initial_surface = piece.removeprefix(" ").encode()
        surfaces.append(surface)
        initial_surfaces.append(initial_surface)

    probe = " Ａ  ﬁ\n"
    preserves_text = model.normalize(probe) == f" {probe}".replace(" ", SPACE_MARK)
    if (
        len(byte_ids) < 256
        or not preserves_text
        or any(" " in piece.lstrip(" ") for piece in pieces)
    ):
        raise ValueError(
            f"{model_path} must have byte fallback, no normalisation and no piece that spans words"
        )

    id_by_code_point = {
        ord(piece): piece_id for piece, piece_id in pieces.items() if len(piece) == 1
    }
    character_ids = np.full(max(id_by_code_point) + 2, -1, np.int32)
    character_ids[list(id_by_code_point)] = list(id_by_code_point.values())
    merge_table = _build_pair_merge_table(pieces)
    pair_ids = np.array(list(merge_table.values()), np.int32)
    _, ranks = np.unique(np.negative(model.get_score(ids)), return_inverse=True)
    vocabulary = Vocabulary(
        pieces=pieces,
        character_ids=character_ids,
        byte_ids=np.array([byte_ids[byte] for byte in range(256)]),
        adjacent_bytes=_build_byte_adjacency(pieces),
        pairs=pd.Index(list(merge_table)),
        pair_ids=pair_ids,
        pair_ranks=np.append(
            np.where(pair_ids < 0, _NO_MERGE, ranks[pair_ids]), _NO_MERGE
        ).astype(np.int32),
        surfaces=pa.array(surfaces + initial_surfaces, pa.binary()),
        is_control=np.array(is_control),
    )

    # Space-only pieces of equal rank merge left to right up to the longest one, regardless of what follows.
    space_pieces = sorted(
        piece for piece in pieces if len(piece) > 1 and not piece.strip(" ")
    )
    if len({ranks[pieces[space_piece]] for space_piece in space_pieces}) == 1:
        first_id = (
            _encode_words(pa.array([space_pieces[-1] * 2]), vocabulary)
            .values[0]
            .as_py()
        )
        if first_id == pieces[space_pieces[-1]] and not any(
            space_pieces[-1] in piece[:-1] for piece in pieces
        ):
            return replace(vocabulary, space_block=len(space_pieces[-1]))
    return vocabulary


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of the full `text`, without BOS or EOS ids.

    Null or empty text has no ids. All rows are kept, including duplicates, and empty input returns no rows. An
    existing `ids` column is replaced.
    """
    return docs.withColumn(
        "ids",
        text_udf(lambda texts: _encode_texts(texts, vocabulary), "array<int>")("text"),
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add or replace `decoded`, the text decoded from `ids`.

    Null lists, null ids and control ids decode to the empty string. Invalid UTF-8 bytes become U+FFFD.
    An out-of-vocabulary id fails the job, since it can only come from a different model.
    """

    @F.arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return _decode_lists(ids, vocabulary)

    return encoded.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Apply `encode` and then `decode` in a single Python UDF."""

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        ids = _encode_texts(texts, vocabulary)
        return [ids, _decode_lists(ids, vocabulary)]

    result = docs.withColumn(
        "ids", text_udf(encode_and_decode, "ids array<int>, decoded string")("text")
    )
    return result.withColumns(
        {"ids": result["ids"]["ids"], "decoded": result["ids"]["decoded"]}
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return round_trip(docs, load_vocabulary()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_pair_merge_table(pieces: dict[str, int]) -> dict[int, int]:
    """Map every two pieces that are adjacent within a longer piece to their merged id, or -1 if there is none."""
    suffixes = {piece[start:] for piece in pieces for start in range(len(piece) - 1)}
    substrings = sorted(
        {suffix[:end] for suffix in suffixes for end in range(2, len(suffix) + 1)}
    )
    return {
        pieces[substring[:split]] << 32
        | pieces[substring[split:]]: pieces.get(substring, -1)
        for substring in substrings
        for split in range(1, len(substring))
        if substring[:split] in pieces and substring[split:] in pieces
    }


def _build_byte_adjacency(pieces: dict[str, int]) -> np.ndarray:
    data, offsets = strings_to_ragged_bytes(pa.array(list(pieces)))
    adjacent = np.arange(2**16) & 0xC0 == 0x80
    adjacent[_byte_pairs(data)[ragged_positions(offsets)[1:] > 0]] = True
    return adjacent


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _run_offsets(positions: np.ndarray) -> np.ndarray:
    """Return the offsets that group ascending positions into runs of consecutive values."""
    return np.flatnonzero(np.diff(positions, prepend=-2, append=-4) != 1)


def _encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each text as a list of token ids."""
    prefixed = pc.binary_join_element_wise(
        "", pc.replace_substring(texts, SPACE_MARK, " "), " "
    )
    data, text_offsets = strings_to_ragged_bytes(
        pc.if_else(pc.equal(texts, ""), texts, prefixed)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.adjacent_bytes[_byte_pairs(data)]
    is_boundary[text_offsets] = True
    if block_size := vocabulary.space_block:
        continuation_spaces = np.flatnonzero((data == ord(" ")) & ~is_boundary[:-1])
        run_offsets = _run_offsets(continuation_spaces)
        spaces_before = ragged_positions(run_offsets) + 1
        # The trailing spaces of a run may still merge with the next word.
        is_boundary[continuation_spaces] = (spaces_before % block_size == 0) & (
            spaces_before + 2 * block_size
            <= np.repeat(np.diff(run_offsets), np.diff(run_offsets))
        )
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    ).dictionary_encode()

    ids_by_word = _encode_words(words.dictionary, vocabulary).take(words.indices)
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(np.searchsorted(word_offsets, text_offsets)),
        ids_by_word.values,
    )


def _encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word as a list of token ids. Unknown characters fall back to byte tokens, which never merge."""
    data, offsets = strings_to_ragged_bytes(words)
    code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    starts_character = (data & 0xC0) != 0x80
    character_id = vocabulary.character_ids.take(code_points, mode="clip")[
        np.cumsum(starts_character) - 1
    ]
    is_symbol = starts_character | (character_id < 0)
    symbols = np.where(character_id < 0, vocabulary.byte_ids[data], character_id)[
        is_symbol
    ]
    offsets = lengths_to_offsets(is_symbol)[offsets]
    ids = _apply_bpe_merges(symbols, offsets, vocabulary)
    return pa.ListArray.from_arrays(
        lengths_to_offsets(ids >= 0)[offsets], ids[ids >= 0]
    )


def _apply_bpe_merges(
    symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Merge until no mergeable pair remains. Return each piece id at its first symbol's position, and -1 elsewhere."""
    ids = np.full(len(symbols), -1, np.int32)
    original_positions = np.arange(len(symbols), dtype=np.int32)
    pairs = vocabulary.pairs.get_indexer(symbols << 32 | np.roll(symbols, -1))
    pairs[offsets[1:] - 1] = _WORD_END
    while len(symbols):
        word_ends = np.flatnonzero(pairs == _WORD_END) + 1
        ranks = vocabulary.pair_ranks[pairs]
        lengths = np.diff(word_ends, prepend=0)
        best_ranks = np.repeat(np.minimum.reduceat(ranks, word_ends - lengths), lengths)
        is_active = best_ranks < _NO_MERGE
        ids[original_positions[~is_active]] = symbols[~is_active]

        left = _simultaneous_merges(
            np.flatnonzero(is_active & (ranks == best_ranks)),
            symbols,
            pairs,
            word_ends,
            vocabulary,
        )
        symbols[left], pairs[left], is_active[left + 1] = (
            vocabulary.pair_ids[pairs[left]],
            pairs[left + 1],
            False,
        )
        is_stale = np.zeros(len(symbols), bool)
        is_stale[left] = is_stale[left - 1] = True

        active = np.flatnonzero(is_active)
        symbols = symbols[active]
        pairs = pairs[active]
        original_positions = original_positions[active]
        stale = np.flatnonzero(is_stale[active] & (pairs != _WORD_END))
        pairs[stale] = vocabulary.pairs.get_indexer(
            symbols[stale] << 32 | symbols[stale + 1]
        )
    return ids


def _simultaneous_merges(
    best: np.ndarray,
    symbols: np.ndarray,
    pairs: np.ndarray,
    word_ends: np.ndarray,
    vocabulary: Vocabulary,
) -> np.ndarray:
    """From the positions of each word's `best` pair, select those that sequential BPE would merge next.

    Among overlapping pairs, every other one is selected. If a merge creates a pair of equal or better rank, that
    pair takes priority over the rest, so the word's later merges are deferred to a subsequent round.
    """
    left = best[ragged_positions(_run_offsets(best)) % 2 == 0]
    merged_ids = vocabulary.pair_ids[pairs[left]].astype(np.int64)
    merge_ranks = vocabulary.pair_ranks[pairs[left]]
    prev_ids = np.where(
        np.diff(left, prepend=-3) == 2, np.roll(merged_ids, 1), symbols[left - 1]
    )
    next_ids = symbols.take(left + 2, mode="clip")
    blocks_later_merges = np.zeros(len(left), bool)
    for side, new_pairs in (
        (-1, prev_ids << 32 | merged_ids),
        (1, merged_ids << 32 | next_ids),
    ):
        new_ranks = vocabulary.pair_ranks[vocabulary.pairs.get_indexer(new_pairs)]
        blocks_later_merges |= (new_ranks <= merge_ranks) & (
            pairs[left + side] != _WORD_END
        )
    blocked_until = np.zeros(len(left) + 1, np.int64)
    blocked_until[1:][blocks_later_merges] = word_ends[
        np.searchsorted(word_ends, left[blocks_later_merges], side="right")
    ]
    return left[left >= np.maximum.accumulate(blocked_until)[:-1]]


def _decode_lists(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each list of ids by gathering all piece bytes at once and splitting them at the list boundaries."""
    ids = id_lists.flatten().fill_null(0).to_numpy()
    emits_text = (
        id_lists.flatten().is_valid().to_numpy(zero_copy_only=False)
        & ~vocabulary.is_control[ids]
    )
    offsets = lengths_to_offsets(emits_text)[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    ids = ids[emits_text]
    ids[offsets[:-1][np.diff(offsets) > 0]] += len(vocabulary.is_control)
    data, piece_offsets = strings_to_ragged_bytes(vocabulary.surfaces.take(ids))
    text_offsets = pa.py_buffer(piece_offsets[offsets].astype(np.int32))
    texts = pa.Array.from_buffers(
        pa.binary(), len(id_lists), [None, text_offsets, pa.py_buffer(data)]
    )
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        escaped = (text.decode(errors="surrogateescape") for text in texts.to_pylist())
        return pa.array(
            [re.sub(r"[\udc80-\udcff]", "\ufffd", text) for text in escaped],
            pa.string(),
        )
