"""Byte-level BPE encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Text is pre-tokenized into pieces such as words, and each piece starts as a doubly linked list of
bytes. A priority queue orders candidate merges by rank, so a piece of n bytes takes O(n log n) time
however long it is. Token ids match those of the ``tokenizers`` library without added special tokens.
"""

import json
import os
import re
import sys
from array import array
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from hashlib import sha256
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from racklake.functions.text import WHITE_SPACE
from racklake.llm.arrays import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    chunk_slices,
)
from racklake.llm.tables import read_corpus_table
from racklake.llm.texts import CHUNK_BYTES, Texts, apply_text_udf

VOCABULARY_FILE = "byte_bpe_50k.json"
# Each Python worker caches the token ids of this many short pieces.
MAX_CACHED_PIECES = 400_000
_MAX_CACHED_LENGTH = 40

# Bytes that a vocabulary file represents as the character with the same code point.
_PRINTABLE_BYTES = (*range(33, 127), *range(161, 173), *range(174, 256))
_BEYOND_BASIC_PLANE = re.compile("[\U00010000-\U0010ffff]")

# Maps a pair of token ids to (merge rank, merged token id).
Merges = Mapping[tuple[int, int], tuple[int, int]]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id tables, merge rules and special token ids."""

    spellings: list[bytes]
    byte_ids: list[int]
    merges: Merges
    special_ids: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default ``VOCABULARY_FILE`` in the TOKENIZER_DIR directory."""
        file = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
        config = json.loads(file.read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")
        ids = config["model"]["vocab"]
        unprintable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(256 + i): byte for i, byte in enumerate(unprintable)}
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            ids[token]: bytes(map(char_to_byte.get, token))
            for token in ids.keys() - special_ids
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        return cls(
            spellings=[
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 1)
            ],
            byte_ids=[ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)],
            merges={
                (ids[a], ids[b]): (rank, ids[a + b])
                for rank, (a, b) in enumerate(pairs)
            },
            special_ids=special_ids,
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config["normalizer"] or pre_tokenizer["add_prefix_space"])
        and not any(map(model.get, model_options))
        and not any(
            any(map(token.get, token_options)) for token in config["added_tokens"]
        )
    )


def apply_merges(symbols: Sequence[int], merges: Merges) -> list[int]:
    """Merge token ids until no rule applies, lowest rank first and leftmost on a tie."""
    # None is the sentinel for both ends of the list, and also marks symbols removed by a merge.
    symbols = [*symbols, None]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(symbols) - 1))
    queue = [
        (merges[pair], i) for i, pair in enumerate(pairwise(symbols)) if pair in merges
    ]
    heapify(queue)
    while queue:
        merge, left = heappop(queue)
        right = next_index[left]
        is_stale = merges.get((symbols[left], symbols[right])) != merge
        if is_stale:
            continue
        symbols[left], symbols[right] = merge[1], None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if candidate := merges.get((symbols[before], symbols[left])):
            heappush(queue, (candidate, before))
        if candidate := merges.get((symbols[left], symbols[after])):
            heappush(queue, (candidate, left))
    return [symbol for symbol in symbols if symbol is not None]


@cache
def piece_pattern(last_code_point: int = sys.maxunicode) -> str:
    """Build the GPT-2 pre-tokenizer regex, with letter and number ranges up to ``last_code_point``.

    Python's ``re`` has no Unicode categories, so they are taken from Arrow.
    """
    code_points = np.arange(last_code_point + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    offsets = np.append(np.flatnonzero(encoded & 0xC0 != 0x80), len(encoded))
    characters = Texts(encoded, offsets).to_arrow().cast(pa.string())

    def to_char_ranges(mask: pa.Array) -> str:
        flags = mask.to_numpy(zero_copy_only=False)
        runs = np.flatnonzero(np.diff(flags, prepend=False, append=False)).reshape(
            -1, 2
        )
        return "".join(f"{chr(start)}-{chr(end - 1)}" for start, end in runs)

    letters = to_char_ranges(pc.utf8_is_alpha(characters))
    numbers = to_char_ranges(pc.utf8_is_numeric(characters))
    return (
        f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+"
        f"| ?[^{WHITE_SPACE}{letters}{numbers}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
    )


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[Texts], pa.ListArray]:
    special_ids = vocabulary.special_ids
    byte_ids = vocabulary.byte_ids
    longest_first = sorted(special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    # Character classes limited to the Basic Multilingual Plane (BMP) match several times faster.
    bmp_pattern = re.compile(piece_pattern(0xFFFF))
    full_pattern = re.compile(piece_pattern())
    # A worker deserialises a broadcast once, so the dict acts as a cache shared by all its tasks.
    broadcast_state = spark.sparkContext.broadcast((vocabulary.merges, {}))

    def encode_ordinary(text: str) -> bytes:
        merges, piece_cache = broadcast_state.value
        if len(piece_cache) > MAX_CACHED_PIECES:
            piece_cache.clear()

        def encode_piece(piece: str) -> bytes:
            ids = apply_merges([byte_ids[byte] for byte in piece.encode()], merges)
            packed = array("i", ids).tobytes()
            if len(piece) <= _MAX_CACHED_LENGTH:
                piece_cache[piece] = packed
            return packed

        pattern = full_pattern if _BEYOND_BASIC_PLANE.search(text) else bmp_pattern
        return b"".join(
            [
                piece_cache.get(piece) or encode_piece(piece)
                for piece in pattern.findall(text)
            ]
        )

    def encode_with_special_tokens(text: str) -> bytes:
        return b"".join(
            array("i", [special_ids[part]]) if i % 2 else encode_ordinary(part)
            for i, part in enumerate(special_pattern.split(text))
        )

    def encode(texts: Texts) -> pa.Array:
        packed = [
            encode_with_special_tokens(text.decode(errors="replace"))
            for text in texts.to_arrow().to_pylist()
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        return to_list_array(
            ids, lengths_to_offsets([len(buf) // ids.itemsize for buf in packed])
        )

    return encode


def _make_decoder(
    spark: SparkSession, vocabulary: Vocabulary
) -> Callable[[pa.ListArray], pa.Array]:
    broadcast_vocab = spark.sparkContext.broadcast(
        pa.array([*vocabulary.spellings, b""])
    )
    unknown_id = len(vocabulary.spellings)

    def decode(id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
        tokens = Texts.of(broadcast_vocab.value.take(np.minimum(ids, unknown_id)))
        texts = Texts(
            tokens.data, tokens.bounds[lengths_to_offsets(_list_lengths(id_lists))]
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_arrow().to_pylist()]
        )

    return decode


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()


def encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids`` for each text, without truncation. Null and empty texts get an empty array.

    A special token string in the text, such as ``<|endoftext|>``, is encoded as that token.
    """
    encode = _make_encoder(docs.sparkSession, vocabulary)
    return docs.withColumn("token_ids", apply_text_udf(encode, "array<int>"))


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, keeping special tokens.

    Null ids, unknown ids and null arrays decode to the empty string. Invalid UTF-8 becomes U+FFFD.
    """
    decode = _make_decoder(encoded.sparkSession, vocabulary)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in chunk_slices(_list_lengths(batch), CHUNK_BYTES):
                yield decode(batch[chunk])

    ids = F.col("token_ids").cast("array<int>")
    return encoded.withColumn("decoded", F.arrow_udf(decode_batches, "string")(ids))


def encode_with_round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode each text in the same task, to avoid transferring the token ids in between.

    Returns ``doc_id``, ``token_ids``, ``n_tokens``, the SHA-256 digests ``ids_sha256`` (of
    little-endian 32-bit ids) and ``decoded_sha256``, and ``round_trips``, which is true if the
    decoded text equals the input. Null text is treated as empty.
    """
    encode, decode = (
        factory(docs.sparkSession, vocabulary)
        for factory in (_make_encoder, _make_decoder)
    )

    def check_round_trip(texts: Texts) -> pa.Array:
        id_lists = encode(texts)
        decoded = decode(id_lists).cast(pa.binary())
        return to_struct_array(
            token_ids=id_lists,
            n_tokens=_list_lengths(id_lists).astype(np.int64),
            ids_sha256=[
                sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
                for ids in id_lists
            ],
            decoded_sha256=[sha256(text).hexdigest() for text in decoded.to_pylist()],
            round_trips=pc.equal(decoded, texts.to_arrow()),
        )

    result = apply_text_udf(
        check_round_trip,
        "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string, "
        "round_trips boolean",
    )
    return docs.select("doc_id", result.alias("checked")).select("doc_id", "checked.*")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_with_round_trip(
        read_corpus_table(spark, data_dir, "documents"), Vocabulary.load()
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
