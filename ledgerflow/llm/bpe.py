"""Byte-level BPE encoding and decoding, without a shuffle.

The vocabulary is broadcast. Each Python worker builds its own transducer and caches it in the broadcast
value for reuse across tasks.
"""

import base64
import re
import sys
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.bpe_transducer import MergeTransducer
from ledgerflow.llm.documents import document_text, pack_rows, unpack_rows

# Pre-tokenisation pattern for GPT-2 style vocabularies; tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The characters with Unicode's White_Space property.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

ROUND_TRIP_COLUMNS = ("packed_ids", "decoded_text")

ENCODE_BATCH_BYTES = 4 * 2**20
MAX_CACHED_SEGMENTS = 340_000
MAX_CACHED_SEGMENT_LENGTH = 64

Coder = TypeVar("Coder")


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary from a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """Encodes and decodes columns with one vocabulary and no special tokens. Rows are independent."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]) -> None:
        self._shared = spark.sparkContext.broadcast({"ranks": dict(ranks)})

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add a `token_ids` column. Null and empty texts produce an empty array."""
        encode_udf = arrow_udf(self._encoded, "array<int>")
        return docs.withColumn("token_ids", encode_udf(document_text().cast("binary")))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add a `decoded_text` column by decoding `token_ids`.

        A null array decodes to an empty string. Null ids, unknown ids and invalid UTF-8 decode to U+FFFD.
        """
        return df.withColumn(
            "decoded_text", arrow_udf(self._decoded, "string")("token_ids")
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and decode in one pass, adding `packed_ids` (little-endian int32) and `decoded_text`."""

        @arrow_udf("packed_ids binary, decoded_text string")
        def round_trip_udf(texts: pa.Array) -> pa.Array:
            id_lists = self._encoded(texts)
            packed_ids = _build_binary_array(
                4 * id_lists.offsets.to_numpy(),
                id_lists.values.to_numpy().view(np.uint8),
            )
            return pa.StructArray.from_arrays(
                [packed_ids, self._decoded(id_lists)], ROUND_TRIP_COLUMNS
            )

        packed = pack_rows(
            docs,
            ROUND_TRIP_COLUMNS,
            trip=round_trip_udf(document_text().cast("binary")),
        )
        return unpack_rows(packed, "trip.*")

    def _encoded(self, texts: pa.Array) -> pa.Array:
        return self._kept(TextEncoder).encode(texts)

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        decode = self._kept(TokenDecoder).decode
        texts = (
            "".join(decode(ids.values)) if ids.is_valid else "" for ids in id_lists
        )
        return pa.array(texts, pa.string())

    def _kept(self, coder_cls: type[Coder]) -> Coder:
        worker_cache = self._shared.value
        if coder_cls.__name__ not in worker_cache:
            worker_cache[coder_cls.__name__] = coder_cls(worker_cache["ranks"])
        return worker_cache[coder_cls.__name__]


class TextEncoder:
    """Encodes Arrow arrays of texts, running the split pattern and transducer once per distinct segment."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        self._transducer = MergeTransducer(ranks)
        self._pieces = _compile_split_pattern().findall
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Texts must be non-null UTF-8."""
        texts = texts.cast(pa.binary())
        chunks = [self._encode_step(batch) for batch in _iter_text_batches(texts)]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def _encode_step(self, texts: pa.BinaryArray) -> pa.ListArray:
        text_offsets, content = _get_offsets_and_bytes(texts)
        is_boundary = _find_safe_split_boundaries(content)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        segments = _build_binary_array(boundaries, content).dictionary_encode()

        distinct_segments = segments.dictionary.to_numpy(zero_copy_only=False)
        encoded = [
            self._known.get(segment) or self._learn(segment)
            for segment in distinct_segments
        ]
        id_offsets, ids = _get_offsets_and_bytes(
            pa.array(encoded, pa.binary()).take(segments.indices)
        )
        return pa.ListArray.from_arrays(
            id_offsets[boundaries.searchsorted(text_offsets)] // 4, ids.view(np.int32)
        )

    def _learn(self, segment: bytes) -> bytes:
        ids = []
        for piece in self._pieces(segment.decode(errors="replace")):
            ids += self._transducer.encode(piece.encode())
        encoded = array("i", ids).tobytes()
        if len(self._known) >= MAX_CACHED_SEGMENTS:
            self._known.clear()
        if len(segment) <= MAX_CACHED_SEGMENT_LENGTH:
            self._known[segment] = encoded
        return encoded


class TokenDecoder:
    """Incrementally decodes a stream of token ids."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._unknown = max(ranks.values()) + 1
        tokens = [
            id_to_token.get(rank, "\ufffd".encode())
            for rank in range(self._unknown + 1)
        ]
        self._tokens = pa.array(tokens, pa.binary())

    def decode(self, ids: pa.Array, batch_size: int = 2**16) -> Iterator[str]:
        """Decode `batch_size` ids at a time, yielding the characters completed by each batch."""
        decoder = IncrementalUtf8Decoder()
        for start in range(0, len(ids), batch_size):
            batch = ids.slice(start, batch_size)
            batch = (batch.fill_null(-1) if batch.null_count else batch).to_numpy()
            tokens = self._tokens.take(
                np.where((batch >= 0) & (batch < self._unknown), batch, self._unknown)
            )
            yield decoder.feed(_get_offsets_and_bytes(tokens)[1].tobytes())
        yield decoder.finish()


class IncrementalUtf8Decoder:
    """Incrementally decodes UTF-8, handling tokens that end in the middle of a character.

    The state is the incomplete trailing character: its buffered bytes and how many more it needs. A
    character has at most four bytes, so only the last three bytes of a block determine the next state.
    """

    def __init__(self) -> None:
        self._open = b""

    def feed(self, block: bytes) -> str:
        """Return the characters completed by `block`, buffering any incomplete trailing character."""
        content = self._open + block
        pending = needed = 0
        for byte in content[-3:]:
            if 0xC2 <= byte <= 0xF4:
                pending = 1
                needed = 1 + (byte >= 0xE0) + (byte >= 0xF0)
            elif 0x80 <= byte <= 0xBF and needed > 1:
                pending, needed = pending + 1, needed - 1
            else:
                pending = needed = 0
        complete, self._open = (
            content[: len(content) - pending],
            content[len(content) - pending :],
        )
        return complete.decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, returning U+FFFD for an incomplete character or an empty string otherwise."""
        remainder, self._open = self._open, b""
        return remainder.decode(errors="replace")


def _compile_split_pattern() -> re.Pattern:
    """Compile `SPLIT_PATTERN`, expanding classes from Arrow's tables (same Unicode version as tiktoken)."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    characters = pa.array(code_points.view("<U1"))

    def format_ranges(is_member: pa.Array) -> str:
        edges = np.flatnonzero(
            np.diff(np.asarray(is_member), prepend=False, append=False)
        )
        return "".join(
            f"{chr(start)}-{chr(end - 1)}" for start, end in edges.reshape(-1, 2)
        )

    letter = format_ranges(pc.utf8_is_alpha(characters))
    number = format_ranges(pc.utf8_is_numeric(characters))
    expansions = {
        r"[^\s\p{L}\p{N}]": f"[^{_WHITE_SPACE}{letter}{number}]",
        r"\p{L}": f"[{letter}]",
        r"\p{N}": f"[{number}]",
        r"\s": f"[{_WHITE_SPACE}]",
        r"\S": f"[^{_WHITE_SPACE}]",
    }
    return re.compile(
        re.sub(
            "|".join(map(re.escape, expansions)),
            lambda m: expansions[m[0]],
            SPLIT_PATTERN,
        )
    )


def _find_safe_split_boundaries(content: np.ndarray) -> np.ndarray:
    """Return a mask of offsets where the two adjacent bytes alone guarantee a split pattern boundary.

    These occur after an ASCII letter followed by non-letter ASCII, and before a space followed by visible ASCII.
    """
    is_letter = (content | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (content[1:] < 0x80)
    is_boundary[:-2] |= (
        (content[:-1] == 0x20) & (content[1:] > 0x20) & (content[1:] < 0x7F)
    )
    return is_boundary


def _get_offsets_and_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the value offsets, rebased to 0, and the concatenated bytes of all values."""
    _, offsets, content = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _build_binary_array(offsets: np.ndarray, content: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _iter_text_batches(texts: pa.BinaryArray) -> Iterator[pa.BinaryArray]:
    """Yield batches of about `ENCODE_BATCH_BYTES` without splitting any text."""
    offsets = _get_offsets_and_bytes(texts)[0].astype(np.int64)
    start = 0
    while start < len(texts):
        end = int(offsets.searchsorted(offsets[start] + ENCODE_BATCH_BYTES))
        yield texts[start:end]
        start = end
