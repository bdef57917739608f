"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

The sentencepiece library reads the model file and applies its normalisation rules. Merging and
decoding are implemented here, and each Arrow batch is validated against the library.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tipsight.errors import CheckFailed, InputError
from tipsight.llm.batches import decoded, map_slices, share
from tipsight.llm.columns import utf8_bytes, with_struct_fields

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARKER = "▁"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Appending this protobuf fragment to a model disables its dummy prefix and whitespace trimming.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"
_IDS_TYPE = pa.list_(pa.int32())
_ROUND_TRIP_TYPE = pa.struct({"ids": _IDS_TYPE, "decoded": pa.string()})
_MEMO_BYTES = 64 << 20
_CACHE_ENTRY_BYTES = 120


class PieceTokenizer:
    """A BPE tokenizer with byte fallback, small enough to broadcast to every executor.

    A merge cannot span a byte pair that occurs in no piece. Texts are split at these boundaries,
    mostly into words, and each new segment is encoded once and cached. Every new segment is
    validated against sentencepiece, as is every `check_every`-th full text in a batch, starting
    with the first. A mismatch raises `CheckFailed`.
    """

    def __init__(self, model: bytes, check_every: int = 128) -> None:
        self._library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self._segment_library = sentencepiece.SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_SPEC
        )
        self._check_every = check_every
        self._scores: dict[str, float] = {}
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        pieces = processor.id_to_piece(list(range(processor.get_piece_size())))
        surfaces = []
        for token_id, piece in enumerate(pieces):
            if processor.is_byte(token_id):
                self._byte_ids[int(piece[1:-1], 16)] = token_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                self._scores[piece], self._ids[piece] = (
                    processor.get_score(token_id),
                    token_id,
                )
                surfaces.append(piece.replace(_SPACE_MARKER, " ").encode())
        if len(self._byte_ids) < 256:
            raise InputError("The vocabulary must have byte fallback")
        self._surfaces = pa.array(surfaces, pa.binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        adds_dummy_prefix = processor.normalize("a").startswith(_SPACE_MARKER)
        self._opens_with_added_space = (
            np.char.startswith(pieces, _SPACE_MARKER) & adds_dummy_prefix
        )

        self._may_join = np.zeros((256, 256), bool)
        self._may_join[:, 0x80:0xC0] = True  # UTF-8 continuation bytes
        byte_pairs = {
            pair for data in map(str.encode, self._ids) for pair in zip(data, data[1:])
        }
        self._may_join[tuple(zip(*byte_pairs))] = True
        self._memo: dict[str, bytes] = {}
        self._older_memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    @classmethod
    def load(
        cls, spark: SparkSession, path: str | None = None, check_every: int = 128
    ) -> PieceTokenizer:
        """Load a model from a Spark-readable path, or the default model from `TOKENIZER_DIR`."""
        if path is not None:
            content = spark.read.format("binaryFile").load(path).first()["content"]
            return cls(bytes(content), check_every)
        with open(
            os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(file.read(), check_every)

    def encode(self, texts: list[str], add_bos: bool, add_eos: bool) -> pa.Array:
        segments, offsets = self._segments(
            [self._library.normalize(t).encode() for t in texts]
        )
        dict_encoded = segments.dictionary_encode()
        packed_ids = pa.array(
            self._recall(dict_encoded.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids_per_text = pa.ListArray.from_arrays(
            offsets, packed_ids.take(dict_encoded.indices)
        )
        packed_texts = pc.binary_join(ids_per_text, b"")
        bos = array("i", [self._library.bos_id()] * add_bos).tobytes()
        eos = array("i", [self._library.eos_id()] * add_eos).tobytes()
        ids = [
            np.frombuffer(bos + packed + eos, np.int32)
            for packed in packed_texts.to_pylist()
        ]
        for text, actual_ids in zip(
            texts[:: self._check_every], ids[:: self._check_every]
        ):
            if actual_ids.tolist() != self._library.encode(
                text, add_bos=add_bos, add_eos=add_eos
            ):
                raise CheckFailed(
                    f"sentencepiece encodes the text {text[:80]!r} differently"
                )
        return pa.array(ids, _IDS_TYPE)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode token id lists. Null lists and lists with an out-of-range id decode to null."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (0 <= flat_ids) & (flat_ids < len(self._surfaces))
        offsets = np.cumsum([0, *ids.value_lengths().fill_null(0).to_pylist()])
        surfaces = self._surfaces.take(pa.array(flat_ids, mask=~in_vocab))
        texts = [
            (
                self._text(flat_ids[start:end], surfaces[start:end])
                if is_valid and in_vocab[start:end].all()
                else None
            )
            for start, end, is_valid in zip(
                offsets, offsets[1:], ids.is_valid().to_pylist()
            )
        ]
        for row in range(0, len(texts), self._check_every):
            if texts[row] is not None and texts[row] != self._library.decode(
                ids[row].as_py()
            ):
                raise CheckFailed(
                    f"sentencepiece decodes the text {texts[row][:80]!r} differently"
                )
        return pa.array(texts, pa.string())

    def merge(self, segment: str) -> list[int]:
        """Encode a segment by applying BPE merges, highest score first and leftmost on ties.

        The heap stores candidate pairs as (-score, start, end). Entries invalidated by a merge are
        deleted lazily: they stay in the heap and are skipped when popped.
        """
        get_score, length = self._scores.get, len(segment)
        scores = enumerate(map(get_score, map(add, segment, segment[1:])))
        heap = [
            (-score, start, start + 2) for start, score in scores if score is not None
        ]
        heapq.heapify(heap)
        # `ends` maps each symbol's start offset to its end offset; `starts` is the reverse mapping.
        ends = [*range(1, length + 1), -1]
        starts = list(range(-1, length))
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, -1, start
            if start and (score := get_score(segment[starts[start] : end])) is not None:
                heapq.heappush(heap, (-score, starts[start], end))
            if (
                end < length
                and (score := get_score(segment[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (-score, start, ends[end]))

        ids, start = [], 0
        while start < length:
            symbol, start = segment[start : ends[start]], ends[start]
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids.extend(self._byte_ids[byte] for byte in symbol.encode())
        return ids

    def _segments(self, texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat segment array and the list offsets that group it by text."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._may_join.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(segment_offsets) - 1, *map(pa.py_buffer, (segment_offsets, data))
        )
        return segments, np.searchsorted(segment_offsets, text_offsets).astype(np.int32)

    def _recall(self, segments: list[str]) -> list[bytes]:
        """Return packed token ids for distinct segments, encoding and caching any misses.

        Entries that go unused for a full cache generation are evicted.
        """
        if self._memo_bytes > _MEMO_BYTES:
            self._older_memo, self._memo, self._memo_bytes = self._memo, {}, 0
        cached = list(map(self._memo.get, segments))
        misses = {
            s: self._older_memo.get(s)
            for s, ids in zip(segments, cached)
            if ids is None
        }
        uncached = [segment for segment, ids in misses.items() if ids is None]
        expected = (
            self._segment_library.encode(uncached, num_threads=1) if uncached else []
        )
        for segment, expected_ids in zip(uncached, expected):
            ids = self.merge(segment)
            if ids != expected_ids:
                raise CheckFailed(f"sentencepiece encodes {segment[:80]!r} differently")
            misses[segment] = array("i", ids).tobytes()
        self._memo.update(misses)
        self._memo_bytes += sum(map(len, [*misses, *misses.values()]))
        self._memo_bytes += _CACHE_ENTRY_BYTES * len(misses)
        return [ids or misses[segment] for segment, ids in zip(segments, cached)]

    def _text(self, ids: np.ndarray, surfaces: pa.Array) -> str:
        # Byte pieces do not combine across control tokens, so decode each run separately.
        is_empty = self._is_silent[ids]
        run_offsets = np.concatenate(
            [[0], np.flatnonzero(is_empty), [len(ids)]], dtype=np.int32
        )
        runs = pc.binary_join(
            pa.ListArray.from_arrays(run_offsets, surfaces), b""
        ).to_pylist()
        text = "".join(map(_decode_utf8_lenient, runs))
        return (
            text[1:]
            if text and self._opens_with_added_space[ids[is_empty.argmin()]]
            else text
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    add_bos: bool = False,
    add_eos: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add an `ids` column with the token ids of each text, without truncation.

    Null or empty text produces only the requested BOS and EOS ids. Rows are encoded independently
    with no shuffle, so duplicates are preserved and empty input gives empty output. An existing
    `ids` column is overwritten, and all other columns are preserved.
    """

    def encode_batch(worker_tokenizer: PieceTokenizer, texts: pa.Array) -> pa.Array:
        return worker_tokenizer.encode(decoded(texts), add_bos, add_eos)

    return docs.withColumn(
        "ids",
        _apply_tokenizer(
            docs, tokenizer, encode_batch, utf8_bytes(text_col), _IDS_TYPE
        ),
    )


def decode_ids(
    df: DataFrame, tokenizer: PieceTokenizer, ids_col: str = "ids"
) -> DataFrame:
    """Add a `decoded` text column, which is null if the id list is null or has an out-of-range id.

    Control tokens are omitted, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    ids = F.col(ids_col).try_cast("array<int>")
    texts = _apply_tokenizer(df, tokenizer, PieceTokenizer.decode, ids, pa.string())
    return df.withColumn("decoded", texts)


def encode_and_decode(
    docs: DataFrame,
    tokenizer: PieceTokenizer,
    add_bos: bool = False,
    add_eos: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Apply the equivalent of `encode_texts` followed by `decode_ids` in a single Python UDF."""

    def round_trip(worker_tokenizer: PieceTokenizer, texts: pa.Array) -> pa.Array:
        ids = worker_tokenizer.encode(decoded(texts), add_bos, add_eos)
        return pa.StructArray.from_arrays(
            [ids, worker_tokenizer.decode(ids)], fields=list(_ROUND_TRIP_TYPE)
        )

    return with_struct_fields(
        docs,
        _apply_tokenizer(
            docs, tokenizer, round_trip, utf8_bytes(text_col), _ROUND_TRIP_TYPE
        ),
    )


def _apply_tokenizer(
    df: DataFrame,
    tokenizer: PieceTokenizer,
    batch_fn: Callable[[PieceTokenizer, pa.Array], pa.Array],
    column: Column,
    return_type: pa.DataType,
) -> Column:
    # Workers reuse broadcast values across tasks, which also preserves the segment cache.
    tokenizer_bc = share(df.sparkSession, tokenizer)
    return map_slices(
        column, lambda values: batch_fn(tokenizer_bc.value, values), return_type
    )


def _decode_utf8_lenient(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )
