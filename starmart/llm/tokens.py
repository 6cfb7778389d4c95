"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from operator import attrgetter
from pathlib import Path
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starmart.llm.batches import SLICE_BYTES, slices
from starmart.llm.rows import (
    ROW,
    columns,
    row_schema_with,
    select_row_and_text,
    unpack_row,
)

ID_BYTES = 4
# Per-task word cache limits: the entry count at which it is cleared (about 80 MB), and the longest word cached.
REMEMBERED_WORDS = 600_000
REMEMBERED_WORD_BYTES = 64

_LATIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_SPACE = re.compile(rb"\s|\Z")
# The byte-level alphabet maps printable bytes to themselves and the rest to code points starting at 256.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = {byte: 256 + rank for rank, byte in enumerate(_UNPRINTABLE)}


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    passthrough_cols: Sequence[str] = (),
    *,
    end_id: int,
    piece_tokens: int = 4096,
) -> DataFrame:
    """Return one row per piece: zero-based ``piece``, ``start``, ``length``, and little-endian 32-bit ``ids``.

    ``end_id`` is appended to each document's token ids, so a null or empty document yields a
    single-token piece. Only documents longer than ``piece_tokens`` are split, and no tokens are dropped.
    Duplicate rows and rows with null ids each produce their own pieces. Empty input returns no rows, and
    other columns are dropped unless listed in ``passthrough_cols``. Only the driver needs ``tokenizer_file``.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    piece_bytes = piece_tokens * ID_BYTES

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slices(batches):
            encoder = encoder or CachingEncoder(
                Tokenizer.from_str(tokenizer_json.value)
            )
            pieces = []
            for row_index, text in enumerate(
                batch["text"].cast(pa.large_binary()).to_pylist()
            ):
                ids = encoder.encode(text) + _ids_to_bytes([end_id])
                pieces += [
                    (row_index, i // piece_bytes, ids[i : i + piece_bytes])
                    for i in range(0, len(ids), piece_bytes)
                ]
            row_indices, piece_numbers, chunks = zip(*pieces)
            starts = [n * piece_tokens for n in piece_numbers]
            lengths = [len(chunk) // ID_BYTES for chunk in chunks]
            values = (
                batch[ROW].take(list(row_indices)),
                pa.array(piece_numbers, pa.int32()),
                starts,
                lengths,
                list(chunks),
            )
            yield pa.record_batch(
                dict(zip((ROW, "piece", "start", "length", "ids"), values))
            )

    texts = select_row_and_text(docs, passthrough_cols)
    pieces = texts.mapInArrow(
        tokenize_batches,
        row_schema_with(texts, "piece int, start bigint, length bigint, ids binary"),
    )
    return unpack_row(pieces, columns("piece", "start", "length", "ids"))


class CachingEncoder:
    """Tokenizer wrapper that produces the same ids faster by caching them per word.

    A tokenizer that discards whitespace encodes each word independently, so words can be encoded once
    and cached. Other tokenizers are detected with a probe text and fall back to encoding full texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = _WordIdCache(tokenizer)
        probe = " ".join(
            f"{chr(code)}word Word{chr(code)}\n\tword{chr(code)}s. "
            for code in range(0x21, 0x100)
        )
        self._goes_by_words = self._encode_words(probe.encode()) == _encode_full_text(
            tokenizer, probe
        )

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text as packed token ids."""
        if self._goes_by_words:
            return self._encode_words(text)
        return _encode_full_text(self._tokenizer, text.decode(errors="replace"))

    def _encode_words(self, text: bytes) -> bytes:
        chunks, start = [], 0
        while start < len(text):
            end = _SPACE.search(text, start + SLICE_BYTES).start()
            chunks.append(
                b"".join(map(self._words.__getitem__, text[start:end].split()))
            )
            start = end
        return b"".join(chunks)


class _WordIdCache(dict):
    """Lazily populated cache of token ids per word.

    Normalisation and pre-tokenization cost more than the BPE merges. A Latin word and its trailing
    punctuation need neither, so they are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        latin_match = _LATIN_WORD.fullmatch(text)
        if not latin_match:
            ids = _encode_full_text(self._tokenizer, text)
        elif (letters := latin_match[1].lower()) != text:
            ids = self[letters.encode()] + self[latin_match[2].encode()]
        else:
            symbols = (
                text
                if text.isascii()
                else word.decode("latin-1").translate(_BYTE_ALPHABET)
            )
            ids = _ids_to_bytes(list(map(attrgetter("id"), self._merge(symbols))))
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_WORD_BYTES:
            self[word] = ids
        return ids


def _encode_full_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _ids_to_bytes(tokenizer.encode(text, add_special_tokens=False).ids)


def _ids_to_bytes(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
