"""Byte-level BPE encoding and decoding with the ``tokenizers`` library.

The merge table comes from a rank file. Texts arrive in Arrow batches; each
distinct word is encoded once per worker and remembered, since most words repeat. A token's bytes are looked up in a byte-to-character table, so ids
turn back into the exact bytes, and character offsets follow from counting the
bytes that begin a character. A character whose bytes are shared by several
tokens gives all of them its own span.
"""

from __future__ import annotations

import base64
import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The pattern that cuts a text into pieces before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Words and pieces remembered per Python worker, both together; full tables start again.
REMEMBERED = 600_000
# Texts that a worker unpacks at once.
ROWS_AT_ONCE = 1000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte value in the vocabulary:
    printable Latin-1 for itself, the rest from U+0100 upwards in order."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(rest)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def model_from_ranks(ranks: dict[bytes, int]) -> str:
    """The same vocabulary as a BPE definition of the ``tokenizers`` library.

    Any two tokens whose bytes together are a token may merge; the pair that makes
    the lowest rank goes first. A piece that is itself a token is taken whole.
    """
    table = byte_characters()
    name = {token: "".join(table[b] for b in token) for token in ranks}
    merges = []
    for token, rank in sorted(ranks.items(), key=lambda x: x[1]):
        cuts = [(ranks[token[:i]], ranks[token[i:]], i) for i in range(1, len(token))
                if token[:i] in ranks and token[i:] in ranks]
        merges += [[name[token[:i]], name[token[i:]]] for _, _, i in sorted(cuts)]
    model = {"type": "BPE", "vocab": {name[t]: r for t, r in ranks.items()}, "merges": merges, "ignore_merges": True}
    return json.dumps({"version": "1.0", "added_tokens": [], "model": model})


class PieceIds(dict):
    """Ids of each piece of text, as little-endian unsigned 32-bit integers."""

    def __init__(self, model):
        super().__init__()
        self.tokenize = model.tokenize
        self.table = dict(enumerate(byte_characters()))

    def __missing__(self, piece: str) -> bytes:
        spelled = piece.encode("utf-8").decode("latin-1").translate(self.table)
        self[piece] = ids = array("I", [t.id for t in self.tokenize(spelled)]).tobytes()
        return ids


class _UnevenSpace(Exception):
    """A space that does not stand between two non-space characters."""


class TextEncoder(dict):
    """Ids of each word together with the space before it.

    A space after a non-space always begins a piece, so a text with single spaces
    is the sum of its words. Any other text is cut into pieces as a whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.known = PieceIds(Tokenizer.from_str(definition).model)
        self.pieces = regex.compile(SPLIT_PATTERN).findall

    def __missing__(self, word: str) -> bytes:
        if not word or word[-1].isspace():
            raise _UnevenSpace
        self[word] = ids = self._whole(" " + word)
        return ids

    def _whole(self, text: str) -> bytes:
        return b"".join(map(self.known.__getitem__, self.pieces(text)))

    def encode(self, text: str) -> bytes:
        if len(self) + len(self.known) > REMEMBERED:
            self.clear()
            self.known.clear()
        first, *rest = text.split(" ")
        try:
            if rest and first[-1:].isspace():
                raise _UnevenSpace
            return self._whole(first) + b"".join(map(self.__getitem__, rest))
        except _UnevenSpace:
            return self._whole(text)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


_LOADED: dict[str, TextEncoder] = {}


def _encoder(definition: str) -> TextEncoder:
    """The encoder of this Python worker, kept between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = TextEncoder(definition)
    return _LOADED[key]


def character_offsets(ids: np.ndarray, token_bytes: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """First character and end (exclusive) of every token, in code points."""
    ends = np.cumsum([len(token_bytes[i]) for i in ids], dtype=np.int64) if len(ids) else np.zeros(0, np.int64)
    data = np.frombuffer(b"".join(token_bytes[i] for i in ids), np.uint8)
    character = np.cumsum((data & 0xC0) != 0x80)  # ordinal, from 1, of the character each byte belongs to
    return character[np.r_[0, ends[:-1]]] - 1 if len(ids) else ends, character[ends - 1] if len(ids) else ends


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                 offsets: bool = False) -> DataFrame:
    """``keep`` columns plus ``token_ids`` (little-endian unsigned 32-bit, as binary)
    and ``n_tokens``; with ``offsets`` also ``starts`` and ``ends`` in characters.

    NULL texts count as empty and have no tokens. Rows stay as they are, repeated
    ones included; no special token is added or recognised.
    """
    ranks = read_ranks(rank_file)
    model = docs.sparkSession.sparkContext.broadcast(model_from_ranks(ranks))
    by_id = [t for t, _ in sorted(ranks.items(), key=lambda x: x[1])] if offsets else None
    kept = docs.select(*keep)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    schema += ", token_ids binary, n_tokens bigint" + (", starts array<int>, ends array<int>" if offsets else "")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in _slices(batches):
            ids = [encoder.encode(t) if t else b"" for t in batch.column(batch.num_columns - 1).to_pylist()]
            columns = [*batch.columns[:-1], pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64())]
            names = [*batch.schema.names[:-1], "token_ids", "n_tokens"]
            if offsets:
                spans = [character_offsets(np.frombuffer(i, "<u4"), by_id) for i in ids]
                columns += [pa.array([s[k].astype(np.int32) for s in spans], pa.list_(pa.int32())) for k in (0, 1)]
                names += ["starts", "ends"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(*keep, docs[text].alias("_text")).mapInArrow(encode, schema)


def decode_tokens(encoded: DataFrame, rank_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the bytes that the tokens stand for as a binary column.

    Bytes are joined before anything reads them as characters, so characters that
    were split between tokens come back whole.
    """
    ranks = read_ranks(rank_file)
    table = encoded.sparkSession.sparkContext.broadcast([t for t, _ in sorted(ranks.items(), key=lambda x: x[1])])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.drop(text).schema)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = table.value.__getitem__
        for batch in _slices(batches):
            held = batch.column(batch.schema.get_field_index(ids)).to_pylist()
            out = [b"".join(map(token, np.frombuffer(i, "<u4").tolist())) if i is not None else None for i in held]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], [*batch.schema.names, text])

    return encoded.drop(text).mapInArrow(decode, f"{schema}, `{text}` binary")


def tokenizer_file(folder: str | None, name: str) -> str:
    """A vocabulary file of the tokenizer folder, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
