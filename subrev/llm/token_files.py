"""Token-id files: a compact binary corpus of token ids in document order.

Ids are stored in blocks by patched frame of reference: the block's minimum is
subtracted, the differences are packed at the width that a chosen percentile of
them needs, and the few that do not fit keep their high bits in an exception
list. An index of block starts allows a reader to begin at any token.

File layout, all integers little-endian::

    b"TIDS"  version u32
    blocks   minimum u32, count u32, width u32, exceptions u32,
             packed low bits, exception positions u16, exception high bits u32
    index    start of each block u64
    documents  for each, in order: id i64, number of ids u32
    footer   blocks u64, documents u64, offset of the index u64

``write_token_files`` lets every task write one file under a temporary name and
rename it, so a lost executor or a repeated task leaves whole files only. The
target must be a folder that all executors reach through ``pyarrow.fs``.
"""

from __future__ import annotations

import hashlib
import json
import struct
import unicodedata
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subrev.llm.bpe import PieceIds

BLOCK_IDS = 4096
PERCENTILE = 98.0
# Words remembered per Python worker; a full table starts again.
REMEMBERED = 800_000
# Characters outside these everyday ranges may be of another kind, or have another small
# letter, in the tables of ``tokenizers`` than in Python's.
RARE = regex.compile(r"[^\x00-\u024F\u0391-\u03C9\u0400-\u045F\u2010-\u2027\u3041-\u3096\u30A1-\u30FA\u4E00-\u9FA5\uAC00-\uD7A3]")


def pack_bits(values: np.ndarray, width: int) -> bytes:
    if not width:
        return b""
    bits = (values[:, None] >> np.arange(width, dtype=np.uint32)) & 1
    return np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes()


def unpack_bits(data: bytes, count: int, width: int) -> np.ndarray:
    if not width:
        return np.zeros(count, np.uint32)
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    padded = np.zeros((count, 32), np.uint8)
    padded[:, :width] = bits
    return np.packbits(padded, axis=1, bitorder="little").view("<u4").ravel()


def pack_block(ids: np.ndarray, percentile: float = PERCENTILE) -> bytes:
    """One block of at most 65,536 ids."""
    low = int(ids.min())
    rest = (ids - np.uint32(low)).astype(np.uint32)
    width = int(np.percentile(rest, percentile, method="higher")).bit_length()
    over = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    mask = np.uint32((1 << width) - 1)
    return (struct.pack("<4I", low, len(ids), width, len(over)) + pack_bits(rest & mask, width)
            + over.astype("<u2").tobytes() + (rest[over] >> np.uint32(width)).astype("<u4").tobytes())


def unpack_block(data: memoryview, at: int) -> np.ndarray:
    low, count, width, over = struct.unpack_from("<4I", data, at)
    at += 16
    size = (count * width + 7) // 8
    ids = unpack_bits(data[at:at + size], count, width)
    at += size
    if over:
        where = np.frombuffer(data, "<u2", over, at)
        ids[where] |= np.frombuffer(data, "<u4", over, at + 2 * over) << np.uint32(width)
    return ids + np.uint32(low)


class TokenFile:
    """Reads a token file held in memory."""

    def __init__(self, data: bytes):
        self.data = memoryview(data)
        if bytes(self.data[:4]) != b"TIDS":
            raise ValueError("not a token file")
        blocks, documents, index = struct.unpack_from("<3Q", self.data, len(data) - 24)
        self.starts = np.frombuffer(self.data, "<u8", blocks, index)
        held = np.frombuffer(self.data, np.dtype([("doc_id", "<i8"), ("n", "<u4")]), documents, index + 8 * blocks)
        self.doc_ids, self.lengths = held["doc_id"], held["n"]

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start`` of the file, unpacking only their blocks."""
        first, last = start // BLOCK_IDS, (start + count + BLOCK_IDS - 1) // BLOCK_IDS
        parts = [unpack_block(self.data, int(s)) for s in self.starts[first:last]]
        joined = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        return joined[start - first * BLOCK_IDS:][:count]


class WordEncoder(dict):
    """Ids of each word, for a vocabulary that drops white space and case.

    Words are normalised and cut into pieces here, and each distinct piece is
    merged once by the ``tokenizers`` model. Words that may spell out a special
    token or hold rare characters go through the whole tokenizer.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.known = PieceIds(self.tokenizer.model)
        steps = json.loads(definition)["pre_tokenizer"]["pretokenizers"]
        self.pieces = regex.compile(steps[0]["pattern"]["Regex"]).findall

    def __missing__(self, word: str) -> bytes:
        if "<|" in word or not word.isascii() and RARE.search(word):
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            plain = word.lower() if word.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", word)))
            ids = b"".join(map(self.known.__getitem__, self.pieces(plain)))
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
            self.known.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


_LOADED: dict[str, WordEncoder] = {}


def write_token_files(docs: DataFrame, tokenizer_json: str, target: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text", files: int | None = None) -> DataFrame:
    """Encode all texts and write them in ascending ``doc_id`` order.

    Every document ends with ``end_id``; a NULL text is just that. NULL ids are
    not allowed, since a file is addressed by them; equal ids stay next to each
    other, ordered by text. Returns the manifest: file name, order, documents and
    ids per file. An empty table writes no file.
    """
    spark = docs.sparkSession
    with open(tokenizer_json, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hashlib.sha256(definition.value.encode()).hexdigest()
        words = _LOADED[key] if key in _LOADED else _LOADED.setdefault(key, WordEncoder(definition.value))
        order = TaskContext.get().partitionId()
        store, folder = fs.FileSystem.from_uri(target)
        name, draft = f"{order:06d}.tids", f"{folder}/.{order:06d}-{uuid.uuid4().hex}"
        starts, doc_ids, lengths, waiting, at, total = [], [], [], b"", 8, 0
        out = None

        def put(data: bytes, last: bool) -> bytes:
            nonlocal at
            step = 4 * BLOCK_IDS
            stop = len(data) if last else len(data) // step * step
            for k in range(0, stop, step):
                block = pack_block(np.frombuffer(data[k:min(k + step, stop)], "<u4"))
                starts.append(at)
                out.write(block)
                at += len(block)
            return data[stop:]

        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                out = store.open_output_stream(draft)
                out.write(b"TIDS" + struct.pack("<I", 1))
            ids = [words.encode(t or "") + end for t in batch.column(1).to_pylist()]
            doc_ids += batch.column(0).to_pylist()
            lengths += [len(i) // 4 for i in ids]
            waiting = put(b"".join([waiting, *ids]), False)
        if out is not None:
            put(waiting, True)
            documents = np.zeros(len(doc_ids), np.dtype([("doc_id", "<i8"), ("n", "<u4")]))
            documents["doc_id"], documents["n"] = doc_ids, lengths
            total = sum(lengths)
            out.write(np.array(starts, "<u8").tobytes() + documents.tobytes()
                      + struct.pack("<3Q", len(starts), len(doc_ids), at))
            out.close()
            store.move(draft, f"{folder}/{name}")
            yield pa.RecordBatch.from_pydict({"file": [name], "position": pa.array([order], pa.int32()),
                                              "n_docs": [len(doc_ids)], "n_ids": [total]})

    if files is None:
        files = int(spark.conf.get("spark.sql.shuffle.partitions"))
    named = F.coalesce(F.col(doc_id).cast("long"), F.raise_error(F.lit("a document without an id can't be filed")).cast("long"))
    ordered = docs.select(named.alias("doc_id"), F.col(text).alias("text")).repartitionByRange(
        files, "doc_id").sortWithinPartitions("doc_id", "text")
    manifest = ordered.mapInArrow(write, "file string, position int, n_docs bigint, n_ids bigint")
    manifest.write.mode("overwrite").parquet(f"{target}/manifest")
    return spark.read.parquet(f"{target}/manifest")


def read_token_files(spark: SparkSession, target: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids before it in the whole
    corpus), ``n_tokens`` and ``token_ids`` as binary."""
    # One row per file: a few hundred bytes for every task's output.
    before, total = {}, 0
    for row in spark.read.parquet(f"{target}/manifest").orderBy("position").toLocalIterator():
        before[row.file] = total
        total += row.n_ids

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*(batch.column(k).to_pylist() for k in (0, 1)), strict=True):
                held = TokenFile(content)
                ends = np.cumsum(held.lengths, dtype=np.int64)
                first = before[path.rpartition("/")[2]]
                for k in range(0, len(ends), 500):  # a few documents at a time
                    stop = min(k + 500, len(ends))
                    low = int(ends[k] - held.lengths[k])
                    raw = held.ids(low, int(ends[stop - 1]) - low).astype("<u4").tobytes()
                    starts = ends[k:stop] - held.lengths[k:stop] - low
                    cut = [raw[4 * s:4 * (s + n)] for s, n in zip(starts.tolist(), held.lengths[k:stop].tolist(),
                                                                  strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": pa.array(held.doc_ids[k:stop], pa.int64()),
                        "start": pa.array(starts + low + first, pa.int64()),
                        "n_tokens": pa.array(held.lengths[k:stop].astype(np.int64)),
                        "token_ids": pa.array(cut, pa.binary())})

    # Files of an earlier, longer write may still lie there.
    files = spark.read.format("binaryFile").load([f"{target}/{name}" for name in before]) if before else (
        spark.createDataFrame([], "path string, content binary"))
    return files.select("path", "content").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary")
