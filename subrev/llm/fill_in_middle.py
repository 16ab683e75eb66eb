"""Fill-in-the-middle rewriting: a text is cut at two line ends and its middle moves to the back.

Where the cuts fall follows from the number of lines and a hash of the document's
id, so a rerun gives the same rows. Lines are counted chunk by chunk: a rolling hash
sets chunk borders by content, so passages that documents share become equal chunks,
and a worker counts each of them once. A chunk's summary holds its code points and
the place behind every line end; summed summaries tell which chunk holds a cut.

``restore_text`` turns the output back into the exact text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

ROLLING_BYTES = 32  # a border depends on this many bytes before it
CHUNK_BITS = 10  # one byte in 2**CHUNK_BITS ends a chunk
BYTES_AT_ONCE = 1 << 20
REMEMBERED_BYTES = 64 << 20  # chunks kept per worker; beyond it the memory starts again

_BYTE = np.random.default_rng(7).integers(0, 2**32, 256, dtype=np.uint32)


def chunk_borders(data: np.ndarray) -> list[int]:
    """Ends of the content-defined chunks of UTF-8 bytes, the end of the text last. No character is cut."""
    found = []
    for low in range(0, len(data), BYTES_AT_ONCE):
        begin = max(low - ROLLING_BYTES + 1, 0)
        rolled = _BYTE[data[begin:low + BYTES_AT_ONCE]]
        width = 1
        while width < ROLLING_BYTES:  # each step doubles how many bytes a hash covers
            rolled[width:] += rolled[:-width] << np.uint32(width)
            width *= 2
        ends = low + 1 + np.flatnonzero(rolled[low - begin:] >> np.uint32(32 - CHUNK_BITS) == 0)
        ends = ends[ends < len(data)]
        found += ends[data[ends] & 0xC0 != 0x80].tolist()
    return [*found, len(data)]


@dataclass(frozen=True)
class ChunkSummary:
    chars: int
    line_ends: np.ndarray  # places behind each line end, in code points


class ChunkMemory(dict):
    """Summaries by the chunk's own bytes, so equal hashes of different chunks can't be confused."""

    def __init__(self, limit: int = REMEMBERED_BYTES):
        super().__init__()
        self.limit, self.held = limit, 0

    def __missing__(self, chunk: bytes) -> ChunkSummary:
        if self.held > self.limit:
            self.clear()
            self.held = 0
        text = np.frombuffer(chunk, np.uint8)
        begins = text & 0xC0 != 0x80
        ends = np.cumsum(begins)[text == 10] if b"\n" in chunk else np.zeros(0, np.int64)
        self[chunk] = summary = ChunkSummary(int(np.count_nonzero(begins)), ends)
        self.held += len(chunk) + ends.nbytes + 200
        return summary


def find_cuts(text: bytes, draws: tuple[int, int], memory: ChunkMemory) -> tuple[int, int, int]:
    """Number of lines, and both cuts in code points: each draw, taken modulo lines + 1, is a count of lines before a cut."""
    if not text:
        return 0, 0, 0
    borders = chunk_borders(np.frombuffer(text, np.uint8))
    chunks = [memory[text[a:b]] for a, b in zip([0, *borders[:-1]], borders, strict=True)]
    chars = np.cumsum([0, *(c.chars for c in chunks)])
    ended = np.cumsum([0, *(len(c.line_ends) for c in chunks)])
    lines = int(ended[-1]) + (text[-1] != 10)

    def place(count: int) -> int:
        if count == 0:
            return 0
        if count > ended[-1]:  # behind a last line without line end
            return int(chars[-1])
        k = int(np.searchsorted(ended, count)) - 1
        return int(chars[k] + chunks[k].line_ends[count - ended[k] - 1])

    first, second = sorted(d % (lines + 1) for d in draws)
    return lines, place(first), place(second)


_memory = ChunkMemory()  # of this Python worker


@F.arrow_udf(StructType().add("lines", "long").add("first", "integer").add("second", "integer"))
def _cuts(text: pa.Array, a: pa.Array, b: pa.Array) -> pa.Array:
    found = np.array([find_cuts(t.as_py(), (i, j), _memory) for t, i, j in zip(text, a.to_pylist(), b.to_pylist(), strict=True)],
                     np.int64).reshape(-1, 3)
    return pa.StructArray.from_arrays([pa.array(found[:, 0]), *(pa.array(found[:, k].astype(np.int32)) for k in (1, 2))],
                                      ["lines", "first", "second"])


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first_percent: int = 50, seed: int = 0,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``lines``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for every row.

    ``percent`` of the documents are rewritten, ``suffix_first_percent`` of them with
    the suffix before the prefix (form ``spm``, else ``psm``). The others keep their
    text (form ``plain``, lengths NULL), as do empty texts and those that hold a mark
    themselves. NULL texts and ids count as empty, repeated rows stay, other columns
    are left out, and an empty table gives an empty result.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long")

    body = F.coalesce(F.col(text), F.lit(""))
    cut = docs.select(F.col(doc_id).alias("doc_id"), body.alias("body"), (draw(2) % 100).alias("rewritten"),
                      (draw(3) % 100).alias("order"), _cuts(body.cast("binary"), draw(0), draw(1)).alias("cut"))
    body, first, second = F.col("body"), F.col("cut.first"), F.col("cut.second")
    marked = F.contains(body, F.lit(PREFIX)) | F.contains(body, F.lit(SUFFIX)) | F.contains(body, F.lit(MIDDLE))
    form = F.when((body == "") | marked | (F.col("rewritten") >= percent), "plain").when(
        F.col("order") < suffix_first_percent, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(body, F.lit(1), first))
    middle = F.concat(F.lit(MIDDLE), F.substring(body, first + 1, second - first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(body, second + 1, F.length(body)))
    output = F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle)).when(
        F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(body)
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        "doc_id", F.col("cut.lines").alias("lines"), "form", F.when(moved, first.cast("long")).alias("prefix_chars"),
        F.when(moved, (second - first).cast("long")).alias("middle_chars"), output.alias("output"))


def restore_text(output: Column, form: Column) -> Column:
    """The text that an output was made from. Rewritten texts hold no marks of their own, so the marks part them exactly."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])).when(
        form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)
