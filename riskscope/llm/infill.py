"""Fill-in-the-middle training texts: documents cut twice and rearranged.

Tokens are words with the white space before them.  The cuts are drawn in
tokens and must be found as characters.  A wavelet matrix over the classes of
the UTF-8 bytes of many texts at once answers both: ranks count the tokens and
characters before a byte, and bisection on ranks finds the byte of a token.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Percentage of documents that are rearranged, and of these with the suffix first.
REARRANGED, SUFFIX_FIRST = 50, 80
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that one wavelet matrix covers, if no text alone is longer.
BLOCK_BYTES = 4 << 20

#: Classes of bytes: a later byte of a character, white space that follows white
#: space or starts the text, white space that ends a word, and all others.
LATER, SPACE, BREAK, WORD = range(4)
_CLASSES = np.full(256, WORD, "uint8")
_CLASSES[0x80:0xC0] = LATER
_CLASSES[[0x20, *range(0x09, 0x0E)]] = SPACE


class WaveletMatrix:
    """Rank and select over a sequence of small numbers, for many queries at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.size, self.bits, self._ones = len(symbols), bits, []
        for level in reversed(range(bits)):
            bit = (symbols >> level & 1).astype(bool)
            self._ones.append(np.concatenate([[0], np.cumsum(bit, dtype="int64")]))
            symbols = np.concatenate([symbols[~bit], symbols[bit]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each of ``ends``."""
        start = 0
        for level, ones in zip(reversed(range(self.bits)), self._ones):
            if symbol >> level & 1:
                zeros = self.size - ones[-1]
                start, ends = zeros + ones[start], zeros + ones[ends]
            else:
                start, ends = start - ones[start], ends - ones[ends]
        return ends - start

    def select(self, symbol: int, counts: np.ndarray) -> np.ndarray:
        """Where ``symbol`` occurs for the ``counts``-th time (from 1); the size if it doesn't."""
        low, high = np.zeros_like(counts), np.full_like(counts, self.size)
        while (low < high).any():
            middle = (low + high) // 2
            reached = self.rank(symbol, np.minimum(middle + 1, self.size)) >= counts
            low, high = np.where(reached | (low == high), low, middle + 1), np.where(reached, middle, high)
        return low


def _cuts(data: np.ndarray, offsets: np.ndarray, draws: list[np.ndarray]) -> list[np.ndarray]:
    """Tokens of each text, and the characters before its first and second cut."""
    starts, ends = offsets[:-1], offsets[1:]
    classes = _CLASSES[data]
    before = np.roll(classes, 1)
    before[starts[starts < ends]] = SPACE
    classes[(classes == SPACE) & (before != SPACE)] = BREAK
    matrix = WaveletMatrix(classes, 2)

    breaks = matrix.rank(BREAK, starts)
    tokens = matrix.rank(BREAK, ends) - breaks + (starts < ends)
    first, second = np.sort([draw % (tokens + 1) for draw in draws], axis=0)

    def characters(cut: np.ndarray) -> np.ndarray:
        place = np.where(cut == 0, starts, np.where(cut == tokens, ends, matrix.select(BREAK, breaks + np.maximum(cut, 1))))
        return place - starts - matrix.rank(LATER, place) + matrix.rank(LATER, starts)

    return [tokens, characters(first), characters(second)]


def token_cuts(text: pa.Array, draw: pa.Array, other_draw: pa.Array) -> pa.Array:
    """Tokens of each text and its characters before two cuts.

    Each cut comes after ``draw`` modulo (tokens + 1) tokens, the smaller one first.
    """
    text = text.cast(pa.large_binary())
    offsets = np.frombuffer(text.buffers()[1], "int64")[text.offset:text.offset + len(text) + 1] if len(text) else np.zeros(1, "int64")
    data = np.frombuffer(text.buffers()[2] or b"", "uint8")
    draws = [d.to_numpy(zero_copy_only=False) for d in (draw, other_draw)]
    found, row = [], 0
    while row < len(text):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BLOCK_BYTES, "right")) - 1)
        some = offsets[row:end + 1]
        found.append(_cuts(data[some[0]:some[-1]], some - some[0], [d[row:end] for d in draws]))
        row = end
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, "int64")] * 3
    return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], ["tokens", "first", "second"])


def fill_in_middle(docs: DataFrame, seed: int = 42, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with some texts rearranged, so that a model learns to fill gaps.

    A document's draws are digits of the SHA-256 of ``seed`` and its id, so
    equal ids are drawn alike and a missing id counts as empty text.  Texts that are
    null (they become empty), empty or hold a marker stay as they are.  Adds
    tokens, form (plain; psm: prefix, suffix, middle; spm: suffix, prefix,
    middle), prefix_chars and middle_chars (null if plain), and replaces the
    text by the rearranged one.  Input columns of these names are replaced.
    """
    added = ["tokens", "form", "prefix_chars", "middle_chars"]
    kept = [c for c in docs.columns if c not in (text_col, *added)]
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digits, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    rows = docs.select(F.struct(F.lit(0), *kept).alias("row"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       *[d.alias(f"draw{i}") for i, d in enumerate(draws)])
    cuts = F.arrow_udf(token_cuts, "struct<tokens: long, first: long, second: long>")
    rows = rows.withColumn("cut", cuts("text", "draw0", "draw1"))

    text, first, second = F.col("text"), F.col("cut.first").cast("int"), F.col("cut.second").cast("int")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = F.when((text == "") | marked | (F.col("draw2") % 100 >= REARRANGED), "plain") \
        .when(F.col("draw3") % 100 < SUFFIX_FIRST, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substring(text, F.lit(1), first))
    suffix = F.concat(F.lit(SUFFIX), F.substring(text, second + 1, F.length(text)))
    middle = F.concat(F.lit(MIDDLE), F.substring(text, first + 1, second - first))
    cut = F.col("form") != "plain"
    return rows.withColumn("form", form).select(
        *[F.col("row")[c].alias(c) for c in kept],
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle)).otherwise(text).alias(text_col),
        F.col("cut.tokens").alias("tokens"), "form", F.when(cut, F.col("cut.first")).alias("prefix_chars"),
        F.when(cut, F.col("cut.second") - F.col("cut.first")).alias("middle_chars"))


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` made ``output`` from."""
    parts = F.split(output, "<[PSM]>")  # nothing, then the three parts in their order
    return F.when(form == "psm", F.concat(parts[1], parts[3], parts[2])) \
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1])).otherwise(output)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every document's fill-in-the-middle text, and of the text restored from it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")

    def digest(text: Column) -> Column:
        return F.sha2(F.encode(text, "UTF-8"), 256)

    return fill_in_middle(docs).select(
        "doc_id", F.col("tokens").alias("n"), "form", "prefix_chars", "middle_chars",
        digest(F.col("text")).alias("output_sha256"), digest(restored(F.col("text"), F.col("form"))).alias("restored_sha256"))
