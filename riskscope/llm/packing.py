"""Packing of tokenised documents into fixed-length training sequences.

Documents are tokenised once, cut into full-length pieces plus one remainder,
and packed by first-fit decreasing.  The search for the first bin with room
uses a tournament tree of bin capacities, and runs independently in random
groups of pieces of a bounded size, so no task sees more than its group.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskscope.llm.storage import written
from riskscope.llm.tokens import load_bpe, token_ids

SEQUENCE_TOKENS = 1024
#: Pieces packed together: enough for padding well below 1%, small enough for any task.
GROUP_PIECES = 8192
#: Sequences that hold one full piece are numbered from here, above those of all groups.
FIRST_FULL_SEQUENCE = 1 << 62
RANKS_FILE = "byte_bpe_50k.tiktoken"


def token_pieces(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS,
                 id_col: str = "doc_id", text_col: str = "text", end_id: int = 0) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length`` ids.

    Each document's ids end with ``end_id``; a null text counts as empty, so
    it yields the end id alone.  Repeated rows each yield their own pieces.
    Returns ``id_col``, start, length, doc_tokens and token_ids (the piece's
    ids as little-endian unsigned 32-bit integers).
    """
    end = np.uint32(end_id).astype("<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_bpe(tokenizer)
        for batch in batches:
            for part in range(0, batch.num_rows, 512):  # bounds the ids held at once
                some = batch.slice(part, 512)
                rows, starts, sizes, totals, ids = [], [], [], [], []
                for row, text in enumerate(some.column(1).to_pylist()):
                    data = token_ids(bpe, text or "").astype("<u4").tobytes() + end
                    total = len(data) // 4
                    for start in range(0, total, length):
                        piece = data[4 * start:4 * (start + length)]
                        rows.append(row)
                        starts.append(start)
                        sizes.append(len(piece) // 4)
                        totals.append(total)
                        ids.append(piece)
                yield pa.RecordBatch.from_arrays(
                    [some.column(0).take(pa.array(rows, pa.int64())), pa.array(starts, pa.int64()),
                     pa.array(sizes, pa.int64()), pa.array(totals, pa.int64()),
                     pa.array(ids, pa.binary())],
                    [id_col, "start", "length", "doc_tokens", "token_ids"])

    schema = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("token_ids", T.BinaryType())])
    return docs.select(id_col, text_col).mapInArrow(cut, schema)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item, items taken from largest to smallest.

    ``room`` is a tournament tree: each inner node holds the larger capacity
    of its two children, so the first bin with room is found by walking down.
    """
    order = np.argsort(-sizes, kind="stable")
    leaves = 1 << max(0, int(len(sizes) - 1).bit_length())
    room = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(sizes), "int64"), np.zeros(len(sizes), "int64")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - room[node]
        room[node] -= size
        while node > 1:
            node //= 2
            best = max(room[2 * node], room[2 * node + 1])
            if room[node] == best:
                break
            room[node] = best
    return bins, offsets


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, length_col: str = "length", seed: int = 7) -> DataFrame:
    """Place every piece into a sequence of at most ``capacity`` tokens.

    A piece of full length is a sequence by itself and isn't shuffled.  The
    others, at most one for each document, are packed in random groups of about
    ``GROUP_PIECES``, each by one task.  ``pieces`` is read three times, so pass
    a stored table.  Adds sequence_id (unique over all groups) and offset
    (position of the piece in its sequence).  Input columns of these names are
    replaced; all others pass through.
    """
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    full = F.col(length_col) >= capacity
    alone = pieces.where(full).select(
        *kept, (F.lit(FIRST_FULL_SEQUENCE) + F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    parts = pieces.where(~full)
    groups = max(1, math.ceil(parts.count() / GROUP_PIECES))
    dealt = parts.select(F.struct(*kept).alias("piece"), F.col(length_col).alias("size"),
                         F.floor(F.rand(seed) * groups).cast("long").alias("group"))

    def fill(key: tuple, table: pa.Table) -> pa.Table:
        bins, offsets = first_fit_decreasing(table.column("size").to_numpy(), capacity)
        return pa.table({"piece": table.column("piece"),
                         "sequence_id": (key[0].as_py() << 32) + bins, "offset": offsets})

    schema = T.StructType([dealt.schema["piece"], T.StructField("sequence_id", T.LongType()),
                           T.StructField("offset", T.LongType())])
    packed = dealt.groupBy("group").applyInArrow(fill, schema)
    return packed.select("piece.*", "sequence_id", "offset").unionAll(alone)


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences.

    The token ids are reduced to a CRC-32 before packing, so only piece
    positions are stored and shuffled.  ``tokenizer`` is a file of BPE ranks, by
    default the byte-level BPE in the folder named by TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(written(token_pieces(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens"), "pieces"))
