"""Near-duplicate documents: an exact Jaccard join on word shingles.

1.  A sample of the shingle space is counted over the whole table.  A document
    with a partner shares three quarters of its shingles, so one with too many
    shingles of its own has none and leaves.
2.  Documents with equal shingle sets are represented by one of them.
3.  Each set is sorted by several global orders, all with rare shingles first.
    Two sets that are alike enough share a shingle in their prefixes under
    every order.  Sets meet where they share one under the first order, and
    are compared only if they share one under the other orders too.
4.  Where many sets meet, they are first compared with one of them.  Only sets
    that this leaves in different components are compared pair by pair, so a
    large group of copies never becomes all its pairs and no link between
    components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.llm.components import components
from riskscope.llm.shingles import shingle_set
from riskscope.llm.storage import written

#: Least similarity of linked documents, in percent of the union of their shingles.
PERCENT = 75
#: Part of the shingle space that is counted in the first step.
COUNTED = 3 / 8
#: Shingles counted by one task, about.
BUCKET_SHINGLES = 500_000
#: Documents whose shingles travel together.
BATCH = 8192
#: Rounds in which the sets that meet are compared with one of them.
HUB_ROUNDS = 2
#: Rows without an id get one from here on, made from their text.
_NO_ID = 2**62
#: What tells documents apart, and stands for a set of shingles or a component: the first document that has it.
_DOCUMENT = "struct<id: long, content: long>"


def _profiles(rows: DataFrame) -> DataFrame:
    """Shingles of each row, and how many of the counted ones occur in another row.

    Takes id, content and text; returns id, content, size, counted and shared.
    """
    text_bytes = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + int(text_bytes / 6 * COUNTED / BUCKET_SHINGLES)
    limit = np.uint64(int(COUNTED * 2**64))
    width = np.uint64(int(limit) // buckets + 1)

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, BATCH):
                part = batch.slice(start, BATCH)
                sizes, sampled = [], []
                for text in part.column(2):
                    codes = shingle_set(text.as_py())
                    sizes.append(len(codes))
                    sampled.append(codes[:np.searchsorted(codes, limit)])
                counted = [len(s) for s in sampled]
                codes, rows = np.concatenate(sampled), np.repeat(np.arange(len(sampled), dtype="uint16"), counted)
                order = np.argsort(codes, kind="stable")
                codes, rows = codes[order], rows[order]
                found = codes // width
                cuts = np.flatnonzero(np.r_[True, found[1:] != found[:-1]]) if len(found) else np.zeros(0, int)
                ends = np.r_[cuts[1:], len(found)]
                # The first row lists the documents; the others hold the shingles of one bucket each.
                listed = np.array([part.column(0).to_numpy(), part.column(1).to_numpy(), sizes, counted], "int64")
                yield pa.RecordBatch.from_arrays([
                    pa.array([number % buckets, *found[cuts].astype("int64")], pa.int64()),
                    pa.array([number] * (len(cuts) + 1), pa.int64()),
                    pa.array([listed.tobytes(), *[rows[a:b].tobytes() for a, b in zip(cuts, ends)]], pa.binary()),
                    pa.array([None, *[codes[a:b].tobytes() for a, b in zip(cuts, ends)]], pa.binary())],
                    ["bucket", "batch", "rows", "codes"])
                number += 1

    def count(table: pa.Table) -> pa.Table:
        """Of each batch, the rows of those shingles that occur more than once in the bucket."""
        lists = table.filter(pc.is_null(table["codes"])).select(["batch", "rows", "codes"])
        table = table.filter(pc.is_valid(table["codes"]))
        parts = [np.frombuffer(c.as_py(), "uint64") for c in table["codes"]]
        if not parts:
            return lists
        codes = np.concatenate(parts)
        order = np.argsort(codes, kind="stable")
        same = codes[order][1:] == codes[order][:-1]
        again = np.zeros(len(codes), bool)
        again[order[1:]] |= same
        again[order[:-1]] |= same
        ends = np.cumsum([0, *map(len, parts)])
        rows = [np.frombuffer(r.as_py(), "uint16")[again[a:b]].tobytes() for r, a, b in zip(table["rows"], ends, ends[1:])]
        return pa.concat_tables([lists, pa.table({"batch": table["batch"], "rows": pa.array(rows, pa.binary()),
                                                  "codes": pa.array([b""] * len(rows), pa.binary())})])

    def gather(table: pa.Table) -> pa.Table:
        listed, shared = None, []
        for rows, codes in zip(table["rows"], table["codes"]):
            if codes.is_valid:
                shared.append(np.frombuffer(rows.as_py(), "uint16"))
            else:
                listed = np.frombuffer(rows.as_py(), "int64").reshape(4, -1)
        again = np.bincount(np.concatenate(shared), minlength=listed.shape[1]) if shared else np.zeros(listed.shape[1], int)
        return pa.table(dict(zip(("id", "content", "size", "counted", "shared"), [*listed, again])))

    scattered = rows.select("id", "content", "text").mapInArrow(scatter, "bucket long, batch long, rows binary, codes binary")
    counts = scattered.groupBy("bucket").applyInArrow(count, "batch long, rows binary, codes binary")
    return counts.groupBy("batch").applyInArrow(gather, "id long, content long, size long, counted long, shared long")


def _with_shingles(rows: DataFrame) -> DataFrame:
    """id, content and the shingle codes of each row."""
    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [shingle_set(t.as_py()).view("int64") for t in batch.column(2)]
            lists = pa.ListArray.from_arrays(np.cumsum([0, *map(len, codes)], dtype="int32"), np.concatenate(codes)) \
                if codes else pa.array([], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["id", "content", "shingles"])

    return rows.select("id", "content", "text").mapInArrow(shingled, "id long, content long, shingles array<long>")


def _prefixes(sets: DataFrame) -> DataFrame:
    """Sets that can have a partner, with their prefixes under three orders.

    Takes node, shingles; adds size, own (share of shingles in no other set)
    and first, second, third: prefixes without the shingles of no other set.
    """
    postings = sets.select("node", F.explode("shingles").alias("shingle"))
    spread = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = postings.join(spread, "shingle").groupBy("node").agg(F.collect_list(F.struct("sets", "shingle")).alias("shared"))
    size, rest = F.size("shingles"), F.size("shingles") - F.size("shared")
    length = (size - F.ceil(size * PERCENT / 100) + 1 - rest).cast("int")

    def prefix(seed: int) -> Column:
        ordered = F.array_sort(F.transform("shared", lambda s: F.struct(
            s["sets"], F.xxhash64(s["shingle"], F.lit(seed)).alias("order"), s["shingle"])))
        return F.slice(F.transform(ordered, lambda s: s["shingle"]), F.lit(1), F.greatest(length, F.lit(0)))

    return sets.join(shared, "node").where(length > 0).select(
        "node", "shingles", size.alias("size"), (rest / size).alias("own"),
        *[prefix(seed).alias(name) for seed, name in enumerate(("first", "second", "third"))])


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs (a, b) that are alike enough, after all cheaper filters."""
    a, b = (sets.select(F.col("node").alias(s), *[F.col(c).alias(f"{c}_{s}") for c in ("size", "second", "third", "shingles")])
            for s in "ab")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return pairs.join(a, "a").join(b, "b") \
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * PERCENT) \
        .where(F.arrays_overlap("second_a", "second_b") & F.arrays_overlap("third_a", "third_b")) \
        .where(common * 100 >= (F.col("size_a") + F.col("size_b") - common) * PERCENT).select("a", "b")


def _set_components(sets: DataFrame) -> DataFrame:
    """node and component of every set that is linked with another one."""
    sets = written(_prefixes(sets), "prefixes")
    meetings = written(sets.select("node", "size", "own", F.posexplode("first").alias("place", "shingle"))
                       .withColumn("left", F.col("size") * (1 - F.col("own")) - F.col("place")), "meetings")
    groups = sets.sparkSession.createDataFrame([], f"node {_DOCUMENT}, component {_DOCUMENT}")
    for turn in range(HUB_ROUNDS + 1):
        placed = meetings.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
        # The first hub is the most typical set, which has the fewest shingles of its own; later ones are drawn.
        rank = F.col("own") if turn == 0 else F.xxhash64("node", "shingle", F.lit(turn))
        hubs = placed.groupBy("shingle").agg(F.min_by(F.struct("node", "component"), F.struct(rank, "node")).alias("hub"),
                                             F.min("component").alias("low"), F.max("component").alias("high")) \
            .where("low != high").select("shingle", "hub")
        apart = placed.join(hubs, "shingle").where(F.col("component") != F.col("hub.component"))
        if turn < HUB_ROUNDS:
            pairs = apart.select(F.col("hub.node").alias("a"), F.col("node").alias("b"))
        else:  # all that is left between components
            others = placed.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "left")])
            enough = (F.col("size") + F.col("size_b")) * PERCENT / (100 + PERCENT)
            pairs = apart.join(others, "shingle").where(F.col("component") != F.col("component_b")) \
                .where(F.least("left", "left_b") >= enough - 1e-6) \
                .select(F.col("node").alias("a"), F.col("node_b").alias("b"))
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        links = written(_linked(pairs, sets), "pairs")
        if not links.isEmpty():
            groups = components(_star_links(groups).union(links))
    return groups


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Component of near-duplicates of every row of ``docs``.

    Two documents are linked if their sets of five-word shingles (A-Z
    lower-cased, a shorter text being one shingle) share at least 75% of their
    union.  Returns id, content (a hash of the text), n_shingles, component_id,
    the smallest id reachable over links, and component_content, the content of
    one document with that id.  Documents without a word are linked with
    nothing.  ``id_col`` is a whole number below 2**62; different texts under
    one id are different documents, and so are different texts without an id.
    Components that share their smallest id differ in component_content.
    """
    rows = _keyed(docs, id_col, text_col).select("id", "content", F.coalesce(F.col("row")[text_col], F.lit("")).alias("text"))
    profiles = written(_profiles(rows), "profiles")
    hopeful = profiles.where((F.col("size") > 0) & (F.col("counted") - F.col("shared") <= F.col("size") * (100 - PERCENT) / 100)) \
        .where("shared > 0 or counted <= size / 4").select("id", "content").distinct()
    sets = written(_with_shingles(rows.join(hopeful, ["id", "content"], "left_semi"))
                   .withColumn("mark", F.struct(F.xxhash64("shingles"), F.xxhash64(F.lit(1), "shingles"))), "sets")
    alike = written(sets.groupBy("mark").agg(F.min(F.struct("id", "content")).alias("node"), F.first("shingles").alias("shingles")), "distinct-sets")
    groups = alike.select("mark", "node").join(_set_components(alike), "node", "left") \
        .select("mark", F.coalesce("component", "node").alias("component"))
    members = sets.select("id", "content", "mark").distinct().join(groups, "mark").drop("mark")
    found = profiles.join(members, ["id", "content"], "left")
    component = F.coalesce("component", F.struct("id", "content"))
    return found.select("id", "content", F.col("size").alias("n_shingles"), component["id"].alias("component_id"),
                        component["content"].alias("component_content"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each component: that with the smallest id.

    Identical rows stay once; documents without a word all stay.
    """
    first = near_duplicates(docs, id_col, text_col).where("id = component_id and content = component_content") \
        .select("id", "content").distinct()
    return _keyed(docs, id_col, text_col).join(first, ["id", "content"], "left_semi") \
        .dropDuplicates(["id", "content"]).select("row.*")


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """id, content (a hash of the text) and the whole row."""
    content = F.xxhash64(F.coalesce(text_col, F.lit("")))
    stand_in = F.lit(_NO_ID) + F.pmod(content, F.lit(2**61))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), stand_in).alias("id"), content.alias("content"),
                       F.struct("*").alias("row"))


def _star_links(groups: DataFrame) -> DataFrame:
    return groups.select(F.col("node").alias("a"), F.col("component").alias("b"))


def _id(column: Column) -> Column:
    """The id, or null for a made one."""
    return F.when(column < _NO_ID, column)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingle count and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(_id(F.col("id")).alias("doc_id"), "n_shingles", _id(F.col("component_id")).alias("component_id"))
