"""Training documents that contain items of a benchmark.

The items are indexed by word with BM25 weights, as shares of the score that an
item gives itself.  Every passage of every document is a query: block maxima
bound what a block of items can score, so only blocks that can reach the
threshold are scored, and a passage without a word that some item can't do
without is skipped at once.  Items found are verified by the word sequences
that question and answer share with the passage; short items must recur whole.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

K1, B = 1.2, 0.75
#: Share of an item's own score that a passage must reach to be verified.
MIN_SCORE = 0.7
#: Share of the question's and of the answer's word sequences that must recur.
MIN_OVERLAP = 0.6
#: Words per sequence, and words from which on a share of its sequences tells an item from ordinary text.
SEQUENCE, MIN_WORDS = 3, 8
#: Words of benchmark items that one index holds; larger benchmarks are searched index by index.
INDEX_WORDS = 2_000_000
_ITEM_BLOCK = 8

_SEPARATORS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
_SEPARATOR_PATTERN = r"[\x00-/:-@\[-`{-\x7f]+"
_SENTENCE_END = re.compile(r"[.!?:]\s+")


def words_of(text: str) -> list[bytes]:
    """Lower-case words; ASCII marks separate them."""
    return text.lower().encode("utf-8", "replace").translate(_SEPARATORS).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is what follows its last question mark, or else its last sentence.

    Where either would be too short to verify, the whole item is the question.
    """
    ends = [text.rfind("?") + 1] if "?" in text.rstrip()[:-1] else [m.end() for m in _SENTENCE_END.finditer(text)]
    for end in reversed(ends):
        if min(len(words_of(text[:end])), len(words_of(text[end:]))) >= SEQUENCE:
            return text[:end], text[end:]
    return text, ""


def _sequences(words: list[bytes]) -> set[tuple[bytes, ...]]:
    return set(zip(*(words[i:] for i in range(SEQUENCE))))


def _line(words: list[bytes]) -> bytes:
    """The words in one line, which holds the lines of all their runs."""
    return b" ".join([b"", *words, b""])


class ItemIndex:
    """An inverted index of benchmark items with block maxima.

    Only an item's needed words are posted: those without which it can't reach
    the threshold.  Any words that carry enough of its score will do; long ones
    are taken, as they are the rarest in running text.
    """

    def __init__(self, items: list[tuple[int, str, dict[bytes, float]]]):
        self.ids = [item_id for item_id, _, _ in items]
        self.weights = [weights for _, _, weights in items]
        self.parts = [tuple(_sequences(words_of(p)) for p in question_and_answer(text)) for _, text, _ in items]
        words = [words_of(text) for _, text, _ in items]
        self.stride = max(map(len, words))
        #: Short items, which only their whole word sequence verifies.
        self.short = {number: _line(found) for number, found in enumerate(words) if len(found) < MIN_WORDS}
        #: Per block, the least sum of needed words with which one of its items can reach the threshold.
        self.least: dict[int, float] = {}
        self.postings: dict[bytes, dict[int, list[tuple[int, float]]]] = defaultdict(dict)
        for number, weights in enumerate(self.weights):
            block, posted = number // _ITEM_BLOCK, 0.0
            for word in sorted(weights, key=lambda w: (-len(w), w)):
                self.postings[word].setdefault(block, []).append((number, weights[word]))
                posted += weights[word]
                if posted > 1 - MIN_SCORE + 1e-6:
                    break
            self.least[block] = min(self.least.get(block, 1.0), posted - (1 - MIN_SCORE) - 1e-9)
        self.maxima = {word: [(block, max(w for _, w in found)) for block, found in blocks.items()]
                       for word, blocks in self.postings.items()}
        self.needed = frozenset(self.postings)

    def search(self, words: list[bytes]) -> list[tuple[int, float, float, float]]:
        """Items that a document holds: number, score, question overlap, answer overlap."""
        found: dict[int, tuple[float, float, float]] = {}
        for start in range(0, len(words), self.stride):
            passage = words[start:start + 2 * self.stride]
            hits = self.needed.intersection(passage)
            scored = list(self._scored(hits, passage)) if hits else []
            there, line = (_sequences(passage), _line(passage)) if scored else (set(), b"")
            for number, score in scored:
                if number in self.short:
                    question = answer = float(self.short[number] in line)
                else:
                    question, answer = (len(part & there) / len(part) if part else 1.0 for part in self.parts[number])
                if min(question, answer) >= MIN_OVERLAP:
                    found[number] = max(found.get(number, (0.0, 0.0, 0.0)), (score, question, answer))
        return [(number, *figures) for number, figures in sorted(found.items())]

    def _scored(self, hits: frozenset[bytes], passage: list[bytes]) -> Iterator[tuple[int, float]]:
        """Items that reach the threshold, from blocks whose maxima allow it."""
        bounds: dict[int, float] = defaultdict(float)
        for word in hits:
            for block, most in self.maxima[word]:
                bounds[block] += most
        there = None
        for block, bound in bounds.items():
            if bound >= self.least[block]:
                there = there or set(passage)
                for number in {n for word in hits for n, _ in self.postings[word].get(block, ())}:
                    weights = self.weights[number]
                    score = sum(map(weights.__getitem__, weights.keys() & there))
                    if score >= MIN_SCORE:
                        yield number, score


def item_weights(benchmark: DataFrame) -> DataFrame:
    """BM25 weight of each word of each item, as a share of the item's own score."""
    words = F.filter(F.split(F.lower("text"), _SEPARATOR_PATTERN), lambda word: word != "")  # as in words_of
    items = benchmark.where("text is not null").select("item_id", "text").distinct().withColumn("words", words) \
        .withColumn("length", F.size("words")).where("length > 0")
    size = items.agg(F.count("*").alias("items"), F.avg("length").alias("mean")).first()
    words = items.select("item_id", "text", "length", F.explode("words").alias("word")) \
        .groupBy("item_id", "text", "length", "word").agg(F.count("*").alias("times"))
    spread = words.groupBy("word").agg(F.count("*").alias("holding"))
    rarity = F.log(1 + (size["items"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    score = rarity * F.col("times") * (K1 + 1) / (F.col("times") + K1 * (1 - B + B * F.col("length") / (size["mean"] or 1)))
    whole = words.join(spread, "word").withColumn("score", score).groupBy("item_id", "text", "length").agg(
        F.sum("score").alias("own"), F.collect_list(F.struct("word", "score")).alias("scores"))
    return whole.select("item_id", "text", "length", F.transform(
        "scores", lambda s: F.struct(s["word"].alias("word"), (s["score"] / F.col("own")).alias("weight"))).alias("weights"))


def _indexes(weights: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of a bounded size, each over items of similar length."""
    some, words = [], 0
    for row in weights.orderBy("length", "item_id", "text").toLocalIterator():
        some.append((row["item_id"], row["text"], {w["word"].encode(): w["weight"] for w in row["weights"]}))
        words += row["length"]
        if words >= INDEX_WORDS:
            yield ItemIndex(some)
            some, words = [], 0
    if some:
        yield ItemIndex(some)


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``benchmark`` has item_id (a whole number) and text.  Returns ``id_col``,
    item_id, score, question_overlap and answer_overlap, one row for each item
    in each row of ``docs``.  Null or empty texts contain nothing.  Items with
    fewer than ``MIN_WORDS`` words are found where all their words recur in
    order, with nothing between them; repeated items are searched for once.
    """
    spark = docs.sparkSession
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType), T.StructField("item_id", T.LongType())] + [
        T.StructField(c, T.DoubleType()) for c in ("score", "question_overlap", "answer_overlap")])
    leaks = spark.createDataFrame([], schema)
    for index in _indexes(item_weights(benchmark)):
        shared = spark.sparkContext.broadcast(index)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = [(row, index.ids[number], *figures) for row, text in enumerate(batch.column(1))
                        for number, *figures in index.search(words_of(text.as_py() or ""))]
                table = pd.DataFrame(rows, columns=["row", *schema.names[1:]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(table["row"], pa.int64())), pa.array(table["item_id"], pa.int64()),
                     *(pa.array(table[c], pa.float64()) for c in schema.names[2:])], schema.names)

        leaks = leaks.union(docs.select(id_col, text_col).mapInArrow(search, schema))
    return leaks


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item."""
    for index in _indexes(item_weights(benchmark)):
        docs = docs.where(_without_items(docs.sparkSession.sparkContext.broadcast(index), F.col(text_col)))
    return docs


def _without_items(shared: Broadcast, text: Column) -> Column:
    """Whether a text contains no item of an index."""
    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: not shared.value.search(words_of(t or "")), na_action=None).astype(bool)

    return clean(text)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with that item."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
