"""Corpus operators against plain Python versions on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskscope.llm import (decontaminate, language, lines, near_duplicates, neighbours, packing, pages, quality,
                           secrets, sharding, surface)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru") for b in ("ten", "sol", "var", "dim") for c in ("a", "o", "us", "it")]


def prose(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return [draw.choice(WORDS) for _ in range(count)]


def docs_of(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS_FILE)


def test_shards_are_contiguous_and_even(spark, odd_docs, no_docs):
    rows = spark.range(5000).select("id", (F.col("id") % 97 + 1).alias("bytes"))
    dealt = sharding.balanced_shards(rows, 7, "bytes", ["id"]).orderBy("id").collect()
    assert [r.shard for r in dealt] == sorted(r.shard for r in dealt)
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in dealt:
        sizes[r.shard] += r.bytes
        slots[r.shard].append(r.slot)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * 97
    assert all(s == list(range(len(s))) for s in slots.values())
    assert sharding.balanced_shards(odd_docs, 3, "size", ["doc_id"]).count() == odd_docs.count()
    assert sharding.balanced_shards(no_docs, 3, "size", ["doc_id"]).count() == 0


def test_pieces_give_back_every_token(spark, ranks, odd_docs, no_docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [r.text for r in odd_docs.collect()] + ["a  b \n c", "<|endoftext|> x", " it's ", "one two " * 60_000, None]
    docs = docs_of(spark, texts)
    placed = packing.pack(packing.token_pieces(docs, ranks)).collect()
    ids, bins = defaultdict(dict), defaultdict(list)
    for r in placed:
        ids[r.doc_id][r.start] = np.frombuffer(r.token_ids, "<u4").tolist()
        bins[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in enumerate(texts):
        found = [i for start in sorted(ids[doc_id]) for i in ids[doc_id][start]]
        assert found == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for pieces in bins.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= packing.SEQUENCE_TOKENS
    assert max(map(len, ids.values())) > 100 and len(bins) <= sum(map(len, ids.values())) - len(texts) + 2
    assert packing.pack(packing.token_pieces(no_docs, ranks)).count() == 0


def test_first_fit_decreasing_matches_a_plain_search():
    sizes = np.random.default_rng(1).integers(1, 1024, 500)
    bins, offsets = packing.first_fit_decreasing(sizes, 1024)
    room = []
    for item in np.argsort(-sizes, kind="stable"):
        target = next((b for b, left in enumerate(room) if left >= sizes[item]), len(room))
        if target == len(room):
            room.append(1024)
        assert (bins[item], offsets[item]) == (target, 1024 - room[target])
        room[target] -= sizes[item]


def test_repeated_lines_stay_in_one_document(spark, odd_docs, no_docs):
    shared = "This Line is long enough to count as boilerplate Ä"
    texts = [f"own {i}\n  {shared}\t\nend" for i in range(6)] + ["short\nshort"] * 6 + [None, ""]
    found = {r.doc_id: r for r in lines.drop_repeated_lines(docs_of(spark, texts)).collect()}
    assert [found[i].text for i in range(5)] == [f"own {i}\nend" for i in range(5)]
    assert found[5].text == texts[5] and found[6].text == "short\nshort"
    assert [found[i].n_dropped for i in range(7)] == [1] * 5 + [0, 0]
    assert (found[12].text, found[12].n_lines) == ("", 1)
    clashing = odd_docs.withColumnsRenamed({"shard": "_left", "size": "gone", "id": "content"})
    assert lines.drop_repeated_lines(clashing).columns == [*clashing.columns, "n_lines", "n_dropped"]
    assert lines.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert lines.drop_repeated_lines(no_docs).count() == 0


def test_secrets_match_plain_patterns(spark, odd_docs, no_docs):
    # All credentials here are made up for the test.
    draw = random.Random(3)
    key = "".join(draw.choice("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789") for _ in range(48))
    texts = ["é password: hunter2x, token=abc", "AKIA" + "Q7" * 8 + " AKIAshort", "x" + "0af3" * 8 + "y",
             'API_KEY="a.b-c_d=" secret = 12345', f"see {key} there", "abcdefabcdefabcdefabc1" * 3, None]
    plain = {"assign": (r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    for r in secrets.find_secrets(docs_of(spark, texts)).collect():
        text = texts[r.doc_id] or ""
        want = sorted((m.start(), n, kind, m.end()) for n, (kind, (p, group, least)) in enumerate(plain.items())
                      for m in re.finditer(p, text) if len(m[group]) >= least)
        assert [(s.start, s.kind, s.end) for s in r.spans if s.kind != "random"] == [(a, k, b) for a, _, k, b in want]
        assert [text[s.start:s.end] for s in r.spans if s.kind == "random"] == ([key] if key in text else [])
    assert secrets.find_secrets(odd_docs).count() == odd_docs.count()
    assert secrets.find_secrets(no_docs).count() == 0


def test_random_keys_of_any_alphabet_are_found(spark):
    # All keys here are made up for the test.
    draw, runs = random.Random(9), ["-" * 30, "=" * 25, "state-of-the-art-solutions", "internationalization"]
    for alphabet in ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"):
        runs += ["".join(draw.choice(alphabet) for _ in range(32)) for _ in range(5)]
    found = {r.doc_id for r in secrets.find_secrets(docs_of(spark, [f"see {run} there" for run in runs])).collect() if r.spans}
    assert found == set(range(4, len(runs)))


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    draw, texts = random.Random(5), []
    for group in range(12):
        base = prose(group, 60)
        for _ in range(8):  # chains of copies with more and more words changed
            base = [draw.choice(WORDS) if draw.random() < 0.02 else w for w in base]
            texts.append(" ".join(base))
    texts += [texts[0].upper(), "two words", "Two  words", "", None]
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    low = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    low[a] = low[b] = min(low[a], low[b])
    found = {r.id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(docs_of(spark, texts)).collect()}
    assert found == {i: (len(sets[i]), low[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(odd_docs).count() == odd_docs.count()
    assert near_duplicates.drop_near_duplicates(no_docs).count() == 0


def test_texts_that_share_an_id_stay_apart(spark):
    def near(words):
        return " ".join([*words[:-1], "changed"])

    a, x, y, z = (prose(seed, 60) for seed in range(20, 24))
    rows = [(3, " ".join(a)), (5, near(a)), (5, " ".join(y)), (9, near(y)), (5, " ".join(x)), (8, near(x)), (7, " ".join(z)), (7, near(z))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs).collect()
    assert sorted((r.id, r.component_id) for r in found) == [(3, 3), (5, 3), (5, 5), (5, 5), (7, 7), (7, 7), (8, 5), (9, 5)]
    assert len({(r.component_id, r.component_content) for r in found}) == 4
    kept = [(r.doc_id, r.text) for r in near_duplicates.drop_near_duplicates(docs).collect()]
    assert len(kept) == 4 and {rows[0], rows[2], rows[4]} < set(kept) and len(set(kept) & set(rows[6:])) == 1


def test_neighbours_reach_their_recall(spark):
    vectors = np.random.default_rng(2).normal(size=(4000, 16))
    vectors[50:60] = vectors[50]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(4000, None), (4001, [0.0] * 16), (4002, [float("nan")] * 16), (None, [1.0] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest(table, table.where("vec_id % 50 = 0"), k=10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query, got in found.items():
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(got) & set(np.lexsort((np.arange(4000), -scores))[:10].tolist()))
    assert len(found) == 80 and hits >= 0.9 * 800
    assert neighbours.nearest(table.where("false"), table).count() == 0


def test_neighbours_of_few_vectors_and_repeated_ids(spark):
    rows = [(i, [float(i), 1.0]) for i in range(1, 30)] + [(5, [100.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id in (2, 5)"), k=20).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in (2, 5) for i in [i for i in range(29, 0, -1) if i != q][:20]]


def test_quality_ranks_held_out_documents(spark, odd_docs, no_docs):
    texts = [" ".join(prose(i, 40)) + "." if i % 3 else " ".join(w.upper() + "$$" for w in prose(i, 40)) for i in range(300)]
    docs = docs_of(spark, texts)
    labels = docs.select("doc_id", (F.col("doc_id") % 3 != 0).cast("int").alias("quality"))
    model = quality.fit_quality(docs, labels.where("doc_id < 200"))
    kept = {r.doc_id for r in docs.where(model.score(F.col("text")) >= quality.KEEP_FROM).collect()}
    assert kept == {i for i in range(300) if i % 3}
    assert all(0 <= r[0] <= 1 for r in odd_docs.select(model.score(F.col("text"))).collect())
    unlearned = quality.fit_quality(no_docs, labels)
    assert docs.where(unlearned.score(F.col("text")) < quality.KEEP_FROM).count() == 0


def test_surface_features_read_the_whole_text():
    words = [f"w{i}" for i in range(500)] + ["again", "and"] * 60 + [f"v{i}" for i in range(150)]
    least = min(len(set(words[i:i + 200])) for i in range(len(words) - 199)) / 200
    assert surface.surface_features(" ".join(words))[-1] == least < 0.5
    assert surface.surface_features("a b a b")[-1] == 0.5
    late = surface.surface_features("a" * 600 + "$" * 200)  # the junk lies behind the last whole window
    size = surface.CLASSES ** 2
    assert late[size + 6 * surface.CLASSES + 6] == 199 / 256


def test_languages_of_held_out_documents(spark, odd_docs, no_docs):
    endings = {"aa": "sch", "ab": "scht", "ba": "ção", "bb": "çaõ"}  # made-up languages in two families
    rows = [(" ".join(w + end for w in prose(i, 12)), lang) for i in range(60) for lang, end in endings.items()]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language.fit_languages(docs.limit(160))
    assert model.families == [["aa", "ab"], ["ba", "bb"]]
    assert np.mean([model.predict(text)[0] == lang for text, lang in rows[160:]]) > 0.95
    assert [model.predict(t) for t in (None, "", "12 !?", "½ ² ①")] == [("und", 0.0)] * 4
    assert odd_docs.select(model.column(F.col("text"))).count() == odd_docs.count()
    assert language.fit_languages(no_docs.select("text", F.lit(None).cast("string").alias("lang"))).predict("word") == ("und", 0.0)


@pytest.mark.parametrize("html, text", [
    ("<body><nav><a href=/>Menu</a></nav><div class='main with-sidebar'><h1>Head</h1><div><p>" + "long text " * 40
     + "<p>a &amp; <b>b</b>c</div><div><p>" + "more text " * 40 + "</p></div></div><div class=comments><p>" + "nice " * 90
     + "</p></div><footer>end</footer>", "Head " + "long text " * 40 + "a & bc " + "more text " * 39 + "more text"),
    ("<article><header><h1>T</h1></header><p>one<br>two</p><form>name <input></form><p>three", "T one two three"),
    ("<body><form action=page.aspx><input type=hidden value=x><div class=menu><a href=/>Menu</a></div><div><p>" + "long text " * 40
     + "</p><p>end</p></div><select><option>one</select><button>Send</button></form><form>Search <input></form>", "long text " * 40 + "end"),
    ("<form><main><h1>T</h1><p>one</main></form><div>" + "<a href=/>more</a> " * 9 + "</div>", "T one"),
    ("<nav><a href=/>Home</a></nav><div id=search-results-page><p>" + "found text " * 40 + "</div><div class=share>x</div>", "found text " * 39 + "found text"),
    ("<div class=comments><p>" + "nice " * 90 + "</div><div class=related>" + "more " * 90 + "</div><h1>T</h1><p>one", "T one"),
    ("plain", "plain"), ("<script>x</script>", ""), ("<![odd[ <p>x", "x"), (None, ""), ("", ""), ("<div>" * 5000 + "deep", "deep"),
])
def test_main_text_of_pages(html, text):
    assert pages.main_text(html) == text


def test_leaks_are_found_and_clean_documents_left(spark, odd_docs, no_docs):
    items = [" ".join(prose(100 + i, 25)) + (f"? {' '.join(prose(200 + i, 6))}." if i % 2 else ".") for i in range(40)]
    benchmark = spark.createDataFrame([*enumerate(items), (40, None), (41, ""), (0, items[0])], "item_id long, text string")
    texts = [" ".join(prose(300 + i, 300)) + (f" {items[i].upper()} " if i < 40 else "") + " ".join(prose(400 + i, 50)) for i in range(80)]
    docs = docs_of(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()} == {(i, i) for i in range(40)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()} == set(range(40, 80))
    assert decontaminate.find_leaks(odd_docs, benchmark).count() == 0
    assert decontaminate.drop_leaks(no_docs, benchmark).count() == 0
    assert decontaminate.find_leaks(docs, benchmark.where("false")).count() == 0


def test_short_benchmark_items_are_found_whole(spark):
    items = ["Capital of Peru? Lima.", "Who wrote Emma?", "7 * 8 = 56", "Osmosis", "?!", " ".join(prose(1, 25))]  # made up
    texts = ["so: capital of Peru?\n-- LIMA!", "Lima is the capital of Peru", "who wrote emma", "Emma wrote: who?", "7 8 56", "7 8 560",
             " ".join(prose(2, 44)) + " osmosis " + " ".join(prose(3, 44)), "osmosiss", "?!", None]
    docs, benchmark = docs_of(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 0), (2, 1), (4, 2), (6, 3)}
    assert {r.doc_id for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {1, 3, 5, 7, 8, 9}


def test_queries_on_tables(spark, sf001):
    """The digest columns agree with plain Python on whole tables."""
    docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    for r in sharding.document_shards(spark, sf001).collect():
        data = docs[r.doc_id].encode()
        assert (r.size, r.text_crc32) == (len(data) + 16, zlib.crc32(data))
    holding, kept = defaultdict(set), {}
    key = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    keys = {i: [line.strip(" \t\n\x0b\x0c\r").translate(key) for line in t.split("\n")] for i, t in docs.items()}
    for i, found in keys.items():
        for k in found:
            holding[k].add(i)
    for i, t in docs.items():
        left = [line for line, k in zip(t.split("\n"), keys[i]) if len(k) < 40 or len(holding[k]) < 5 or max(holding[k]) == i]
        kept[i] = hashlib.sha256("\n".join(left).encode()).hexdigest()
    assert {r.doc_id: r.kept_sha256 for r in lines.document_lines(spark, sf001).collect()} == kept
