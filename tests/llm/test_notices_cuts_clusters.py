"""License notices, fill-in-the-middle texts and integer clusters against plain Python versions."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscope.llm import centroids, infill, licenses

BLANKS = r"\x20\x09-\x0D"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def write(folder, table, df):
    df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def odd_texts():
    return [None, "", " ", "\n\t x", "x  ", "é ü ß 漢字  🙂\n", "a <S> b", "<", "one two\x1cthree", *[f"w{i} é{i}\n the  end{i}" * 9 for i in range(60)]]


def test_cuts_and_digests_of_rearranged_texts(spark, tmp_path):
    texts = odd_texts()
    folder = write(tmp_path, "documents", spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3))
    forms = set()
    for r in infill.infilled_documents(spark, folder).collect():
        text = texts[r.doc_id] or ""
        tokens = re.findall(f"[{BLANKS}]*[^{BLANKS}]+|[{BLANKS}]+", text)
        h = [int(sha(f"42:{r.doc_id}")[i:i + 8], 16) for i in (0, 8, 16, 24)]
        a, b = sorted(x % (len(tokens) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(tokens[i:j]) for i, j in ((0, a), (a, b), (b, None)))
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 50 else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        sizes = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert tuple(r)[1:] == (len(tokens), form, *sizes, sha(output), sha(text))
        forms.add(form)
    assert forms == {"plain", "psm", "spm"}


def test_rearranging_takes_odd_rows(spark, odd_docs, no_docs):
    clashing = odd_docs.withColumnsRenamed({"shard": "form", "size": "tokens", "id": "cut"})
    found = infill.fill_in_middle(clashing)
    assert found.columns == ["doc_id", "cut", "text", "tokens", "form", "prefix_chars", "middle_chars"]
    back = found.select("doc_id", infill.restored(F.col("text"), F.col("form")).alias("text"))
    assert sorted(map(str, back.collect())) == sorted(map(str, odd_docs.fillna("", "text").select("doc_id", "text").collect()))
    assert infill.fill_in_middle(no_docs).count() == 0


def test_wavelet_matrix_counts_and_finds():
    symbols = np.random.default_rng(4).integers(0, 4, 300).astype("uint8")
    matrix = infill.WaveletMatrix(symbols, 2)
    for symbol in range(4):
        places = np.flatnonzero(symbols == symbol)
        assert matrix.rank(symbol, np.arange(301)).tolist() == [int((symbols[:i] == symbol).sum()) for i in range(301)]
        assert matrix.select(symbol, np.arange(1, len(places) + 2)).tolist() == [*places, 300]


@pytest.mark.parametrize("expression, labels, freedom", [
    ("mit", {"mit"}, 1.0), ("mit or gpl-2.0-only", {"mit", "gpl"}, 1.0), ("mit and gpl-2.0-only */", {"mit", "gpl"}, 0.4),
    ("gpl-2.0-only with classpath-exception-2.0", {"gpl"}, 0.7), ("mit or gpl-3.0-only and mpl-2.0", {"mit", "gpl", "mpl"}, 1.0),
    ("(mit or gpl-3.0-only) and mpl-2.0", {"mit", "gpl", "mpl"}, 0.7), ("(apache-2.0", {"apache"}, 1.0), ("mit or (", {"mit"}, 1.0),
    ("mit\nand gpl-3.0-only", {"mit"}, 1.0), ("mit) and agpl-3.0", {"mit"}, 1.0), ("see file", set(), 0.0), ("", set(), 0.0), ("and", set(), 0.0),
])
def test_license_expressions(expression, labels, freedom):
    assert licenses.evaluate(expression) == (labels, pytest.approx(freedom))


def test_license_digests(spark, tmp_path, odd_docs, no_docs):
    texts = [*odd_texts(), "Under the MIT-License. Apache\nLICENSE 2, mit license mit license", "CC BY-NC 4.0", "éapache license", "cc by cc by",
             "// SPDX-License-Identifier: Apache-2.0 OR MIT\n// GNU General Public License"]
    folder = write(tmp_path, "documents", spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r for r in licenses.document_licenses(spark, folder).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(k, label) for name, label in licenses.NAMES.items() for k in range(len(words))
                  if words[k:k + len(name.split())] == name.split()]
        starts = [k for k, _ in places]
        assert tuple(found[i])[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None),
                                        ",".join(sorted({label for _, label in places})))
    assert [(r.labels, r.score) for r in (found[len(texts) - 4], found[len(texts) - 1], found[0])] == [
        ("cc-by,cc-by-nc", 0.2), ("apache,gpl,mit", 0.4), ("", 0.0)]
    assert licenses.find_licenses(odd_docs.withColumnRenamed("shard", "license")).columns == ["doc_id", "size", "id", "license"]
    assert licenses.find_licenses(odd_docs).count() == odd_docs.count() and licenses.find_licenses(no_docs).count() == 0


def test_clusters_match_a_plain_version(spark, tmp_path):
    draw = np.random.default_rng(6)
    vectors = [v.tolist() for v in draw.normal(size=(300, 64)).astype("float32")]
    vectors[7] = vectors[8] = vectors[9]
    odd = [None, [], [1.0] * 63, [None, *[1.0] * 63], [float("nan")] * 64, [float("inf")] * 64]
    rows = [(i, v, i) for i, v in enumerate(vectors + odd)]
    folder = write(tmp_path, "embeddings", spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(3))
    x = np.floor(256 * np.array(vectors)).astype(int)
    c = x[sorted(range(300), key=lambda i: sha(f"2:{i}"))[:40]]
    for step in range(6):
        distances = ((x[:, None] - c[None]) ** 2).sum(2)
        near = distances.argmin(1)
        if step < 5:
            c = np.array([x[near == k].sum(0) // (near == k).sum() if (near == k).any() else c[k] for k in range(40)])
    least = distances.min(1)
    found = {r.vec_id: tuple(r)[1:] for r in centroids.embedding_clusters(spark, folder).collect()}
    assert found == {i: (near[i], least[i], least[near == near[i]].sum(), least.sum(), sha(",".join(map(str, c[near[i]])))) for i in range(300)}


def test_clusters_of_few_vectors(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0]), (3, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    whole = centroids.whole_vectors(table, width=2)
    found = centroids.assign(whole, centroids.fit_centroids(whole, count=5)).collect()
    assert len(found) == 3 and all(r.distance == 0 for r in found)
    none = centroids.whole_vectors(table)
    assert centroids.fit_centroids(none) == [] and centroids.assign(none, []).count() == 0
