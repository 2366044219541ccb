"""Licenses that texts state: identifier tags with their expressions, and notices.

One Aho-Corasick automaton reads the words of a text for names and phrases of
licenses, another its characters for identifier tags.  The expression after a
tag, such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0 AND BSD-3-Clause)``,
is evaluated by a shunting-yard parser.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names of licenses in running text, as words, with their labels.
NAMES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further phrases of license notices.
NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu library general public license": "lgpl",
    "gnu affero general public license": "agpl", "mozilla public license": "mpl", "eclipse public license": "epl",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit", "boost software license": "boost",
    "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0": "public-domain",
    "creative commons attribution": "cc-by", "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc", "creative commons attribution noderivatives": "cc-by-nd",
    "released into the public domain": "public-domain", "all rights reserved": "all-rights-reserved",
}
#: Starts of license identifiers, in lower case, with their labels; longer starts come first.
IDENTIFIERS = {
    "cc-by-nc": "cc-by-nc", "cc-by-nd": "cc-by-nd", "cc-by-sa": "cc-by-sa", "cc-by": "cc-by", "cc0": "public-domain",
    "unlicense": "public-domain", "licenseref-": "all-rights-reserved", "apache-": "apache", "mit": "mit", "bsd-": "bsd",
    "0bsd": "bsd", "bsl-": "boost", "agpl-": "agpl", "lgpl-": "lgpl", "gpl-": "gpl", "mpl-": "mpl", "epl-": "epl",
}
#: How freely a text under a license may be used, from 0 (not at all) to 1.
FREEDOM = {
    "public-domain": 1.0, "mit": 1.0, "bsd": 1.0, "boost": 1.0, "apache": 1.0, "cc-by": 0.9, "mpl": 0.7, "epl": 0.7,
    "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nc": 0.2, "cc-by-nd": 0.1, "all-rights-reserved": 0.0,
}
#: An exception to a license gives back this part of the freedom that the license takes.
EXCEPTION = 0.5
TAGS = ("spdx-license-identifier:", "license-expression:")
PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_LOWERED = bytes.maketrans(_UPPER, _LOWER)
#: Letters, digits and all bytes beyond ASCII make words; any other byte parts them.
_WORDS = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in _LOWERED)
_TOKEN = re.compile(r"[ \t]*([()]|[a-z0-9.+:-]+)")


def evaluate(text: str, position: int = 0) -> tuple[frozenset[str], float]:
    """Labels and freedom of the license expression at ``position`` of a lower-case text.

    Of licenses joined by OR the freer one counts, of those joined by AND the
    stricter one; WITH adds an exception.  What follows the longest well-formed start is
    ignored, so a comment may end the line.  Without a license: none, and 0.
    """
    values: list[tuple[frozenset[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        if operator != "(":
            (more, right), (labels, left) = values.pop(), values.pop()
            freedom = {"or": max, "and": min, "with": lambda a, b: a + EXCEPTION * (1 - a)}[operator](left, right)
            values.append((labels | more, freedom))

    whole, operand = 0, True
    while found := _TOKEN.match(text, position):
        token, position = found[1], found.end()
        if operand and token == "(":
            operators.append(token)
        elif operand and operators[-1:] == ["with"]:
            values.append((frozenset(), 1.0))
            operand = False
        elif operand:
            label = next((IDENTIFIERS[start] for start in IDENTIFIERS if token.startswith(start)), None)
            if label is None:
                break
            values.append((frozenset([label]), FREEDOM[label]))
            operand = False
        elif token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            operand = True
        else:
            break
        if not operand:
            whole = len(operators)  # operators beyond these have nothing to their right
    del operators[whole:]
    while operators:
        apply()
    return values[0] if values else (frozenset(), 0.0)


@functools.cache
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    """Automata over words between single spaces, and over characters."""
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (NOTICES | NAMES).items():
        phrases.add_word(f" {phrase} ", (phrase, label, len(phrase.split())))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan(text: bytes) -> dict:
    """Words of a UTF-8 text, the notices and identifier expressions in it, and how freely it may be used."""
    phrases, tags = _automata()
    words = text.translate(_WORDS).split(b" ")
    words = [word for word in words if word]
    spaced = f" {b' '.join(words).decode('latin-1')} "  # one character for each byte
    notices, before, counted = [], 0, 0
    for end, (phrase, label, length) in phrases.iter(spaced):
        before += spaced.count(" ", counted, end)
        counted = end
        notices.append({"phrase": phrase, "label": label, "word": before - length})
    lowered = text.translate(_LOWERED).decode("latin-1")
    found = [evaluate(lowered, end + 1) for end, _ in tags.iter(lowered)]
    expressions = [{"labels": sorted(labels), "freedom": freedom} for labels, freedom in found if labels]
    stated = [FREEDOM[n["label"]] for n in notices] + [e["freedom"] for e in expressions]
    return {"words": len(words), "notices": notices, "expressions": expressions, "freedom": min(stated, default=None)}


SCANNED = """struct<words: long, notices: array<struct<phrase: string, label: string, word: long>>,
             expressions: array<struct<labels: array<string>, freedom: double>>, freedom: double>"""


def scan_batch(texts: pa.Array) -> pa.Array:
    """``scan`` of a column of texts; a null text counts as empty."""
    notice = pa.struct([("phrase", pa.string()), ("label", pa.string()), ("word", pa.int64())])
    expression = pa.struct([("labels", pa.list_(pa.string())), ("freedom", pa.float64())])
    return pa.array([scan(text.as_buffer().to_pybytes() if text.is_valid else b"") for text in texts],
                    pa.struct([("words", pa.int64()), ("notices", pa.list_(notice)),
                               ("expressions", pa.list_(expression)), ("freedom", pa.float64())]))


def find_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with the licenses that it states.

    Adds ``license``, which replaces a column of that name: words (number of
    words), notices (phrase, label and first word, from 0, of every place),
    expressions (labels and freedom of every identifier tag) and freedom, that
    of the strictest notice or expression, null if there is none.  A null or
    empty text has no words and states nothing; repeated rows each get their own.
    """
    kept = [c for c in docs.columns if c not in (text_col, "license")]
    return docs.select(*kept, F.arrow_udf(scan_batch, SCANNED)(text_col).alias("license"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses of every document: the places of plain license names, all labels, and how free its use is."""
    found = find_licenses(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = F.filter("license.notices", lambda n: n["phrase"].isin(*NAMES))

    def listed(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select("doc_id", "license", names.alias("names")).select(
        "doc_id", F.col("license.words").alias("n_words"), F.size("names").cast("long").alias("n_base"),
        F.array_min("names.word").alias("first_word"), F.array_max("names.word").alias("last_word"),
        listed(F.col("names.label")).alias("base_labels"),
        listed(F.concat("license.notices.label", F.flatten("license.expressions.labels"))).alias("labels"),
        F.coalesce("license.freedom", F.lit(0.0)).alias("score"))
