import pytest

#: Made-up texts with the odd cases that every operator must take: null, empty,
#: blank, a single word, non-ASCII, marks only, repeated rows and a very long text.
LONG = " ".join(f"word{i} of{i % 97} the{i % 13} text." for i in range(30_000))
ODD_TEXTS = [None, "", "  \n\t", "One", "Ñandú über Straße\nzweite Zeile", "!!! ??? ...", "same text here", "same text here", LONG]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with repeated and missing ids and columns named like those that operators add."""
    rows = [(None if i == 3 else min(i, 7), text, "x", 1, 2) for i, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, size int, id int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
