import pytest

# Rows made up for the tests: nulls, empty and repeated texts, repeated and missing ids, clashing column names.
LONG = " ".join(f"w{i % 97}x{i % 89}" for i in range(3000))
BASE = " ".join(f"word{i}" for i in range(60))
ROWS = [
    (1, BASE),
    (2, BASE),
    (3, BASE + " and more"),
    (3, BASE + " and more"),
    (4, None),
    (5, ""),
    (6, " \t\n"),
    (None, "lonely text without an id"),
    (7, LONG),
    (8, "from " * 40),
    (9, "Grüße, mail a.b@c-d.org or call +1 (017) 555-7713 from 10.0.0.255.\nReleased under the MIT licence!"),
]


@pytest.fixture(scope="session")
def docs(spark):
    rows = [(i, text, "x", 0, "y") for i, text in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, length int, class string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
