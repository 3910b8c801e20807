"""Documents built for the tests; every text here is made up."""

import random

import pytest

SCHEMA = "doc_id long, text string, source string, key string, id string, n long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Rows (doc_id, text, source) as a table with further columns whose names the operators use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, text, source, "k", "x", 1) for i, text, source in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, empty, wordless, very long, repeated and non-ASCII texts."""
    rng = random.Random(5)
    words = ["alpha", "beta", "gamma", "Delta", "épsilon", "zeta,", "eta.", "theta", "iota", "kappa\n"]
    text = lambda n: " ".join(rng.choice(words) + str(rng.randrange(40)) for _ in range(n))
    base, long = text(60), text(9000)
    texts = [None, "", "  ", "?!", "\x02 mark \x02", base, base.upper(), base, base + " tail", "x " + base, long, long[500:], "one", "one two"]
    rows = [(i, t, (None, "", "a", "b")[i % 4]) for i, t in enumerate(texts)]
    return rows + [(100 + i, text(rng.randrange(3, 90)), "a") for i in range(30)]
