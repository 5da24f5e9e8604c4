import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (doc_id, text) pairs, with a source and an extra column."""

    def make(rows, source=lambda i: f"s{i % 3}"):
        return spark.createDataFrame([(d, t, source(i), -1) for i, (d, t) in enumerate(rows)], "doc_id long, text string, source string, size int")

    return make
