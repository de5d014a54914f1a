import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"


@pytest.fixture(scope="session")
def docs(spark):
    """Rows with nulls, blanks, ties, repeats and columns named like the operators' own."""
    def make(texts, source="web"):
        return spark.createDataFrame([(i, t, None, source, None, "k", "r") for i, t in enumerate(texts)], SCHEMA)
    return make
