import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

#: Made-up documents for the tests: nulls, empty and odd texts, repeats and a long text.
ODD_TEXTS = [
    None, "", " ", "one two three four", "one two three four", "One  two three four",
    "été 12345 你好 \U0001F600 it's", "A\x1cB\x85c   d", "x" * 3000, "!? " * 400, "the quick brown fox " * 3000,
    "the quick brown fox jumps over the lazy dog", "the quick brown fox jumps over the lazy dog",
]
SCHEMA = StructType([StructField("doc_id", LongType()), StructField("text", StringType()),
                     StructField("fp", StringType()), StructField("size", StringType()), StructField("length", StringType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents with the given texts, ids from 0, and extra columns whose names the operators use themselves."""
    def make(texts):
        return spark.createDataFrame([(i, t, None, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    return make_docs(ODD_TEXTS)
