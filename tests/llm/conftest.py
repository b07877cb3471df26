import pytest
from pyspark.sql import types as T

DOCUMENT = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                         T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                         T.StructField("size", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Make documents from (id, text) or (id, text, source); ``size`` is an extra column that clashes with results."""

    def make(rows):
        return spark.createDataFrame([(r[0], r[1], "en", r[2] if len(r) > 2 else "a", -1) for r in rows], DOCUMENT)

    return make


#: Made-up texts: null, empty, blank, repeated, non-ASCII, control characters, one long word, one long text.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "one two"), (4, "one two"), (5, "One  two"), (6, "naïve 東京 🎉\x00\x1c x"),
       (7, "w" * 300_000), (8, "a b c d e f g " * 30_000), (None, "no id here"), (9, "one two")]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)
