import os

import pytest
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
                       # Names that the operators use inside.
                       T.StructField("size", T.StringType()), T.StructField("part", T.IntegerType()),
                       T.StructField("bucket", T.IntegerType()), T.StructField("score", T.StringType())])


@pytest.fixture(scope="session")
def make_docs(spark):
    def make(rows):
        return spark.createDataFrame([(*row, "x", 1, 2, "y") for row in rows], SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Rows made up for the tests: nulls, empty and blank texts, repeats, one very long text."""
    base = " ".join(f"word{i % 97} and{i}" for i in range(60))
    return [
        (1, base, "en", "a"), (2, base.upper(), "en", "a"), (3, base + " tail", "en", None), (4, None, None, "a"),
        (5, "", "en", "b"), (6, " \t\n ", None, None), (7, "one", "fr", "b"), (8, "One", "fr", "b"),
        (9, "Ünï cödé   x y", "de", "a"), (10, "long text " * 40_000, "en", "c"),
        (11, "a b c d e a b c d e\na b\n\na b\n \n", "en", "a"), (11, "a b c d e a b c d e\na b\n\na b\n \n", "en", "a"),
        (None, "no id at all", "en", "a"), (12, "12 34 $$ <b> ##", "en", "a"),
    ]


@pytest.fixture(scope="session")
def stored_texts(spark):
    """Documents of the small and the irregular stored tables."""
    return [spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], name, "documents.parquet"))
            for name in ("sf0.01", "odd")]
