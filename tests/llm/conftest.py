import os

import pytest
from pyspark.sql import types as T

WORDS = "amber basin cedar delta ember fjord grove haven inlet jetty knoll ledge marsh north ocean plain quarry ridge shore tundra".split()


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from ``(doc_id, text)`` rows, with columns whose names
    the operators also use."""
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("n_words", T.StringType()),
                           T.StructField("band", T.StringType()), T.StructField("node", T.StringType())])

    def build(rows):
        return spark.createDataFrame([(i, t, "w", "b", None) for i, t in rows], schema)

    return build


@pytest.fixture(scope="session")
def prose():
    """Made-up prose: as many words as asked for, different for each seed."""
    import random

    def build(seed, n):
        pick = random.Random(seed)
        return " ".join(pick.choice(WORDS) + pick.choice(["", "s", "ly", str(pick.randrange(50))]) for _ in range(n))

    return build
