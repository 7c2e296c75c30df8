import os

import pytest
from pyspark.sql import types as T

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType())])


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text, source) rows."""

    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", source, None if text is None else len(text)) for i, text, source in rows],
            DOCUMENTS)

    return build


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
