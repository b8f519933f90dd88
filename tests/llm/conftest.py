import os

import pytest


@pytest.fixture(scope="session")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up rows with a null text, an empty one, copies, a null source, and extra columns."""
    rows = [(1, "The cat sat on the mat by the door\nshared line", "a"), (2, None, "a"), (3, "", None), (4, "The cat sat on the mat by the door\nshared line", "b"),
            (5, " \n\t ", "b"), (6, "é日本 x\x00y\n\nshared line  ", "b"), (7, "word " * 3000, "a"), (8, "word " * 3000, None)]
    return spark.createDataFrame([(*row, i, "k") for i, row in enumerate(rows)], "doc_id long, text string, source string, id int, key string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
