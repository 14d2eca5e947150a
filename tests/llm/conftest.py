import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def texts(spark):
    """Made-up documents: null, empty, repeated, near-equal and long texts, and a repeated id."""
    base = " ".join(f"w{i * 7919 % 1000}" for i in range(900))
    rows = [(1, base), (2, base), (3, base.replace("w0 ", "changed ", 1)), (4, None), (5, ""), (6, " \n\t "),
            (7, "x" * 700), (8, "short text"), (9, "It's 3.4, or\n\nnot:  é, ü ß 日本.\nIt's"), (9, "again the same id"),
            (10, base[500:800] + " in the middle " + base[1000:1210]), (None, "no id")]
    return rows, spark.createDataFrame([(*r, "s", "made up") for r in rows],
                                       "doc_id long, text string, source string, row string").repartition(3)
