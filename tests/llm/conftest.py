import os

import pytest

from freshlane.llm.common import text_session
from freshlane.llm.pieces import load_pieces


@pytest.fixture(scope="session")
def pieces():
    return load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table of documents that also has columns named like the operators' own."""
    text_session(spark)

    def build(texts, first_id=0):
        rows = [(i, t, "x", [1], 7, len(t or "")) for i, t in enumerate(texts, first_id)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, label string, tokens array<int>, member int, n_chars int"
        ).repartition(3)

    return build
