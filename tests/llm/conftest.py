import os
from pathlib import Path

import pytest

ROOT = str(Path(__file__).resolve().parents[2])
# Workers import the library to run its functions.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))


@pytest.fixture(scope="session")
def piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


#: Made-up texts with odd forms: null, empty, blank, repeated, very long and without spaces.
ODD_TEXTS = [None, "", "  \n\t ", "a", "the cat sat on the mat", "The cat sat on the mat", "x" * 3000, "na " * 2000, "<s> </s> <0x0A> ▁▁ é梦🙂\x00",
             "  two  spaces \n\n and lines", "1234 3.14 ====---- don't"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts under ids that repeat and are null, with columns named like results."""
    rows = [(i, text, 1.5, "n") for i, text in enumerate(ODD_TEXTS)] + [(4, ODD_TEXTS[4], 0.0, None), (None, "no id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, n_tokens string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
