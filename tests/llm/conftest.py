from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from cartwheel.llm.tokens import default_tokenizer
from cartwheel.workspace import new_run_dir

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def make_docs(spark):
    """Builds a ``documents`` table from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame([(i, t, "en", "made", None if t is None else len(t)) for i, t in rows], DOCUMENT)

    return make


@pytest.fixture()
def run_dir(spark):
    return new_run_dir(spark, "test")


@pytest.fixture(scope="session")
def tokenizer():
    return default_tokenizer()


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """The ids of a text as the tokenizers library gives them, with the end id."""
    library = Tokenizer.from_file(tokenizer)
    return lambda text: [*library.encode(text or "", add_special_tokens=False).ids, 0]


#: Made-up texts with everything that could upset a splitter.
ODD_TEXTS = [
    None, "", " ", "\n", "word", "a  b", "a \n b", "x² ½ _a_ a_b", "don't  it's 'S", "\t\tfoo\r\n bar", "Ünï 漢字 12３",
    "a\x1cb \x85 c", "<|endoftext|> hi", " lead", "trail ", "\0a b", "\x7f", "same text", "same text", "long " * 30_000,
]


@pytest.fixture(scope="session")
def odd_texts():
    return ODD_TEXTS
