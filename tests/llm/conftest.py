import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LONG = " ".join(f"word{i % 977}x{i % 13}" for i in range(12_000))
PLAIN = " ".join(f"plain{i}" for i in range(80))


def odd_texts():
    """Made-up texts: null, empty, blank, very long, repeated, without spaces, not Latin."""
    return [None, "", " \n\t ", LONG, LONG + " more", PLAIN, PLAIN, PLAIN.replace("plain7 ", "changed "),
            "x" * 3000, "日本語のテキスト。" * 40, "a  b\n\n c d ", "short text", "▁ sign é é \U0001f600"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, DOCS).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
