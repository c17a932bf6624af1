"""Fixtures of the corpus tests: odd documents and the tokenizer files' folder.

Executors' Python finds the package through PYTHONPATH, so it is set before the session starts.
"""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, fp string, n_tokens string"


def documents(spark, rows):
    """A documents table of (doc_id, text, source) with columns whose names clash with results."""
    return spark.createDataFrame([(i, t, None, s, None, "x", "y", "z") for i, t, s in rows], DOCUMENT)


@pytest.fixture(scope="session")
def odd_documents():
    """Made-up texts: null, empty, very long, repeated rows and ids, odd characters."""
    prose = " ".join(f"word{i % 97} in line{i % 13}." for i in range(400))
    return [(1, None, "a"), (2, "", "a"), (3, " \t\n", None), (4, prose, "a"), (4, prose, "a"), (5, prose, "b"),
            (None, prose + " more", "b"), (6, "x" * 60_000, "a"), (7, "one two three", "b"),
            (8, "don't they'LL <|endoftext|> Été ΣΣ 中文 \U0001f642\x1c\x85 12 345", "b"),
            (9, "the of and " * 20_000, "a")]
