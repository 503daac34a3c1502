"""Helpers for tests over small corpora that the tests build themselves."""

from __future__ import annotations

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """A function from (doc_id, text) or (doc_id, text, source) rows to a table with the columns of documents.

    A further column carries a name that operators might use themselves.
    """
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", len(r[1] or ""), "kept") for r in rows]
        return spark.createDataFrame(full, DOCUMENT + ", fingerprint string")
    return build
