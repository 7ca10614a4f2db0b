"""Edge-case fixtures that every corpus operator must handle."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, make_edge_case_documents
from tests.support import make_df


@pytest.fixture
def odd(spark):
    """Documents with nulls, empty and very long texts, duplicate rows and ids, and colliding columns."""
    return make_edge_case_documents(spark)


@pytest.fixture
def empty(spark):
    """An empty DataFrame with the documents schema."""
    return make_df(spark, DOCUMENTS_SCHEMA, [])
