import pytest

from filinghouse.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus(spark, medium_data):
    return read_table(spark, medium_data, "documents")
