import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """Edge cases: nulls, empty and very long texts, duplicate rows and ids, column name clashes."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def nothing(spark) -> DataFrame:
    return documents(spark, [])
