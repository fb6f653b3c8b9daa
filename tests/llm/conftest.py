import pytest


@pytest.fixture
def table(spark):
    """Build a small table: `table("doc_id bigint, text string", [(1, "a"), ...])`."""
    return lambda schema, rows: spark.createDataFrame(rows, schema)
