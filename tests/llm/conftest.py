import pytest


@pytest.fixture
def texts(spark):
    """Builds a table of documents, with a column whose name an operator might use itself."""

    def build(rows, columns="doc_id long, text string"):
        table = spark.createDataFrame(rows, columns)
        return table.selectExpr("*", "'x' as key", "1 as row", "array(2) as spans")

    return build
