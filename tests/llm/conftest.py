import pytest

from railsight.llm.batches import ship_package


@pytest.fixture(scope="session")
def table(spark):
    """Makes a table of rows in a few partitions, with the package's code on the workers."""
    ship_package(spark)
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)
