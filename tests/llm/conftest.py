import pytest

from obsflow.session import ship_package


@pytest.fixture(autouse=True)
def importable(spark):
    """Python workers can import the package."""
    ship_package(spark)
