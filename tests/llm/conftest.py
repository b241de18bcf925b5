import pytest

from tests.llm import samples


@pytest.fixture
def odd_documents(spark):
    return samples.with_conflicting_columns(
        samples.make_documents(spark, samples.make_edge_case_rows())
    )


@pytest.fixture
def no_documents(spark):
    return samples.make_documents(spark, [])


@pytest.fixture(scope="session")
def small_dir(test_data):
    return str(test_data / "sf0.01")
