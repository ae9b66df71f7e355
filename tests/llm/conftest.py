import pytest

from trailmill.llm.secret_examples import generate_synthetic_findings
from trailmill.llm.secret_scan import train_secret_forest


@pytest.fixture(scope="session")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))
