import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the directory of the sample dataset with 1,000 documents."""
    return str(data_root / "sf0.01")
