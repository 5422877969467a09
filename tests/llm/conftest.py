import pytest
from pyspark.sql.functions import xxhash64

from tonewatch.llm import copies
from tonewatch.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def piece_model():
    return PieceModel.load()


@pytest.fixture
def clashing_hashes(monkeypatch):
    """Force hash collisions by restricting the hash to four possible values."""
    monkeypatch.setattr(
        copies, "name_of", lambda *values: xxhash64(*values).bitwiseAND(3)
    )
