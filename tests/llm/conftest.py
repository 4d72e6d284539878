import pytest

from starsift.execution import session_settings
from starsift.llm import frames


@pytest.fixture
def without_broadcasts(spark, monkeypatch):
    """Disable broadcast joins to exercise the code path used for large corpora."""
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
