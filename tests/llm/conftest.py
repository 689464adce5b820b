from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from watchlake.llm.token_counts import TokenCounter

settings.register_profile(
    "repeatable",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def sample_dir(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def counter() -> TokenCounter:
    return TokenCounter()
