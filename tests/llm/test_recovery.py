"""Check that operators that number, sample or split rows return the same result after all shuffle output is lost."""

from __future__ import annotations

import pytest

from cartlake.llm import queries
from tests.helpers import values
from tests.test_recovery import simulate_executor_loss


@pytest.mark.parametrize(
    "query",
    [queries.main_text, queries.near_duplicates, queries.source_mix, queries.token_ids],
)
def test_result_is_unchanged_after_executor_loss(cramped, data_dir, query):
    result_df = query(cramped, str(data_dir / "sf0.001"))
    initial_rows = values(result_df)
    simulate_executor_loss(cramped)
    assert initial_rows and values(result_df) == initial_rows
