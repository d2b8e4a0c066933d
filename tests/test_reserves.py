"""Tests that incrementally maintained, buffered top-N lists match a full re-sort."""

from random import Random

import pytest

from feedlens.operators.joins import null_safe_semi_join
from feedlens.operators.reserves import BufferedTopN
from feedlens.operators.tasks import create_local_df
from tests.comparing import collect_rows

ITEM_TYPE = "struct<rank: double, id: long>"
DELTA_SCHEMA = f"team long, id long, version long, item {ITEM_TYPE}"
STATE_SCHEMA = f"team long, items array<{ITEM_TYPE}>, floor double"


@pytest.mark.parametrize(("limit", "spare"), [(2, 2), (1, 0), (0, 0)])
def test_matches_full_sort_after_random_upserts_and_deletes(spark, limit, spare):
    rng = Random(5)
    top_n = BufferedTopN("team", limit, spare)
    members, state, refill_calls = {}, {}, []

    def load_members(teams_df):
        refill_calls.append(teams_df)
        rows = [
            {"team": team, "item": item} for (team, _), item in members.items() if item
        ]
        return null_safe_semi_join(
            create_local_df(spark, rows, f"team long, item {ITEM_TYPE}"), teams_df
        )

    for delete_probability in (0.1, 0.5, 0.9, 1, 1, 0.3):
        deltas = []
        for version in range(120):
            team, member_id = rng.choice([None, *range(12)]), rng.randrange(10)
            item = (
                None
                if rng.random() < delete_probability
                else {"rank": rng.random(), "id": member_id}
            )
            members[team, member_id] = item
            deltas.append(
                {"team": team, "id": member_id, "version": version, "item": item}
            )
        state_df = create_local_df(spark, list(state.values()), STATE_SCHEMA)
        updated_rows = collect_rows(
            top_n.updated(
                state_df, create_local_df(spark, deltas, DELTA_SCHEMA), load_members
            )
        )
        assert len(updated_rows) == len({delta["team"] for delta in deltas})
        state |= {row["team"]: row for row in updated_rows}
        for team, row in state.items():
            team_items = [
                item
                for (member_team, _), item in members.items()
                if item and member_team == team
            ]
            team_items.sort(key=lambda item: -item["rank"])
            assert row["items"] == team_items[: len(row["items"])]
            assert min(limit, len(team_items)) <= len(row["items"]) <= limit + spare
    assert bool(refill_calls) == (limit > 0)
