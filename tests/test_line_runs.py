"""Tests for reading groups of consecutive lines across file and task boundaries."""

import re
from itertools import groupby
from random import Random

import pytest

from feedlens.storage.ranges import PIECE_BYTES_SETTING
from feedlens.storage.runs import read_line_groups
from feedlens.streaming.refresh import run_refresh_loop
from tests.comparing import collect_column
from tests.samples import write_tree


@pytest.mark.parametrize("range_bytes", [23, 200, 10_000])
def test_line_groups_are_read_intact_exactly_once(
    spark, tmp_path, configure, range_bytes
):
    configure(PIECE_BYTES_SETTING, range_bytes)
    keys = ["a"] * 20 + Random(3).choices("aab-", k=80) + ["c"] * 20
    lines = [f"{key} é{i}" for i, key in enumerate(keys)]
    content = "".join(f"{line}\n" for line in lines).encode()
    root = write_tree(
        tmp_path, {"0": content[:3], "1": content[3:500], "2": b"", "3": content[500:]}
    )
    groups_df = read_line_groups(
        spark, [f"{root}/{i}" for i in range(4)], re.compile(rb"([a-z]) ")
    )
    expected = [
        "\n".join(group)
        for key, group in groupby(lines, lambda line: line[0])
        if key != "-"
    ]
    assert collect_column(groups_df, "text") == expected


def test_published_subscriptions_are_read_back_without_extra_shuffle(
    spark, small_dir, capsys
):
    run_refresh_loop(spark, small_dir).explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((\w+)", capsys.readouterr().out
    )
    assert shuffle_keys == ["section"]
