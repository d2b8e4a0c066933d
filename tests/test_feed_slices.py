"""Tests for co-locating staged stars and feeds: same reports, no shuffle and no bucket skew."""

import re
from dataclasses import replace

import pytest
from feedlens.plans import sql
from feedlens.storage.buckets import BucketSpec
from tests.comparing import collect_column
from tests.samples import make_entry


def get_star_join_subplan(df, capsys) -> str:
    df.explain()
    lines = capsys.readouterr().out.splitlines()
    (join_index,) = [
        n
        for n, line in enumerate(lines)
        if re.search(r"Join \[feed_id#\w+, slice#", line)
    ]
    depths = [re.match(r"[ :+-]*", line).end() for line in lines]
    end_index = next(
        n for n in range(join_index + 1, len(lines)) if depths[n] <= depths[join_index]
    )
    return "\n".join(lines[join_index:end_index])


def test_bucketed_data_round_trips_without_persistent_catalog_table(spark, tmp_path):
    location = str(tmp_path / "ann's stars")
    df = spark.range(100)
    bucket_spec = BucketSpec(4, ["id"])
    bucket_spec.write(df, location)
    assert sorted(
        collect_column(bucket_spec.read(spark, location, df.schema), "id")
    ) == list(range(100))
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]
