"""Landed feeds read the same from JSON lines as from Parquet."""

from __future__ import annotations

from chainkeep.plans.ingest import table_difference
from chainkeep.sources import feeds
from chainkeep.sources.landed import read_json_lines, read_table

from .conftest import data_folder


def test_json_lines_round_trip(spark, tmp_root):
    d = data_folder("sf0.001")
    for name in ("header_feed", "log_feed", "blocks"):
        parquet = read_table(spark, d, name)
        parquet.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(f"{tmp_root}/{name}")
        assert table_difference(read_json_lines(spark, f"{tmp_root}/{name}", name), parquet) == 0
    headers = read_json_lines(spark, f"{tmp_root}/header_feed", "header_feed")
    assert table_difference(feeds.node_view(headers), feeds.node_view(read_table(spark, d, "header_feed"))) == 0
