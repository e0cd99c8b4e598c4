"""Tests for the corpus operators' CLI."""

import pyarrow.parquet as pq

from martwright import cli
from martwright.llm.__main__ import build_parser
from tests.llm.corpus import make_documents_df, prose


def test_mixes_then_shards_documents(spark, tmp_path):
    def run_cli(command):
        assert cli.main(command.format(tmp_path).split(), spark, build_parser()) == 0

    sources = ["west", "south"] * 10
    texts = [prose(n, 200, source) for n, source in enumerate(sources)]
    make_documents_df(spark, texts, source=sources).write.parquet(f"{tmp_path}/all")
    run_cli(
        "mix --documents {0}/all --domain source --weights south=1 --output {0}/mixed"
    )
    run_cli("write-shards --documents {0}/mixed --folder {0}/shards --max-bytes 9000")
    output_table = pq.read_table(tmp_path / "shards")
    assert output_table["source"].to_pylist() == ["south"] * 20
    assert len(output_table["shard"].unique()) > 2
