from __future__ import annotations

import pytest

from tests.building import collect_sorted_rows
from tests.llm.corpus import documents, generate_prose
from tidegauge.llm import __main__ as command_line
from tidegauge.llm.plans import WORD_TOKENIZER
from tidegauge.llm.tasks import get_vocabulary_path


def test_cli_step_reads_output_of_previous_step(spark, tmp_path, monkeypatch):
    def run_cli(command: str, *options: str) -> None:
        command_line.main(
            [*(arg.replace("@", str(tmp_path)) for arg in command.split()), *options]
        )

    monkeypatch.setattr(command_line, "build_session", lambda name: spark)
    documents(spark, [(1, generate_prose(1)), (2, "too short")]).write.parquet(
        str(tmp_path / "raw")
    )
    run_cli("quality --input @/raw --output @/clean")
    with pytest.raises(SystemExit):
        run_cli("pack --input @/clean --output @/packed")
    run_cli(
        "pack --input @/clean --output @/packed --vocabulary",
        get_vocabulary_path(WORD_TOKENIZER),
    )
    sequences_df = spark.read.parquet(str(tmp_path / "packed"))
    assert collect_sorted_rows(sequences_df.selectExpr("offsets", "length(ids)")) == [
        ([0], 4 * 2048)
    ]
