"""End-to-end tests for the pipeline that turns three CSV files into a submission."""

import json
from pathlib import Path

import pandas as pd
import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from ledgersift.cli import main
from ledgersift.plans.training import files_to_submission
from tests.comparison import roc_auc


@pytest.fixture(scope="module")
def inputs(bank, tmp_path_factory) -> list[str]:
    paths = {
        name: str(tmp_path_factory.mktemp(name) / f"{name}.csv")
        for name in ("transfers", "alerts", "roster")
    }
    for name, path in paths.items():
        pyarrow.csv.write_csv(pq.read_table(bank.path(name)), path)
    return list(paths.values())


def test_cli_lists_and_runs_queries(spark, bank, capsys):
    main(["list"])
    assert "review_queue: Store the riskiest" in capsys.readouterr().out
    main(["query", "validate_submission", bank.folder])
    assert "is_valid" in capsys.readouterr().out
    with pytest.raises(SystemExit, match="needs --roster and --model"):
        main(["stream", "scores", "landing", "output"])
