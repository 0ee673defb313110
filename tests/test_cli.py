"""The command-line runner lists jobs and writes a job's result to a new folder."""

import os
import tempfile

from forumlens.__main__ import main


def test_list_and_run(spark, sf001, capsys):
    assert main(["list"]) == 0
    assert "user_average_karma" in capsys.readouterr().out.split()
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "karma")
    assert main(["run", "user_average_karma", sf001, out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{sf001}/users.parquet").count()
