"""The ordered seed load: later steps see earlier rows, and a failed step publishes nothing."""

import os
import tempfile

import pytest

from forumlens.operators import imports
from forumlens.plans import loads


def test_seed_folder_is_complete_only_after_every_step(spark, sf001, monkeypatch):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "seed")
    summary = {r["table_name"]: (r["rows_added"], r["rows_refused"]) for r in loads.seed_forum_from_imports(spark, sf001, out).collect()}
    tables = loads.read_seeded(spark, out)
    assert tables["questions"].count() == spark.read.parquet(f"{sf001}/questions.parquet").count() + summary["questions"][0]

    def broken(*args, **kwargs):
        raise RuntimeError("edge step failed")

    monkeypatch.setattr(imports, "import_edges_by_natural_key", broken)
    failed = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "seed")
    with pytest.raises(RuntimeError):
        loads.seed_forum_from_imports(spark, sf001, failed)
    with pytest.raises(loads.IncompleteLoad):
        loads.read_seeded(spark, failed)
