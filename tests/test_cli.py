"""The command-line runner lists and runs queries."""

from __future__ import annotations

import os

import pytest

from taxlens.__main__ import catalog, main


def test_catalog_lists_every_job_with_a_purpose(capsys):
    names = catalog()
    assert {"analytic_base", "toll_audit_run", "toll_operations_stream", "late_filings"} <= set(names)
    assert main(["list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(names) and all(len(line.split(None, 1)) == 2 for line in out)


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, sf001, scratch):
    target = os.path.join(scratch, "out")
    assert main(["monthly_tax", sf001, "--out", target]) == 0
    assert spark.read.parquet(target).count() == 12
    with pytest.raises(Exception):
        main(["monthly_tax", sf001, "--out", target])
