"""The command line lists the jobs and saves one job's result."""

from compare import data_dir
from lotlens.__main__ import jobs, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "lot_summary" in listed and "audit_tables" in listed and len(listed) == len(jobs())


def test_runs_a_job(spark, tmp_path):
    out = str(tmp_path / "issues")
    assert main(["issues_by_production_line", data_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).select("production_line").distinct().count() > 0
