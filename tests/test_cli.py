import os

from bankflow import cli


def test_jobs_are_listed():
    names = cli.jobs()
    assert {"score_transactions", "governed_customers", "generate_bank_dataset"} <= set(names)
    assert "cluster_table" not in names


def test_run_writes_the_result(spark, sf001, tmp_path, capsys):
    out = str(tmp_path / "bands")
    cli.main(["run", "risk_band_counts", sf001, "--output", out])
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).count() == cli.jobs()["risk_band_counts"](spark, sf001).count()
    cli.main(["run", "mask_customers", sf001, "--role", "marketing"])
    assert "rows" in capsys.readouterr().out
