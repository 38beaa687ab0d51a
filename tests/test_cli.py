"""The command-line runner."""

from wordtally.__main__ import jobs, main


def test_lists_every_plan_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    assert "top_line_words" in listed and "spout_milestones_stream" in listed
    assert len(jobs()) >= 50


def test_runs_a_job_into_parquet(spark, data_root, scratch):
    out = f"{scratch}/top"
    assert main(["top_line_words", f"{data_root}/sf0.001", "--out", out]) == 0
    rows = spark.read.parquet(out).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
