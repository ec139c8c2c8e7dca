import pytest

from stintwise.llm import jobs
from stintwise.llm.__main__ import main


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs.__all__) <= set(capsys.readouterr().out.split())


def test_job_writes_output(spark, sample_dir, tmp_path):
    main(["packing_plan", sample_dir, f"{tmp_path}/plan"])
    plan = spark.read.parquet(f"{tmp_path}/plan")
    documents = jobs.read_table(spark, sample_dir, "documents")
    assert plan.filter("piece = 0").count() == documents.count()
    assert (
        plan.join(documents, "doc_id")
        .groupBy("bin_id", "text")
        .count()
        .filter("count > 1")
        .isEmpty()
    )
