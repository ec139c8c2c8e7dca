"""Check that corpus jobs with a SQL equivalent match DuckDB's results on the same tables."""

import pytest

from stintwise.llm import jobs, jobs_sql
from tests.support import assert_matches_sql

EXPECTED = {
    jobs.passage_removal_report: jobs_sql.PASSAGE_REMOVAL,
    jobs.nearest_embeddings: jobs_sql.NEAREST_EMBEDDINGS,
    jobs.similar_document_groups: jobs_sql.SIMILAR_DOCUMENT_GROUPS,
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_matches_sql_on_sample_tables(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), EXPECTED[job], sample_dir)
