import pytest

from squall.llm import queries


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.exact_duplicates, "documents"),
        (queries.source_mix, "documents"),
        (queries.token_counts, "documents"),
        (queries.byte_shards, "documents"),
        (queries.repetition_quality, "documents"),
        (queries.leaked_secrets, "documents"),
        (queries.near_duplicates, "documents"),
        (queries.url_verdicts, "pages"),
    ],
)
def test_jobs_return_a_row_for_each_input_row(spark, data_root, job, table):
    data_dir = f"{data_root}/sf0.001"
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet").count()
    assert len(job(spark, data_dir).collect()) == rows
