from shelfcast.llm.__main__ import main
from shelfcast.llm.queries import table


def test_job_writes_all_output_rows(spark, shared, tmp_path):
    main(["url_verdicts", "--source", shared, "--output", str(tmp_path / "verdicts")])
    output_df = spark.read.parquet(str(tmp_path / "verdicts"))
    assert output_df.count() == table(spark, shared, "pages").count()
