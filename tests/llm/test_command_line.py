from tallydock.llm.__main__ import main


def test_job_writes_result_and_output_files(spark, small_dir, tmp_path):
    main(
        [
            "archived_pages",
            "--tables",
            small_dir,
            "--output",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 50
    assert list((tmp_path / "records").glob("*.warc.gz"))
