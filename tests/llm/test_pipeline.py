import corpus_pipeline
from tallydock.llm.secret_scan import scan
from tallydock.llm.tables import read_table


def test_empty_input_tables_produce_empty_result(spark, small_dir, tmp_path):
    for name in ("documents", "benchmark"):
        read_table(spark, small_dir, name).limit(0).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
