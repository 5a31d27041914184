import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from tests.llm.made_up import make_corpus
from tests.support import collect_sorted_rows
from trackcast.llm.stages import run_stages, stage_report


class PipelineHarness:
    """Run a two-stage pipeline over a folder of documents and record which stages are called."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = str(folder)
        self.called = []

    def deliver(self, *texts):
        make_corpus(self.spark, texts).write.parquet(
            f"{self.folder}/documents.parquet", mode="append"
        )

    def worded(self, spark, docs, data_dir):
        self.called.append("worded")
        return docs.filter("text != ''")

    def doubled(self, spark, docs, data_dir):
        self.called.append("doubled")
        return docs.union(docs)

    def report(self, last=None, first_name="worded"):
        stages = [(first_name, self.worded), ("doubled", last or self.doubled)]
        results = run_stages(self.spark, stages, self.folder, f"{self.folder}/stages")
        return collect_sorted_rows(stage_report(results))


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path):
    def failing_stage(spark, docs, data_dir):
        return docs.withColumn("text", raise_error(col("text")).cast("string"))

    pipeline = PipelineHarness(spark, tmp_path)
    pipeline.deliver("né", None, "", "ka lo")
    with pytest.raises(PySparkException):
        pipeline.report(last=failing_stage)
    expected = [
        (0, "documents", 4, 4, 8),
        (1, "worded", 2, 2, 8),
        (2, "doubled", 4, 2, 16),
    ]
    assert pipeline.report() == pipeline.report() == expected
    assert pipeline.called == ["worded", "doubled"]


def test_new_files_or_changed_upstream_stage_trigger_rerun(spark, tmp_path):
    pipeline = PipelineHarness(spark, tmp_path)
    pipeline.deliver()
    assert pipeline.report()[-1] == (2, "doubled", 0, 0, 0)
    pipeline.deliver("ka")
    assert (
        pipeline.report()[-1]
        == pipeline.report(first_name="other")[-1]
        == (2, "doubled", 2, 1, 4)
    )
    assert pipeline.called == ["worded", "doubled"] * 3
