import pytest

from tests.support import assert_same_rows
from trackcast.llm.cli import JOBS, main
from trackcast.llm.queries import document_shards
from trackcast.sources.store import read_table


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert len(set(JOBS)) == 10 and all(job.__name__ in help_text for job in JOBS)


def test_prints_and_writes_job_result(spark, small_data, tmp_path, capsys):
    main(["document_shards", small_data, "--output", str(tmp_path), "--show", "1"])
    assert "shard" in capsys.readouterr().out
    output_df = read_table(spark, f"{tmp_path}/document_shards")
    assert_same_rows(output_df, document_shards(spark, small_data))
