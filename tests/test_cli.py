import pytest

from trackcast.cli import main
from trackcast.jobs import discover_jobs
from trackcast.sources.store import read_table


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_report_is_printed_and_saved(spark, small_data, tmp_path, capsys):
    main(["popularity_histogram", small_data, "--output", str(tmp_path)])
    assert "song_share" in capsys.readouterr().out
    assert read_table(spark, f"{tmp_path}/popularity_histogram").count() == 20


def test_job_reads_upstream_job_output(spark, small_data, tmp_path, capsys):
    main(
        [
            "approx_normalized_new_tracks",
            small_data,
            "--output",
            str(tmp_path),
            "--show",
            "0",
        ]
    )
    capsys.readouterr()
    main(["normalize_releases", small_data, f"{tmp_path}/quantile_map"])
    assert "tempo_normal" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, small_data, tmp_path):
    options = ["--output", str(tmp_path), "--files-per-batch", "1"]
    main(["stream_daily_label_audit", small_data, *options])
    assert (tmp_path / "checkpoint" / "commits" / "0").exists()
