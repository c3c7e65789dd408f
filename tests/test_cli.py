import pytest

from sensorhouse.cli import main
from sensorhouse.jobs import JOBS


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_report_job_accepts_save_option_and_rejects_out_option(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(SystemExit, match="--save"):
        main(["run", "feed_profile", tiny_dir, "--out", str(tmp_path)])
    main(["run", "feed_profile", tiny_dir, "--save", str(tmp_path / "profile")])
    assert spark.read.parquet(str(tmp_path / "profile")).count() == 3
