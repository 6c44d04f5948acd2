from starmart.cli import main
from starmart.streaming.live_tables import live_scores


def test_list_and_run_a_job(spark, tmp_path, messy_dir, capsys):
    main(["jobs"])
    assert "fielding_mart" in capsys.readouterr().out
    main(
        [
            "run",
            "fielding_mart",
            "--data",
            messy_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert "catches" in spark.read.parquet(str(tmp_path / "result")).columns
