"""The command-line runner lists every job and writes a job's result."""

from __future__ import annotations

import os

from conftest import data_dir

from wakeline.__main__ import jobs, main


def test_every_job_is_listed(capsys):
    main(["--list"])
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"build_trail", "segment_trips", "stream_latest_fix", "export_map_features"} <= listed
    assert listed == set(jobs())


def test_runs_a_job_into_parquet(spark, scratch):
    out = os.path.join(scratch, "fleet")
    main(["build_fleet", data_dir("sf0.001"), out])
    assert spark.read.parquet(out).count() == jobs()["build_fleet"](spark, data_dir("sf0.001")).count()
