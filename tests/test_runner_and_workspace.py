"""The command-line runner's job list and the workspace helpers."""

import os
import tempfile

from blotter.__main__ import JOBS, main
from blotter.workspace import checkpoint_root, list_folders, path_exists, rename, run_folder


def test_every_job_is_listed_with_a_description(capsys):
    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(JOBS)
    assert all(": " in line and line.split(": ", 1)[1] for line in lines)


def test_run_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and not path_exists(spark, a)


def test_folder_helpers(spark):
    base = tempfile.mkdtemp(prefix="ws-")
    os.makedirs(os.path.join(base, "x=1"))
    open(os.path.join(base, "file.txt"), "w").close()
    assert list_folders(spark, base) == ["x=1"]
    rename(spark, os.path.join(base, "x=1"), os.path.join(base, "moved", "y"))
    assert os.path.isdir(os.path.join(base, "moved", "y")) and path_exists(spark, os.path.join(base, "moved"))

