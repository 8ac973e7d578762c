import subprocess
import sys
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from tendertrace.mining.process_tree import find_tree
from tendertrace.workspace import run_concurrently, new_scratch_path


def make_mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: conf.get("spark.checkpoint.dir")
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    paths = {new_scratch_path(session, "events") for _ in range(2)}
    assert len(paths) == 2 and all(
        path.startswith("hdfs:///scratch/tendertrace/events-") for path in paths
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_mock_cluster_session({}), "events")


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_task_functions_unpickle_without_package_installed():
    script = "import pickle, sys; sys.modules['tendertrace'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(find_tree),
        check=True,
        timeout=120,
    )
