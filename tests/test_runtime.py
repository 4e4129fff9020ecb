"""Test that scratch data goes to the cluster's shared folder and that a run cleans up only its own files."""

import threading
import uuid
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from cartage.operators.frames import cached
from cartage.runtime import (
    remove_scratch_folders,
    materialize,
    run_concurrently,
    get_shared_folder,
)
from cartage.sources.storage import Storage


def mock_session_without_shared_dir(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_materialize_uses_shared_folder_and_cleanup_preserves_unrelated_files(spark):
    storage = Storage(spark)
    shared_folder = get_shared_folder(spark)
    unrelated_file = f"{shared_folder}/of-another-job-{uuid.uuid4().hex}"
    storage.write_file(unrelated_file, "keep")
    df = materialize(spark.range(5))
    assert df.count() == 5
    assert all(
        urlparse(file).path.startswith(urlparse(shared_folder).path)
        for file in df.inputFiles()
    )
    remove_scratch_folders(spark)
    assert not any(map(storage.exists, df.inputFiles()))
    assert storage.read_text(unrelated_file) == "keep"
    storage.discard(unrelated_file)


def test_local_session_without_shared_folder_falls_back_to_temp_dir(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = mock_session_without_shared_dir("local[2]")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(next(tmp_path.iterdir()))
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_session_without_shared_folder_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session_without_shared_dir(master))


def test_small_cached_result_coalesces_shuffle_partitions(spark, configure):
    configure("spark.sql.shuffle.partitions", "500")
    with cached(spark.range(1000).selectExpr("id % 900 AS id").distinct()) as df:
        assert df.count() == 900
        assert len(materialize(df).inputFiles()) < 10


def test_tasks_run_concurrently_and_propagate_exceptions(spark):
    barrier = threading.Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
