"""Path helpers and the shared folder."""

from wordtally.session import new_run_folder, shared_folder, table_path
from wordtally.sources.files import stream_path


def test_stream_path_wraps_the_last_part_in_a_glob():
    assert stream_path("/data/tables/socket_lines.parquet") == "/data/tables/{socket_lines.parquet}"
    assert stream_path("/data/landing/") == "/data/{landing}"
    assert stream_path("/data/landing/*.parquet") == "/data/landing/*.parquet"


def test_table_path_and_run_folders(spark):
    assert table_path("/data/sf1/", "seed_counts") == "/data/sf1/seed_counts.parquet"
    root = shared_folder(spark)
    first, second = new_run_folder(spark, "job"), new_run_folder(spark, "job")
    assert first.startswith(root + "/job-") and first != second


def test_a_cluster_must_name_its_shared_folder():
    from types import SimpleNamespace
    import pytest
    from wordtally.session import shared_folder
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: default),
                              sparkContext=SimpleNamespace(getCheckpointDir=lambda: None, master="yarn"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
