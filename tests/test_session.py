import pytest

from cabstar import session
from cabstar.sources.storage import StoragePath


def test_work_folders_are_unique_and_under_shared_folder(spark):
    first = session.create_work_folder(spark)
    second = session.create_work_folder(spark)
    assert first != second
    assert first.exists() and first.uri.startswith(session.shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(spark)


def test_session_settings_are_restored_after_failure(spark):
    settings = {
        "spark.sql.shuffle.partitions": "77",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original_conf = {key: spark.conf.get(key) for key in settings}
    with pytest.raises(ZeroDivisionError), session.session_settings(spark, settings):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise ZeroDivisionError
    assert {key: spark.conf.get(key) for key in settings} == original_conf


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    control_file = StoragePath(spark, str(tmp_path)) / "notes" / "first"
    control_file.create_text("größe")
    with pytest.raises(FileExistsError):
        control_file.create_text("other")
    assert control_file.read_text() == "größe"
    assert [child.name for child in control_file.parent.children()] == ["first"]


def test_make_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(FileExistsError):
        StoragePath(spark, str(tmp_path)).make_temporary()
