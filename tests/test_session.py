"""Session helpers: the shared folder comes from the session, new folders never repeat."""

from hirepulse.session import cluster_settings, new_folder, shared_dir


def test_shared_folder_follows_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert shared_dir(spark) == configured.rstrip("/")


def test_new_folders_are_unique_and_under_the_shared_folder(spark):
    a, b = new_folder(spark, "x"), new_folder(spark, "x")
    assert a != b
    assert a.startswith(shared_dir(spark) + "/hirepulse/x/")


def test_cluster_settings_enable_adaptive_execution():
    conf = cluster_settings(128)
    assert conf["spark.sql.adaptive.enabled"] == "true"
    assert conf["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert conf["spark.sql.files.maxPartitionBytes"] == "128m"
