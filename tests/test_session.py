from tillshare.session import checkpoint_root, work_path


def test_work_paths_are_fresh_folders_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(f"{root}/work/x/") and b.startswith(f"{root}/work/x/")
