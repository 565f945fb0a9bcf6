import os
import zipfile

from recordsmith.session import scratch_path, shared_root


def test_scratch_paths_are_fresh_and_under_the_shared_folder(spark):
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(shared_root(spark)) and b.startswith(shared_root(spark))
