import os
import subprocess
import sys

from tracklake.session import source_key, state_root, work_dir


def test_work_folders_live_under_the_state_folder(spark):
    root = state_root(spark)
    a, b = work_dir(spark, "x"), work_dir(spark, "x")
    assert a != b and a.startswith(root.rstrip("/") + "/tracklake/x/")
    assert work_dir(spark, "x", "k").endswith("/tracklake/x/k")


LOAD = """
import sys
from tracklake.plans import catalog
from tracklake.session import build_session
spark = build_session(master="local[2]", shuffle_partitions=2, **{"spark.tracklake.state.dir": sys.argv[2]})
report = catalog.load_catalog_batches(spark, sys.argv[1]).collect()
print("OUTCOME", sorted((r.batch_id, r.status) for r in report), catalog.loaded_tracks(spark, sys.argv[1]).count())
"""


def test_a_later_application_finds_the_loaded_catalog(data_dir, scratch):
    """Loaded twice, the same batches would be rejected for ids that are there already."""
    def load():
        done = subprocess.run(
            [sys.executable, "-c", LOAD, os.path.join(data_dir, "sf0.001"), scratch], capture_output=True, text=True, check=True
        )
        return next(line for line in done.stdout.splitlines() if line.startswith("OUTCOME"))

    first = load()
    assert "loaded" in first and load() == first


def test_source_key_is_stable_and_ignores_trailing_slash():
    assert source_key("/data/catalog") == source_key("/data/catalog/")
    assert source_key("/data/catalog") != source_key("/data/other")
