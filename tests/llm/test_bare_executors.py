import os
import subprocess
import sys
from pathlib import Path

import tallydock

SCRIPT = """
import inspect, sys
from concurrent.futures import ThreadPoolExecutor
sys.path.insert(0, sys.argv[1])
from tallydock.llm import neighbours, queries, storage, tables
from tallydock.runtime.session import build_session

spark = build_session("local[4]", {"spark.sql.shuffle.partitions": "2"})
jobs = [job for _, job in inspect.getmembers(queries, inspect.isfunction) if job.__module__ == queries.__name__]
with ThreadPoolExecutor(4) as pool:
    assert all(pool.map(lambda job: job(spark, sys.argv[2]).collect(), jobs))
vectors = tables.read_table(spark, sys.argv[2], "embeddings")
storage.save_index(spark, neighbours.build_index(vectors), "index")
assert storage.load_index(spark, "index").search(vectors.limit(3)).collect()
"""


def test_all_jobs_run_without_package_installed_on_executors(small_dir, tmp_path):
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(tallydock.__file__).parent.parent),
        small_dir,
    ]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-3000:]
