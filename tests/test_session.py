"""The shared folder: taken from the session, never invented."""

import subprocess
import sys

SCRIPT = """
import sys
from tidelog.session import build_session, run_dir
spark = build_session("local[1]", checkpoint_dir=sys.argv[1] or None)
if not sys.argv[1] and (spark.conf.get("spark.checkpoint.dir", None)):
    print("preset")
else:
    try:
        print(run_dir(spark, "job"))
        print(spark.range(3).checkpoint().count())
    except RuntimeError as error:
        print(error)
"""


def run(folder: str) -> str:
    done = subprocess.run([sys.executable, "-c", SCRIPT, folder], capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr[-2000:]
    return done.stdout


def test_given_folder_is_used(tmp_path):
    lines = run(str(tmp_path)).split()
    assert lines[0].startswith(str(tmp_path)) and lines[1] == "3"


def test_missing_folder_is_an_error():
    said = run("")
    assert "set spark.checkpoint.dir" in said or said.strip() == "preset"
