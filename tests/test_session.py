"""Python kernels must run wherever a job is started from: the workers get
the package from the session, not from the current folder."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_kernels_run_outside_the_package_folder(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from clientele.session import build_session
        from clientele.operators.distributions import correlation_matrix
        spark = build_session("local[2]", "ship-test", shuffle_partitions=2,
                              **{{"spark.checkpoint.dir": {str(tmp_path / "ckpt")!r}}})
        df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.1), (3.0, 5.9)], "a double, b double")
        print("pairs", correlation_matrix(df, ["a", "b"]).count())
        spark.stop()
    """)
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env,
                         capture_output=True, text=True, timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "pairs" in out.stdout
