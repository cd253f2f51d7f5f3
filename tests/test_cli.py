import subprocess
import sys


def test_cli_writes_a_job_result(data_dir, scratch):
    out = f"{scratch}/runs"
    r = subprocess.run([sys.executable, "-m", "tickwright", "run_quality_report",
                        f"{data_dir}/sf0.001", "--out", out, "--master", "local[2]",
                        "--conf", f"spark.checkpoint.dir={scratch}/ckpt"],
                       capture_output=True, text=True, timeout=600)
    assert r.returncode == 0, r.stderr[-2000:]
    import pyarrow.parquet as pq
    table = pq.read_table(out)
    assert table.num_rows > 0 and "accepted" in table.column_names
