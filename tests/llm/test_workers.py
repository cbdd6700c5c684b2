"""The corpus operators in a session whose Python workers have no copy of the package on their path."""

import os
import subprocess
import sys
import tempfile
from pathlib import Path

SCRIPT = """
import sys
from pyspark.sql import SparkSession, functions as F
spark = (SparkSession.builder.master("local[2]").config("spark.sql.shuffle.partitions", "2").config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", sys.argv[2]).getOrCreate())
sys.path.insert(0, sys.argv[1])
from feedline.llm import near_dedup, packing, periodic_runs, suffix_dedup, tokens, toxicity
texts = spark.createDataFrame([(i, f"made up text number {i} " * 9) for i in range(9)], "doc_id long, text string")
pieces = packing.token_pieces(texts, tokens.vocabulary("word_bpe_49k.json"), 1)
labels = texts.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
for rows in (pieces, near_dedup.near_duplicates(texts), suffix_dedup.without_repeats(texts), periodic_runs.collapsed(texts),
             toxicity.score_texts(texts, labels)):
    assert rows.count() == 9
"""


def test_operators_run_without_the_package_on_the_path():
    here, folder = Path(__file__).resolve().parents[2], tempfile.mkdtemp(prefix="feedline-workers-")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, here, folder], cwd=folder, env=env, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-3000:]
