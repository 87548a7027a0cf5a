"""Every module imports without a running Spark session."""

import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SCRIPT = """
import importlib, pkgutil, marketlake
for m in pkgutil.walk_packages(marketlake.__path__, "marketlake."):
    importlib.import_module(m.name)
from pyspark import SparkContext
assert SparkContext._active_spark_context is None
"""


def test_modules_import_without_session():
    subprocess.run([sys.executable, "-c", SCRIPT], cwd=ROOT, check=True, env={**os.environ, "PYTHONPATH": ROOT})
