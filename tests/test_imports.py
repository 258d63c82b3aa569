"""Every module imports without a running Spark session (no Column is built
at import time), so jobs can be shipped to and imported on any worker."""

from __future__ import annotations

import importlib
import pkgutil
import subprocess
import sys

import rentscope


def test_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(rentscope.__path__, "rentscope.")]
    code = "import importlib\nfor n in %r:\n    importlib.import_module(n)\n" % names
    subprocess.run([sys.executable, "-c", code], check=True)
    assert importlib.import_module("rentscope.plans.markets")
