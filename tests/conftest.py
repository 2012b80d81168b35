import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

build_session = __import__("gated_progress.session", fromlist=["build_session"]).build_session


@pytest.fixture(scope="session")
def spark():
    yield build_session("local[8]", 8, "gated_progress_tests", checkpoints=tempfile.mkdtemp(prefix="gp-tests-"))


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="gp-run-")
