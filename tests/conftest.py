"""Shared fixtures: one local Spark session and a scratch folder."""

from __future__ import annotations

import tempfile

import pytest

from vocalis.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=4, app="vocalis-tests")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="vocalis-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch(spark):
    return tempfile.mkdtemp(prefix="vocalis-scratch-")
