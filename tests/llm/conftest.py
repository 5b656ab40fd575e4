"""The session and folders of the other tests."""

from tests.conftest import scratch, spark  # used as fixtures
