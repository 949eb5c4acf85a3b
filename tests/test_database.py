"""Tests for the JDBC state tables using an embedded database."""

from __future__ import annotations

import pytest
from clickgauge.sources.database import (
    StateDatabase,
)
from tests.builders import at, message, messages, notifications
from tests.comparing import rows

MESSAGES = [
    message(1, (9, 10), (1, 10), test_id="a"),
    message(2, (1, 10), (1, 10), test_id="a "),
    message(3, (11, 10), (1, 10), test_id="impossible"),
]


def test_rejects_unsupported_database(spark):
    with pytest.raises(ValueError, match="postgresql"):
        StateDatabase(spark, "jdbc:other://host/name")
