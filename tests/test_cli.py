"""End-to-end tests for the CLI commands using file paths."""

from __future__ import annotations

import json

import pytest
from clickgauge.cli import main
from tests.builders import (
    at,
    events,
    messages,
    notifications,
)
from tests.comparing import rows


def test_rejects_invalid_threshold_before_starting_spark(capsys):
    with pytest.raises(SystemExit):
        main(["rejudge", "--target", "anywhere", "--threshold", "1"])
    assert "must exceed 1" in capsys.readouterr().err
