import shutil
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from mastmeter.streaming import user_table
from mastmeter.streaming.runner import StreamRunConfig
from mastmeter.streaming.side_outputs import LATE_MESSAGES
from tests.support import (
    T,
    utc_datetime,
    rows,
)


class StopStreams(Exception):
    """Raised by a watcher to stop streaming queries that would otherwise run indefinitely."""


@pytest.mark.parametrize(("master", "width"), [("yarn", 200), ("local[2]", 2)])
def test_state_partitions_match_core_count_only_in_local_mode(master, width):
    default_conf = SimpleNamespace(get=lambda name, default="200": default)
    session = SimpleNamespace(
        conf=default_conf,
        sparkContext=SimpleNamespace(master=master, defaultParallelism=2),
    )
    assert StreamRunConfig("anywhere").width(session) == width
