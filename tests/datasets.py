"""The test-data folders, found through TEST_DATA_DIR."""

from __future__ import annotations

import os

DATA = os.environ["TEST_DATA_DIR"]


def data_folder(name: str) -> str:
    return os.path.join(DATA, name)
