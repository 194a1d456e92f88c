"""Folders of the test tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
