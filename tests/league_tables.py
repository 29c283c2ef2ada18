"""Where the test tables are."""

import os


def tables(scale: str) -> str:
    """Folder of the named test tables, e.g. tables('sf0.001') or tables('odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
