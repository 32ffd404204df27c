"""Storage layout detection, and staged table replacement that preserves the old table on failure."""

import datetime as dt
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from legwork.paths import ManagedDirectory, StoragePath

logger = logging.getLogger(__name__)

PLAIN = "plain"
PARTITIONED = "partitioned"
VERSIONED = "versioned"

# Glob patterns for the directory entries that identify each layout.
_LAYOUT_GLOBS = {VERSIONED: "_versions", PARTITIONED: "*=*", PLAIN: "part-*"}


class LayoutError(ValueError):
    """The target table has a different storage layout from the one the job writes."""


def detect_layout(path: StoragePath) -> str | None:
    """Return the storage layout of the table at ``path``, or None if there is no table."""
    return next(
        (
            layout
            for layout, pattern in _LAYOUT_GLOBS.items()
            if any(path.names(pattern))
        ),
        None,
    )


def require_layout(path: StoragePath, expected: str) -> None:
    """Raise if ``path`` holds a table with another layout, as readers would see a mix of both or the wrong one."""
    actual = detect_layout(path)
    if actual not in (None, expected):
        raise LayoutError(
            f"{path} holds a {actual} table, but this job keeps a {expected} one; choose another output"
        )


@contextmanager
def replacing(target: StoragePath) -> Iterator[str]:
    """Yield a staging path next to ``target``, and move it into place if the block succeeds.

    Readers never see a partial table, although the path is briefly missing between the two renames. The old
    table is backed up under ``_replaced`` in the same directory, for its owner to restore or delete.
    """
    staging_dir = ManagedDirectory(
        target.spark, str(target.parent / f"_writing-{uuid.uuid4().hex}")
    )
    backup_path = (
        target.parent
        / "_replaced"
        / f"{target.name}-{dt.datetime.now(dt.UTC):%Y%m%dT%H%M%S.%f}"
    )
    try:
        yield str(staging_dir / target.name)
        if target.exists():
            target.move_to(backup_path)
            logger.info("the previous %s is kept at %s", target.name, backup_path)
        (staging_dir / target.name).move_to(target)
    finally:
        if backup_path.exists() and not target.exists():
            backup_path.move_to(target)
        staging_dir.remove()
