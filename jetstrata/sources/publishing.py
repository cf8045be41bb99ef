"""Replace a file or dataset only after its new version is fully written."""

import uuid
from datetime import UTC, datetime

from jetstrata.sources.filesystem import Storage

SUPERSEDED_FOLDER = "_superseded"


def publish(storage: Storage, staged_path: str, target_path: str) -> None:
    """Move the fully written folder at `staged_path` to `target_path`.

    An existing target is archived in a sibling `_superseded/<time>/` folder so that a bad delivery
    can be rolled back. It is restored if the staged folder cannot be moved into place.
    """
    if not storage.exists(target_path):
        storage.move(staged_path, target_path)
        return
    folder, _, name = target_path.rpartition("/")
    backup_path = f"{folder}/{SUPERSEDED_FOLDER}/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}/{name}"
    storage.move(target_path, backup_path)
    try:
        storage.move(staged_path, target_path)
    except BaseException:
        storage.move(backup_path, target_path)
        raise
