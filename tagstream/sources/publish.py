"""Append and replace files in a folder so that interrupted jobs are safe to retry.

New files are staged in a hidden subfolder, marked ready with a single rename, and only then moved
into place. Replaced files are backed up under ``_replaced``.
"""

from collections.abc import Callable, Sequence

from tagstream.sources.storage import Folder
from tagstream.sources.workspace import unique_name

# A function that writes data files to the given path, such as ``df.write.parquet``.
WriteFn = Callable[[str], None]

BACKUP_DIR = "_replaced"
_PENDING_REPLACEMENT = "_replacing"


def _commit_staged_files(folder: Folder, staging_dir: str) -> None:
    folder.move_all(
        {f"{staging_dir}/{name}": name for name in folder.data_files(staging_dir)}
    )


def append_once(folder: Folder, idempotency_key: str, write_fn: WriteFn) -> bool:
    """Append files once per ``idempotency_key`` and return whether this call wrote them."""
    staging_dir = f"_appended/{idempotency_key}"
    is_first_write = not folder.exists(staging_dir)
    if is_first_write:
        attempt_dir = unique_name("_attempt")
        write_fn(folder / attempt_dir)
        folder.move(attempt_dir, staging_dir)
    _commit_staged_files(folder, staging_dir)
    return is_first_write


def replace_files(folder: Folder, old_files: Sequence[str], write_fn: WriteFn) -> None:
    """Replace ``old_files`` with new files. Only one job at a time may do this in a folder.

    New files are added before the old ones are removed, so no row is ever missing. Call
    ``finish_replacement`` before reading the old files.
    """
    attempt_dir = unique_name("_attempt")
    write_fn(folder / f"{attempt_dir}/new")
    folder.write_text(f"{attempt_dir}/old.txt", "\n".join(old_files))
    folder.move(attempt_dir, _PENDING_REPLACEMENT)
    finish_replacement(folder)


def finish_replacement(folder: Folder) -> None:
    """Complete a ``replace_files`` call that was interrupted after its files were staged."""
    if not folder.exists(_PENDING_REPLACEMENT):
        return
    _commit_staged_files(folder, f"{_PENDING_REPLACEMENT}/new")
    old_files = folder.read_text(f"{_PENDING_REPLACEMENT}/old.txt").splitlines()
    folder.move_all({name: f"{_PENDING_REPLACEMENT}/old/{name}" for name in old_files})
    folder.move(_PENDING_REPLACEMENT, f"{BACKUP_DIR}/{unique_name('files')}")
