"""Whole files on local, HDFS or object storage. Works inside tasks too, as it needs no session."""

from __future__ import annotations

import posixpath
import re
import uuid
from functools import cache

from pyarrow import fs

_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?P<authority>//[^/]*)?(?P<path>.*)", re.DOTALL
)

# Hadoop's names for file systems that Arrow knows under another one.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def has_scheme(path: str) -> bool:
    return _URI_PATTERN.fullmatch(path) is not None


def exists(path: str) -> bool:
    system, location = _resolve_path(path)
    return system.get_file_info(location).type != fs.FileType.NotFound


def list_folder(folder: str) -> list[fs.FileInfo]:
    """The folder's direct entries by name; none if it doesn't exist."""
    system, location = _resolve_path(folder)
    entries = system.get_file_info(fs.FileSelector(location, allow_not_found=True))
    return sorted(entries, key=lambda entry: entry.base_name)


def list_names(folder: str) -> list[str]:
    return [entry.base_name for entry in list_folder(folder)]


def make_folder(folder: str) -> None:
    system, location = _resolve_path(folder)
    system.create_dir(location)


def read_bytes(path: str) -> bytes:
    system, location = _resolve_path(path)
    with system.open_input_stream(location, compression=None) as stream:
        return stream.read()


def write_bytes(path: str, content: bytes, draft_folder: str | None = None) -> None:
    """Create or replace a file so that no reader ever sees a part of it.

    The content goes to a hidden draft, in `draft_folder` or else beside the file, which is then renamed.
    """
    system, location = _resolve_path(path)
    folder = posixpath.dirname(location)
    drafts = _resolve_path(draft_folder)[1] if draft_folder else folder
    for needed in {folder, drafts}:
        system.create_dir(needed)
    draft = f"{drafts}/.draft-{uuid.uuid4().hex}"
    with system.open_output_stream(draft, compression=None) as stream:
        stream.write(content)
    system.move(draft, location)


def write_text(path: str, text: str) -> None:
    write_bytes(path, text.encode("utf-8"))


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    uri = _URI_PATTERN.fullmatch(path)
    if uri is None:
        return fs.LocalFileSystem(), posixpath.abspath(path)
    if uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"]
    system, root = _get_filesystem(
        f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}:{uri['authority'] or '//'}/"
    )
    return system, root.rstrip("/") + uri["path"]


@cache
def _get_filesystem(root_uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(root_uri)
