"""Small file-system helpers over Arrow's file systems (local, HDFS, S3, GCS)."""

from __future__ import annotations

import posixpath

from pyarrow import fs as pafs


def normalize(uri: str) -> str:
    """Turn Hadoop-style ``file:/x`` into a form Arrow accepts."""
    if uri.startswith("file:") and not uri.startswith("file://"):
        return "file://" + uri[len("file:"):]
    return uri


def resolve(uri: str) -> tuple[pafs.FileSystem, str]:
    filesystem, path = pafs.FileSystem.from_uri(normalize(uri))
    return filesystem, path


def join(root: str, *parts: str) -> str:
    return posixpath.join(root.rstrip("/"), *parts)


def write_text(uri: str, text: str) -> None:
    filesystem, path = resolve(uri)
    filesystem.create_dir(posixpath.dirname(path), recursive=True)
    with filesystem.open_output_stream(path, compression=None) as out:
        out.write(text.encode("utf-8"))


def read_text(uri: str) -> str | None:
    filesystem, path = resolve(uri)
    info = filesystem.get_file_info(path)
    if info.type != pafs.FileType.File:
        return None
    with filesystem.open_input_stream(path, compression=None) as src:
        return src.read().decode("utf-8")


def exists(uri: str) -> bool:
    filesystem, path = resolve(uri)
    return filesystem.get_file_info(path).type != pafs.FileType.NotFound


def list_dir(uri: str) -> list[tuple[str, int, bool]]:
    """Direct children of a folder as (name, size, is_dir); raises if the folder is missing."""
    filesystem, path = resolve(uri)
    info = filesystem.get_file_info(path)
    if info.type == pafs.FileType.NotFound:
        raise FileNotFoundError(f"path does not exist: {uri}")
    out = []
    for child in filesystem.get_file_info(pafs.FileSelector(path, recursive=False)):
        out.append((child.base_name, child.size or 0, child.type == pafs.FileType.Directory))
    return out
