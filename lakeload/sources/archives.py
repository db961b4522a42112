"""Zip inputs: expand archives into members staged for the CSV reader.

Runs with ``mapInArrow`` over files with their bytes, so each archive is
opened by one executor task and its members are written straight to the
staging folder.  A member whose name is absolute or has a '..' part is
unsafe: it is reported and never written, and it fails its archive.  An
archive that cannot be read gives one row with no member.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import zipfile

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame

from lakeload.sources.files import as_uri, split_uri

MEMBER_SCHEMA = "path string, member string, size bigint, ok boolean, location string, error string"
_ARROW = pa.schema(
    [
        ("path", pa.string()),
        ("member", pa.string()),
        ("size", pa.int64()),
        ("ok", pa.bool_()),
        ("location", pa.string()),
        ("error", pa.string()),
    ]
)


def unsafe_member(name: str) -> bool:
    """Absolute names, drive letters and any '..' part leave the folder."""
    n = name.replace("\\", "/")
    if n.startswith("/") or (len(n) > 1 and n[1] == ":"):
        return True
    return ".." in n.split("/")


def staging_folder(staging_root: str, path: str) -> str:
    return posixpath.join(staging_root.rstrip("/"), hashlib.sha256(path.encode("utf-8")).hexdigest())


def _expand(staging_root: str, write: bool):
    def run(batches):
        fs, base = split_uri(staging_root)
        for batch in batches:
            out = {k: [] for k in _ARROW.names}

            def emit(path, member, size, ok, loc, err):
                for k, v in zip(_ARROW.names, (path, member, size, ok, loc, err)):
                    out[k].append(v)

            for path, data in zip(batch.column("path").to_pylist(), batch.column("content")):
                try:
                    zf = zipfile.ZipFile(io.BytesIO(data.as_py() or b""))
                    infos = [i for i in zf.infolist() if not i.is_dir()]
                    staged = []
                    folder = staging_folder(base, path)
                    for idx, info in enumerate(infos):
                        if unsafe_member(info.filename):
                            staged.append((info.filename, info.file_size, False, None, "unsafe member name"))
                            continue
                        loc = None
                        if write:
                            body = zf.read(info)
                            target = posixpath.join(folder, f"m{idx:05d}.txt")
                            fs.create_dir(folder, recursive=True)
                            with fs.open_output_stream(target + ".inprogress") as fh:
                                fh.write(body)
                            fs.move(target + ".inprogress", target)
                            loc = as_uri(fs, target, staging_root)
                        staged.append((info.filename, info.file_size, True, loc, None))
                except Exception as exc:  # an unreadable archive fails alone
                    emit(path, None, None, False, None, f"unreadable archive: {type(exc).__name__}: {exc}")
                    continue
                for member, size, ok, loc, err in staged:
                    emit(path, member, size, ok, loc, err)
            yield pa.RecordBatch.from_pydict(out, schema=_ARROW)

    return run


def unzip_files(contents: DataFrame, staging_root: str, write: bool = True) -> DataFrame:
    """One row per non-folder member of each archive in ``contents`` (path,
    content): member, uncompressed size, ok, staged location, error."""
    return contents.select("path", "content").mapInArrow(_expand(staging_root, write), MEMBER_SCHEMA)
