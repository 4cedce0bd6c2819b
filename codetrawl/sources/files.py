"""Load notebook sources from a folder tree of files.

Spark's file sources skip files whose names start with '_' or '.', and
notebooks may well be named that way (``__init__.py``, ``_helpers.py``).  So
this source lists and reads the tree itself, as Spark tasks:

1. tasks list the folders level by level, spread by path;
2. tasks read the files' bytes, spread by path;
3. the JVM checks that the bytes are UTF-8 and counts code points.

What can't be listed, read or decoded is reported with a reason, never lost.

Any filesystem that ``pyarrow.fs`` understands works (local, HDFS, S3,
GCS, ...).  Paths are returned relative to the root, exactly as named.
"""

from __future__ import annotations

import os
import posixpath
import uuid
import warnings
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from codetrawl.functions import decode
from codetrawl.functions.text import code_points, folder_of, name_of
from codetrawl.session import checkpoint_dir

# Language of a source file by its extension.
EXTENSION_LANGUAGE = {".py": "python", ".sql": "sql", ".scala": "scala", ".r": "r"}
LANGUAGE_EXTENSION = {v: k for k, v in EXTENSION_LANGUAGE.items()}


def filesystem(root: str):
    """(pyarrow filesystem, path within it) for a folder path or URI."""
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + root[len("file:"):].lstrip("/")
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), os.path.abspath(root)


def list_files(spark: SparkSession, root: str, partitions: int | None = None) -> DataFrame:
    """Every file under ``root`` at any depth: path (absolute) and reason.

    A folder that can't be listed is a row with the ``reason``; files have none.
    """
    fs, base = filesystem(root)
    return _list_trees(spark, fs, [base], partitions)


def _list_trees(spark: SparkSession, fs, roots: list[str], partitions: int | None = None) -> DataFrame:
    """Every file below any of ``roots``, once, and a row with a reason per folder that can't be listed.

    All trees are listed level by level, each level spread over tasks, so one
    deep or wide folder is not listed by a single task.  A root that comes up
    inside another one is not entered again, since it was listed from the start.
    """
    import pyarrow.fs as pafs

    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    # Task code captures the (picklable) filesystem object, so it does not
    # need this package to be importable on the executors.
    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder in batch["path"]:
                try:
                    found = [(i.path, i.type == pafs.FileType.Directory, None)
                             for i in fs.get_file_info(pafs.FileSelector(folder))
                             if i.type in (pafs.FileType.Directory, pafs.FileType.File)]
                except OSError as exc:
                    found = [(folder, False, f"unreadable folder: {exc}")]
                yield pd.DataFrame(found, columns=["path", "is_dir", "reason"], dtype=object)

    checkpoint_dir(spark)
    given = spark.createDataFrame([(root,) for root in sorted(set(roots))], "path string")
    folders, files = given, None
    while files is None or not folders.isEmpty():
        level = folders.repartition(n, "path").mapInPandas(
            expand, "path string, is_dir boolean, reason string").checkpoint()
        folders = level.where("is_dir").select("path").join(given, "path", "left_anti")
        found = level.where("not is_dir").select("path", "reason")
        files = found if files is None else files.union(found)
    return files


def read_files(files: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """Each listed file: file_path (relative to root), content (binary) and reason.

    Files are handed on one by one as they are read; one that can't be read
    has no content but the ``reason``.
    """
    fs, base = filesystem(root)
    prefix = base.rstrip("/") + "/"
    n = partitions or int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, reason in zip(batch["path"], batch["reason"]):
                content = None
                if reason is None:
                    try:
                        with fs.open_input_stream(path) as f:
                            content = f.read()
                    except OSError as exc:
                        reason = f"unreadable file: {exc}"
                yield pd.DataFrame([(path.removeprefix(prefix), content, reason)],
                                   columns=["file_path", "content", "reason"])

    return files.repartition(n, "path").mapInPandas(load, "file_path string, content binary, reason string")


def scan_tree(spark: SparkSession, root: str) -> DataFrame:
    """All that lies under ``root``, in one pass: file_path, language, code_content,
    size_bytes and reason.

    ``reason`` says why a folder or file gave no text (unreadable, or not UTF-8)
    and is null for sources.
    """
    raw = read_files(list_files(spark, root), root)
    text = F.col("content").cast("string")
    ext = F.lower(F.regexp_extract("file_path", r"(\.[^./]*)$", 1))
    language = F.try_element_at(F.create_map(*[x for kv in EXTENSION_LANGUAGE.items()
                                           for x in map(F.lit, kv)]), ext)
    reason = F.coalesce("reason", F.when(~F.is_valid_utf8(text), F.lit("not UTF-8")))
    text = F.when(reason.isNull(), text)
    return raw.select("file_path", language.alias("language"), text.alias("code_content"),
                      code_points(text).alias("size_bytes"), reason.alias("reason"))


def take_in_trees(spark: SparkSession, folder: str, roots: list[str]) -> DataFrame:
    """The sources below several roots in ``folder``: file_path, status, code_content, size_bytes and reason.

    ``roots`` are paths relative to ``folder`` and may lie in one another.
    There is one row per file and one per folder that can't be listed or does
    not exist, with paths relative to ``folder``.  ``status`` is 'ok', 'empty',
    'bad_utf8' or 'unreadable', and only sources that are 'ok' have a text;
    ``reason`` tells why something was unreadable.
    """
    fs, base = filesystem(folder)
    within = [posixpath.normpath(posixpath.join(base, root.strip("/"))) for root in roots]
    raw = read_files(_list_trees(spark, fs, within), folder)
    text = F.col("content").cast("string")
    status = (F.when(F.col("reason").isNotNull(), "unreadable").when(~F.is_valid_utf8(text), decode.BAD_UTF8)
              .when(F.length("content") == 0, decode.EMPTY).otherwise(decode.OK))
    text = F.when(F.col("status") == decode.OK, text)
    return raw.withColumn("status", status).select(
        "file_path", "status", text.alias("code_content"), code_points(text).alias("size_bytes"), "reason")


def file_of_notebook(path: Column, language: Column) -> Column:
    """A file's path, relative and unique, for a notebook's: its folders and name, and a digest of the whole.

    The digest keeps notebooks apart whose names a file system takes for the
    same, or for a folder.  Names that are too long for a file are cut, and
    folders called '.' or '..' lose that meaning.
    """
    extensions = F.create_map(*[F.lit(x) for pair in LANGUAGE_EXTENSION.items() for x in pair])
    name = name_of(path)
    short = F.when(F.octet_length(name) > 200, F.substring(name, 1, 50)).otherwise(name)
    folders = F.regexp_replace(F.concat(folder_of(path), F.lit("/")), r"(?<=^|/)\.{1,2}(?=/)", "%2E")
    return F.concat(F.regexp_replace(folders, "^/+", ""), short, F.lit("."), F.substring(F.sha2(path, 256), 1, 16),
                    F.coalesce(F.try_element_at(extensions, language), F.lit(".txt")))


def write_sources(sources: DataFrame, folder: str) -> DataFrame:
    """Write each source to a file of its own below ``folder``: notebook_path and file_path.

    ``sources`` has notebook_path, language and code_content.  A task writes a
    file under a name of its own and renames it when it is complete, so a task
    that runs again, or twice at once, leaves one whole file.  The files are
    written when the result is evaluated; store it to write them once.
    """
    fs, base = filesystem(folder)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, code in zip(batch["file_path"], batch["code_content"]):
                target = posixpath.join(base, name)
                fs.create_dir(posixpath.dirname(target), recursive=True)
                unfinished = posixpath.join(posixpath.dirname(target), f".{uuid.uuid4().hex}")
                with fs.open_output_stream(unfinished) as f:
                    f.write(code.encode())
                fs.move(unfinished, target)
            yield batch[["notebook_path", "file_path"]]

    n = int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = sources.select("notebook_path", "code_content",
                           file_of_notebook(F.col("notebook_path"), F.col("language")).alias("file_path"))
    return named.repartition(n, "notebook_path").mapInPandas(write, "notebook_path string, file_path string")


def scan_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The sources under ``root``: :func:`scan_tree` without what gave no text."""
    return scan_tree(spark, root).where("reason is null").drop("reason")


def scan_source_trees(spark: SparkSession, roots: list[str]) -> DataFrame:
    """Sources under several roots, tagged with ``root``; duplicates kept.

    Overlapping roots list a file once per root, as a multi-root crawl does.
    A root that does not exist or cannot be read is skipped with a warning
    and the other roots still load.
    """
    import pyarrow.fs as pafs

    scans = []
    for root in roots:
        try:
            fs, base = filesystem(root)
            if fs.get_file_info(base).type != pafs.FileType.Directory:
                raise FileNotFoundError(base)
        except (OSError, ValueError) as exc:
            warnings.warn(f"skipping source root {root!r}: {exc}", stacklevel=2)
            continue
        scans.append(scan_source_files(spark, root).withColumn("root", F.lit(root)))
    if not scans:
        return spark.createDataFrame(
            [], "file_path string, language string, code_content string, size_bytes bigint, "
                "root string")
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out
