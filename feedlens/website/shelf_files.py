"""Write output folders with one file per shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from feedlens.sources.folders import list_files
from feedlens.storage.documents import assemble_files, to_inline_files, save_contents
from feedlens.storage.files import is_folder
from feedlens.storage.scratch import qualify_location
from feedlens.website.records import shelf_owner, shelf_path


def write_shelf_files(
    lines: DataFrame, folder: str, extension: str, tombstone: str
) -> DataFrame:
    """Write each shelf's lines (user_id, place, line) to a single file using `save_contents`.

    Stale files for shelves that no longer exist are overwritten with the `tombstone` text, so
    they no longer expose the user's data. Files that don't match the shelf naming pattern are
    left untouched.
    """
    spark = lines.sparkSession
    path_col = shelf_path(extension)
    folder = qualify_location(spark, folder)
    existing_files = list_files(spark, folder) if is_folder(folder) else None
    files = assemble_files(lines.select(path_col.alias("rel_path"), "place", "line"))
    written = save_contents(files, folder)
    if existing_files is not None:
        with_user_id = existing_files.withColumn("user_id", shelf_owner("rel_path"))
        stale_files = with_user_id.where(col("rel_path") == path_col).join(
            written, "rel_path", "left_anti"
        )
        save_contents(
            to_inline_files(stale_files.withColumn("content", lit(tombstone))), folder
        )
    return written
