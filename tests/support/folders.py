"""Export file contents stored in a table to a folder and build its manifest."""

from pathlib import Path

from fitwright.sources.tables import read_table


def export_to_folder(
    spark, tables, table_name: str, key_col: str, content_col: str, folder: Path
) -> dict:
    """Write each non-null content value to a file and return the ``folder`` and ``manifest`` job arguments."""
    for row in tables.rows(table_name):
        if (data := row[content_col]) is not None:
            (folder / f"file {row[key_col]}").write_bytes(
                data.encode() if isinstance(data, str) else data
            )
    manifest_df = read_table(spark, tables, table_name).drop(content_col, "file_name")
    return {
        "folder": str(folder),
        "manifest": manifest_df.selectExpr(
            "*", f"concat('file ', {key_col}) AS file_name"
        ),
    }
