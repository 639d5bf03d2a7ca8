"""Shared handling of document tables: row keys, untouched columns and shared-folder checkpoints.

Operators must not be upset by null or repeated ids, or by extra columns whose
names clash with their own. So they work on `keyed` tables: the document's own
columns travel in one struct, and a row is named by its id (a null id counts as
larger than any other) and a hash of its text. Rows equal in both are equal rows
and get equal answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_ID = (1 << 63) - 1


def row_id(column: str) -> Column:
    """The ordering id of a document; a missing id comes last."""
    return F.coalesce(F.col(f"`{column}`").cast("long"), F.lit(LAST_ID))


def keyed(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns id, copy (hash of the text), text, and `doc` with the other columns of the document."""
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    text = F.col(f"`{text_column}`")
    return docs.select(
        row_id(id_column).alias("id"), F.xxhash64(text).alias("copy"), text.alias("text"), F.struct(*others).alias("doc")
    )


def unkeyed(rows: DataFrame, docs: DataFrame, text_column: str, *added: str) -> DataFrame:
    """The documents' columns in their order, with the rows' text, then the added columns.

    An added column replaces a document column of the same name.
    """
    own = [
        F.col("text").alias(c) if c == text_column else F.col("doc").getField(c).alias(c)
        for c in docs.columns
        if c not in added
    ]
    return rows.select(*own, *added)
