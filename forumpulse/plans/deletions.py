"""Erasing what authors or moderators have deleted from the stored tables."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumpulse.functions.joins import stored
from forumpulse.operators.posts import is_removed_text
from forumpulse.operators.search import keep_current
from forumpulse.session import work_path
from forumpulse.sources.tables import Tables, table_path

KEYS = ["kind", "post_id"]
# per table of posts: its kind, its id, and the fields that can be withheld, the annotated text first
DUMPS = {"submissions": ("S", "sub_id", ["title", "selftext", "author"]),
         "comments": ("C", "comment_id", ["body", "author"])}


def withheld_fields(rows: DataFrame, kind: str, id_column: str, fields: list[str]) -> DataFrame:
    """(kind, post_id, a column per field): the posts whose current version withholds something.

    A withheld field holds its marker as the current version has it, any other
    field null.  Only rows with a marker are looked at closely, so no text is
    shuffled.
    """
    versions = rows.withColumns({"kind": F.lit(kind), "post_id": F.col(id_column)})
    markers = versions.select(*KEYS, "retrieved_ts", *(F.when(is_removed_text(F.col(f)), F.col(f)).alias(f) for f in fields))
    marked = markers.where(F.coalesce(*fields).isNotNull())
    return keep_current(marked, versions).drop("retrieved_ts").dropDuplicates(KEYS)


def erase(rows: DataFrame, withheld: DataFrame, id_column: str, fields: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with each withheld field as its post has it now, and (kind, post_id, versions) of the changes."""
    marks = withheld.select("kind", "post_id", *(F.col(f).alias(f"_{f}") for f in fields))
    same_post = F.col(id_column) == F.col("post_id")
    cleaned = rows.join(marks, same_post, "left").select(
        *(F.coalesce(f"_{c}", c).alias(c) if c in fields else F.col(c) for c in rows.columns))

    def changes(field: str) -> Column:
        return F.col(f"_{field}").isNotNull() & ~F.col(field).eqNullSafe(F.col(f"_{field}"))

    changed = rows.join(marks, same_post).where(reduce(or_, map(changes, fields)))
    return cleaned, changed.groupBy(*KEYS).agg(F.count_distinct("retrieved_ts").alias("versions"))


def deletions_apply(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Withhold in every stored version of a post what its current version withholds.

    The dumps keep old versions, which still hold the names and texts of posts
    deleted since.  The cleaned dumps, and the annotations without those of
    deleted texts, are written as tables to ``out_path``, which can then take
    the place of the data folder.  Returns one row per post with the number of
    its versions that changed and of its annotations that went.
    """
    t = Tables(spark, data_dir)
    out_path = out_path or work_path(spark, "without_deleted")
    changes, gone = [], []
    for name, (kind, id_column, fields) in DUMPS.items():
        rows = getattr(t, name)
        withheld = stored(withheld_fields(rows, kind, id_column, fields))
        cleaned, changed = erase(rows, withheld, id_column, fields)
        cleaned.write.parquet(table_path(out_path, name))
        changes.append(changed)
        gone.append(withheld.where(F.col(fields[0]).isNotNull()).select(*KEYS))
    texts = gone[0].union(gone[1])
    t.nlp_annotations.join(texts, KEYS, "left_anti").select(*t.nlp_annotations.columns).write.parquet(
        table_path(out_path, "nlp_annotations"))
    dropped = t.nlp_annotations.select(*KEYS).join(texts, KEYS).groupBy(*KEYS).agg(F.count("*").alias("annotations"))
    return changes[0].union(changes[1]).join(dropped, KEYS, "full").fillna(0, ["versions", "annotations"]).select(
        *KEYS, "versions", "annotations")
