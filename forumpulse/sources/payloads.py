"""Raw responses of the post search service: search and count payloads.

A payload is one JSON document.  It is parsed with a declared schema; a
document that is not valid JSON, or whose ``data`` (``aggs.subreddit``)
is present but not an array of objects, is malformed and yields nothing.
Payloads stay rows of a DataFrame, so any number of them parse in
parallel; the same parsing serves responses kept in files (``read_downloads``).

Elements and buckets can hold more fields than the jobs use.  A caller that
wants some of them names each with its type (``fields={"score": "bigint"}``)
and gets one more column per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forumpulse import schemas
from forumpulse.functions.text import is_blank

_CORRUPT = "_corrupt"
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parsed(schema: T.StructType) -> Column:
    """The payload as one document of ``schema``; null unless it is strict JSON from its first to its last character.

    The parser stops after a complete value, so the payload is parsed as the
    only element of a list, with a mark after it: text that follows the payload,
    or closes the list itself, keeps the parser from reaching the mark.  The
    mark is the payload's own digest, which the payload cannot hold.
    """
    wrapper = T.StructType([T.StructField("only", T.ArrayType(schema)), T.StructField("end", T.StringType()),
                            T.StructField(_CORRUPT, T.StringType())])
    end = F.sha2(F.col("payload").cast("binary"), 256)
    doc = F.from_json(F.concat(F.lit('{"only":['), "payload", F.lit('],"end":"'), end, F.lit('"}')), wrapper, _PARSE_OPTIONS)
    return F.when(doc[_CORRUPT].isNull() & (F.size(doc["only"]) == 1) & (doc["end"] == end), doc["only"][0])


def _with_fields(element: T.StructType, fields: dict[str, str] | None) -> T.StructType:
    """``element`` with the caller's further fields, each as whatever JSON value it holds."""
    known = element.fieldNames()
    return T.StructType([*element, *(T.StructField(name, T.VariantType()) for name in fields or {} if name not in known)])


def _further(item: str, element: T.StructType, fields: dict[str, str] | None) -> list[Column]:
    """The caller's fields of ``item`` as columns; null where missing or not of the field's type."""
    columns = []
    for name, data_type in (fields or {}).items():
        value = F.col(item)[name]
        if name in element.fieldNames():
            columns.append(value.try_cast(data_type).alias(name))
            continue
        typed = F.try_variant_get(value, "$", data_type)
        if isinstance(T.DataType.fromDDL(data_type), T.IntegralType):  # 1.5, "7" and true are no integers
            typed = F.when(F.schema_of_variant(value) == "BIGINT", typed)
        columns.append(typed.alias(name))
    return columns


def _present(frame: DataFrame, *names: str) -> list[str]:
    return [name for name in names if name in frame.columns]


def _has_null(items: Column) -> Column:
    return F.coalesce(F.exists(items, lambda item: item.isNull()), F.lit(False))


def check_kind(kind: str) -> str:
    if kind not in ("S", "C"):
        raise ValueError(f"kind must be S (submissions) or C (comments), not {kind!r}")
    return kind


def parse_search_payloads(payloads: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Add ``_doc`` (parsed payload), ``_keys`` (top-level keys) and ``malformed``."""
    element = _with_fields(schemas.SEARCH_ELEMENT, fields)
    parsed = payloads.withColumn("_doc", _parsed(schemas.struct(("data", T.ArrayType(element)))))
    parsed = parsed.withColumn("_keys", F.json_object_keys("payload"))
    has_data = F.coalesce(F.array_contains("_keys", "data"), F.lit(False))
    malformed = (F.col("_doc").isNull() | F.col("_keys").isNull()
                 | (has_data & F.col("_doc.data").isNull()) | _has_null(F.col("_doc.data")))
    return parsed.withColumn("malformed", malformed).withColumn("_has_data", has_data)


def search_payload_posts(payloads: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """One row per element with non-blank text of every well-formed search payload.

    Columns: payload_id, position (from 0), kind, subreddit, text, the
    payloads' search_term and fetched_ts where they have them, and ``fields``.
    """
    about = _present(payloads, "search_term", "fetched_ts")
    parsed = parse_search_payloads(payloads, fields).filter(~F.col("malformed"))
    elements = parsed.select("payload_id", "kind", *about, F.posexplode("_doc.data").alias("position", "e"))
    text = F.when(F.col("kind") == "S", F.col("e.title")).when(F.col("kind") == "C", F.col("e.body"))
    out = elements.select("payload_id", F.col("position").cast("int").alias("position"), "kind",
                          F.col("e.subreddit").alias("subreddit"), text.alias("text"), *about,
                          *_further("e", schemas.SEARCH_ELEMENT, fields))
    return out.filter(F.col("text").isNotNull() & ~is_blank(F.col("text")))


def malformed_search_payloads(payloads: DataFrame) -> DataFrame:
    """Quarantine rows: payloads that are not valid, with their id and raw text."""
    parsed = parse_search_payloads(payloads).filter(F.col("malformed"))
    return parsed.select("payload_id", "kind", "search_term", "subreddit", "fetched_ts", "payload")


def payload_misses(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no post row, with the reason."""
    parsed = parse_search_payloads(payloads)

    def element_text(e: Column) -> Column:
        return F.when(F.col("kind") == "S", e["title"]).when(F.col("kind") == "C", e["body"])

    usable = F.exists(F.coalesce(F.col("_doc.data"), F.array()),
                      lambda e: element_text(e).isNotNull() & ~is_blank(element_text(e)))
    reason = (F.when(F.col("malformed"), F.lit("malformed"))
               .when(~F.col("_has_data"), F.lit("no_data"))
               .when(F.size("_doc.data") == 0, F.lit("empty"))
               .when(~usable, F.lit("no_text")))
    return (parsed.select("payload_id", "kind", "search_term", *_present(payloads, "subreddit"), reason.alias("reason"))
                  .filter(F.col("reason").isNotNull()))


def read_search_payload_files(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read search payload files (one JSON document per file) of one kind.

    Malformed documents are dropped, by the same rules as payloads in a table;
    the element's text field is renamed to ``text``.
    """
    check_kind(kind)
    field = "title" if kind == "S" else "body"
    docs = parse_search_payloads(spark.read.text(path, wholetext=True).withColumnRenamed("value", "payload"))
    return docs.filter(~F.col("malformed")).select(F.inline("_doc.data")).select("subreddit", F.col(field).alias("text"))


def parse_count_payloads(payloads: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """Add ``_doc`` (parsed count payload) and ``malformed``."""
    buckets = T.ArrayType(_with_fields(schemas.COUNT_BUCKET, fields))
    parsed = payloads.withColumn("_doc", _parsed(schemas.struct(("aggs", schemas.struct(("subreddit", buckets))))))
    malformed = F.col("_doc.aggs.subreddit").isNull() | _has_null(F.col("_doc.aggs.subreddit"))
    return parsed.withColumn("malformed", malformed)


def count_buckets(payloads: DataFrame, fields: dict[str, str] | None = None) -> DataFrame:
    """One row per bucket of every well-formed count payload.

    Columns: payload_id, kind, subreddit (bucket key), mention_count (doc_count),
    search_term (trimmed, lower-cased), raw_search_term, frequency, time_frame,
    the payloads' fetched_ts where they have it, and ``fields``.
    """
    about = ["frequency", "time_frame", *_present(payloads, "fetched_ts")]
    parsed = parse_count_payloads(payloads, fields).filter(~F.col("malformed"))
    buckets = parsed.select("payload_id", "kind", "search_term", *about, F.explode("_doc.aggs.subreddit").alias("b"))
    return buckets.select("payload_id", "kind", F.col("b.key").alias("subreddit"),
                          F.col("b.doc_count").alias("mention_count"),
                          F.lower(F.trim("search_term")).alias("search_term"),
                          F.col("search_term").alias("raw_search_term"), *about,
                          *_further("b", schemas.COUNT_BUCKET, fields))


def read_downloads(spark: SparkSession, files_path: str, log: DataFrame) -> DataFrame:
    """The responses kept in files, one row per row of ``log``, with the file's text in ``payload``.

    Each response is one file, of any number of lines, in the folder
    ``<files_path>/payload_id=<id>``.  ``log`` says what was asked for in each
    download (payload_id, kind, search_term and so on).  A download whose
    file is missing or empty has an empty payload.
    """
    files = spark.read.schema("payload string, payload_id bigint").text(files_path, wholetext=True)
    return log.join(files, "payload_id", "left").fillna("", ["payload"])


def read_count_payload_files(spark: SparkSession, path: str) -> DataFrame:
    """Read count payload files, dropping malformed ones; one row per bucket."""
    docs = parse_count_payloads(spark.read.text(path, wholetext=True).withColumnRenamed("value", "payload"))
    return docs.filter(~F.col("malformed")).select(F.inline("_doc.aggs.subreddit")).select(F.col("key").alias("subreddit"),
                                                          F.col("doc_count").alias("mention_count"))
