"""Declared schemas of every table the jobs read or write.

Inputs are always read with these schemas, never inferred, so an empty or
odd file cannot change a column's type.
"""

from pyspark.sql import types as T

S, L, I, D, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SUBMISSIONS = struct(("sub_id", L), ("subreddit", S), ("author", S), ("title", S), ("selftext", S),
                     ("flair", S), ("score", I), ("created_ts", TS), ("retrieved_ts", TS))

COMMENTS = struct(("comment_id", L), ("sub_id", L), ("parent_id", L), ("subreddit", S), ("author", S),
                  ("body", S), ("score", I), ("created_ts", TS), ("retrieved_ts", TS))

SENTIMENT_META = T.ArrayType(struct(("_1", S), ("_2", S)))

NLP_ANNOTATIONS = struct(("post_id", L), ("kind", S), ("finished_ner", T.ArrayType(S)),
                         ("finished_ner_converter", T.ArrayType(S)),
                         ("finished_result_sentiment", T.ArrayType(S)),
                         ("finished_result_sentiment_metadata", SENTIMENT_META))

SEARCH_PAYLOADS = struct(("payload_id", L), ("kind", S), ("search_term", S), ("subreddit", S),
                         ("fetched_ts", TS), ("payload", S))

COUNT_PAYLOADS = struct(("payload_id", L), ("kind", S), ("search_term", S), ("frequency", S),
                        ("time_frame", S), ("fetched_ts", TS), ("payload", S))

SENTIMENT_TRAINING = struct(("sample_id", L), ("text", S), ("sentiment", S), ("source", S))

WATCHLIST = struct(("search_term", S), ("subreddit", S), ("kind", S))

WATCHLIST_CSV = struct(("search_term", S), ("subreddit", S))

GAZETTEER = struct(("phrase", S), ("label", S))

WORD_VECTORS = struct(("word", S), ("vector", T.ArrayType(T.FloatType())))

ENTITY_SPANS = struct(("sample_id", L), ("text", S),
                      ("spans", T.ArrayType(struct(("begin", I), ("end", I), ("label", S)))))

TAG_MODELS = struct(("tagger", S), ("tag", S), ("bias", D), ("weights", T.ArrayType(T.FloatType())))

TABLES = {
    "submissions": SUBMISSIONS,
    "comments": COMMENTS,
    "nlp_annotations": NLP_ANNOTATIONS,
    "search_payloads": SEARCH_PAYLOADS,
    "count_payloads": COUNT_PAYLOADS,
    "sentiment_training": SENTIMENT_TRAINING,
    "watchlist": WATCHLIST,
    "gazetteer": GAZETTEER,
    "word_vectors": WORD_VECTORS,
    "entity_spans": ENTITY_SPANS,
    "tag_models": TAG_MODELS,
}

# One element of a search response's ``data`` array, with the fields that all
# jobs use; callers can add others, and the rest is ignored.
SEARCH_ELEMENT = struct(("subreddit", S), ("title", S), ("body", S))

# One bucket of a count response's ``aggs.subreddit`` array.
COUNT_BUCKET = struct(("key", S), ("doc_count", L))

# The sentiment report, as the report jobs append it.
REPORT_COLUMNS = ["kind", "subreddit", "named_entities", "entity_type", "positive_count",
                  "positive_confidence_avg", "negative_count", "negative_confidence_avg", "load_ts"]
