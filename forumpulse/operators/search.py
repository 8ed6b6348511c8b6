"""Watchlist searches over posts.

A search is (kind, search_term, subreddit).  A post matches a term when the
term's words occur as consecutive whole words of the post's text, ignoring
case and punctuation (``fold``).  All searches run as one plan: posts are
joined to the (small, size-checked, broadcast) watchlist on kind and
subreddit with the phrase test as the join's residual condition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.functions.barrier import settle
from forumpulse.functions.joins import stored
from forumpulse.functions.lookup import fits_broadcast
from forumpulse.functions.text import fold, fold_core
from forumpulse.functions.timeframe import lookback_start, utc

DEFAULT_AS_OF = dt.datetime(2026, 3, 15, 0, 0, 0)
SEARCH_CAP = 500

SEARCH_KEYS = ["kind", "search_term", "subreddit"]


def clean_watchlist(watchlist: DataFrame) -> DataFrame:
    """The searches of a watchlist: complete rows, each distinct row once, values verbatim."""
    term, sub = F.col("search_term"), F.col("subreddit")
    return (watchlist.filter(term.isNotNull() & (term != "") & sub.isNotNull() & (sub != ""))
                     .select(*SEARCH_KEYS).distinct())


def as_of_literal(as_of: dt.datetime | str | None) -> Column:
    return F.lit(utc(as_of or DEFAULT_AS_OF)).cast("timestamp")


def in_window(ts: Column, as_of: dt.datetime | str | None, lookback: str) -> Column:
    """``as_of - lookback < ts <= as_of``."""
    end = as_of_literal(as_of)
    return (ts > lookback_start(end, lookback)) & (ts <= end)


def latest_retrieval(versions: DataFrame) -> DataFrame:
    """(kind, post_id, retrieved_ts) of each post's current version; narrow rows only."""
    return versions.groupBy("kind", "post_id").agg(F.max("retrieved_ts").alias("retrieved_ts"))


# Term lists up to this many rows are broadcast to the scan of the texts.
MAX_BROADCAST_TERMS = 1_000_000

# Candidate ids up to this many rows are broadcast to the scan of all versions.
MAX_CANDIDATE_IDS = 5_000_000


def keep_current(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """The rows (each one version of a post) that are their post's current version.

    ``rows`` are few (already filtered by window, subreddit or phrase); they
    are stored, and their ids — broadcast when the count check allows —
    restrict the scan of all versions before the latest retrieval time per
    post is aggregated, so only the candidates' versions are shuffled.
    Exact copies of a version are kept once.
    """
    rows = stored(rows)
    ids = rows.select("kind", "post_id").distinct()
    if fits_broadcast(ids, MAX_CANDIDATE_IDS):
        ids = F.broadcast(ids)
    candidates = versions.select("kind", "post_id", "retrieved_ts").join(ids, ["kind", "post_id"], "left_semi")
    return rows.join(latest_retrieval(candidates), ["kind", "post_id", "retrieved_ts"], "left_semi")


def search_matches(searches: DataFrame, versions: DataFrame, as_of=None, lookback: str = "24h") -> DataFrame:
    """Every (search, current post) pair of a hit, before any cap, with the post's created_ts and retrieved_ts.

    ``versions`` holds every fetched row of the posts.  The window, the
    subreddit and the phrase test are applied to each version first, which
    leaves few rows; only then are those rows kept that are the post's
    current version, by a semi-join with the narrow (id, latest
    retrieved_ts) table.  The full text therefore never has to be shuffled
    to find current versions.
    """
    s = (searches.withColumn("_fterm", fold(F.trim("search_term")))
                 .filter(fold_core(F.trim("search_term")) != ""))
    small = fits_broadcast(s)
    watched = s.select("kind", "subreddit").distinct()
    if small:
        s, watched = F.broadcast(s), F.broadcast(watched)
    cand = versions.filter(in_window(F.col("created_ts"), as_of, lookback) & F.col("text").isNotNull())
    cand = cand.join(watched, ["kind", "subreddit"], "left_semi").withColumn("_ftext", fold(F.col("text")))
    pairs = cand.alias("p").join(
        s.alias("s"),
        (F.col("p.kind") == F.col("s.kind")) & (F.col("p.subreddit") == F.col("s.subreddit"))
        & (F.instr(F.col("p._ftext"), F.col("s._fterm")) > 0))
    keep = ["post_id", "created_ts", "retrieved_ts"]
    pairs = pairs.select(F.col("s.kind").alias("kind"), F.col("s.search_term").alias("search_term"),
                         F.col("s.subreddit").alias("subreddit"), *[F.col("p." + c).alias(c) for c in keep])
    current = keep_current(pairs, versions)
    return current.dropDuplicates([*SEARCH_KEYS, "post_id"])


def cap_per_search(matches: DataFrame, cap: int | None = SEARCH_CAP) -> DataFrame:
    """Keep each search's ``cap`` hits with the greatest (created_ts, post_id).

    Spark plans ``row_number() <= cap`` as a per-partition group limit before
    the shuffle, so a search with millions of matches moves at most ``cap``
    rows per map task.
    """
    if cap is None:
        return matches
    w = Window.partitionBy(*SEARCH_KEYS).orderBy(F.col("created_ts").desc(), F.col("post_id").desc())
    return matches.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= cap).drop("_rn")


def watchlist_hits(searches: DataFrame, versions: DataFrame, as_of=None, lookback: str = "24h",
                   cap: int | None = SEARCH_CAP, extra_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per (search, post) hit: recent posts of the search's kind and subreddit.

    ``extra_columns``, such as the text, are fetched last, for the kept hits only.
    """
    hits = cap_per_search(search_matches(searches, versions, as_of, lookback), cap)
    if extra_columns:
        version = ["kind", "post_id", "retrieved_ts"]
        hits = hits.join(versions.select(*version, *extra_columns), version)
        hits = hits.dropDuplicates([*SEARCH_KEYS, "post_id"])  # a version can be stored twice
    return hits.select(*SEARCH_KEYS, "post_id", "created_ts", *extra_columns)


def watchlist_misses(searches: DataFrame, hits: DataFrame) -> DataFrame:
    """Searches that found no post."""
    return searches.join(hits.select(*SEARCH_KEYS).distinct(), SEARCH_KEYS, "left_anti")


def search_coverage(searches: DataFrame, matches: DataFrame, cap: int = SEARCH_CAP) -> DataFrame:
    """Per search: matches before the cap, kept after it, and the kept time range."""
    total = matches.groupBy(*SEARCH_KEYS).agg(F.count(F.lit(1)).alias("matches"))
    kept = (cap_per_search(matches, cap).groupBy(*SEARCH_KEYS)
            .agg(F.max("created_ts").alias("newest_ts"), F.min("created_ts").alias("oldest_ts")))
    out = searches.join(total, SEARCH_KEYS, "left").join(kept, SEARCH_KEYS, "left")
    matches_col = F.coalesce(F.col("matches"), F.lit(0)).cast("bigint")
    return out.select(*SEARCH_KEYS, matches_col.alias("matches"),
                      F.least(matches_col, F.lit(cap)).cast("bigint").alias("kept"),
                      (matches_col > cap).alias("capped"), "newest_ts", "oldest_ts")


def distinct_terms(watchlist: DataFrame, by_kind: bool = False) -> DataFrame:
    """Distinct trimmed, lower-cased terms of complete-term watchlist rows (optionally per kind)."""
    term = F.lower(F.trim(F.col("search_term")))
    rows = watchlist.filter(F.col("search_term").isNotNull() & (F.trim(F.col("search_term")) != ""))
    cols = (["kind"] if by_kind else []) + [term.alias("search_term")]
    return rows.select(*cols).distinct()


def term_occurrences(posts: DataFrame, terms: DataFrame, text_col: str = "text",
                     kind_col: str | None = None) -> DataFrame:
    """One row per place where a post's text holds a term, with the term in ``search_term``.

    ``terms`` has ``search_term`` and, when ``kind_col`` is given, ``kind``: a term
    then only matches posts of its kind.  Each word of a text is looked up among the
    terms' first words; only where one begins are the words that follow compared.
    Up to ``MAX_BROADCAST_TERMS`` terms this happens where the text is read.  A longer
    list is joined to words that go with those following them, as many as the longest
    term has, so that the text itself is never copied per word.
    """
    phrase = F.split(fold_core(F.trim("search_term")), " ")
    kind = [F.col("kind").alias("_kind")] if kind_col else []
    listed = terms.select(*kind, "search_term", phrase[0].alias("_first"), phrase.alias("_phrase")).where(F.col("_first") != "")
    kept = [c for c in posts.columns if c != text_col]
    words = settle(posts.where(F.col(text_col).isNotNull())
                        .select(*kept, F.split(fold_core(F.col(text_col)), " ").alias("_words")), ["_words"])
    if fits_broadcast(listed, MAX_BROADCAST_TERMS):
        listed = F.broadcast(listed)
        placed = words.select(*kept, "_words", F.posexplode("_words").alias("_place", "_word"))
        following = F.slice("_words", F.col("_place") + 1, F.size("_phrase"))
    else:
        longest = listed.agg(F.max(F.size("_phrase"))).first()[0]
        runs = F.transform("_words", lambda word, place: F.struct(
            word.alias("_word"), F.slice("_words", place + 1, F.lit(longest)).alias("_run")))
        placed = words.select(*kept, F.inline_outer(runs))
        following = F.slice("_run", F.lit(1), F.size("_phrase"))
    same = (F.col("_word") == F.col("_first")) & (following == F.col("_phrase"))
    if kind_col:
        same = same & (F.col(kind_col) == F.col("_kind"))
    return placed.join(listed, same).select(*kept, "search_term")


def match_terms(posts: DataFrame, terms: DataFrame, text_col: str = "text",
                kind_col: str | None = None) -> DataFrame:
    """One row per (post, matching term), without the text; ``posts`` must hold each post once.

    Only the narrow matches are shuffled, to count a term once per post.
    """
    return term_occurrences(posts, terms, text_col, kind_col).distinct()


def match_current(versions: DataFrame, terms: DataFrame, among: Column | None = None,
                  kind_col: str | None = None) -> DataFrame:
    """One row per (current post, matching term), from every fetched version of the posts.

    Each version is matched where it is read; only then are the matches kept
    that belong to their post's current version.  So no text is shuffled, and
    only the ids of matching posts are grouped.
    ``among`` limits the posts by a condition on their current version.
    """
    matches = match_terms(versions if among is None else versions.where(among), terms, kind_col=kind_col)
    return keep_current(matches, versions).drop("retrieved_ts")
