"""Entity annotation with a gazetteer: tokens, matches, tags and chunks.

The annotator plays the pretrained tagger's role with a table of known
names.  A post is annotated inside its own row: tokens come from one
regular-expression pass, the gazetteer is a size-checked lookup shipped in
the plan, and overlapping matches are resolved with array functions.  No
step shuffles posts, so annotation costs one narrow pass over the text.

Matching rules.  Gazetteer phrases are trimmed, tokenised and normalised
like posts.  A phrase matches where its normals equal the normals of
consecutive kept tokens (tokens with a non-null normal), case-sensitively.
A match is dropped when it overlaps another match that is longer, or as
long and earlier; the others survive (so survivors never overlap).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.functions.barrier import settle
from forumpulse.functions.lookup import MAX_LOOKUP_ROWS, LookupTooLarge, collect_bounded
from forumpulse.functions.running import running_sums
from forumpulse.functions.text import KEY_SEP, gaps, index_range, kept_normals, normal, normals, tokens
from forumpulse.session import checkpoint_root


@dataclass(frozen=True)
class GazetteerModel:
    """Gazetteer entries keyed by their joined normal tokens.

    Small gazetteers are shipped in the plan (``entries``); one above the
    lookup limit stays a table (``table``) and is matched with a join.
    """

    entries: tuple[tuple[str, str, int, str], ...]  # (key, label, length, first normal)
    table: DataFrame | None = None
    table_lengths: tuple[int, ...] = ()

    @property
    def lengths(self) -> list[int]:
        if self.table is not None:
            return list(self.table_lengths)
        return sorted({e[2] for e in self.entries})

    @property
    def max_len(self) -> int:
        return max(self.lengths, default=0)


def gazetteer_entries(gazetteer: DataFrame) -> DataFrame:
    """(key, label, length, first) per distinct normalised phrase; first label alphabetically."""
    norm = kept_normals(tokens(F.trim(F.col("phrase"))))
    return (gazetteer.filter(F.col("phrase").isNotNull() & F.col("label").isNotNull())
                     .select(norm.alias("norms"), F.col("label"))
                     .filter(F.size("norms") > 0)
                     .groupBy(F.array_join("norms", KEY_SEP).alias("key"))
                     .agg(F.min("label").alias("label"), F.first(F.size("norms")).alias("length"),
                          F.first(F.col("norms")[0]).alias("first")))


def build_gazetteer(gazetteer: DataFrame, max_rows: int = MAX_LOOKUP_ROWS) -> GazetteerModel:
    """A gazetteer model; entries are shipped in the plan up to ``max_rows``, else joined."""
    entries = gazetteer_entries(gazetteer)
    try:
        rows = collect_bounded(entries, max_rows, what="gazetteer")
    except LookupTooLarge:
        checkpoint_root(gazetteer.sparkSession)
        table = entries.checkpoint()
        lengths = tuple(sorted(r["length"] for r in table.select("length").distinct().collect()))
        return GazetteerModel((), table, lengths)
    return GazetteerModel(tuple(sorted((r["key"], r["label"], int(r["length"]), r["first"]) for r in rows)))


def with_tokens(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``_tok`` (tokens), ``_gap`` (separator before each), ``_nrm`` (normals),
    ``_kp`` (positions of kept tokens) and ``_kn`` (their normals)."""
    tok = tokens(F.col(text_col))
    out = posts.withColumn("_tok", tok).withColumn("_gap", gaps(F.col(text_col)))
    out = settle(out, ["_tok", "_gap"])
    out = settle(out.withColumn("_nrm", normals(F.col("_tok"))), ["_nrm"])
    out = out.withColumn("_kp", F.filter(index_range(F.size("_tok")),
                                         lambda i: F.col("_nrm")[i].isNotNull()))
    out = out.withColumn("_kn", F.filter("_nrm", lambda n: n.isNotNull()))
    return settle(out, ["_kp", "_kn"])


def _candidates(model: GazetteerModel) -> Column:
    """Array of struct(s, len, label): every gazetteer match over ``_kn``, ordered by (s, len)."""
    if not model.entries:
        return F.array().cast("array<struct<s:int,len:int,label:string>>")
    lookup = F.create_map(*[x for e in model.entries for x in (F.lit(e[0]), F.lit(e[1]))])
    kn = F.col("_kn")
    n_kept = F.size(kn)
    present = F.col("_present")

    def at_start(s: Column) -> Column:
        options = []
        for n in model.lengths:
            key = F.array_join(F.slice(kn, s + 1, F.lit(n)), KEY_SEP)
            label = F.when(s + n <= n_kept, lookup[key])
            options.append(F.struct(s.alias("s"), F.lit(n).alias("len"), label.alias("label")))
        return F.filter(F.array(*options), lambda c: c["label"].isNotNull())

    starts = F.filter(index_range(n_kept), lambda s: F.array_contains(present, kn[s]))
    return F.when(F.size(present) > 0, F.flatten(F.transform(starts, at_start))) \
            .otherwise(F.array().cast("array<struct<s:int,len:int,label:string>>"))


def _survivors(cands: Column, model: GazetteerModel) -> Column:
    """Matches not dominated by an overlapping longer (or as long and earlier) match.

    Candidates are ordered by start, with at most ``len(lengths)`` per start,
    so every overlapping candidate lies within ``reach`` array slots; only
    that neighbourhood is compared, keeping the cost linear in the matches.
    """
    reach = max(1, model.max_len * len(model.lengths))

    def dominated(m: Column, j: Column) -> Column:
        near = F.slice(cands, F.greatest(F.lit(1), j + 1 - reach), F.lit(2 * reach + 1))
        return F.exists(near, lambda o: (o["s"] <= m["s"] + m["len"] - 1) & (o["s"] + o["len"] - 1 >= m["s"])
                        & ((o["len"] > m["len"]) | ((o["len"] == m["len"]) & (o["s"] < m["s"]))))

    marked = F.transform(cands, lambda m, j: F.when(~dominated(m, j), m))
    return F.filter(marked, lambda m: m.isNotNull())


def _tags(surv: Column) -> Column:
    """One tag per kept token: B-/I-label inside a surviving match, O elsewhere."""
    n_kept = F.size(F.col("_kn"))

    def segment(m: Column, j: Column) -> Column:
        prev_end = F.when(j == 0, F.lit(-1)).otherwise(
            surv[j - 1]["s"] + surv[j - 1]["len"] - 1)
        outside = F.array_repeat(F.lit("O"), m["s"] - prev_end - 1)
        begin = F.array(F.concat(F.lit("B-"), m["label"]))
        inside = F.array_repeat(F.concat(F.lit("I-"), m["label"]), m["len"] - 1)
        return F.concat(outside, begin, inside)

    last_end = F.when(F.size(surv) == 0, F.lit(-1)).otherwise(
        F.element_at(surv, -1)["s"] + F.element_at(surv, -1)["len"] - 1)
    trailing = F.array_repeat(F.lit("O"), n_kept - last_end - 1)
    return F.concat(F.flatten(F.transform(surv, segment)), trailing)


def _phrase(first_pos: Column, last_pos: Column) -> Column:
    """Original text from token ``first_pos`` to token ``last_pos`` (tokens and gaps)."""
    return F.array_join(F.transform(
        F.sequence(first_pos, last_pos),
        lambda i: F.when(i == first_pos, F.col("_tok")[i])
                   .otherwise(F.concat(F.col("_gap")[i], F.col("_tok")[i]))), "")


def _mention(m: Column) -> Column:
    start = F.col("_kp")[m["s"]]
    end = F.col("_kp")[m["s"] + m["len"] - 1]
    return F.struct(start.alias("start_pos"), end.alias("end_pos"), m["label"].alias("label"),
                    _phrase(start, end).alias("phrase"))


def _candidates_by_join(tokenized: DataFrame, model: GazetteerModel, keys: list[str]) -> DataFrame:
    """Add ``_cand`` by joining each post's kept-token n-grams to a large gazetteer table.

    The n-grams are built with ``lead`` over each post's kept tokens, joined
    to the gazetteer on (key, length), gathered per post and joined back.
    """
    from pyspark.sql import Window

    posts = tokenized.select(*keys, "_kn").dropDuplicates(keys)
    words = posts.select(*keys, F.posexplode_outer("_kn").alias("s", "w")).filter(F.col("s").isNotNull())
    w = Window.partitionBy(*keys).orderBy("s")
    grams = []
    for n in model.lengths:
        parts = [F.col("w")] + [F.lead("w", i).over(w) for i in range(1, n)]
        grams.append(words.select(*keys, F.col("s").cast("int").alias("s"), F.lit(n).alias("len"),
                                  F.concat_ws(KEY_SEP, *parts).alias("key"), parts[-1].isNotNull().alias("_full")))
    gram_rows = grams[0]
    for g in grams[1:]:
        gram_rows = gram_rows.unionByName(g)
    table = model.table.select("key", F.col("length").alias("len"), "label")
    matches = gram_rows.filter("_full").join(table, ["key", "len"])
    per_post = matches.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct("s", "len", "label"))).alias("_cand"))
    empty = F.array().cast("array<struct<s:int,len:int,label:string>>")
    return (tokenized.join(per_post, keys, "left")
                     .withColumn("_cand", F.coalesce(F.col("_cand"), empty))
                     .withColumn("_present", F.array().cast("array<string>")))


def with_mentions(tokenized: DataFrame, model: GazetteerModel, keys: list[str] | None = None) -> DataFrame:
    """Add ``_surv`` (surviving matches over kept tokens), ``mentions`` and ``tags``.

    ``keys`` identify a post row; they are needed only when the gazetteer
    is too large to ship and is joined instead (default kind, post_id).
    """
    if model.table is not None:
        out = settle(_candidates_by_join(tokenized, model, keys or ["kind", "post_id"]), ["_cand"])
    else:
        firsts = F.array(*[F.lit(f) for f in sorted({e[3] for e in model.entries})]) if model.entries \
            else F.array().cast("array<string>")
        out = settle(tokenized.withColumn("_present", F.array_intersect(F.col("_kn"), firsts)), ["_present"])
        out = settle(out.withColumn("_cand", _candidates(model)), ["_cand"])
    out = settle(out.withColumn("_surv", _survivors(F.col("_cand"), model)), ["_surv"])
    out = out.withColumn("mentions", F.transform("_surv", _mention))
    return settle(out.withColumn("tags", _tags(F.col("_surv"))), ["mentions", "tags"])


def entity_mentions(posts: DataFrame, model: GazetteerModel) -> DataFrame:
    """One row per surviving gazetteer match: kind, post_id, start_pos, end_pos, label, phrase."""
    tagged = with_mentions(with_tokens(posts.filter(F.col("text").isNotNull())), model)
    # The outer form keeps the optimizer from copying the whole annotation
    # into an inferred "mentions is not empty" filter below this step.
    rows = tagged.select("kind", "post_id", F.inline_outer("mentions"))
    return rows.filter(F.col("start_pos").isNotNull())


def with_token_ends(tokenized: DataFrame) -> DataFrame:
    """Add ``_upto``: for each token of ``with_tokens``, the code points from the start of the text to its end."""
    widths = F.zip_with("_gap", "_tok", lambda gap, token: F.length(gap) + F.length(token))
    return settle(tokenized.withColumn("_upto", running_sums(widths)), ["_upto"])


def token_span(first: Column, last: Column) -> tuple[Column, Column]:
    """The code-point offsets of the first and last character of tokens ``first`` to ``last`` (see ``with_token_ends``)."""
    begin = F.get("_upto", first) - F.length(F.get("_tok", first))
    return begin.cast("int").alias("begin"), (F.get("_upto", last) - 1).cast("int").alias("end")


def post_tokens(posts: DataFrame) -> DataFrame:
    """One row per token: kind, post_id, pos, token, normal, begin, end (code-point offsets).

    Offsets are running sums of piece lengths (separator run + token), made
    inside each post's row, so the token rows are neither shuffled nor sorted.
    """
    text = F.col("text")
    tokenized = posts.filter(text.isNotNull()).select("kind", "post_id", tokens(text).alias("_tok"), gaps(text).alias("_gap"))
    tokenized = with_token_ends(settle(tokenized, ["_tok", "_gap"]))
    # The outer form keeps Spark from re-running the regular expressions in an
    # inferred "array is not empty" filter; empty texts are dropped right after.
    rows = tokenized.select("kind", "post_id", F.posexplode_outer(F.arrays_zip("_tok", "_upto")).alias("pos", "p"))
    rows = rows.filter(F.col("pos").isNotNull())
    token, end = F.col("p._tok"), F.col("p._upto")
    return rows.select("kind", "post_id", F.col("pos").cast("int").alias("pos"), token.alias("token"),
                       normal(token).alias("normal"), (end - F.length(token)).cast("int").alias("begin"),
                       (end - 1).cast("int").alias("end"))
