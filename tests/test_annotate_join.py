"""A gazetteer too large to ship is matched by a join, with the same result."""

from __future__ import annotations

from pyspark.sql import functions as F

from forumpulse.operators import annotate
from forumpulse.operators.posts import current_posts
from forumpulse.sources.tables import Tables


def test_joined_gazetteer_equals_shipped(spark, small_dir):
    t = Tables(spark, small_dir)
    posts = current_posts(t.submissions, t.comments, ["kind", "post_id", "text"])
    shipped = annotate.build_gazetteer(t.gazetteer)
    joined = annotate.build_gazetteer(t.gazetteer, max_rows=1)
    assert joined.table is not None and not joined.entries
    a = annotate.entity_mentions(posts, shipped).collect()
    b = annotate.entity_mentions(posts, joined).collect()
    assert len(a) > 0 and sorted(a) == sorted(b)
    tok = annotate.with_tokens(posts.filter(F.col("text").isNotNull()))
    ta = annotate.with_mentions(tok, shipped).select("kind", "post_id", "tags").collect()
    tb = annotate.with_mentions(tok, joined).select("kind", "post_id", "tags").collect()
    assert sorted(ta) == sorted(tb)
