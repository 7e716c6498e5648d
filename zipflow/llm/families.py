"""Links inside large families of similar texts, without comparing all pairs.

Texts that go back to one original differ from it in few places, and hardly ever
in the same ones.  So every text is described by its differences from the
family's common shingles, those that more than half of its texts hold:

* For differences ``x`` and ``y`` of two texts, their sets differ in
  ``|x| + |y| - 2 * |x & y|`` shingles.  Texts with few differences are similar
  whatever these are: all of them are linked to the family's most central text.
* Any other link needs a certain number of common differences.  Of two sets with
  that many in common, the rarest members, as many as may be missing and one
  more, have one in common too.  Only texts that meet there are compared.

Both rules are exact for any set of common shingles, so no link is lost.  Where a
family has no text near its middle, more texts meet, as all need comparing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipflow.sinks.store import materialize

KEY = ["family", "doc_id", "set_key"]


def _differences(members: DataFrame) -> DataFrame:
    """Add ``n_own``, the differences that no other text has, and ``common``, the others as ``held, shingle``, rarest first."""
    sizes = members.groupBy("family").agg(F.count("*").alias("texts"))
    held = materialize(members.select("family", F.explode("shingles").alias("shingle")).groupBy("family", "shingle")
                       .agg(F.count("*").alias("held")).where("held > 1").join(sizes, "family"), "held-shingles")
    usual = held.where("2 * held > texts").groupBy("family").agg(
        F.sort_array(F.collect_list(F.struct((F.col("texts") - F.col("held")).alias("held"), "shingle"))).alias("usual"))
    compared = materialize(
        members.join(usual, "family", "left").select(*KEY, "root", "shingles", "usual.held", "usual.shingle").mapInArrow(
            _compare, "family long, doc_id long, set_key binary, root long, size long, added array<long>, "
                      "held array<long>, missing array<long>"), "compared")
    added = (compared.select(*KEY, F.explode("added").alias("shingle"))
             .join(held.where("2 * held <= texts").drop("texts"), ["family", "shingle"])
             .groupBy(KEY).agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("shared")))
    missing = F.filter(F.arrays_zip("held", F.col("missing").alias("shingle")), lambda m: m["held"] > 1)
    common = F.when(F.col("shared").isNull(), missing).otherwise(F.sort_array(F.concat("shared", missing)))
    return compared.join(added, KEY, "left").withColumn("common", common).withColumn(
        "n_own", F.size("added") + F.size("missing") - F.size("common")).drop("added", "held", "missing", "shared")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shingles that a text has beyond the usual ones, and usual ones that it lacks, with the texts that lack them."""
    for batch in batches:
        sizes, added, held, missing = [], [], [], []
        for own, lacking, usual in zip(*batch.columns[4:]):
            own, lacking, usual = (np.array(x.values if x.is_valid else [], np.int64) for x in (own, lacking, usual))
            gone = np.isin(usual, own, invert=True)
            sizes.append(len(own))
            added.append(own[np.isin(own, usual, invert=True)])
            held.append(lacking[gone])
            missing.append(usual[gone])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[:4], pa.array(sizes, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (added, held, missing))],
            ["family", "doc_id", "set_key", "root", "size", "added", "held", "missing"])


def family_links(members: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` that link all similar texts of a family which aren't yet in one component.

    ``members`` has ``family, doc_id, set_key, root, shingles``: the texts with their component and hashed set.
    """
    # Texts are similar if far(x) + far(y) <= 2 * (100 + percent) * common differences.
    unit = 2 * (100 + percent)
    texts = _differences(members).withColumn("far", F.expr(
        f"{100 + percent} * (n_own + size(common)) - {100 - percent} * size")).withColumn(
        "reach", F.expr(f"{unit} * size(common) - far"))
    texts = materialize(texts, "differences")
    middle = texts.groupBy("family").agg(F.expr("min_by(struct(doc_id, root, far), struct(far, doc_id))").alias("middle"))
    texts = texts.join(middle, "family").withColumn("central", F.expr("far + middle.far <= 0"))
    to_middle = texts.where("central AND root != middle.root").select(F.col("middle.doc_id").alias("a"), F.col("doc_id").alias("b"))

    # The nearest partner that a text may still have tells how many differences they must share.
    partners = (texts.groupBy("family", "central", F.expr(f"ceil(reach / {unit})").alias("reach")).agg(F.min("far").alias("far"))
                .groupBy("family").agg(F.collect_list(F.struct("central", "reach", "far")).alias("partners")))
    nearest = F.expr(f"""array_min(transform(filter(partners, p ->
        NOT (central AND p.central) AND p.reach * {unit} >= far AND p.far <= reach), p -> p.far))""")
    open_texts = texts.join(partners, "family").withColumn("nearest", nearest).where("nearest IS NOT NULL").withColumn(
        "needed", F.expr(f"greatest(1, ceil((far + nearest) / {unit}))")).where("needed <= size(common)")
    met = materialize(open_texts.select(
        "family", "doc_id", "root", "central", "far", F.col("common.shingle").alias("differences"),
        F.explode(F.expr("slice(common.shingle, 1, cast(size(common) - needed + 1 AS int))")).alias("shingle")), "rare-differences")
    other = met.select("family", "shingle", *(F.col(c).alias(f"other_{c}") for c in ("doc_id", "root", "central", "far", "differences")))
    similar = met.join(other, ["family", "shingle"]).where(
        "doc_id < other_doc_id AND root != other_root AND NOT (central AND other_central)").where(
        f"far + other_far <= {unit} * size(array_intersect(differences, other_differences))")
    return to_middle.union(similar.select("doc_id", "other_doc_id")).distinct()
