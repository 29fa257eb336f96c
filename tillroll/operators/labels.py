"""Labels of the product hierarchy that are nearly the same, which usually are one name typed in two ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.hierarchy import normalize_hierarchy
from tillroll.schemas import HIERARCHY_LEVELS


def similar_labels(product_hier: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of different labels of one level that share most of their three-letter groups.

    Columns: ``level, label, similar_label`` (the greater of the two), ``similarity``: the groups that both have by
    those that either has. Case and outer spaces are ignored, so ``FOOTWEAR`` and ``Footwear`` have
    similarity 1. NULL and blank labels are left out.

    Not all pairs are compared: two labels this similar share one of their few rarest groups,
    so only labels that meet there are.
    """
    text = F.concat(F.lit(" "), F.lower(F.trim("label")), F.lit(" "))
    groups = F.array_distinct(F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda at: F.substring(text, at, F.lit(3))))
    labels = normalize_hierarchy(product_hier).where("trim(label) != ''").select("level", "label").distinct().withColumn("groups", groups)
    placed = labels.select("level", "label", F.explode("groups").alias("group"))
    rarest = placed.join(placed.groupBy("level", "group").agg(F.count("*").alias("n")), ["level", "group"]).groupBy("level", "label").agg(
        F.sort_array(F.collect_list(F.struct("n", "group"))).alias("ranked"))
    # The tiny margin keeps a product such as 0.8 * 15 from being rounded up to the next whole number.
    needed = F.size("ranked") - F.ceil(threshold * F.size("ranked") - 1e-9) + 1
    meeting = rarest.select("level", "label", F.explode(F.slice("ranked", F.lit(1), needed.cast("int"))["group"]).alias("group"))
    pairs = (meeting.join(meeting.withColumnRenamed("label", "similar_label"), ["level", "group"]).where("label < similar_label")
             .select("level", "label", "similar_label").distinct())
    both = (pairs.join(labels, ["level", "label"])
            .join(labels.select("level", F.col("label").alias("similar_label"), F.col("groups").alias("other")), ["level", "similar_label"]))
    similarity = F.size(F.array_intersect("groups", "other")) / F.size(F.array_union("groups", "other"))
    return both.select("level", "label", "similar_label", similarity.alias("similarity")).where(F.col("similarity") >= threshold)


_SQL_LABELS = " UNION ".join(f"SELECT '{lv.name}' AS level, {lv.label_column} AS label FROM product_hier" for lv in HIERARCHY_LEVELS)

# Compares all pairs of labels of a level.
SIMILAR_LABELS_SQL = f"""
WITH t AS (SELECT level, label, ' ' || lower(trim(label)) || ' ' AS text FROM ({_SQL_LABELS}) WHERE trim(label) <> ''),
g AS (SELECT level, label, list_distinct([substring(text, i, 3) for i in range(1, length(text) - 1)]) AS groups FROM t),
p AS (SELECT a.level, a.label, b.label AS similar_label, len(list_intersect(a.groups, b.groups)) AS shared, len(a.groups) + len(b.groups) AS total
      FROM g a JOIN g b ON a.level = b.level AND a.label < b.label)
SELECT level, label, similar_label, shared / (total - shared) AS similarity FROM p WHERE shared / (total - shared) >= 0.8
"""
