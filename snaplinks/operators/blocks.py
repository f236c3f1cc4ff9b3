"""Help with rule-table upkeep: propose classes for unnamed blocks and group them.

A block is one snapshot's rows of one stored group_lv1 (section facts only).  Its
features are tokens describing where it sits and what it holds: its path, the path's
shape without indexes, its depth and last index, the shapes of the paths inside it,
its datatypes and the first path segment and site of its links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaplinks.functions.urls import link_host

SNAP = ["url", "insert_time"]
BLOCK = ["url", "insert_time", "group_lv1"]


def _shape(col: str) -> F.Column:
    return F.regexp_replace(F.col(col), r"\[[0-9]+\]", "")


def block_tokens(classified: DataFrame) -> DataFrame:
    """Per block: its class (null/'' when unmatched), row count and feature tokens."""
    m = classified.where(F.col("branch") == "main")
    href = F.col("datatype") == "href"
    row_tokens = F.array(
        F.concat(F.lit("sub:"), _shape("sub_xpath")),
        F.concat(F.lit("dt:"), F.col("datatype")),
        F.when(href, F.concat(F.lit("seg:"), F.regexp_extract("value", r"://[^/]*/([^/?#]*)", 1))),
        F.when(href, F.concat(F.lit("site:"), (link_host("value") == link_host("url")).cast("string"))),
    )
    t = m.select(*BLOCK, "class_name", F.explode(F.array_compact(row_tokens)).alias("tok"))
    per_block = t.groupBy(*BLOCK).agg(
        F.first("class_name", ignorenulls=True).alias("class_name"),
        F.count(F.lit(1)).alias("n_tokens"),
        F.collect_list("tok").alias("toks"),
    )
    lv1 = F.col("group_lv1")
    fixed = F.array(
        F.concat(F.lit("lv1:"), lv1),
        F.concat(F.lit("shape:"), _shape("group_lv1")),
        F.concat(F.lit("depth:"), F.size(F.split(lv1, "/")).cast("string")),
        F.concat(F.lit("last:"), F.regexp_extract(lv1, r"([^/]+)$", 1)),
    )
    return per_block.select(*BLOCK, "class_name", F.concat(fixed, F.col("toks")).alias("tokens"))


def _unmatched(c: F.Column) -> F.Column:
    return c.isNull() | (c == "")


def train_block_classifier(blocks: DataFrame, min_df: int = 2, smoothing: float = 1.0):
    """Fit a multinomial Naive Bayes model on blocks that the rules name.

    Naive Bayes trains in one aggregation pass over the token counts, so it scales
    with the number of blocks; the vocabulary is capped by document frequency.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import NaiveBayes
    from pyspark.ml.feature import CountVectorizer, StringIndexer

    train = blocks.where(~_unmatched(F.col("class_name")))
    pipe = Pipeline(stages=[
        StringIndexer(inputCol="class_name", outputCol="label", handleInvalid="skip"),
        CountVectorizer(inputCol="tokens", outputCol="features", minDF=float(min_df)),
        NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType="multinomial"),
    ])
    return pipe.fit(train)


def propose_classes(model, blocks: DataFrame) -> DataFrame:
    """Predicted class and its probability for each given block."""
    labels = model.stages[0].labels
    # The label indexer is only needed for training; prediction runs the vectorizer
    # and the classifier, so blocks without a class are kept.
    p = model.stages[2].transform(model.stages[1].transform(blocks))
    from pyspark.ml.functions import vector_to_array

    prob = F.array_max(vector_to_array("probability"))
    names = F.array(*[F.lit(x) for x in labels])
    return p.select(*BLOCK, F.get(names, F.col("prediction").cast("int")).alias("proposed_class"), prob.alias("confidence"))


def block_class_model(classified: DataFrame) -> DataFrame:
    """Proposed class for every unmatched block, from a model of the named blocks."""
    blocks = block_tokens(classified)
    model = train_block_classifier(blocks)
    unmatched = blocks.where(_unmatched(F.col("class_name")))
    sizes = classified.where((F.col("branch") == "main")).groupBy(*BLOCK).agg(F.count(F.lit(1)).cast("long").alias("n_rows"))
    return propose_classes(model, unmatched).join(sizes, BLOCK, "left")


def cluster_new_blocks(classified: DataFrame) -> DataFrame:
    """Groups of unmatched blocks that one exact rule on group_lv1 would cover.

    Blocks group by their block path and by the shape of what they hold (the sorted
    set of inner path shapes and datatypes), across every page and snapshot, so a
    group is a recurring new block and one rule names all of it.  Groups with one
    path but several shapes show a block whose content varies.
    """
    m = classified.where((F.col("branch") == "main") & _unmatched(F.col("class_name")))
    per_block = m.groupBy(*BLOCK).agg(
        F.array_sort(F.collect_set(F.concat(_shape("sub_xpath"), F.lit(":"), F.col("datatype")))).alias("shape"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("xpath").alias("sample_xpath"),
    )
    per_block = per_block.withColumn("shape_key", F.sha2(F.array_join("shape", "|"), 256))
    g = per_block.groupBy("group_lv1", "shape_key").agg(
        F.count(F.lit(1)).cast("long").alias("n_blocks"),
        F.count_distinct("url").cast("long").alias("n_urls"),
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.min("insert_time").alias("first_seen"),
        F.max("insert_time").alias("last_seen"),
        F.min(F.struct("url", "sample_xpath")).alias("sample"),
        F.first("shape").alias("shape"),
    )
    return g.select(
        F.concat("group_lv1", F.lit("#"), "shape_key").alias("cluster_id"), "group_lv1",
        F.concat(F.col("group_lv1"), F.lit(",,")).alias("suggested_rule"),
        "n_blocks", "n_urls", "n_rows", "first_seen", "last_seen",
        F.col("sample.url").alias("sample_url"), F.col("sample.sample_xpath").alias("sample_xpath"),
        F.array_join("shape", " ").alias("shape"),
    )
