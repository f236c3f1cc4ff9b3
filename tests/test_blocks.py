"""Rule-upkeep helpers: held-out accuracy of the block classifier, and block groups."""

from pyspark.sql import functions as F

from snaplinks.operators import blocks as B
from snaplinks.plans import analytics as A
from snaplinks.plans.store import classified_facts


def test_classifier_held_out_accuracy(spark, sf001):
    blocks = B.block_tokens(classified_facts(spark, sf001))
    named = blocks.where(F.col("class_name").isNotNull() & (F.col("class_name") != ""))
    # Hold out a fifth of the snapshots, chosen by a hash of the snapshot key.
    held = F.pmod(F.xxhash64("url", "insert_time"), F.lit(5)) == 0
    model = B.train_block_classifier(named.where(~held))
    test = named.where(held)
    pred = B.propose_classes(model, test).join(test.select(*B.BLOCK, "class_name"), B.BLOCK)
    n = pred.count()
    acc = pred.where(F.col("proposed_class") == F.col("class_name")).count() / n
    assert n > 20 and acc >= 0.8, acc


def test_block_model_covers_every_unmatched_block(spark, sf001):
    got = A.block_class_model(spark, sf001)
    c = classified_facts(spark, sf001)
    um = c.where((F.col("branch") == "main") & (F.col("class_name").isNull() | (F.col("class_name") == "")))
    assert got.count() == um.select("url", "insert_time", "group_lv1").distinct().count()
    assert got.where(F.col("proposed_class").isNull()).count() == 0


def test_clusters_partition_unmatched_rows(spark, sf001):
    cl = A.cluster_new_blocks(spark, sf001)
    c = classified_facts(spark, sf001)
    um = c.where((F.col("branch") == "main") & (F.col("class_name").isNull() | (F.col("class_name") == "")))
    assert cl.agg(F.sum("n_rows")).first()[0] == um.count()
    assert cl.select("cluster_id").distinct().count() == cl.count()
