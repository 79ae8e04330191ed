"""Small hand-made observation tables written as parquet for unit tests.
All values are made up for the tests."""

import os

from slotcast.schema import FEED_SCHEMA, SCORES_SCHEMA, TEST_SCHEMA, TRAIN_SCHEMA

# Eight rows: ids overlap between the splits on purpose; " Highway " has
# significant spaces, 'bad' is a junk time.
TRAIN_ROWS = [
    (0, "qp02z1", 48, "7:0", 0.1, "Street", "2", "Allowed", "Yes", "10", "Sunny"),
    (1, "qp02z1", 48, "7:15", 0.7, "Street", "2", "Allowed", "Yes", "20", "Sunny"),
    (2, "qp02z4", 48, "7:0", 0.6, None, "3", "Not Allowed", "No", "40", "Rainy"),
    (3, "qp02z1", 49, "7:0", 0.3, "Street", None, "allowed", "Yes", None, "Sunny"),
    (4, "qp02z4", 49, "7:0", 0.9, " Highway ", "4", "Not Allowed", "No", None, None),
    (5, "qp02z4", 49, "16:30", 0.4, "Highway", None, None, "No", None, "Rainy"),
]
TEST_ROWS = [
    (0, "qp02z1", 49, "7:15", "Street", "2", "Allowed", "Yes", "99", "Sunny"),
    (1, "qp08bj", 49, "bad", "Street", "5", "Allowed", "No", None, "Snowy"),
]


def write_tables(spark, folder, train=TRAIN_ROWS, test=TEST_ROWS, feed=None, scores=None) -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(train, TRAIN_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "demand_train.parquet"))
    spark.createDataFrame(test, TEST_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, "demand_test.parquet"))
    if feed is not None:
        spark.createDataFrame(feed, FEED_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "demand_feed.parquet"))
    if scores is not None:
        spark.createDataFrame(scores, SCORES_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, "holdout_scores.parquet"))
    return str(folder)
