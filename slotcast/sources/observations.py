"""Scans of the observation tables with a declared schema.

Text columns arrive exactly as landed; NA tokens become NULL on entry and
nothing else changes, so audits see the raw values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotcast.functions.text import na_to_null
from slotcast.schema import (FEED_SCHEMA, SCORES_SCHEMA, STACKED_COLUMNS, TARGET,
                             TEST_SCHEMA, TRAIN_SCHEMA)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        # Every column is text, found by its name in the header; typed ones are cast, never inferred.
        raw = (spark.read.option("header", True).option("inferSchema", False)
               .option("multiLine", True)  # line breaks inside quotes
               .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
               .option("escape", '"')  # quotes inside fields are doubled
               .csv(path))
        return raw.select([
            raw[f.name] if isinstance(f.dataType, T.StringType)
            else na_to_null(raw[f.name]).try_cast(f.dataType).alias(f.name)
            for f in schema.fields
        ])
    raise ValueError(f"unsupported format {fmt!r}")


def na_tokens_to_null(df: DataFrame) -> DataFrame:
    """Turn NA tokens into NULL in every text column; other columns unchanged."""
    return df.select([
        na_to_null(df[f.name]).alias(f.name) if isinstance(f.dataType, T.StringType)
        else df[f.name]
        for f in df.schema.fields
    ])


def read_train(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return na_tokens_to_null(_read(spark, path, TRAIN_SCHEMA, fmt))


def read_test(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return na_tokens_to_null(_read(spark, path, TEST_SCHEMA, fmt))


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(path)


def stack(train: DataFrame, test: DataFrame) -> DataFrame:
    """UNION ALL of both splits tagged by `is_train`; the test target is NULL."""
    test = test.withColumn(TARGET, F.lit(None).cast("double"))
    return (train.withColumn("is_train", F.lit(True))
            .unionByName(test.withColumn("is_train", F.lit(False)))
            .select(*STACKED_COLUMNS))


def labelled_only(train: DataFrame) -> DataFrame:
    """The labelled table in the stacked layout, for fits that read train only."""
    return train.withColumn("is_train", F.lit(True)).select(*STACKED_COLUMNS)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_train(spark, table_path(data_dir, "demand_train"))


def load_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_test(spark, table_path(data_dir, "demand_test"))


def load_stacked(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack(load_train(spark, data_dir), load_test(spark, data_dir))


def run_observation_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both observation tables, declared schema, NA tokens as NULL, stacked."""
    return load_stacked(spark, data_dir)
