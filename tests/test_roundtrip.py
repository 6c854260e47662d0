"""Round trips: encoded Kafka records decode back to what was encoded."""

from pyspark.sql import functions as F

from rillflow.plans import feeds
from rillflow.sources import kafka
from rillflow.sources.tables import load
from tests.helpers import data_dir, rows_of_spark


def test_encoded_orders_decode_to_parsed_orders(spark):
    tables = data_dir("odd")
    encoded = feeds.encode_orders_to_kafka(spark, tables)
    decoded = encoded.select(
        F.from_json(F.col("value").cast("string"), "orderId bigint, orderTime bigint, goodId bigint").alias("o"),
        F.col("key").cast("string").alias("k"),
    )
    assert decoded.where(F.col("k") != F.col("o.orderId").cast("string")).count() == 0
    parsed = kafka.parse_order_lines(load(spark, tables, "order_csv")).select("orderId", "orderTime", "goodId")
    assert rows_of_spark(decoded.select("o.*")) == rows_of_spark(parsed)
