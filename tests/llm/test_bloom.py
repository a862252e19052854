from stockflow.llm.bloom import bloom_left_join
from tests.support.tables import to_multiset


def test_bloom_left_join_matches_left_join_despite_false_positives(spark, monkeypatch):
    monkeypatch.setattr("stockflow.llm.bloom._MOST_BLOCKS", 1)
    left_df = spark.range(600).selectExpr(
        "nullif(id % 500, 7) AS key", "string(id) AS text"
    )
    right_df = spark.range(0, 900, 30).selectExpr(
        "id AS key", "array(array(id)) AS spans"
    )
    assert to_multiset(
        bloom_left_join(left_df, right_df, "key").selectExpr(
            "key", "text", "string(spans)"
        )
    ) == to_multiset(
        left_df.join(right_df, "key", "left").selectExpr("key", "text", "string(spans)")
    )
