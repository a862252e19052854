import numpy as np

from stockflow.llm.shingles import SimilaritySettings, compute_rarity_levels
from tests.llm.support import make_df


def test_rarity_levels_preserve_order_of_one_two_and_four_byte_counts(spark):
    texts_df = make_df(
        spark, [("la " * 200,), ("li " * 300,), ("lo " * 70_000,)], "text string"
    )
    levels = compute_rarity_levels(
        texts_df, SimilaritySettings(words=1), counter_bits=18
    )
    unique_levels, counters_per_level = np.unique(levels, return_counts=True)
    assert unique_levels.tolist() == [
        0,
        *(int(128 + 3 * np.log2(count)) for count in (200, 300, 70_000)),
    ]
    assert counters_per_level.tolist() == [(1 << 18) - 3, 1, 1, 1]
