from pyspark.sql.functions import col

from bidlake.quality.drift import shape, compute_format_drift
from tests.support import to_multiset, evaluate, table


def test_shape_maps_values_to_format_patterns(spark):
    expected = {
        "1.5 Gbps": "9.9 a",
        "2024-01-15T10": "9-9-9a9",
        "Zoë ٣": "aë ٣",
        "": "",
        None: None,
    }
    assert evaluate(spark, shape, expected) == expected


def test_format_drift_matches_hand_computed_metrics(spark):
    columns = {"speed": col("speed")}
    baseline_values = ["100 Mbps", "1 GBPS", "500", None]
    baseline_df = table(spark, "speed string", zip(baseline_values))
    batches = {
        1: baseline_values * 3,
        2: [None, None],
        3: ["", "1.5 Gbps"],
        4: ["5 Mbps", "5Mbps"],
    }
    batches_df = table(
        spark,
        "batch_no int, speed string",
        [(n, text) for n in batches for text in batches[n]],
    )
    assert to_multiset(
        compute_format_drift(baseline_df, batches_df, columns)
    ) == to_multiset(
        [
            (1, "speed", 12, 0.25, 0.25, 0, 0.0),
            (2, "speed", 2, 1.0, 0.25, 0, 0.75),
            (3, "speed", 2, 0.0, 0.25, 2, 1.0),
            (4, "speed", 2, 0.0, 0.25, 1, 0.5),
        ]
    )
    drift_without_baseline_df = compute_format_drift(
        baseline_df.limit(0), batches_df.filter("batch_no = 2"), columns
    )
    assert to_multiset(drift_without_baseline_df) == to_multiset(
        [(2, "speed", 2, 1.0, None, 2, None)]
    )
    assert (
        compute_format_drift(baseline_df, batches_df.limit(0), columns).collect() == []
    )
