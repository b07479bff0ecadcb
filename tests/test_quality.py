from pyspark.sql.functions import col, size

from bidlake.analytics.demand import find_service_bundles
from bidlake.dataset import load
from bidlake.plans import copies
from bidlake.quality.profile import find_frequent_values, infer_types, profile_columns
from bidlake.quality.rules import validate
from tests.support import to_multiset, make_filing, filings, table


def test_every_distinct_row_is_either_valid_or_quarantined(spark, lake, awkward_dir):
    filings_df = load(spark, awkward_dir, "filings")
    valid_df, quarantined_df = validate(lake, filings_df)
    assert to_multiset(valid_df) + to_multiset(
        quarantined_df.drop("problems")
    ) == to_multiset(filings_df.distinct())
    assert (
        not valid_df.isEmpty()
        and quarantined_df.filter(size("problems") == 0).isEmpty()
    )


def test_valid_feed_has_no_quarantined_rows(spark, lake):
    valid_df, quarantined_df = validate(
        lake, filings(spark, [make_filing("A", certified_date_time="2024-01-01")])
    )
    assert (valid_df.count(), quarantined_df.count()) == (1, 0)


def test_infers_narrowest_type_that_fits_all_values(spark):
    columns = {
        "int": ["-2147483648", "+7", None],
        "bigint": ["1", "2147483648", ""],
        "double": ["9223372036854775808", ".5", "1"],
        "timestamp": ["2024-02-29", "2024-01-15T23:59:59", "2024-01-15 00:00:00"],
        "mixed": ["2024-01-15", "1", "1"],
        "padded": [" 1", "1", "1"],
        "late": ["2024-01-15 24:00:00", None, None],
        "empty": [None, "", None],
    }
    df = table(
        spark, ", ".join(f"`{name}` string" for name in columns), zip(*columns.values())
    )
    inferred_types = dict(
        infer_types(df, list(columns)).select("column_name", "inferred_type").collect()
    )
    assert inferred_types == {
        name: name if n < 4 else "string" for n, name in enumerate(columns)
    }


def test_empty_table_profile_includes_all_columns(spark):
    empty_df = table(spark, "a string", [])
    assert to_multiset(profile_columns(empty_df, {"a": col("a")})) == to_multiset(
        [("a", 0, 0, 0, 0, None, None, 0)]
    )
    assert to_multiset(infer_types(empty_df, ["a"])) == to_multiset(
        [("a", "string", 0, 0, 0, 0, 0, 0)]
    )
    assert find_frequent_values(empty_df, ["a"]).isEmpty()


def test_typed_copy_partitions_by_year_with_default_partition_for_nulls(spark, lake):
    filings_df = filings(
        spark, [make_filing("A"), make_filing("B", funding_year="FY2023")]
    )
    stored_df = lake.store(
        "typed", copies.cast_filings(filings_df), partition_by=["funding_year"]
    )
    assert lake.locate("typed").names() == [
        "funding_year=2024",
        "funding_year=__HIVE_DEFAULT_PARTITION__",
    ]
    assert to_multiset(
        stored_df.select("application_number", "funding_year")
    ) == to_multiset([("A", 2024), ("B", None)])


def test_service_bundle_min_support_is_inclusive(spark):
    def make_baskets(prefix, count, *service_types):
        return [
            make_filing(f"{prefix}{n}", service_type=t, service_request_id=t)
            for n in range(count)
            for t in service_types
        ]

    rows = make_baskets("both", 7, "a", "b") + make_baskets("rare", 6, "a", "c")
    rows += make_baskets("single", 687, "c") + make_baskets("none", 9, None)
    assert to_multiset(find_service_bundles(filings(spark, rows))) == to_multiset(
        [("a + b", 2, 7, 0.01)]
    )
    assert find_service_bundles(
        filings(spark, make_baskets("few", 4, "a", "b"))
    ).isEmpty()
