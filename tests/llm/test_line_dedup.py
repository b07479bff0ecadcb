import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from bidlake.llm.documents import load
from bidlake.llm.line_dedup import drop_repeated_lines
from bidlake.llm.queries import deduplicated_lines
from tests.llm.support import (
    make_corpus,
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, setting


def brute_force_dedup(rows, min_lines, min_bytes, longest, min_documents=10):
    """Deduplicate lines by checking every run of up to ``longest`` lines against all runs that start earlier."""
    seen_runs, seen_docs, results = set(), set(), []
    doc_frequency = Counter(
        line
        for _, text in set(rows)
        for line in set(map(bytes.strip, text.encode().split(b"\n")))
    )
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.encode().split(b"\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices)):
            for end in range(
                start + 1, min(start + longest, len(nonblank_indices)) + 1
            ):
                run = tuple(
                    lines[index].strip() for index in nonblank_indices[start:end]
                )
                is_frequent = len(run) == 1 and doc_frequency[run[0]] >= min_documents
                if run in seen_runs and (
                    is_frequent
                    or len(run) >= min_lines
                    or sum(map(len, run)) >= min_bytes
                ):
                    removed_indices.update(nonblank_indices[start:end])
                seen_runs.add(run)
        doc_key = tuple(lines[index].strip() for index in nonblank_indices)
        if doc_key in seen_docs:
            removed_indices.update(nonblank_indices)
        seen_docs.add(doc_key)
        removed_indices.update(
            *(
                range(a, b)
                for a, b in zip(nonblank_indices, nonblank_indices[1:])
                if {a, b} <= removed_indices
            )
        )
        retained_lines = (
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (doc_id, b"\n".join(retained_lines).decode(), len(removed_indices))
        )
    return results


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(3, 20), (5, 1000), (1, 1000)])
def test_deduplication_matches_brute_force(spark, hot_keys, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "b",
        "c",
        "é",
        "twelve bytes",
        "a line that is a run by itself",
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 25)))) for n in range(120)
    ]
    # Disable the frequency rule: all of these lines are frequent, which would mask any run that winnowing missed.
    unreachable_threshold = len(rows) + 1
    deduped_df = drop_repeated_lines(
        make_corpus(spark, rows),
        min_lines,
        min_bytes,
        min_documents=unreachable_threshold,
    )
    assert to_multiset(deduped_df) == to_multiset(
        brute_force_dedup(
            rows, min_lines, min_bytes, longest=25, min_documents=unreachable_threshold
        )
    )


def test_deduplicates_short_documents_and_frequent_lines(spark, hot_keys):
    cases = [
        *(
            (n, f"page {n}\nshare this", f"page {n}" if n else "page 0\nshare this")
            for n in range(10)
        ),
        *(
            (n, f"page {n}\nthanks\nthanks", f"page {n}\nthanks\nthanks")
            for n in [10, *range(10, 19)]
        ),
        (20, "short\ntext", "short\ntext"),
        (21, "short\ntext", ""),
        (22, "short", "short"),
        (23, " short ", ""),
    ]
    deduped_df = drop_repeated_lines(make_corpus(spark, [case[:2] for case in cases]))
    assert to_multiset(deduped_df.select("doc_id", "text")) == to_multiset(
        (doc_id, expected_text) for doc_id, _, expected_text in cases
    )


def test_handles_edge_case_rows(spark):
    long_text = "\n".join(random_text(n, 3) for n in range(20_000))
    cases = [
        (None, "a\nb\nc", "a\nb\nc", 0),
        (1, "x\na\n\nb\nc\n\ny", "x\n\ny", 4),
        (1, "x\na\n\nb\nc\n\ny", "x\n\ny", 4),
        (1, "a\nb\nother", "a\nb\nother", 0),
        (2, None, None, 0),
        (3, "", "", 0),
        (4, long_text, long_text, 0),
        (5, long_text, "", 20_000),
        (6, "echo\n" * 50, "echo\n", 49),
    ]
    docs = with_conflicting_columns(make_corpus(spark, [case[:2] for case in cases]))
    deduped_df = drop_repeated_lines(docs)
    assert to_multiset(
        deduped_df.select("doc_id", "text", "lines_removed")
    ) == to_multiset((case[0], *case[2:]) for case in cases)
    assert deduped_df.columns == [
        *docs.columns,
        "lines_removed",
    ] and has_clashing_columns(deduped_df)


def test_duplicate_rows_do_not_skew_partitions(spark, hot_keys):
    docs = (
        make_corpus(spark, [(0, "a\nb\nc"), *[(1, "x\na\nb\nc")] * 600])
        .repartition(12)
        .withColumn("_salt", lit("own"))
    )
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "6"),
    ):
        rows = (
            drop_repeated_lines(docs).withColumn("task", spark_partition_id()).collect()
        )
    assert Counter(row[:4] for row in rows) == {
        (0, "a\nb\nc", "own", 0): 1,
        (1, "x", "own", 3): 600,
    }
    assert max(Counter(row.task for row in rows).values()) < 450


def test_handles_empty_input(spark):
    assert drop_repeated_lines(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    rows = [row[:2] for row in load(spark, data_dir, "documents").collect()]
    assert to_multiset(deduplicated_lines(spark, data_dir)) == to_multiset(
        brute_force_dedup(rows, 3, 200, longest=5)
    )
