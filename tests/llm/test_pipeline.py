from collections import Counter

import corpus_pipeline
from bidlake.llm.documents import SCHEMAS
from tests.llm.support import (
    has_clashing_columns,
    random_text,
    with_conflicting_columns,
)
from tests.support import table


def store(spark, folder, documents, benchmark):
    for name, rows in (("documents", documents), ("benchmark", benchmark)):
        table(spark, SCHEMAS[name], rows).write.parquet(
            (folder / f"{name}.parquet").path
        )
    return folder.path


def test_pipeline_applies_every_stage(spark, folder):
    benchmark_text = random_text(0, 40)
    clean_rows = [
        (n, random_text(n, 400), "en", "a" if n <= 20 else None, None)
        for n in range(1, 31)
    ]
    dirty_texts = [
        None,
        "12345",
        clean_rows[25][1],
        clean_rows[26][1].upper(),
        f"{random_text(50, 100)} {benchmark_text}",
    ]
    rows = [
        *clean_rows,
        clean_rows[27],
        *((n, text, None, None, None) for n, text in enumerate(dirty_texts, 100)),
    ]
    sharded_df = corpus_pipeline.run(
        spark, store(spark, folder, rows, [(1, benchmark_text)])
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "n_chars",
        "shard",
        "slot",
    ]
    copy_counts = Counter(row.doc_id for row in sharded_df.collect())
    # The sources contain 20 and 10 documents of equal length and have weights 1 and 2.
    assert [count for n, count in copy_counts.items() if n <= 20] == [1] * 10
    assert {n: count for n, count in copy_counts.items() if n > 20} == dict.fromkeys(
        range(21, 31), 2
    )
    doc_id_by_slot = {(row.shard, row.slot): row.doc_id for row in sharded_df.collect()}
    assert len(doc_id_by_slot) == 30
    assert (
        sum(
            doc_id_by_slot.get((shard, slot + 1)) == doc_id
            for (shard, slot), doc_id in doc_id_by_slot.items()
        )
        <= 1
    )


def test_every_stage_handles_edge_case_rows_and_extra_columns(spark, folder):
    duplicate_row = (1, random_text(1, 50, "abc"), "en", "a", 1)
    rows = [
        duplicate_row,
        duplicate_row,
        (None, random_text(2, 30_000, "abc"), None, None, None),
        (2, "", "en", "a", 0),
        (None,) * 5,
    ]
    docs_df = with_conflicting_columns(table(spark, SCHEMAS["documents"], rows))
    input_dir = store(spark, folder, [], [(None, None)])
    results = {
        name: stage(spark, docs_df, input_dir) for name, stage in corpus_pipeline.STAGES
    }
    assert all(map(has_clashing_columns, results.values()))
    assert all(
        result_df.columns == docs_df.columns
        for result_df in list(results.values())[:-1]
    )
    counts = {name: result_df.count() for name, result_df in results.items()}
    # The small source is upsampled 3x, and the long text is almost certainly sampled once.
    assert counts.pop("source_mixing") in (10, 11)
    assert counts == {
        "language_id": 3,
        "simhash_near_dedup": 3,
        "decontamination": 5,
        "sharding": 5,
    }


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, store(spark, folder, [], [])).collect() == []
