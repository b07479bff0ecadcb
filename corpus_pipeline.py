"""Pipeline that converts the ``documents`` table into training shards.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes the full output of
the previous stage. All stages except the last return their input columns, including any extra ones.

The first stage drops null and empty texts. It needs some text with a ``lang`` label to train on and otherwise raises
``NoTrainingDataError``. The second stage removes duplicates, breaking ties by the lowest ID. A null ``source`` is
mixed like any other, and a null ``doc_id`` is sharded like any other. Texts are never truncated, and
an empty table produces an empty result.
"""

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bidlake.llm import decontamination, language, mixing, sharding, simhash
from bidlake.llm.documents import load
from bidlake.llm.queries import (
    MAX_DISTANCE,
    MAX_REPEATS,
    NUM_SHARDS,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
)
from bidlake.storage.scratch import materialize, owning_tables


def identify_language(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Train a language classifier on the labelled documents and keep texts in ``languages`` (default: any)."""
    return language.filter_by_language(
        docs, language.fit_language_model(docs), languages=languages
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_DISTANCE)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return decontamination.drop_leaks(docs, load(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that each source has its target share of words."""
    return mixing.mix_sources(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        max_repeats=MAX_REPEATS,
    )


def shard(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write the shards, by default to a new scratch directory, and return every row with its ``shard`` and ``slot``."""
    return sharding.write_shards(docs, NUM_SHARDS, path, scatter_copies=True)


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    path: str | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Run all stages, materializing each result as Parquet. The last stage writes the shards to ``path``."""
    docs = load(spark, sf_dir, "documents")
    first_stage, *middle_stages, last_stage = (stage for _, stage in STAGES)
    with owning_tables(spark):
        for stage in (
            partial(first_stage, languages=languages) if languages else first_stage,
            *middle_stages,
        ):
            docs = materialize(stage(spark, docs, sf_dir))
        return last_stage(spark, docs, sf_dir, path)


def main() -> None:
    """Run the pipeline from the command line and show the row count of each shard."""
    parser = argparse.ArgumentParser(
        description="Turns the table documents into training shards."
    )
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("shards", help="a new folder for the shards")
    parser.add_argument(
        "--languages",
        nargs="+",
        help="the languages to keep (default: all that are labelled)",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    run(spark, args.data, args.shards, args.languages).groupBy("shard").count().orderBy(
        "shard"
    ).show(NUM_SHARDS)


if __name__ == "__main__":
    main()
