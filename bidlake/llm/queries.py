"""Queries that apply the operators to the corpus tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from bidlake.dataset import repartition_if_small
from bidlake.llm import (
    collocations,
    decontamination,
    language,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
)
from bidlake.llm.documents import fold_id, load
from bidlake.llm.pii_patterns import PII_KINDS

SOURCE_WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
NUM_SHARDS = 16
NUM_NEIGHBOURS = 20


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = load(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs,
        mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS),
        max_repeats=MAX_REPEATS,
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        load(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shards and return a manifest, including each document's assignment if one more shard were added."""
    return sharding.write_shards(load(spark, data_dir, "documents"), NUM_SHARDS).select(
        "doc_id",
        (coalesce(octet_length("text"), lit(0)).cast("long") + 1).alias("size"),
        crc32(col("text").cast("binary")).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.compute_shard_id(col("doc_id"), NUM_SHARDS + 1).alias("grown_shard"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a passage from a benchmark item, with the item and the match position."""
    return decontamination.find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, computed by scanning the corpus's flat token files."""
    return token_files.count_document_tokens(
        load(spark, data_dir, "documents"), token_files.Vocabulary()
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen content from each text: runs of three lines or 200 bytes, common lines and whole texts."""
    return line_dedup.drop_repeated_lines(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families that each document declares."""
    docs = load(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.fit_license_model(docs))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` third."""
    docs = load(spark, data_dir, "documents")
    held_out = fold_id(3) == 1
    scored = quality.score_quality(
        docs,
        quality.fit_quality_model(
            docs, load(spark, data_dir, "labels").filter(~held_out)
        ),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 approximate nearest neighbours by inner product of every twentieth embedding, excluding itself."""
    vectors = load(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), NUM_NEIGHBOURS
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` fifth of the documents."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", fold_id(5) == 0)
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 two- or three-word collocations per language, among those occurring at least ten times."""
    top_phrases = collocations.top_collocations(
        collocations.count_phrases(
            repartition_if_small(load(spark, data_dir, "documents"))
        )
    )
    aliases = {"count": "a", "left_count": "l", "right_count": "r", "total_words": "n"}
    return top_phrases.withColumnsRenamed(aliases).select(
        "lang", "rank", "phrase", *aliases.values(), "score"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern-matched spans."""
    docs = load(spark, data_dir, "documents")
    tagged = pii.find_personal_data(
        repartition_if_small(docs), pii.fit_personal_data(docs)
    )
    pattern_spans = F.filter("spans", lambda span: ~span.learned)
    counts = {
        kind: size(pattern_spans) - size(array_remove(pattern_spans["kind"], kind))
        for kind in PII_KINDS
    }
    return tagged.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(pii.format_spans(pattern_spans), 256).alias("base_sha256"),
        pii.format_spans(col("spans")).alias("spans"),
        (size("spans") - size(pattern_spans)).cast("long").alias("n_learned"),
    )
