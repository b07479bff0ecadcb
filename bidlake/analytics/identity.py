"""Entity resolution for applicants across name changes, address changes, typos and duplicate numbers.

Each applicant number carries every name, place, phone and contact ever filed under it. A pair of numbers is scored
on name similarity and on each kind of shared attribute, with values down-weighted when many names use them.
No single signal is sufficient: neighbours share a ZIP code, clients share a consultant, and unrelated applicants
can have the same name. A shared contact only counts alongside a shared non-contact attribute.
Conflicts are penalised: a replaced word in the name, and phones or emails with no overlap. A duplicate number
often has its own phone and email, so those penalties are waived between variants of the same name.

Exact name matches that share a strong attribute are clustered first, without pairwise comparison. Candidate pairs
are then generated by blocking on non-contact attributes, pruning those that could not match even with identical
names. An attribute's weight falls as its name count grows, which bounds the number of comparisons per name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    desc,
    exists,
    greatest,
    ifnull,
    least,
    length,
    levenshtein,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
)

from bidlake.functions.text import email_address, fold, null_if_blank, phone_number
from bidlake.operators.components import connected_components, group_by_shared_links
from bidlake.operators.skew import (
    find_hot_keys,
    salted_lookup_join,
    tiled_join,
    with_key_aggregates,
)
from bidlake.operators.versions import first_row_per_key
from bidlake.schema import APPLICANT_COL, APPLICANT_FIELDS, STATE_COL
from bidlake.storage.scratch import materialize

# Weights for each kind of shared attribute and for identical names, and the minimum score for a match.
ATTRIBUTE_WEIGHTS = {"place": 3.25, "phone": 5.0, "email": 5.0, "contact": 1.0}
NAME_WEIGHT = 8.5
MATCH_THRESHOLD = 10.0
# Score penalty when both sides have values of a kind but share none, and similarity penalty for a replaced word.
CONFLICT_PENALTIES = {"phone": 0.75, "email": 0.75}
REPLACED_WORD_FACTOR = 0.4
# Below this length, a one-letter difference (Mill vs. Hill) is as likely to be a different name as a typo.
MIN_DISTINCTIVE_LENGTH = 7
# An attribute keeps its full weight up to this many distinct names, then decays inversely with the name count.
TYPICAL_NAME_COUNTS = {"place": 100, "phone": 6, "email": 6, "contact": 6}

# Stop words that describe the type of organisation without identifying it.
GENERIC_WORDS = (
    "academy charter cooperative county district elementary greater high inc learning library "
    "middle of public sch school schools st system the unified"
).split()

# Even with identical names and a shared contact, a match needs a place, phone or email with at least this weight.
_MIN_ATTRIBUTE_WEIGHT = (
    MATCH_THRESHOLD - NAME_WEIGHT - ATTRIBUTE_WEIGHTS["contact"]
) / 3
# With zero name similarity, a match needs a phone or email with at least this weight.
_RARE_ATTRIBUTE_WEIGHT = (
    MATCH_THRESHOLD - ATTRIBUTE_WEIGHTS["place"] - ATTRIBUTE_WEIGHTS["contact"]
) / 2


def resolve_entities(filings: DataFrame) -> DataFrame:
    """Map each applicant number to its entity's ``applicant_id``, latest name and member count (``numbers``).

    The ID is the smallest applicant number in the cluster.
    """
    applicants = materialize(_normalize_applicants(filings))
    attributes = materialize(_find_shared_attributes(applicants))
    name_clusters = materialize(_cluster_by_exact_name(applicants, attributes))
    group_attributes = (
        salted_lookup_join(
            attributes, name_clusters, find_hot_keys(attributes, APPLICANT_COL)
        )
        .drop(APPLICANT_COL)
        .distinct()
    )
    presence_flags = applicants.groupBy(APPLICANT_COL).agg(
        *((count(kind) > 0).alias(kind) for kind in CONFLICT_PENALTIES)
    )
    presence_flags = (
        presence_flags.join(name_clusters, APPLICANT_COL)
        .groupBy("group")
        .agg(*(F.max(k).alias(k) for k in CONFLICT_PENALTIES))
    )
    components = connected_components(
        _find_matching_pairs(materialize(group_attributes), presence_flags)
    ).toDF("group", "root")
    members = salted_lookup_join(
        name_clusters, components, find_hot_keys(name_clusters, "group"), "left"
    ).select(APPLICANT_COL, coalesce("root", "group").alias("applicant_id"))
    named_applicants = applicants.filter(null_if_blank(col("written_name")).isNotNull())
    latest = first_row_per_key(
        named_applicants, [APPLICANT_COL], [desc("published_at"), "written_name"]
    )
    members = materialize(
        members.join(
            latest.select(APPLICANT_COL, "published_at", "written_name"),
            APPLICANT_COL,
            "left",
        )
    )
    aggregates = {
        "latest": F.max(struct("published_at", "written_name")),
        "numbers": count("*"),
    }
    return with_key_aggregates(
        members, find_hot_keys(members, "applicant_id"), aggregates
    ).select(
        APPLICANT_COL,
        "applicant_id",
        trim("latest.written_name").alias("applicant_name"),
        "numbers",
    )


def _normalize_applicants(filings: DataFrame) -> DataFrame:
    """Deduplicate the details filed under each applicant number, then normalise the name and attributes."""
    zip_code = nullif(
        regexp_extract("billed_entity_zip", r"\A *([0-9]{5})", 1), lit("")
    )
    locality = coalesce(zip_code, fold(col("billed_entity_city")))
    return (
        filings.filter(col(APPLICANT_COL).isNotNull())
        .groupBy(*APPLICANT_FIELDS, "contact_email")
        .agg(F.max("published_at").alias("published_at"))
        .select(
            APPLICANT_COL,
            "published_at",
            col("billed_entity_name").alias("written_name"),
            fold(col("billed_entity_name")).alias("name"),
            concat(fold(col(STATE_COL)), lit(" "), locality).alias("place"),
            phone_number(col("billed_entity_phone")).alias("phone"),
            email_address(col("billed_entity_email")).alias("email"),
            email_address(col("contact_email")).alias("contact"),
        )
    )


def _find_shared_attributes(applicants: DataFrame) -> DataFrame:
    """Return ``kind``, ``trait`` and ``points`` per number and name for attributes shared with another number."""
    attributes = (
        applicants.unpivot(
            [APPLICANT_COL, "name"], list(ATTRIBUTE_WEIGHTS), "kind", "value"
        )
        .filter("value IS NOT NULL")
        .select(
            APPLICANT_COL,
            "name",
            "kind",
            concat_ws(" ", "kind", "value").alias("trait"),
        )
    )
    weight = _lookup_by_kind(ATTRIBUTE_WEIGHTS) * least(
        _lookup_by_kind(TYPICAL_NAME_COUNTS) / col("names"), lit(1)
    )
    shared_weights = (
        attributes.groupBy("kind", "trait")
        .agg(
            count_distinct(ifnull("name", APPLICANT_COL)).alias("names"),
            (F.min(APPLICANT_COL) < F.max(APPLICANT_COL)).alias("shared"),
        )
        .filter("shared")
        .select("trait", weight.alias("points"))
    )
    return salted_lookup_join(
        attributes, shared_weights, find_hot_keys(attributes, "trait")
    ).distinct()


def _cluster_by_exact_name(applicants: DataFrame, attributes: DataFrame) -> DataFrame:
    """Cluster all numbers by identical name plus a strong attribute. ``group`` is the cluster's smallest number."""
    strong_attributes = attributes.filter(
        _is_non_contact_attribute()
        & col("name").isNotNull()
        & (col("points") >= MATCH_THRESHOLD - NAME_WEIGHT)
    )
    links = strong_attributes.select(
        APPLICANT_COL, to_json(struct("name", "trait")).alias("link")
    )
    return group_by_shared_links(
        links.union(applicants.select(APPLICANT_COL, lit(None))), APPLICANT_COL, "link"
    )


def _find_matching_pairs(attributes: DataFrame, presence_flags: DataFrame) -> DataFrame:
    """Return matching group pairs (``a``, ``b``). ``presence_flags`` marks the attribute kinds each group has."""
    max_exprs = (F.max(name).alias(name) for name in ("likeness", "variant"))
    candidates = materialize(
        _generate_candidate_pairs(attributes).groupBy("a", "b").agg(*max_exprs)
    )
    group_attributes = attributes.select("group", "kind", "trait", "points").distinct()
    attributes_a = tiled_join(
        candidates, group_attributes.withColumnRenamed("group", "a"), "a"
    )
    shared = attributes_a.join(
        group_attributes.select(col("group").alias("b"), "trait"),
        ["b", "trait"],
        "semi",
    )
    score = (NAME_WEIGHT * F.max("likeness") + _attribute_score()).alias("points")
    scored = shared.groupBy("a", "b", "variant").agg(
        score, collect_set("kind").alias("agreeing")
    )
    scored = scored.filter(col("points") >= MATCH_THRESHOLD)
    for side in "ab":
        scored = scored.join(
            presence_flags.toDF(
                side, *(f"{side}_{kind}" for kind in CONFLICT_PENALTIES)
            ),
            side,
        )
    conflict_penalty = sum(
        penalty
        * (
            col(f"a_{kind}") & col(f"b_{kind}") & ~array_contains("agreeing", kind)
        ).cast("int")
        for kind, penalty in CONFLICT_PENALTIES.items()
    )
    return scored.filter(
        col("variant") | (col("points") - conflict_penalty >= MATCH_THRESHOLD)
    ).select("a", "b")


def _generate_candidate_pairs(attributes: DataFrame) -> DataFrame:
    """Return group pairs (``a`` < ``b``) and their name similarity if their score's upper bound allows a match."""
    generic_pattern = rf"\b(?:{'|'.join(GENERIC_WORDS)})\b ?"
    distinctive_words = coalesce(
        null_if_blank(trim(regexp_replace("name", generic_pattern, ""))), "name"
    )
    is_rare = col("kind").isin("phone", "email") & (
        col("points") >= _RARE_ATTRIBUTE_WEIGHT
    )
    upper_bounds = attributes.groupBy("group").agg(_attribute_score().alias("ceiling"))
    block_members = materialize(
        salted_lookup_join(attributes, upper_bounds, find_hot_keys(attributes, "group"))
        .filter(
            _is_non_contact_attribute()
            & (col("points") >= _MIN_ATTRIBUTE_WEIGHT)
            & (NAME_WEIGHT + col("ceiling") >= MATCH_THRESHOLD)
        )
        .select(
            "trait",
            struct(
                "group",
                "name",
                distinctive_words.alias("own"),
                is_rare.alias("rare"),
                "ceiling",
            ),
        )
    )
    a, b = col("a"), col("b")
    # Applicants that share a location or switchboard often share generic words, so distinctive words must match too.
    word_similarity = when(a["rare"], 1).otherwise(_distinctive_word_similarity(a, b))
    similarity = ifnull(
        _name_similarity(a["name"], b["name"]) * word_similarity, lit(0.0)
    )
    adjusted_similarity = greatest(
        similarity
        - REPLACED_WORD_FACTOR * _has_replaced_word(a["name"], b["name"]).cast("int"),
        lit(0.0),
    )
    return (
        tiled_join(
            block_members.toDF("trait", "a"), block_members.toDF("trait", "b"), "trait"
        )
        .filter(a["group"] < b["group"])
        .filter(
            NAME_WEIGHT * similarity + least(a["ceiling"], b["ceiling"])
            >= MATCH_THRESHOLD
        )
        .select(a["group"], b["group"], adjusted_similarity, _is_name_variant(a, b))
        .toDF("a", "b", "likeness", "variant")
    )


def _attribute_score() -> Column:
    """Sum the highest weight of each attribute kind."""
    return sum(
        F.max(when(col("kind") == kind, col("points")).otherwise(0))
        for kind in ATTRIBUTE_WEIGHTS
    )


def _is_non_contact_attribute() -> Column:
    return col("kind") != "contact"


def _lookup_by_kind(values: dict[str, float]) -> Column:
    return coalesce(
        *(when(col("kind") == kind, value) for kind, value in values.items())
    )


def _name_similarity(left: Column, right: Column) -> Column:
    """Return Levenshtein similarity in [0, 1], or 0 if the names' digits conflict (District 2 vs. District 3)."""
    digits_a, digits_b = (regexp_replace(name, "[^0-9]", "") for name in (left, right))
    digits_conflict = (digits_a != "") & (digits_b != "") & (digits_a != digits_b)
    normalized_distance = levenshtein(left, right) / greatest(
        length(left), length(right)
    )
    return when(digits_conflict, 0).otherwise(1 - normalized_distance)


def _distinctive_word_similarity(left: Column, right: Column) -> Column:
    """Return the edit similarity of two names' distinctive words (``own``), tolerating one typo.

    A misspelled generic word looks distinctive, so the edit distance of the full ``name`` is used if it is smaller.
    """
    distance = least(
        *(_typo_distance(left[field], right[field]) for field in ("own", "name"))
    )
    return 1 - greatest(distance - 1, lit(0)) / greatest(
        length(left["own"]), length(right["own"])
    )


def _is_name_variant(left: Column, right: Column) -> Column:
    """Check if one name has all the other's words, their distinctive words match, or long ones differ by one typo."""
    words_a, words_b = (
        array_distinct(split(record["name"], " ")) for record in (left, right)
    )
    is_subset = size(array_intersect(words_a, words_b)) == least(
        size(words_a), size(words_b)
    )
    is_distinctive = (
        greatest(length(left["own"]), length(right["own"])) >= MIN_DISTINCTIVE_LENGTH
    )
    both_named = left["name"].isNotNull() & right["name"].isNotNull()
    is_typo = is_distinctive & (_typo_distance(left["name"], right["name"]) <= 1)
    return both_named & (is_subset | (left["own"] == right["own"]) | is_typo)


def _has_replaced_word(left: Column, right: Column) -> Column:
    """Check if each name has a word with no fuzzy or prefix match in the other, such as North vs. South."""

    def is_fuzzy_match(word: Column, other: Column) -> Column:
        max_distance = greatest(greatest(length(word), length(other)) / 4, lit(1))
        return (
            word.startswith(other)
            | other.startswith(word)
            | (_typo_distance(word, other) <= max_distance)
        )

    def has_unmatched_word(name: Column, other_name: Column) -> Column:
        return exists(
            split(name, " "),
            lambda word: ~exists(
                split(other_name, " "), lambda other: is_fuzzy_match(word, other)
            ),
        )

    return (
        (_typo_distance(left, right) > 1)
        & has_unmatched_word(left, right)
        & has_unmatched_word(right, left)
    )


def _typo_distance(left: Column, right: Column) -> Column:
    """Return the Levenshtein distance, or 1 if the only difference is two swapped letters or one moved letter."""
    distance = levenshtein(left, right)
    letters_a, letters_b = (sort_array(split(text, "")) for text in (left, right))
    return distance - ((distance == 2) & (letters_a == letters_b)).cast("int")
