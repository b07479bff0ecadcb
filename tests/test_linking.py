"""Tests for connected components, the similarity join and applicant entity resolution. All names are fictional."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    format_string,
    lit,
    overlay,
    pmod,
    spark_partition_id,
)

from bidlake.analytics.identity import resolve_entities
from bidlake.analytics.queries import resolve_applicants
from bidlake.dataset import load
from bidlake.operators.components import connected_components, group_by_shared_links
from bidlake.operators.similarity import find_similar_pairs
from tests.support import to_multiset, make_filing, filings, setting, table


def reference_component_roots(edges):
    roots = {node: node for edge in edges for node in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            if roots[a] != roots[b]:
                roots[a] = roots[b] = min(roots[a], roots[b])
                changed = True
    return [(node, root) for node, root in roots.items() if node != root]


def make_edges(shape):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 300)
    if shape == "chain":
        return list(zip(nodes, nodes[1:]))
    hub_edges = [(9_999_999, node) for node in nodes[:100]]
    return (
        hub_edges + [tuple(rng.choices(nodes, k=2)) for _ in range(160)] + hub_edges[:5]
    )


@pytest.mark.parametrize("shape", ["chain", "hub and scatter"])
def test_components_match_reference_with_small_partitions(spark, hot_keys, shape):
    edges = make_edges(shape)
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "6"
    ):
        components_df = connected_components(
            table(spark, "a int, b int", [*edges, (None, 1)])
        )
    assert to_multiset(components_df) == to_multiset(reference_component_roots(edges))


def test_small_graph_converges_in_one_pass(spark):
    edges = make_edges("chain")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        assert to_multiset(
            connected_components(table(spark, "a int, b int", edges))
        ) == to_multiset(reference_component_roots(edges))


def test_groups_use_code_point_order_and_keep_singletons(spark):
    links = [
        ("𝒓", 1),
        ("\uffee", 1),
        ("𝒓", 2),
        ("𝒔", 2),
        ("alone", None),
        ("", None),
        ("own", 3),
    ]
    groups_df = group_by_shared_links(
        table(spark, "member string, link int", links), "member", "link"
    )
    linked = dict.fromkeys(["𝒓", "𝒔", "\uffee"], "\uffee")
    assert dict(groups_df.collect()) == linked | {
        "alone": "alone",
        "": "",
        "own": "own",
    }


def test_graph_with_only_self_loops_returns_no_rows(spark):
    assert connected_components(
        table(spark, "a string, b string", [("x", "x")])
    ).isEmpty()


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)], ids=str)
def test_similar_pairs_match_brute_force_jaccard(spark, hot_keys, threshold):
    rng = random.Random(9)
    token_sets = [set(), {1}, {1}] + [set(range(20))] * 22
    for size in [2, 3, 4, 5, 6, 7, 8, 9, 10, 12, 20, 25, 120, 128, 135, 160]:
        base_tokens = rng.sample(range(3 * size), size)
        for _ in range(7):
            sampled_tokens = rng.sample(base_tokens, size - rng.randint(0, size // 4))
            token_sets.append(
                {
                    *sampled_tokens,
                    *rng.sample(range(4 * size), rng.randint(0, 1 + size // 4)),
                }
            )
    items = [
        (n, rng.choice(["x", "x", "x", "y", None]), sorted(tokens))
        for n, tokens in enumerate(token_sets)
    ]
    expected = [
        (block_a, a, b, float(similarity))
        for (a, block_a, _), (b, block_b, _) in combinations(items, 2)
        if block_a and block_a == block_b and token_sets[a]
        if (
            similarity := Fraction(
                len(token_sets[a] & token_sets[b]), len(token_sets[a] | token_sets[b])
            )
        )
        >= threshold
    ]
    pairs_df = find_similar_pairs(
        table(spark, "item int, block string, tokens array<int>", items), threshold
    )
    assert len(expected) > 100
    assert to_multiset(pairs_df) == to_multiset(expected)


def test_pairs_of_identical_sets_from_one_partition_are_distributed_across_tasks(spark):
    items_df = spark.range(4000, numPartitions=1).selectExpr(
        "id AS item", "'x' AS block", "array(1, 2, 3) AS tokens"
    )
    with setting(spark, "spark.sql.shuffle.partitions", "8"):
        pairs_by_partition = find_similar_pairs(items_df, Fraction(4, 5)).groupBy(
            spark_partition_id()
        )
        partition_stats = pairs_by_partition.agg(
            count("*"), F.sum(col("item_b") - col("item_a"))
        ).collect()
    assert (
        sum(row[1] for row in partition_stats) == 7_998_000
        and sum(row[2] for row in partition_stats) == (4000**3 - 4000) // 6
    )
    assert max(row[1] for row in partition_stats) < 2 * 7_998_000 / 8


def make_applicant(entity_number, name, zip_code, phone=None, email=None, contact=None):
    return make_filing(
        "A",
        billed_entity_number=entity_number,
        billed_entity_name=name,
        billed_entity_state="BK",
        billed_entity_zip=zip_code,
        billed_entity_phone=phone,
        billed_entity_email=email,
        contact_email=contact,
    )


def test_entity_match_requires_similar_name_and_shared_attribute(spark):
    consultant_email = "adviser@advisers.example"
    rows = [
        # A misspelling in the same ZIP code, then a rename and a move, then a third entity number in the new ZIP code.
        make_applicant(
            "1", "Dribiplith Unified Schools", "11111", contact=consultant_email
        ),
        make_applicant("2", "DRIIPLITH UNIFIED SCHOOLS ", "11111-0001"),
        make_applicant("2", "Greater Driiplith Unified Schools", "22222"),
        make_applicant("3", "Greater Drïiplith Unified Schools", "22222"),
        # Non-matches: a neighbour, a library in the same town, the same name elsewhere, and another client of the consultant.
        make_applicant("4", "Sobafrull Unified Schools", "11111", phone="none"),
        make_applicant("5", "Dribiplith Public Library", "11111", phone="none"),
        make_applicant("6", "Dribiplith Unified Schools", "33333"),
        make_applicant(
            "7", "Weglavum Unified Schools", "44444", contact=consultant_email
        ),
        # Unrelated names still match when the ZIP code, phone and email all agree.
        make_applicant(
            "8", "Jasuwarn Academy", "55555", "100-555-0100", "office@jasuwarn.example"
        ),
        make_applicant(
            "9",
            "Plobowand Charter School",
            "55555",
            "(100) 555-0100",
            "Office@jasuwarn.example",
        ),
        make_applicant("10", None, None),
        # Schools in the same town whose names differ only by number.
        make_applicant("11", "Weglavum Public School 12", "66666"),
        make_applicant("12", "Weglavum Public School 13", "66666"),
        make_applicant(None, "Jasuwarn Academy", "55555"),
    ]
    resolved = {
        row["billed_entity_number"]: tuple(row)[1:]
        for row in resolve_entities(filings(spark, rows)).collect()
    }
    assert {number: entity[0] for number, entity in resolved.items()} == {
        **dict.fromkeys("123", "1"),
        **{number: number for number in ("4", "5", "6", "7", "10", "11", "12")},
        **dict.fromkeys("89", "8"),
    }
    assert resolved["1"] == ("1", "Greater Drïiplith Unified Schools", 3)
    assert resolved["10"] == ("10", None, 1)


def test_shared_attributes_are_weighted_by_type_and_rarity(spark):
    consultant_email = "adviser@advisers.example"
    consultant_contacts = ("100-555-0199", "desk@advisers.example")
    office_contacts = ("100-555-0100", "office@charter.example", "kim@charter.example")
    rows = [
        # Applicants with the same name whose only shared attribute is a consultant.
        make_applicant(
            "1",
            "Lincoln Elementary School",
            "11111",
            "100-555-0101",
            "a@one.example",
            consultant_email,
        ),
        make_applicant(
            "2",
            "Lincoln Elementary School",
            "22222",
            "100-555-0102",
            "b@two.example",
            consultant_email,
        ),
        # A rename together with a move, and an unrelated neighbour with a similar name.
        make_applicant("3", "Oak Charter Academy", "33333", *office_contacts),
        make_applicant("4", "Elm Charter Academy", "44444", *office_contacts),
        make_applicant("5", "Ash Charter Academy", "44444"),
        # Clients that all list their consultant's phone and email as their own. Two have the same name.
        *(
            make_applicant(
                f"c{n}", f"School {max(n, 1)}", f"{50000 + n}", *consultant_contacts
            )
            for n in range(60)
        ),
        # One applicant with hundreds of entity numbers.
        *(make_applicant(f"m{n}", "Weglavum Library", "66666") for n in range(300)),
    ]
    applicant_ids = {
        row[0]: row[1] for row in resolve_entities(filings(spark, rows)).collect()
    }
    merged = {
        number: applicant_id
        for number, applicant_id in applicant_ids.items()
        if number != applicant_id
    }
    assert merged == {"4": "3"} | {f"m{n}": "m0" for n in range(1, 300)}


def test_entity_resolution_tolerates_typos_in_short_names(spark):
    # The misspellings are deliberate test data.
    rows = [
        make_applicant("a1", "Lincoln Elementary School", "11111", "100-555-0101"),
        make_applicant("a2", "Lincaln Elementary School", "11111", "100-555-0101"),
        # Only the ZIP code is shared: a substitution, a transposition, and a misspelled generic word.
        make_applicant("b1", "Oak Charter Academy", "22222"),
        make_applicant("b2", "Oek Charter Academy", "22222"),
        make_applicant("c1", "Smith Middle School", "22222"),
        make_applicant("c2", "Smiht Middle School", "22222"),
        make_applicant("d1", "Polk Elementary School", "22222"),
        make_applicant("d2", "Polk Elementery School", "22222"),
        # Only a rare phone number is shared, and the names differ by multiple edits.
        make_applicant("e1", "Jefferson High School", "33333", "100-555-0102"),
        make_applicant("e2", "Jeffrsn High School", "44444", "100-555-0102"),
        # Distinct applicants in the same ZIP code.
        make_applicant("f1", "North Elementary School", "22222"),
        make_applicant("g1", "South Elementary School", "22222"),
    ]
    applicant_ids = {
        row[0]: row[1] for row in resolve_entities(filings(spark, rows)).collect()
    }
    assert len(applicant_ids) == len(rows) and applicant_ids == {
        number: f"{number[0]}1" for number in applicant_ids
    }


def test_conflicting_attributes_prevent_merging_neighbours(spark):
    pairs = [
        ("North Lincoln Elementary School", "South Lincoln Elementary School"),
        ("George Washington Middle School", "George Washington High School"),
        ("Mill Elementary School", "Hill Elementary School"),
        ("Weglavum High School", "Weglavm High School"),
        ("Weglavum School District", "The Weglavum School District"),
    ]
    names = list(enumerate(name for pair in pairs for name in pair))
    rows = [
        make_applicant(
            f"a{n}", name, f"1111{n // 2}", f"100-555-010{n}", f"desk@{n}.example"
        )
        for n, name in names
    ]
    # Without phones and emails to distinguish them, Mill and Hill are also merged as a likely typo.
    rows += [make_applicant(f"b{n}", name, f"2222{n // 2}") for n, name in names]
    merged = {
        row[0]: row[1]
        for row in resolve_entities(filings(spark, rows)).collect()
        if row[0] != row[1]
    }
    assert merged == {"a7": "a6", "a9": "a8", "b5": "b4", "b7": "b6", "b9": "b8"}


def test_each_entity_number_in_edge_case_tables_resolves_to_one_consistent_applicant(
    spark, awkward_dir, hot_keys
):
    resolved_pdf = resolve_applicants(spark, awkward_dir).toPandas()
    entity_numbers_df = (
        load(spark, awkward_dir, "filings")
        .select("billed_entity_number")
        .dropna()
        .distinct()
    )
    assert sorted(resolved_pdf.billed_entity_number) == sorted(
        number for (number,) in entity_numbers_df.collect()
    )
    for applicant_id, members in resolved_pdf.groupby("applicant_id"):
        assert applicant_id == members.billed_entity_number.min()
        assert (
            members.numbers == len(members)
        ).all() and members.applicant_name.nunique(dropna=False) == 1


def test_entity_resolution_precision_and_recall_on_injected_records(
    spark, data_dir, record_property
):
    filings_df = load(spark, data_dir, "filings").where(
        "billed_entity_number IS NOT NULL"
    )
    # Synthetic duplicates: each applicant files again with a new entity number, placeholder contacts and a misspelled name.
    duplicates_df = filings_df.withColumns(
        {
            "billed_entity_number": concat("billed_entity_number", lit("b")),
            "billed_entity_name": overlay("billed_entity_name", lit(""), 3, 1),
            **dict.fromkeys(
                ["billed_entity_phone", "billed_entity_email", "contact_email"],
                lit("none"),
            ),
        }
    )
    # Synthetic non-matches: each applicant gets a neighbour whose name differs in two letters, with its own phone and email.
    neighbours_df = filings_df.withColumns(
        {
            "billed_entity_number": concat("billed_entity_number", lit("n")),
            "billed_entity_name": overlay("billed_entity_name", lit("xq"), 5, 2),
            "billed_entity_phone": format_string(
                "9%09d", pmod(F.hash("billed_entity_number"), lit(10**9))
            ),
            "billed_entity_email": concat(
                "billed_entity_number", lit("@neighbour.example")
            ),
            "contact_email": lit("none"),
        }
    )
    applicant_ids = {
        row[0]: row[1]
        for row in resolve_entities(
            filings_df.union(duplicates_df).union(neighbours_df)
        ).collect()
    }
    originals = [number for number in applicant_ids if not number.endswith(("b", "n"))]
    true_positives, false_positives = (
        sum(
            applicant_ids[number] == applicant_ids[number + suffix]
            for number in originals
        )
        for suffix in "bn"
    )
    record_property("figures", (len(originals), true_positives, false_positives))
    assert true_positives >= 0.95 * len(originals) and true_positives >= 0.9 * (
        true_positives + false_positives
    )
    assert len({applicant_ids[number] for number in originals}) >= 0.95 * len(originals)
