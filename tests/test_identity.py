"""Tests for graph algorithms, the edit distance join and record linkage, on synthetic patients."""

import os
from collections import defaultdict
from itertools import combinations, product
from random import Random

from carestrata.operators import graph, identity, linkage
from carestrata.operators.similarity import generate_candidate_pairs, find_similar_texts
from carestrata.queries.identity import probabilistic_patient_linkage
from tests.helpers import make_dataframe, rows, sql_rows, make_input_table


def edit_distance(a: str, b: str) -> int:
    prev_row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
        prev_row = row
    return prev_row[-1]


def within_group_pairs(groups: dict) -> set:
    members = defaultdict(list)
    for member, group in sorted(groups.items()):
        members[group].append(member)
    return {pair for group in members.values() for pair in combinations(group, 2)}


def test_resolve_chains_finds_terminal_nodes_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(37)]
    cycles = [(100, 100), (200, 201), (201, 202), (202, 200), (203, 200), (204, 203)]
    result = graph.resolve_chains(
        make_dataframe(spark, "node int, successor int", *chain, *cycles)
    )
    unresolved = [(n, None, None) for n, _ in cycles]
    assert rows(result) == [(n, 37, 37 - n) for n, _ in chain] + unresolved


def test_connected_components_handles_long_path_star_and_self_loop(spark):
    path = Random(0).sample(range(60), 60)
    star = [(199, leaf) for leaf in range(100, 150)]
    edges = make_dataframe(
        spark, "a int, b int", *zip(path, path[1:]), *star, *star[:3], (300, 300)
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in (*range(101, 150), 199)
    ]
    assert rows(graph.connected_components(edges)) == expected


def test_connected_components_retains_only_final_checkpoint(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    before = set(os.listdir(checkpoint_dir))
    graph.connected_components(
        make_dataframe(spark, "a int, b int", (1, 2), (2, 3), (3, 4))
    )
    assert len(set(os.listdir(checkpoint_dir)) - before) == 1


def test_find_similar_texts_matches_brute_force(spark):
    rng = Random(0)
    blocks = {
        "crowded": {
            "".join(word) for size in range(9) for word in product("ab", repeat=size)
        },
        "small": {"".join(rng.choices("aé😀", k=rng.randrange(7))) for _ in range(50)},
        "long": {
            "x" * 300,
            "y" + "x" * 300 + "y",
            "x" * 150 + "z" + "x" * 150,
            "x" * 297,
        },
        "placeholder": {
            "x" * 7 + "".join(rng.choices("abc", k=k)) for k in [5, 6, 7, 7] * 200
        },
        "single": {"ab"},
    }
    texts = [(block, text) for block in blocks for text in blocks[block]]
    actual = rows(
        find_similar_texts(make_dataframe(spark, "block string, text string", *texts))
    )
    expected = [
        (block, a, b, distance)
        for block in blocks
        for a, b in combinations(sorted(blocks[block]), 2)
        if abs(len(a) - len(b)) <= 2 and (distance := edit_distance(a, b)) <= 2
    ]
    assert sorted((block, *sorted(pair), n) for block, *pair, n in actual) == sorted(
        expected
    )


def test_large_block_with_common_prefix_avoids_all_pairs_comparison(spark):
    rng = Random(0)
    placeholders = {
        f"unidentified patient {rng.getrandbits(64):016x}" for _ in range(2_000)
    }
    typo_pairs = {
        (f"x{text[:-3]}{text[-2:]}", text)
        for text in rng.sample(sorted(placeholders), 50)
    }
    names = (
        ("1900-01-01", text) for text in placeholders | {typo for typo, _ in typo_pairs}
    )
    texts = make_dataframe(spark, "block string, text string", *names)
    assert rows(find_similar_texts(texts), "text", "other") == sorted(typo_pairs)
    assert generate_candidate_pairs(texts).count() < len(placeholders)


def test_duplicate_candidates_are_paired_once_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(identity, "TILE_RECORDS", 3)
    names = {f"{n:02d}": "Ana" if n < 10 else "Anna" for n in range(17)}
    shared = {"family_name": "Berg", "birth_date": "1900-01-01"}
    records = (
        {"resource_id": key, "given_name": name, **shared}
        for key, name in names.items()
    )
    candidates = identity.find_duplicate_candidates(
        make_input_table(spark, "patients", *records)
    )
    expected = [
        (a, b, edit_distance(names[a], names[b])) for a, b in combinations(names, 2)
    ]
    assert rows(candidates, "patient_id", "other_id", "distance") == expected


def generate_population(rng: Random, size: int) -> tuple[list[dict], dict[str, int]]:
    """Return synthetic patient records and a ground-truth map from resource ID to person ID.

    One in five people gets a duplicate record, usually with perturbed fields.
    """

    def generate_name() -> str:
        return "".join(
            rng.choice("bdgklmnrstv") + rng.choice("aeiou") for _ in range(4)
        )

    def sample_name(names: list[str]) -> str:
        return rng.choices(names, [1 / rank for rank in range(5, len(names) + 5)])[0]

    given_names = [generate_name() for _ in range(300)]
    family_names = [generate_name() for _ in range(900)]
    perturbations = [
        lambda person: {},
        lambda person: {
            "given_name": f" {person['given_name'].upper()}",
            "gender": None,
        },
        lambda person: {"family_name": person["family_name"][1:]},
        lambda person: {
            name: person[name] + "h" for name in ("given_name", "family_name")
        },
        lambda person: {"family_name": sample_name(family_names)},
        lambda person: {"birth_date": person["birth_date"][:7]},
    ]
    records, ground_truth = [], {}
    for person_id in range(size):
        birth_date = f"{rng.randint(1930, 2020)}-{rng.randint(1, 12):02d}-{rng.randint(1, 28):02d}"
        person = {
            "given_name": sample_name(given_names),
            "family_name": sample_name(family_names),
            "gender": rng.choice(["male", "female"]),
            "birth_date": "1900-01-01" if person_id % 10 == 1 else birth_date,
        }
        for variant in [person] + [person | rng.choice(perturbations)(person)] * (
            person_id % 5 == 0
        ):
            records.append(variant | {"resource_id": f"{rng.getrandbits(48):x}"})
            ground_truth[records[-1]["resource_id"]] = person_id
    return records, ground_truth


def test_unsupervised_linkage_has_high_precision_and_recall(spark):
    records, ground_truth = generate_population(Random(0), 3_000)
    linked = linkage.link_patients(make_input_table(spark, "patients", *records))
    predicted = within_group_pairs(dict(rows(linked, "patient_id", "person_id")))
    expected = within_group_pairs(ground_truth)
    assert len(predicted & expected) / len(predicted) > 0.95
    assert len(predicted & expected) / len(expected) > 0.95


def test_shared_name_causes_no_false_or_missed_links(spark):
    cases = {
        "0 old": ("Quirina", "Zybell", "1933-11-27"),
        "1 fifty years later": ("Quirina", "Zybell", "1983-11-27"),
        "2 young": ("Quirina", "Zybell", "2004-05-31"),
        "3 a day off": ("Quirina", "Zybell", "2004-06-01"),
        "4 undated": ("Quirina", "Zybell", None),
        "5 former name": ("Xanthe", "Other", "1971-02-03"),
        "6 exact": ("Xanthe", "Wyzykowska", "1971-02-03"),
        "7 misspelt and turned": ("Xanthe", "Wyzykowsak", "1971-03-02"),
    }
    records, _ = generate_population(Random(0), 3_000)
    # The population must contain birth date typos. Otherwise the model correctly learns that
    # a similar date is not evidence of a match.
    records += [
        record
        | {"resource_id": f"slip {n}", "birth_date": f"{record['birth_date'][:8]}28"}
        for n, record in enumerate(records[:200])
    ]
    columns = "given_name", "family_name", "birth_date"
    records += [
        {"resource_id": key, **dict(zip(columns, values))}
        for key, values in cases.items()
    ]
    linked = linkage.link_patients(make_input_table(spark, "patients", *records))
    person_by_patient = dict(rows(linked, "patient_id", "person_id"))
    actual = {key[0]: person_by_patient[key][0] for key in cases if key != "4 undated"}
    assert actual == {
        "0": "0",
        "1": "1",
        "2": "2",
        "3": "2",
        "5": "5",
        "6": "5",
        "7": "5",
    }


def test_linkage_returns_one_consistent_row_per_edge_case_record(spark, odd_dir):
    linked = rows(probabilistic_patient_linkage(spark, odd_dir))
    assert [row[:1] for row in linked] == sql_rows(
        "SELECT resource_id FROM patients", odd_dir
    )
    person_by_patient = {patient: person for patient, person, *_ in linked}
    for patient, person, matched, _, probability in linked:
        assert person <= patient and person_by_patient[person] == person
        if matched is None:
            assert person == patient and probability is None
        else:
            assert (
                matched != patient
                and person_by_patient[matched] == person
                and 0.5 <= probability <= 1
            )


def test_linkage_without_patients(spark, empty_dir):
    assert rows(probabilistic_patient_linkage(spark, empty_dir)) == []
