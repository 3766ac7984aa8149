import random
from collections import Counter, defaultdict

import pytest

from tallywatch.operators import countries
from tallywatch.queries import matching
from tallywatch.reports import copies, renames
from tallywatch.schemas import COUNTRY_ALIASES, DAILY_GRID, DAILY_SNAPSHOT
from tallywatch.sources.aliases import aliases_from_spellings, build_iso_aliases
from tallywatch.sources.scratch import materialize
from tallywatch.sources.tables import read_table
from tests.helpers import (
    TODAY,
    utc_timestamp,
    to_multiset,
    make_daily_poll,
    make_df,
    recorded_shuffles,
    rows,
)


def make_names_df(names):
    return make_df("rec_territory string", [(name,) for name in names] * 2)


def make_snapshot_df(values_by_sheet):
    facts = [
        (sheet_id, value)
        for sheet_id, values in values_by_sheet.items()
        for value in values
    ]
    return make_df(
        DAILY_SNAPSHOT,
        [(sheet_id, utc_timestamp("12:00"), TODAY, "Avia", n) for sheet_id, n in facts],
    )


def edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_costs, costs = costs, [i]
        for j, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[j] + (char_a != char_b),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def assert_finds_similar_sheets(matches_df, snapshot_df):
    entries_by_sheet = defaultdict(set)
    for sheet_id, _, *entry in rows(snapshot_df.where("rec_value > 0")):
        entries_by_sheet[sheet_id].add(tuple(entry))

    def jaccard_similarity(a, b):
        return len(entries_by_sheet[a] & entries_by_sheet[b]) / len(
            entries_by_sheet[a] | entries_by_sheet[b]
        )

    matches_df = rows(matches_df)
    for sheet_id, other_id, similarity in matches_df:
        assert sheet_id != other_id
        assert (
            similarity == pytest.approx(jaccard_similarity(sheet_id, other_id))
            and similarity >= 0.5
        )
    expected_ids = {
        a
        for a in entries_by_sheet
        if any(jaccard_similarity(a, b) >= 0.6 for b in entries_by_sheet if b != a)
    }
    assert expected_ids and expected_ids <= {row[0] for row in matches_df}
    assert len(matches_df) == len({row[0] for row in matches_df})


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_nearest_aliases_match_brute_force_search(max_distance):
    rng = random.Random(max_distance)

    def generate_words(n):
        return {
            "".join(rng.choices("abé東\U00020000", k=rng.randint(1, 9)))
            for _ in range(n)
        }

    alias_keys = generate_words(60)
    names = generate_words(500)
    expected = []
    for name in names - alias_keys:
        distance, alias = min(
            (edit_distance(name, alias), alias) for alias in alias_keys
        )
        expected.append(
            (name, alias, distance) if distance <= max_distance else (name, None, None)
        )
    aliases_df = make_df(COUNTRY_ALIASES, [(key, "AV", "Avia") for key in alias_keys])
    matches_df = countries.find_nearest_aliases(
        make_names_df([*names, "1 2"]), aliases_df, max_distance
    )
    assert to_multiset(matches_df, "rec_territory", "name_key", "distance") == Counter(
        expected
    )


def test_finds_countries_inside_longer_names():
    spellings = [
        ("AV", "Avia", "Avia"),
        ("AV", "Avia", "Republic of Avia"),
        ("AV", "Avia", "アビア"),
        ("NA", "North Avia", "North Avia"),
        ("BL", "Bréland", "Bréland"),
        ("BL", "Bréland", "The Isles"),
        ("NA", "North Avia", "the isles"),
    ]
    aliases_df = aliases_from_spellings(
        make_df("iso2 string, country_name string, spelling string", spellings)
    )
    expected = {
        "AVIA*": ("exact", "AV"),
        "Avia (mainland)": ("contained", "AV"),
        "Avia, Republic of Avia": ("contained", "AV"),
        "note " * 300 + "Avia": ("contained", "AV"),
        "南アビア州": ("contained", "AV"),
        "Upper North-Avia County": ("contained", "NA"),
        "Bre\u0301land": ("contained", "BL"),
        "Avia and North Avia": ("ambiguous", None),
        "Moravia": ("none", None),
        "The Isles": ("none", None),
        "1 2 3": ("none", None),
    }
    matches_df = countries.find_countries_in_names(make_names_df(expected), aliases_df)
    assert to_multiset(matches_df, "rec_territory", "match", "iso2") == {
        (k, *v): 1 for k, v in expected.items()
    }


def test_built_in_aliases(spark):
    expected = {
        "Germany": "🇩🇪",
        "Deutschland": "🇩🇪",
        "Hong Kong": "🇭🇰",
        "U.S.A.": "🇺🇸",
        "Cote d'Ivoire": "🇨🇮",
        "Saint Kitts and Nevis": "🇰🇳",
        "Mordor": "",
    }
    matches_df = countries.with_country(
        make_names_df(expected), build_iso_aliases(spark, ["en", "de"])
    )
    assert to_multiset(matches_df, "rec_territory", "flag") == dict.fromkeys(
        expected.items(), 2
    )


def test_pattern_matches_are_superset_of_exact_matches(spark, medium_dir):
    exact_matches, pattern_matches = (
        set(rows(query(spark, medium_dir).where("flag != ''"), "rec_territory", "flag"))
        for query in (matching.country_lookup, matching.match_country_patterns)
    )
    assert exact_matches < pattern_matches


def test_rename_groups_are_transitive_and_ignore_moves_and_insertions():
    names_by_poll = ["AXY", "BYX", "", "CYX", "NCYX"]
    grid_rows = [
        row
        for hour, names in enumerate(names_by_poll)
        for row in make_daily_poll(
            utc_timestamp(f"0{hour}:00"), ["no date"], *[[name] for name in names]
        )
    ]
    groups_df = renames.group_renamed_territories(make_df(DAILY_GRID, grid_rows * 2))
    assert sorted(rows(groups_df, "rec_territory", "current_name", "n_names")) == [
        *[(name, "C", 3) for name in "ABC"],
        *[(name, name, 1) for name in "NXY"],
    ]


def test_mirror_clusters_are_transitive_and_ignore_high_frequency_values():
    overlapping_sheets = {
        sheet_id: range(10 * sheet_id, 10 * sheet_id + 20) for sheet_id in (1, 2, 3, 4)
    }
    oversized_sheet = {5: range(50, 71)}
    identical_sheets = {sheet_id: range(500, 520) for sheet_id in range(100, 121)}
    snapshot_df = make_snapshot_df(
        overlapping_sheets | oversized_sheet | identical_sheets | {6: [0, None]}
    )
    assert sorted(
        rows(copies.cluster_mirrors(snapshot_df, copies.find_mirror_pairs(snapshot_df)))
    ) == [
        *[
            (sheet_id, 1, 4, n_links)
            for sheet_id, n_links in zip(overlapping_sheets, [1, 2, 2, 1])
        ],
        *[(sheet_id, sheet_id, 1, 0) for sheet_id in [5, 6, *identical_sheets]],
    ]


def test_finds_near_duplicates_among_many_identical_sheets():
    identical_sheets = {sheet_id: range(1, 41) for sheet_id in range(300)}
    # Each pair has a Jaccard similarity of exactly 0.6 and shares a quarter of its entries with the identical sheets.
    pairs = {
        1_000
        + 2 * n
        + side: [*range(1, 11), *range(100 * n + 10 * side, 100 * n + 10 * side + 30)]
        for n in range(1, 101)
        for side in (0, 1)
    }
    snapshot_df = make_snapshot_df(identical_sheets | pairs | {5_000: [0, None, -1]})
    assert_finds_similar_sheets(copies.find_near_duplicates(snapshot_df), snapshot_df)


@pytest.mark.parametrize("n_sheets", [4_000, 12_000])
def test_finds_near_duplicates_sharing_only_entries_common_to_all_sheets(n_sheets):
    """All sheets share 18 entries. Twenty add 6 unique entries each (Jaccard 0.6); the rest add 15."""
    similar_ids = set(range(7, n_sheets, n_sheets // 20))
    unique_values = {
        n: range(100 * n + 20, 100 * n + (26 if n in similar_ids else 35))
        for n in range(n_sheets)
    }
    snapshot_df = make_snapshot_df(
        {
            sheet_id: [*range(1, 19), *values]
            for sheet_id, values in unique_values.items()
        }
    )
    matches_df = copies.find_near_duplicates(materialize(snapshot_df).repartition(8))
    assert to_multiset(matches_df, "sheet_id", "similarity") == Counter(
        (sheet_id, 0.6) for sheet_id in similar_ids
    )


def test_random_overlap_does_not_cause_quadratic_shuffle():
    def count_shuffled_rows(n_sheets):
        rng = random.Random(n_sheets)
        values = {
            sheet_id: rng.sample(range(1, 1_500), 40) for sheet_id in range(n_sheets)
        }
        snapshot_df = make_snapshot_df(
            values | {-1: [*values[0][:30], *range(2_000, 2_010)]}
        )
        with recorded_shuffles() as shuffles:
            matches_df = materialize(
                copies.find_near_duplicates(materialize(snapshot_df))
            )
        assert sorted(rows(matches_df)) == [(-1, 0, 0.6), (0, -1, 0.6)]
        return sum(shuffle.n_rows for shuffle in shuffles)

    assert count_shuffled_rows(1_200) < 4.5 * count_shuffled_rows(300)


def test_finds_similar_sheets_in_realistic_tables(spark, medium_dir):
    snapshot_df = read_table(spark, medium_dir, DAILY_SNAPSHOT)
    assert_finds_similar_sheets(matching.similar_sheets(spark, medium_dir), snapshot_df)
