"""Free-text geocoding against scoring every pair of names. The place names are made up for the tests."""

import random
import unicodedata

import pytest

from landlattice.operators.geocoding import geocode
from landlattice.plans import scenes
from landlattice.sources.datasets import read_dataset
from tests import brute
from tests.compare import assert_same_rows, collect_rows
from tests.samples import make_df, write_datasets


def trigrams(name):
    decomposed = unicodedata.normalize("NFKD", (name or "").partition(",")[0])
    normalized = "".join(
        char for char in decomposed if unicodedata.category(char)[0] != "M"
    ).lower()
    words = "".join(
        char if char.isalpha() or char.isdecimal() else " " for char in normalized
    ).split()
    return {f"  {word} "[i : i + 3] for word in words for i in range(len(word) + 1)}


def find_best_matches(queries, data_dir, min_score=0.5):
    entries = [
        (trigrams(entry["place_name"]), entry)
        for entry in brute.load_place_boxes(data_dir)
    ]
    entries.sort(
        key=lambda pair: (
            pair[1]["importance"] is None,
            -(pair[1]["importance"] or 0),
            pair[1]["place_id"],
        )
    )
    for query_trigrams in map(trigrams, queries):
        scored = (
            (
                len(query_trigrams & entry_trigrams)
                / max(len(query_trigrams | entry_trigrams), 1),
                entry,
            )
            for entry_trigrams, entry in entries
        )
        score, entry = max(scored, key=lambda pair: pair[0])
        yield (
            (entry["place_id"], entry["place_name"], score, *entry["box"])
            if score >= min_score
            else (None,) * 7
        )


def write_gazetteer(folder, names):
    entries = [
        {
            "place_id": i,
            "place_name": name,
            "importance": (None, 0.5, 0.7)[i % 3],
            "boundingbox": ["0", "1", "2", str(i + 2)],
        }
        for i, name in enumerate(names)
    ]
    return write_datasets(
        folder,
        gazetteer=[
            *entries,
            {"place_id": -1, "place_name": names[0], "importance": 1.0},
        ],
    )


def test_geocode_free_text_matches_brute_force(spark, data_dir):
    cities = [
        (city["ucl_code11"], city["ucl_name11"])
        for city in brute.table(data_dir, "cities")
    ]
    matches = find_best_matches([name for _, name in cities], data_dir)
    assert_same_rows(
        scenes.geocode_free_text(spark, data_dir),
        [city + best_match for city, best_match in zip(cities, matches)],
        0,
    )


def test_geocode_handles_name_variants(spark, tmp_path):
    input_dir = write_gazetteer(
        tmp_path,
        ["Côte Saint-Émile", "Box Hill North", "Box Hill", "𠀀𠀁 Ⅳ", "?!", None],
    )
    expected_by_query = {
        "COTE saint émile": (0, 1),
        "Hill, Box": (2, 5 / 9),
        " hill  BOX, Victoria, Australia": (2, 1),
        "Ｂｏｘ Hil": (2, 0.7),
        "𠀀𠀁 iv": (3, 1),
        "Box " * 9000 + "Hill North": (1, 1),
        **dict.fromkeys(["Elsewhere", "?!", ", Box Hill", "", None], (None, None)),
    }
    queries_df = make_df(
        spark,
        [(query, 1, 2) for query in expected_by_query] * 2,
        "name string, score int, trigrams int",
    )
    result_df = geocode(queries_df, "name", read_dataset(spark, input_dir, "gazetteer"))
    assert {
        row.name: (row.place_id, row.score) for row in result_df.collect()
    } == expected_by_query and result_df.count() == queries_df.count()
    assert collect_rows(
        scenes.geocode_free_text(spark, input_dir, search="box hil").select(
            "place_name"
        )
    ) == [("Box Hill",)]


@pytest.mark.parametrize("min_score", [0.2, 0.5, 0.75, 1])
def test_trigram_index_finds_all_best_matches(spark, tmp_path, min_score):
    rng = random.Random(0)
    syllables = "ba bal wo won ga gar ri rin ta tam".split()

    def generate_names(count):
        return [
            " ".join(
                "".join(rng.choices(syllables, k=rng.randint(1, 4)))
                for _ in range(rng.randint(1, 2))
            )
            for _ in range(count)
        ]

    input_dir = write_gazetteer(tmp_path, generate_names(600))
    queries = generate_names(400)
    result_df = geocode(
        make_df(spark, zip(queries), "text string"),
        "text",
        read_dataset(spark, input_dir, "gazetteer"),
        min_score,
    )
    expected = [
        (query, *best_match)
        for query, best_match in zip(
            queries, find_best_matches(queries, input_dir, min_score)
        )
    ]
    assert_same_rows(result_df, expected, 0)
