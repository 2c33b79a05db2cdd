"""Tests comparing fuzzy geocoding with a brute-force reference implementation."""

import re

import pytest

from chalkline.plans.schools.geocoding import address_fuzzy_geocode
from tests.support.compare import assert_same_rows
from tests.support.tables import read_input_rows


def normalize_address(address: str) -> str:
    return re.sub(r"\s+", " ", address.lower(), flags=re.ASCII).strip(" ")


def extract_postal_code(address: str) -> str | None:
    return address.rpartition(",")[2].strip(" ") if "," in address else None


def edit_distance(a: str, b: str) -> int:
    costs = list(range(len(b) + 1))
    for char_a in a:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, char_b in enumerate(b):
            costs.append(
                min(
                    prev_costs[i] + (char_a != char_b),
                    prev_costs[i + 1] + 1,
                    costs[i] + 1,
                )
            )
    return costs[-1]


@pytest.mark.parametrize("tables", ["sample", "odd"])
def test_fuzzy_geocode_selects_best_match_within_postal_code(spark, data_dirs, tables):
    places = [
        place | {"address": normalize_address(place["address"])}
        for place in read_input_rows(data_dirs[tables], "gazetteer")
        if None not in (place["latitude"], place["longitude"])
    ]
    places.sort(
        key=lambda place: (
            place["importance"] is None,
            -(place["importance"] or 0),
            place["place_id"],
        )
    )
    addresses = {
        normalize_address(row["address"] or "")
        for row in read_input_rows(data_dirs[tables], "raw_school_info")
    }

    expected = []
    for address in addresses - {place["address"] for place in places} - {""}:
        places_in_postal_code = [
            place
            for place in places
            if extract_postal_code(place["address"])
            == extract_postal_code(address)
            is not None
        ]
        scored_places = [
            place | {"edit_distance": edit_distance(address, place["address"])}
            for place in places_in_postal_code
        ]
        candidates = [place for place in scored_places if place["edit_distance"] <= 2]
        best_match = min(
            candidates, key=lambda place: place["edit_distance"], default={}
        )
        match_fields = {
            column: best_match.get(column)
            for column in ("place_id", "edit_distance", "latitude", "longitude")
        }
        expected.append({"normalized_address": address} | match_fields)

    assert any(row["place_id"] for row in expected)
    assert_same_rows(address_fuzzy_geocode(spark, data_dirs[tables]), expected)
