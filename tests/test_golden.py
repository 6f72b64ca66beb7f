"""The named reports and the bundle on the hand-checked twelve-row fixture."""

from __future__ import annotations

import pytest

from tests import golden as G
from tollboard.operators import clean_records, resolve_years
from tollboard.plans import reports as R
from tollboard.plans.bundle import REPORT_NAMES, report_bundle


@pytest.fixture(scope="module")
def raw(spark):
    return G.golden_raw(spark)


@pytest.fixture(scope="module")
def clean(raw):
    return clean_records(raw).cache()


@pytest.fixture(scope="module")
def bundle(raw):
    return report_bundle(raw, G.START, G.END).toPandas()


def test_cleaning_keeps_records_two_to_nine(clean):
    rows = {r.record_id: r for r in clean.collect()}
    assert sorted(rows) == [2, 3, 4, 5, 6, 7, 8, 9]
    assert rows[4].road_user == "Other" and rows[7].road_user == "Other"
    assert {k for k, r in rows.items() if r.involvement == "yes"} == {3, 6, 7}
    assert (rows[8].hour, rows[8].minutes) == (25, 61)
    assert (rows[3].hour, rows[3].minutes) == (7, 30)


def test_default_years_come_from_raw_rows(raw):
    assert resolve_years(raw) == (2006, 2023)


@pytest.mark.parametrize("name", sorted(G.POOLED))
def test_pooled_reports(clean, name):
    key = {"fatalities_by_year": "year"}.get(name, name.removeprefix("fatalities_by_"))
    rows = getattr(R, name)(clean).orderBy("ordinal").collect()
    got = [(r[key], r["n"], r["pct"]) if "pct" in r.asDict() else (r[key], r["n"]) for r in rows]
    assert got == G.POOLED[name]
    assert [r["ordinal"] for r in rows] == list(range(1, len(rows) + 1))


@pytest.mark.parametrize("name", sorted(G.HISTOGRAMS))
def test_pooled_histograms(clean, name):
    rows = getattr(R, name)(clean).orderBy("ordinal").collect()
    bins, filled = G.HISTOGRAMS[name]
    assert len(rows) == bins
    assert [r.bin_start for r in rows] == list(range(0, 5 * bins, 5))
    assert all(r.bin_end == r.bin_start + 5 for r in rows)
    assert {r.bin_start: r.n for r in rows if r.n} == filled


@pytest.mark.parametrize("name", sorted(G.COMPARED))
def test_compare_reports(clean, name):
    key = name.removeprefix("fatalities_by_").removesuffix("_compare")
    rows = getattr(R, name)(clean, G.START, G.END).orderBy("ordinal").collect()
    got = [
        (r["year"], r[key], r["n"], r["pct"]) if "pct" in r.asDict() else (r["year"], r[key], r["n"]) for r in rows
    ]
    assert got == G.COMPARED[name]


def test_age_compare_has_own_edges_per_year(clean):
    rows = R.fatalities_by_age_compare(clean, G.START, G.END).orderBy("ordinal").collect()
    assert len(rows) == 11
    for year, (bins, filled) in G.AGE_COMPARE.items():
        mine = [r for r in rows if r.year == year]
        assert len(mine) == bins
        assert {r.bin_start: r.n for r in mine if r.n} == filled


def test_reversed_and_equal_years(clean):
    fwd = R.fatalities_by_state_compare(clean, 2015, 2022).collect()
    rev = R.fatalities_by_state_compare(clean, 2022, 2015).collect()
    assert sorted(fwd) == sorted(rev)
    same = R.fatalities_by_gender_compare(clean, 2015, 2015).collect()
    assert {r.year for r in same} == {2015} and sum(r.n for r in same) == 4


def test_bundle_holds_every_report_once(bundle):
    assert set(bundle.report) == set(REPORT_NAMES)
    assert not bundle.duplicated(["report", "year", "label"]).any()
    assert bundle[bundle.report == "fatalities_by_age"].shape[0] == 22
    assert bundle[bundle.report == "fatalities_by_age_compare"].shape[0] == 11


def test_bundle_rows_equal_the_reports(bundle):
    state = bundle[bundle.report == "fatalities_by_state"].sort_values("ordinal")
    assert list(zip(state.label, state.n)) == [("Qld", 1), ("Vic", 3), ("NSW", 4)]
    assert state.year.isna().all() and state.pct.isna().all()
    gender = bundle[bundle.report == "fatalities_by_gender_compare"].sort_values("ordinal")
    assert list(zip(gender.year, gender.label, gender.pct)) == [
        (2015, "Female", 25.0), (2015, "Male", 75.0), (2022, "Female", 33.3), (2022, "Male", 33.3),
        (2022, "Unspecified", 33.3),
    ]
    years = bundle[bundle.report == "fatalities_by_year"].sort_values("ordinal")
    assert list(zip(years.label, years.n)) == [("2015", 4), ("2018", 1), ("2022", 3)]


def test_appending_the_fixture_to_itself_doubles_counts(raw):
    once = report_bundle(raw, G.START, G.END).toPandas().set_index(["report", "year", "label"]).sort_index()
    twice = report_bundle(raw.unionByName(raw), G.START, G.END).toPandas()
    twice = twice.set_index(["report", "year", "label"]).sort_index()
    assert (twice.n == 2 * once.n).all()
    assert (twice.ordinal == once.ordinal).all()
    assert twice.pct.fillna(-1).equals(once.pct.fillna(-1))
