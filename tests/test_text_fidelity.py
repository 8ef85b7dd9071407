"""Texts and ranges that are easily altered on the way."""

import pytest
from pyspark.sql import functions as F


def test_cells_keep_edge_spaces_and_empty_text(spark, tmp_path):
    from clickscope.sources.cells import read_cells, write_cells

    cells = spark.createDataFrame(
        [("k", "infos", "url", v) for v in (" a ", "", 'say "x"', "tab\there", "\\")],
        "row_key string, family string, qualifier string, value string")
    write_cells(cells, str(tmp_path / "cells"))
    assert sorted(r.value for r in read_cells(spark, str(tmp_path / "cells")).collect()) == sorted(
        r.value for r in cells.collect())


def test_ignore_case_looks_at_each_character(spark):
    from clickscope.functions.terms import contains_any

    df = spark.createDataFrame([("ΑΣΑ",), ("αςα",)], "q string")
    assert [r.q for r in df.where(contains_any(F.col("q"), ["ΑΣ"], ignore_case=True)).collect()] == ["ΑΣΑ"]


def test_combined_search_knows_ranks_and_rejects_other_names(spark, sf0001):
    from clickscope.plans import lookups

    ranks = lookups.combined_search(spark, sf0001, rank=(1, 3)).agg(F.min("result_rank"), F.max("result_rank")).first()
    assert tuple(ranks) == (1, 3)
    with pytest.raises(TypeError):
        lookups.combined_search(spark, sf0001, colour="red")


def test_position_model_finds_planted_factors(spark):
    # Made-up clicks: 1,200 / rank on each of three sites, at ranks 1, 2, 3 and 150.
    from clickscope.operators.models import position_bias_model

    rows = [("q", f"s{s}.com/x", r) for s in range(3) for r in (1, 2, 3, 150) for _ in range(1200 // r)]
    model = position_bias_model(spark.createDataFrame(rows, "query string, url string, result_rank int"))
    found = {r.result_rank: r.propensity for r in model.select("result_rank", "propensity").distinct().collect()}
    assert found == pytest.approx({1: 1.0, 2: 1 / 2, 3: 1 / 3, 150: 1 / 150}, rel=1e-3)


def test_site_quality_solves_its_equations(spark):
    from clickscope.operators.models import site_rank_quality

    # Made-up results: good.com is clicked whenever shown, others by rank alone; rank 150 is shown but never clicked.
    rows = [(f"s{i % 7}.com", 1 + i % 5, i % (2 + i % 5) == 0) for i in range(600)]
    rows += [("good.com", 1 + i % 5, True) for i in range(50)] + [("deep.com", 150, False)] * 3
    shown = spark.createDataFrame(rows, "url string, result_rank int, clicked boolean")
    found = site_rank_quality(shown, ["com"]).collect()
    assert len(found) == len({r[:2] for r in rows})
    sites = {r.site: r.attractiveness for r in found}
    assert sum(sites.values()) / len(sites) == pytest.approx(1, rel=1e-6)
    for site, a in sites.items():
        own = [r for r in found if r.site == site]
        assert a == pytest.approx((sum(r.clicks for r in own) + 1) / (1 + sum(r.expected_clicks for r in own)), rel=1e-6)
    for rank in {r.result_rank for r in found}:
        at = [r for r in found if r.result_rank == rank]
        assert sum(r.clicks for r in at) == pytest.approx(sum(r.expected_clicks * r.attractiveness for r in at), rel=1e-6)
    assert {r.site for r in found if r.flagged} == {max(sites, key=sites.get)}
    assert site_rank_quality(shown.limit(0)).count() == 0
