"""Connected components of links."""

from kindred.operators.components import components


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(50, i) for i in range(51, 90)] + [(7, 7), (95, 90)]
    found = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(2, 41), 1), **dict.fromkeys(range(51, 90), 50), 95: 90}


def test_no_links_have_no_components(spark):
    assert components(spark.createDataFrame([(3, 3)], "a long, b long")).count() == 0
