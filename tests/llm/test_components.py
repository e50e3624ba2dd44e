"""Connected components of links between ids of any size."""

from tripscope.llm.components import connected_components


def test_ids_near_the_ends_of_their_type(spark):
    top = 2**63 - 1
    links = [(top, top - 1), (top - 2, top - 1), (-top, -top + 5), (-top, None), (None, top), (7, 7), (top, top - 2)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {tuple(r) for r in found} == {(top, top - 2), (top - 1, top - 2), (top - 2, top - 2), (-top, -top), (-top + 5, -top)}
