"""Links between nodes are made small before they are followed."""

from dialkit.operators.components import connected_components, shared_keys


def test_only_shared_keys_are_followed(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (1, "b"), (2, "b"), (3, "b"), (4, "alone"), (5, None), (6, None), (3, "c"), (7, "c")]
    links = spark.createDataFrame(rows, "node bigint, key string")
    assert sorted(tuple(r) for r in shared_keys(links).collect()) == [(1, 1), (2, 1), (3, 1), (3, 3), (7, 3)]
    found = connected_components(spark.range(1, 9).toDF("node"), links)
    assert dict(found.collect()) == {1: 1, 2: 1, 3: 1, 7: 1, 4: 4, 5: 5, 6: 6, 8: 8}
