"""Vectors of unlike lengths can share a label (vectors made up here)."""

from touchline.llm.lattice import near_duplicate_vectors


def test_only_vectors_of_one_length_are_linked(spark):
    rows = [
        (1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 1), (4, [1.0, 0.001, 0.0], 1),
        (5, [1.0, 0.0], 2), (6, [], 1), (7, None, 1), (8, [1.0, None], 1),
    ]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    assert {row.vec_id: (row.n_links, row.component_id) for row in found.collect()} == {
        1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7), 8: (0, 8),
    }
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<double>, label int")).collect() == []
