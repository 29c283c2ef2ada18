"""Copies of a vector share its links (vectors made up here)."""

import numpy as np
import pytest

from touchline.llm import lattice


@pytest.mark.parametrize("block", [4096, 3])
def test_copies_count_as_links_of_their_own(spark, monkeypatch, block):
    monkeypatch.setattr(lattice, "BLOCK", block)
    monkeypatch.setattr(lattice, "ROWS_PER_TASK", 8)
    random = np.random.default_rng(7)
    base = random.standard_normal(16)
    kinds = [base, base + 0.02 * random.standard_normal(16), base + 0.02 * random.standard_normal(16), random.standard_normal(16)]
    vectors = np.array([kinds[i % 4] for i in range(40)] + [random.standard_normal(16) for _ in range(5)])
    label = np.arange(45) % 3 // 2
    rows = [(100 - i, vector.tolist(), int(of)) for i, (vector, of) in enumerate(zip(vectors, label))]
    found = lattice.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"))
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = (units @ units.T >= 0.98) & (label[:, None] == label)
    # These groups are so tight that all their members are linked.
    expected = {100 - i: (int(row.sum()) - 1, int(100 - np.flatnonzero(row).max())) for i, row in enumerate(linked)}
    assert {row.vec_id: (row.n_links, row.component_id) for row in found.collect()} == expected
