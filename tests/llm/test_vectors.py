"""Which leaves of a vector index a query visits."""

import numpy as np
import pyarrow as pa

from molspark.llm import vector_search


def test_visits_go_out_in_small_batches():
    random = np.random.default_rng(3)
    tree = vector_search.ClusterTree(random.normal(size=(600, 4)), 2)
    sizes = dict.fromkeys(range(tree.leaves), vector_search.BLOCK + 1)
    queries = pa.RecordBatch.from_arrays([pa.array(range(100)), pa.array(list(random.normal(size=(100, 4))))], ["id", "vector"])
    batches = list(vector_search.leaves_to_visit(iter([queries]), tree, sizes, tree.leaves, 5))
    assert max(batch.num_rows for batch in batches) <= vector_search.VISITS + 1
    found = {row for batch in batches for row in zip(*(batch.column(name).to_pylist() for name in ("id", "leaf", "block")), strict=True)}
    assert found == {(i, leaf, block) for i in range(100) for leaf in range(tree.leaves) for block in (0, 1)}
