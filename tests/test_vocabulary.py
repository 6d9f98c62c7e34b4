"""Vocabulary and overlap queries against plain Python over the same descriptors."""

import hashlib
import math
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from molspark.plans import vocabulary
from molspark.plans.molecules import current_molecules


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def paths(spark, folder):
    return {row.mol_id: row.DFS8 for row in vocabulary.current_dfs8(spark, folder).collect()}


def test_weights_fall_with_the_number_of_molecules(spark, folder, paths):
    molecules = Counter(feature for own in paths.values() for feature in own)
    want = {(id, feature): count * math.log(len(paths) / molecules[feature]) for id, own in paths.items() for feature, count in own.items()}
    got = {(row.mol_id, row.feature): row.weight for row in vocabulary.tfidf_weights(spark, folder).collect()}
    assert got == pytest.approx(want)


def test_frequent_pairs(spark, folder, paths):
    share = 0.5
    least = max(2, math.ceil(share * len(paths)))
    molecules = Counter(feature for own in paths.values() for feature in own)
    frequent = {feature for feature, n in molecules.items() if n >= least}
    pairs = Counter(pair for own in paths.values() for pair in combinations(sorted(frequent & own.keys()), 2))
    want = {pair: (n, n * len(paths) / (molecules[pair[0]] * molecules[pair[1]])) for pair, n in pairs.items() if n >= least}
    got = {(row.feature_a, row.feature_b): (row.support, row.lift) for row in vocabulary.feature_cooccurrence(spark, folder, share).collect()}
    assert got.keys() == want.keys() and all(got[pair] == pytest.approx(want[pair]) for pair in want)


def test_pairs_are_counted_in_matrices_of_any_height(monkeypatch):
    lists = [["a", "x", "b"], ["b"], [], ["c", "b", "a"], ["c"], ["a", "b"]]
    batches = [pa.RecordBatch.from_arrays([pa.array(lists[at : at + 4], pa.list_(pa.string()))], ["keys"]) for at in (0, 4)]
    for cells in (1, 6, 1000):
        monkeypatch.setattr(vocabulary, "CELLS", cells)
        found = [row for batch in vocabulary.pair_supports(["a", "b", "c"])(iter(batches)) for row in batch.to_pylist()]
        assert [tuple(row.values()) for row in found] == [(0, 1, 3), (0, 2, 1), (1, 2, 1)]
    assert list(vocabulary.pair_supports([])(iter(batches))) == []


def test_estimates_of_vocabularies(spark, folder, paths):
    estimates = vocabulary.approx_distinct_features(spark, folder)
    # Spark shortens lists of more than 25 columns in this text.
    assert "more fields" not in estimates._jdf.queryExecution().executedPlan().toString()
    found = {row.descriptor: row.distinct_estimate for row in estimates.collect()}
    assert found.keys() == {"ECFC4", "DFS8", "ECFC6", "CATS2D"}
    assert found["DFS8"] == pytest.approx(len({feature for own in paths.values() for feature in own}), rel=0.02)


def test_a_sample_has_the_descriptors_of_its_molecules(spark, folder, paths):
    drawn = {row.mol_id: row.DFS8 for row in vocabulary.sample_molecules(spark, folder, 0.5).collect()}
    assert 0.3 * len(paths) < len(drawn) < 0.7 * len(paths) and all(paths[id] == own for id, own in drawn.items())


def test_bins_add_up_the_counts_of_their_keys(spark):
    counts = {f"C-{i}": float(i + 1) for i in range(40)}
    expected = {}
    for key, count in counts.items():
        place = int(hashlib.md5(key.encode()).hexdigest()[:16], 16) % 8
        expected[place] = expected.get(place, 0) + count
    df = spark.createDataFrame([(counts,), ({},)], "counts map<string,double>")
    full, empty = (row[0] for row in df.select(F.expr(vocabulary.fold_expr("counts", 8))).collect())
    assert [(x.bin, x.value) for x in full] == sorted(expected.items()) and empty == []


def test_folded_vectors_hold_the_same_bins(spark):
    df = spark.createDataFrame([({f"C-{i}": float(i + 1) for i in range(40)},), ({},), ({"N": 2.0},)], "counts map<string,double>").coalesce(1)
    for bins, vector in df.select(F.expr(vocabulary.fold_expr("counts", 8)), vocabulary.folded_vectors_of(8)("counts")).collect():
        assert vector.size == 8 and dict(zip(vector.indices.tolist(), vector.values.tolist())) == {x.bin: x.value for x in bins}


def test_statistics_count_molecules_without_a_second_pass(spark, folder, paths):
    found = {row.feature: row for row in vocabulary.feature_statistics(spark, folder).collect()}
    assert None not in found and set(found) == {key for own in paths.values() for key in own}
    assert found["C"].mean_all == pytest.approx(sum(own.get("C", 0) for own in paths.values()) / len(paths))
