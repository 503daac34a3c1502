import numpy as np

from churnlens.llm import vector_search


def test_equals_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 100)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    values = np.random.default_rng(2).normal(0, 0.3, (400, 8)).astype(np.float32)
    values[100:160] = values[50]
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1050, [1.0, None] * 4), (1100, [float("nan")] * 8), (1150, [float("inf")] * 8)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 50 = 0"), k=5).collect()
    whole = np.floor(values.astype(float) * 256)
    expected = []
    for q in range(0, 400, 50):
        best = sorted((-int(whole[i] @ whole[q]), i) for i in range(400) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_rows_that_share_an_identifier_are_one(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 40)
    values = np.random.default_rng(6).normal(0, 0.3, (120, 4)).astype(np.float32)
    ids = [i % 30 if i < 60 else i for i in range(120)]
    rows = [(i, v.tolist()) for i, v in zip(ids, values)]
    vectors = spark.createDataFrame(rows * 3, "vec_id long, embedding array<float>")
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 10 = 0"), k=5).collect()
    whole, expected = np.floor(values.astype(float) * 256), []
    for q in range(0, 120, 10):
        scores = {}
        for i, x in zip(ids, whole):
            if i != q:
                scores[i] = max([scores.get(i, -np.inf), *[int(x @ y) for j, y in zip(ids, whole) if j == q]])
        best = sorted((-score, i) for i, score in scores.items())[:5] if q in ids else []
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected


def test_far_blocks_are_skipped(spark, monkeypatch):
    # Several blocks hold one group, so only a few blocks have vectors of two.
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 15)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 5)
    rng = np.random.default_rng(9)
    # Invented vectors in 12 tight groups.
    centres = rng.normal(0, 1, (12, 16))
    values = (centres[rng.integers(0, 12, 1_200)] + rng.normal(0, 0.01, (1_200, 16))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(values)], "vec_id long, embedding array<float>")
    met, search = [], vector_search.promising_pairs

    def counted(candidates, asked, *others):
        pairs = search(candidates, asked, *others)
        met.append((pairs.count(), candidates.count() * asked.count()))
        return pairs
    monkeypatch.setattr(vector_search, "promising_pairs", counted)
    found = vector_search.nearest_vectors(vectors, vectors.filter("vec_id % 10 = 0"), k=5).collect()
    whole = np.floor(values.astype(float) * 256)
    expected = []
    for q in range(0, 1_200, 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == expected
    assert met[0][0] < met[0][1] / 2


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([(0, [1.0]), (1, [0.5])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_search.nearest_vectors(few, few.filter("vec_id = 0")).collect()] == [(0, 1, 1, 256 * 128)]
    assert vector_search.nearest_vectors(few.limit(0), few.limit(0)).count() == 0
