import corpus_pipeline
from churnlens.llm.storage import stored


def test_windows_follow_the_mixed_order_after_storing(spark, documents):
    sizes = {"a": 1600, "b": 400}
    docs = documents([(10_000 * i + k, "some words of a text " * (40 + 80 * i), s)
                      for i, (s, n) in enumerate(sizes.items()) for k in range(n)])
    # Several files of different sizes, which are not read in the order in which they were written.
    ordered = stored(corpus_pipeline.in_mixed_order(spark, docs, "").repartition(7, "doc_id"), "test-order")
    places = {r["doc_id"]: (r["slot"], r["place"]) for r in ordered.select("doc_id", "__mix.slot", "__mix.place").collect()}
    first = {}
    for r in corpus_pipeline.in_windows(spark, ordered, "").filter("offset = 0").collect():
        first[r["sequence_id"]] = places[r["doc_id"]]
    found = [first[w] for w in sorted(first)]
    assert len(found) > 100 and found == sorted(found)
