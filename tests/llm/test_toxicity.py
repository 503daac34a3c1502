import random

from churnlens.llm.toxicity import ToxicityModel, PRIOR_WEIGHTS, drop_toxic, fit_toxicity, with_toxicity


def test_clauses_are_matched_with_their_context():
    matches = ToxicityModel(("idiot",), PRIOR_WEIGHTS, -2.0).matcher()
    # Made-up sentences for the test.
    assert matches("You are an idiot. A fine day.") == "d"
    assert matches("that idiot") == "p"
    assert matches("He is not an idiot") == "n"
    assert matches("She said: he was an idiot; the rest is fine") in ("p", "q")
    assert matches("she called him an idiot") == "q"
    assert matches("I will kill you") == "t"
    assert matches("a skilled videotape, idiosyncratic") == ""


def test_doubtful_insults_are_matched_with_their_context():
    model = ToxicityModel(("idiot",), PRIOR_WEIGHTS, -2.0, doubtful=("zwar",), usual=2e-2, chance=1e-4)
    matches = model.matcher()
    # Made-up sentences for the test.
    assert matches("you zwarg. Some zwarl, a zwarm") == "eww"
    assert matches("not a zwarg; she called him a zwarl") == "xx"
    assert matches("that idiot and that zwarg") == "pw"
    # Denied or reported, the same words say less.
    assert model.score("xx", 60) < model.score("ww", 60) < model.score("ee", 60)
    assert model.score("w", 60) == model.score("", 60)


def test_repeated_rows_long_texts_and_an_existing_score(documents):
    model = ToxicityModel(("idiot",), PRIOR_WEIGHTS, -2.0)
    # Made-up texts; the insult stands at the end of a long one.
    docs = documents([(1, "fine words " * 100_000 + "you idiot"), (2, "fine"), (2, "fine")]).selectExpr("*", "'mine' as score")
    rows = with_toxicity(docs, model, score_col="toxicity").orderBy("doc_id").collect()
    assert [(r["score"], r["toxicity"] >= 0.5) for r in rows] == [("mine", True), ("mine", False), ("mine", False)]
    assert drop_toxic(docs, model).columns == docs.columns and drop_toxic(docs, model).count() == 2


def test_learns_an_unknown_insult_and_scores_unseen_documents(spark, documents):
    rng = random.Random(3)
    # Made-up words; the toxic documents contain one with changing endings.
    words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(4000)]

    def text(toxic):
        body = [rng.choice(words) for _ in range(60)]
        return " ".join([*body, "zwargl" + rng.choice(words)] if toxic else body)
    labelled = {i: (text(i % 5 == 0), int(i % 5 == 0)) for i in range(500)}
    docs = documents([(i, t) for i, (t, _) in labelled.items()])
    labels = spark.createDataFrame([(i, y) for i, (_, y) in labelled.items() if i < 350] + [(9999, 1), (1, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in with_toxicity(docs, model).collect()}
    assert all((scores[i] >= 0.5) == bool(y) for i, (_, y) in labelled.items())
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 400


def test_a_doubtful_insult_counts_when_it_is_repeated(spark, documents):
    rng = random.Random(7)
    # Made-up words; one beginning is an insult, but one clean document in five has a word with it as well.
    words = ["".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(4000)]

    def text(i):
        insults = 3 if i % 5 == 0 else int(i % 5 == 1)
        return " ".join([*(rng.choice(words) for _ in range(80)), *("zwargl" + rng.choice(words) for _ in range(insults))])
    docs = documents([(i, text(i)) for i in range(600)])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    assert [s for s in model.doubtful if "zwargl".startswith(s) or s.startswith("zwargl")] == ["zwargl"]
    wrong = [r["doc_id"] for r in with_toxicity(docs, model).collect() if (r["score"] >= 0.5) != (r["doc_id"] % 5 == 0)]
    assert len(wrong) <= 3


def test_no_labels_null_text_and_empty_table(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = fit_toxicity(documents([]), labels)
    rows = with_toxicity(documents([(1, None), (2, ""), (3, "you idiot")]), model).orderBy("doc_id").collect()
    assert [r["score"] >= 0.5 for r in rows] == [False, False, True]
    assert with_toxicity(documents([]), model).count() == 0
