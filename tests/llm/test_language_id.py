import random

from pyspark.sql import functions as F

from churnlens.llm.language_id import fit_language_id, with_language


def test_held_out_accuracy_and_odd_texts(documents):
    rng = random.Random(1)
    # Made-up languages with their own syllables.
    syllables = {"aa": "ka lo mi tu ré".split(), "bb": "sch ung ver ein öl".split(), "cc": "ción es la ndo ñu".split()}
    text = lambda lang: " ".join("".join(rng.choice(syllables[lang]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(5, 200)))
    truth = {i: rng.choice(list(syllables)) for i in range(400)}
    docs = documents([(i, text(lang)) for i, lang in truth.items()] + [(900, None), (901, "12 34 !"), (902, "")])
    names = F.create_map(*[F.lit(x) for pair in truth.items() for x in pair])
    docs = docs.withColumn("lang", F.try_element_at(names, F.col("doc_id").cast("int")))
    rows = {r["doc_id"]: r for r in with_language(docs, fit_language_id(docs.filter("doc_id < 300"))).collect()}
    assert sum(rows[i]["lang_pred"] == truth[i] for i in range(300, 400)) >= 97
    assert all((rows[i]["lang_pred"], rows[i]["score"]) == ("und", 0.0) for i in (900, 901, 902))
    assert all(0 <= r["score"] <= 1 for r in rows.values())


def test_without_labels_and_empty_table(documents):
    docs = documents([(1, "some text")])
    assert with_language(docs, fit_language_id(docs.limit(0))).first()["lang_pred"] == "und"
    assert with_language(documents([]), None).count() == 0


def test_whole_long_texts_repeated_rows_and_existing_columns(documents):
    # Made-up languages; the long text is in the second one but for its beginning.
    first, second = "kalomi turé lomi kalo " * 4, "schung vereinöl unger schein " * 4
    docs = documents([(i, first if i % 2 else second) for i in range(200)]).selectExpr("* except (lang)", "if(doc_id % 2 = 1, 'aa', 'bb') as lang")
    network = fit_language_id(docs)
    seen = documents([(1, first + second * 5_000), (2, first), (2, first)]).selectExpr("*", "'old' as score")
    rows = with_language(seen, network).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in rows] == ["bb", "aa", "aa"]
    assert all(0 <= r["score"] <= 1 for r in rows)
