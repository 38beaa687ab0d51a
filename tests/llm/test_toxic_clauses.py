"""The clause grammar, and its accuracy on held-out documents."""

from pyspark.sql import functions as F

from wordtally.llm.toxic_clauses import Grammar, document_toxicity, fit, with_toxicity


def test_clauses_are_read_by_pattern():
    read = Grammar().patterns
    assert read("You are an idiot.") == {"insult aimed x1"}
    assert read("He is not an idiot. She is not an idiot!") == {"insult aimed negated x2"}
    assert read('The paper wrote "what an idiot"') == {"insult reported x1"}
    assert read("I will kill you. I will kill the lights") == {"threat aimed x1", "threat x1"}
    assert read("Not today. Idiot") == {"insult x1"}  # a negation ends with its clause
    assert read("") == read("A fine day for all of you") == set()


def test_context_moves_the_score():
    score = Grammar().score
    assert score("you idiot") > 0.5 > score("nobody said he is not an idiot") > score("a fine day") == score("")
    assert score("I will kill you") > 0.5 > score("they kill time")


def test_stems_are_learned_from_labels(spark):
    # Words made up for the test: "zarg..." marks toxic documents.
    docs = [(i, f"text {i} of words with {'zarg' if i % 4 == 0 else 'blim'}{'abcdefg'[i % 7]} inside number{i}") for i in range(400)]
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(None, 1), (5, None)]
    grammar = fit(spark.createDataFrame(docs, "doc_id long, text string"),
                  spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert grammar.score("a new zargxx here") > 0.5 > grammar.score("a new blimxx here")


def test_fits_agree_on_rows_in_any_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    first = fit(docs, labels)
    again = fit(docs.repartition(7, "text").sortWithinPartitions(F.desc("n_chars")), labels.repartition(3))
    assert (first.stems, first.weights) == (again.stems, again.weights) and first.weights


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "x"), (1, None, "x"), (None, "", "y"), (2, "you idiot " * 9000, "z")],
                                 "doc_id long, text string, toxicity string")
    grammar = fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert grammar.stems == {}
    scores = [r.toxicity for r in with_toxicity(docs, grammar).collect()]
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3]
    assert with_toxicity(docs.limit(0), grammar).count() == 0


def test_held_out_accuracy(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(
        spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    found = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out and lang = 'en'")
    caught, wrong = found.agg(F.avg(F.when(F.col("toxic") == 1, F.col("predicted"))),
                              F.avg(F.when(F.col("toxic") == 0, F.col("predicted")))).first()
    assert caught > 0.85 and wrong < 0.02
