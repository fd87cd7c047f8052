import os

import numpy as np
from pyspark.sql import functions as F

from tabweave.llm import language, quality
from llm.rows import ODD_TEXTS, documents


def test_language_of_held_out_documents(spark, sf_dir):
    found = language.identified_documents(spark, sf_dir).where("held_out")
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    table = documents(spark, ODD_TEXTS)
    examples = documents(spark, ["the house and the tree", "das Haus und der Baum", "la casa y el árbol"] * 4)
    examples = examples.withColumn("lang", F.element_at(F.array(F.lit("en"), F.lit("de"), F.lit("es")),
                                                        (F.col("doc_id") % 3 + 1).cast("int")))
    identifier = language.fit_identifier(examples)
    rows = {r.doc_id: r for r in language.identify(table, identifier).collect()}
    assert [rows[i].lang_pred for i in (0, 1, 2, 4)] == ["und"] * 4
    assert all(rows[i].lang_pred in ("en", "de", "es") and 0 <= rows[i].score <= 1 for i in (3, 5, 6, 7))
    nothing_learned = language.fit_identifier(examples.limit(0))
    assert {r.lang_pred for r in language.identify(table, nothing_learned).collect()} == {"und"}


def test_grades_of_documents_that_training_left_out(spark, sf_dir):
    table = spark.read.parquet(os.path.join(sf_dir, "documents.parquet"))
    ratings = quality.ratings_of(spark.read.parquet(os.path.join(sf_dir, "labels.parquet")))
    grader = quality.fit_grader(table, ratings.where("doc_id % 4 > 0"))
    graded = quality.grade_documents(table, grader).join(ratings.where("doc_id % 4 = 0"), "doc_id").toPandas()
    chance = np.array([a[-1] for a in graded["at_least"]])
    assert (chance >= quality.KEPT_CHANCE)[graded["grade"] == 2].mean() > 0.97
    assert (chance >= 0.5)[graded["grade"] < 2].mean() < 0.2


def test_grades_of_odd_texts(spark):
    table = documents(spark, ODD_TEXTS)
    ratings = spark.createDataFrame([(3, 0), (6, 2), (7, None), (None, 1), (99, 1)], "doc_id long, grade int")
    grader = quality.fit_grader(table, ratings)
    rows = {r.doc_id: r.expected_grade for r in quality.grade_documents(table, grader).collect()}
    assert len(rows) == len(ODD_TEXTS) and rows[0] == rows[1] == rows[2] == 0 and rows[6] == rows[7] > 0
    kept = quality.keep_good(table, grader)
    assert kept.columns == table.columns and {r.doc_id for r in kept.collect()} == {3, 4, 5, 6, 7}
    assert quality.keep_good(table.limit(0), quality.fit_grader(table.limit(0), ratings)).count() == 0
