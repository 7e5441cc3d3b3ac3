"""The language network learns, and says so on documents it has not seen."""

import numpy as np
from pyspark.sql import functions as F

from corpus_pipeline import in_known_language
from pagepulse.llm.language import Network, fit_language_model, held_out, identify_languages, language_report
from tests.llm.rows import empty_documents, ids, odd_documents, table


def test_gradients_equal_small_differences():
    draw = np.random.default_rng(1)
    network = Network.new(["a", "b", "c"], 4, 2)
    windows, labels = draw.integers(97, 101, (12, 9)), draw.integers(0, 3, 9)

    def loss():
        likely = network.probabilities(windows)
        return -np.log(likely[:, np.arange(9), labels].astype(float)).mean()

    grads = network.gradients(windows, labels)
    for weights, grad in zip(network.weights(), grads, strict=True):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        step, before = np.float32(0.01), weights[at]
        weights[at] = before + step
        above = loss()
        weights[at] = before - step
        below = loss()
        weights[at] = before
        assert abs((above - below) / (2 * step) - grad[at]) < 0.05 * abs(grad[at]) + 1e-4


def test_held_out_accuracy(spark):
    docs = table(spark, "documents", "sf0.01")
    lang = {r["doc_id"]: r["lang"] for r in docs.select("doc_id", "lang").collect()}
    rows = [r for r in language_report(docs).collect() if r["held_out"] and lang[r["doc_id"]] and r["lang_pred"] != "und"]
    right = sum(r["lang_pred"] == lang[r["doc_id"]] for r in rows)
    assert len(rows) > 100 and right >= 0.95 * len(rows)


def test_texts_with_letters_stay_without_labels_to_learn_from(spark):
    odd = odd_documents(spark)
    for label in (F.lit(None).cast("string"), F.lit("und"), F.when(held_out(F.col("doc_id")), "en")):
        kept = in_known_language(spark, odd.withColumn("lang", label), "")
        assert kept.columns == odd.columns and ids(kept) == [1, 2, 6, 7, 9, 9, None]


def test_odd_rows_and_empty_table(spark):
    odd = odd_documents(spark)
    network = fit_language_model(odd.filter(~held_out(odd["doc_id"])))
    found = identify_languages(odd, network)
    assert ids(found) == ids(odd)
    unknown = {r["doc_id"] for r in found.collect() if r["lang_pred"] == "und"}
    assert unknown == {3, 4, 5, 8}
    assert found.filter("score < 0 OR score > 1").count() == 0
    assert language_report(empty_documents(spark)).count() == 0
