"""Language and toxicity models on made-up texts with known answers."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest
from corpora import SCHEMA

from tidewire.llm.language import _grams, code_lengths, codes_of, predict_language
from tidewire.llm.toxicity import Classifier, learn, score_toxicity, train

SYLLABLES = {"xx": ["ba", "ko", "lu", "ti"], "yy": ["éa", "sch", "ung", "ö"]}


def made_up(n: int, seed: int = 3) -> list[tuple]:
    """Documents of two invented languages; every fifth has an insult, of which half are labelled."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        lang = "xx" if k % 2 else "yy"
        words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(5, 80))]
        if k % 5 == 0:
            words.insert(rng.randrange(len(words)), "Zounder" + rng.choice(["", "ed", "ing"]) + ",")
        rows.append((k, " ".join(words), lang, None, "clash", k, "clash"))
    return rows


ODD = [(-1, None, "xx", None, "", 0, ""), (-2, "", None, None, "", 0, ""), (-3, " 12 %&½²Ⅷ①\n", None, None, "", 0, ""), (None, "ba ko", None, None, "", 0, "")]


def test_languages_of_unseen_texts(spark):
    training, unseen = made_up(200), made_up(200, seed=9)
    docs = spark.createDataFrame(unseen + ODD + ODD, SCHEMA)
    found = predict_language(docs, spark.createDataFrame(training, SCHEMA)).collect()
    assert len(found) == 208
    for r in found:
        assert 0 <= r.score <= 1
        assert r.lang_pred == (r.lang if r.doc_id is not None and r.doc_id >= 0 else "xx" if r.doc_id is None else "und")


def test_languages_of_few_long_texts_are_learned(spark):
    rng, rows = random.Random(4), []
    for k, lang in enumerate(["xx", "yy"] * 2):
        words = ["".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(40_000)]
        rows.append((k, " ".join(words), lang, None, "clash", k, "clash"))
    training, docs = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(made_up(40), SCHEMA)
    for sample_bytes in (1, 20_000):
        assert all(r.lang_pred == r.lang for r in predict_language(docs, training, sample_bytes).collect())


def test_nothing_to_learn_from_and_empty_table(spark):
    none, docs = spark.createDataFrame([], SCHEMA), spark.createDataFrame(made_up(3), SCHEMA)
    assert {r.lang_pred for r in predict_language(docs, none).collect()} == {"und"}
    assert predict_language(none, docs).collect() == []


def bits_by_hand(text: str, learned: dict[str, str], lang: str) -> float:
    """Code length by plain counting: the longest seen context, an escape for each that lacks the byte."""
    data, known = b"\n\n\n" + text.lower().encode(), b"\n\n\n" + learned[lang].lower().encode()
    total = 0.0
    for i in range(3, len(data)):
        for order in (3, 2, 1, 0):
            context = data[i - order : i]
            after = [known[j] for j in range(3, len(known)) if known[j - order : j] == context]
            if data[i] in after:
                total += math.log2((len(after) + len(set(after))) / after.count(data[i]))
                break
            if after:
                total += math.log2((len(after) + len(set(after))) / len(set(after)))
        else:
            total += 8
    return total


def test_code_lengths_are_exact():
    learned = {"a": "banana bandana band", "b": "ünder thunder wonder"}
    counts = pd.concat(
        pd.DataFrame({"lang": lang, "gram": _grams(text).astype("int64"), "n": 1}) for lang, text in learned.items()
    )
    texts = ["band", "thunder banana", "xyz", "Ü"]
    found = code_lengths(texts, codes_of(counts))
    wanted = [[bits_by_hand(t, learned, lang) for lang in "ab"] for t in texts]
    assert found == pytest.approx(np.array(wanted), rel=1e-5)


def test_toxic_texts_from_few_labels(spark):
    rows, unseen = made_up(600), made_up(300, seed=11)
    labels = [(k, int(k % 5 == 0)) for k in range(0, 600, 2)]
    classifier = learn(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    found = score_toxicity(spark.createDataFrame(unseen + ODD, SCHEMA), classifier).collect()
    assert len(found) == 304
    assert {r.doc_id for r in found if r.predicted} == {k for k in range(300) if k % 5 == 0}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)


def test_rare_toxic_wording_is_learned(spark):
    """An insult in 5 of 305 confirmed documents still counts; all words are made up."""
    rows = made_up(1500)
    rows += [(k, f"tiko bako Quarlop{k % 2 * 'er'} luti {k}", "xx", None, "clash", k, "clash") for k in range(1501, 1506)]
    labels = [(r[0], int(r[0] % 5 == 0 or r[0] > 1500)) for r in rows]
    classifier = learn(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert classifier.score("kolu quarlop baba") >= 0.7 > classifier.score("kolu baba")


def test_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert learn(spark.createDataFrame(made_up(5), SCHEMA), none) == Classifier({}, 0.0)


def test_prior_corrects_toxic_text_among_the_unlabelled():
    rng = np.random.default_rng(5)
    toxic = np.ones((200, 1), dtype=np.float32)
    mixed = (rng.random((2000, 1)) < 0.3).astype(np.float32)  # three tenths are toxic as well
    weights, bias = train(toxic, mixed, prior=0.3)
    assert weights[0] + bias > 1 and bias < -1
