"""Spelling variants against a comparison of all pairs, on made-up words."""

import random

from pyspark.sql import functions as F

from tradelens.llm.spelling import frequent_words, letter_runs, near_words, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    same = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def made_up_words():
    draw = random.Random(9)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))) for _ in range(250)}
    words |= {"receive", "recieve", "receeve", "receiv", "eceive", "receives", "xreceive", "a" * 3_000, "a" * 2_999, "a" * 1_500 + "b" + "a" * 1_499, "𐍈bc", "𐍈b"}
    return {word: draw.choice([1, 1, 2, 30, 30, 400, 9_000]) for word in words}


def test_near_words_equal_all_pairs(spark):
    words = list(made_up_words())
    found = [tuple(r) for r in near_words(spark.createDataFrame([(x,) for x in words], "word string")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_forms_and_roots(spark):
    counts = made_up_words()
    df = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, "x")], "word string, n long, near string")
    found = {r.word: r for r in spelling_variants(df).collect()}
    assert set(found) == set(counts)
    forms = {}
    for word, n in counts.items():
        near = [x for x in counts if one_edit(word, x)]
        assert found[word].n_near == len(near)
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
        assert (found[word].form, found[word].form_n) == (forms[word], counts.get(forms[word]))
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word].root == root


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
    assert spelling_variants(spark.createDataFrame([("alone", 3)], "word string, n long")).first().root == "alone"


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Über-GROSSE grosse grosse2go É",), ("",), (None,)], "text string")
    runs = texts.select(F.explode(letter_runs(F.col("text"), 2)).alias("word"))
    assert sorted(r.word for r in runs.collect()) == ["go", "grosse", "grosse", "grosse", "Über"]
    assert [tuple(r) for r in frequent_words(runs, 3).collect()] == [("grosse", 3)]
