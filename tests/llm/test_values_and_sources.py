"""Pseudonyms, secrets, mixing and chat texts. All personal values and credentials here are made up."""

import random
import re

from pyspark.sql import functions as F

from caregraph.llm.chat import rendered_chats
from caregraph.llm.credentials import find_secrets, fit_formats
from caregraph.llm.mixing import mixed
from caregraph.llm.pseudonyms import permute, pseudonymise
from caregraph.llm.queries import training_mix


def test_permutation_is_one_to_one(spark):
    moved = spark.range(60000).select(permute(F.col("id"), F.lit(200), F.lit(300), "key", "kind").alias("p"))
    assert moved.agg(F.count_distinct("p"), F.min("p"), F.max("p")).first() == (60000, 0, 59999)


def test_values_keep_their_format_and_stay_linked(spark):
    values = ["4799134681044206", "4799 1346 8104 4206", "ann.24@mail6.example.com", "+1 (319) 555-5132", "27.109.211.155", "2024-02-29", "123-45-6789"]
    wrong = ["4799134681044207", "300.1.1.1", "2023-02-29", "666-45-6789", "Version 2.0."]
    rows = [(i, f"été {v}, 🙂 and {v}.") for i, v in enumerate(values + wrong)] + [(90, None), (91, "")]
    found = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, "doc_id long, text string"), "key").collect()}
    for i, value in enumerate(values):
        first, second = found[i].text.removeprefix("été ").removesuffix(".").split(", 🙂 and ")
        assert first == second != value and found[i].n_replaced == 2
        # The numbers of an address may have fewer or more digits.
        shape = lambda text: re.sub(r"\d+" if value.count(".") == 3 else r"\d", "0", re.sub("[a-z]", "a", text))
        assert shape(first) == shape(value)
    assert found[0].text.split(",")[0].replace("été ", "") == found[1].text.split(",")[0].replace("été ", "").replace(" ", "")
    for i in range(len(values), len(rows)):
        assert (found[rows[i][0]].text, found[rows[i][0]].n_replaced) == (rows[i][1], 0)


def test_known_and_learned_secrets(spark):
    random.seed(2)
    secret = lambda: "".join(random.choice("0123456789abcdef") for _ in range(20))
    rows = [(i, f"x password={secret()} y") for i in range(300)]
    rows += [(900, f"é Token: '{'a' * 5}' api_key = \"{secret()}\""), (901, f"left alone here: {secret()} end"), (902, "1234567890123456789 internationalisation"), (903, None), (904, "AKIA" + "B" * 16)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_secrets(docs, fit_formats(docs)).collect()}
    assert all(found[i] == [("assign", 2, 31)] for i in range(300))
    assert [s[0] for s in found[900]] == ["assign"]
    assert found[901] == [("format", 17, 37)]
    assert found[902] == found[903] == [] and found[904] == [("access", 0, 20)]


def test_secrets_are_scored_with_their_dots_and_without_their_names(spark):
    random.seed(4)
    part = lambda: "".join(random.choice("0123456789abcdef") for _ in range(5)) + "7a"
    secret = lambda: f"{part()}.{part()}"
    rows = [(i, f"token={secret()}") for i in range(300)] + [(900, f"see {secret()} here"), (901, f"see pwd={secret()} here"), (902, f"see {secret()}."), (903, "see zz=yy=xx1.. here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_secrets(docs, fit_formats(docs)).filter("doc_id >= 900").collect()}
    assert found == {900: [("format", 4, 19)], 901: [("format", 8, 23)], 902: [("format", 4, 19)], 903: []}


def test_secrets_without_digits_are_found_but_words_are_not(spark):
    random.seed(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    secret = lambda: "".join(random.choice(letters + letters.upper()) for _ in range(24))
    prose = "Every patient who was admitted yesterday received an uncharacteristically thorough examination, and the department has documented it."
    rows = [(i, f"{prose} password: {secret()}") for i in range(300)]
    rows += [(900, "Uncharacteristically INTERESTINGLY intercontinental xxxxxxxxxxxxxxxxxxxxxxxx"), (901, "1234567890123456 11.22.33.44")]
    rows += [(i, f"see {secret()}.") for i in range(1000, 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_secrets(docs, fit_formats(docs)).collect()}
    assert all(len(found[i]) == 1 for i in range(300)) and found[900] == found[901] == []
    # A format leaves out the least typical strings at either end.
    assert sum(found[i] == [("format", 4, 28)] for i in range(1000, 1100)) >= 90


def test_secrets_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert find_secrets(docs, fit_formats(docs)).count() == 0


def _mix(spark, weights, share, epochs):
    rows = [(i, "w " * 9 + "w", lang, source) for i, (lang, source) in enumerate([("en", "a")] * 1000 + [("en", "b")] * 100 + [("de", "a")] * 200 + [(None, "c")] * 20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").repartition(4)
    out = mixed(docs, ["lang", "source"], weights, share, epochs, seed=3)
    assert out.groupBy("doc_id", "epoch").count().filter("count > 1").isEmpty()
    return {(r.lang, r.source): r["sum(tokens)"] for r in out.groupBy("lang", "source").sum("tokens").collect()}


def test_shortages_go_to_siblings_before_ancestors(spark):
    # 13,200 tokens in all; the mix has half of them. The null language can give only 200, and the source b of English only 1,000.
    found = _mix(spark, {}, 0.5, 1)
    assert found[None, "c"] == 200 and found["de", "a"] == 2000
    assert found["en", "b"] == 1000 and abs(found["en", "a"] - 3400) <= 10


def test_small_sources_repeat_in_epochs_and_zero_weights_get_nothing(spark):
    found = _mix(spark, {"lang": {"de": 0.0}}, 0.2, 3)
    assert ("de", "a") not in found and found[None, "c"] == 600
    assert abs(found["en", "a"] - found["en", "b"]) <= 20


def test_languages_without_blanks_get_their_share(spark):
    # Made-up texts of equal size, half of them a single run of letters.
    texts = {"de": "wort " * 60, "zh": "文" * 100}
    docs = spark.createDataFrame([(i, texts[lang], lang, "a") for i, lang in enumerate(["de", "zh"] * 500)], "doc_id long, text string, lang string, source string")
    found = {r.lang: r["count"] for r in training_mix(docs, share=0.5, epochs=1).groupBy("lang").count().collect()}
    assert abs(found["de"] - 250) <= 1 and abs(found["zh"] - 250) <= 1


def test_only_maximal_conversations_are_rendered(spark):
    turns = [("user", "hi"), ("assistant", None), ("user", "bye <|im_end|>"), (None, "x")]
    rows = [(1, n, *t) for n, t in enumerate(turns[:2])] + [(2, n, *t) for n, t in enumerate(turns)] + [(3, n, *t) for n, t in enumerate(turns)]
    rows += [(4, 0, "user", "hi"), (4, 1, "assistant", "other"), (4, 1, "assistant", "other"), (None, 0, "user", "hi")]
    rows += [(5, n, "user", str(n)) for n in range(1000)] + [(6, n, "user", str(n)) for n in range(700)]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    found = {r.conv_id: r for r in rendered_chats(chats).collect()}
    assert set(found) == {2, 4, 5}
    assert found[4].text == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nother<|im_end|>\n"
    assert found[2].text.endswith("user\nbye <|im_end|>\n<|im_start|>user\nx<|im_end|>\n")
    assert rendered_chats(chats.limit(0)).count() == 0
