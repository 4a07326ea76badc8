"""Manifests, spelling variants, quality and toxicity models on rows made up for each test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from caregraph.llm import spelling
from caregraph.llm.chat import rendered_chats
from caregraph.llm.manifest import build_manifest, folded, proofs, record_digest, siblings_digest
from caregraph.llm.quality import fit_quality, score_quality
from caregraph.llm.sketch import fingerprint_documents, likeness
from caregraph.llm.spelling import spelling_variants
from caregraph.llm.toxicity import fit_toxicity, score_toxicity, without_toxic


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_sha("".join(levels[-1][i : i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def _siblings(levels, at):
    out = []
    for level in levels[:-1]:
        run = at // 8 * 8
        out.append(("".join(level[run:at]), "".join(level[at + 1 : run + 8])))
        at //= 8
    return out


def test_manifest_proofs_equal_those_of_a_tree_in_memory(spark):
    # Ten groups, so that the upper tree has two levels; one of them null, one with a single row, one with 70; repeated and null ids.
    rows = [(n, f"text {n} É", group) for group, size in zip([None, *"abcdefghi"], (9, 1, 70, 8, 3, 2, 2, 2, 2, 2)) for n in range(size)]
    rows += [(3, "text 3 É", "b"), (None, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("digest", F.lit("another column")).repartition(3)
    manifest = build_manifest(docs, ["doc_id", "text"], group="lang", order="doc_id", keep=["doc_id"])
    found = proofs(manifest, manifest.leaves).withColumn("top", folded(F.col("leaf"), F.col("path"))).withColumn("proof", siblings_digest(F.col("path")))
    found = sorted((r.leaf, r.subroot, r.root, r.top, r.proof) for r in found.collect())

    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = [sorted((r for r in rows if r[2] == g), key=lambda r: (r[0] is not None, r[0] or 0)) for g in (None, *"abcdefghi")]
    trees = [_levels([_sha(field(i) + field(t)) for i, t, _ in tree]) for tree in trees]
    upper = _levels([tree[-1][0] for tree in trees])
    root = upper[-1][0]
    expected = [
        (leaf, tree[-1][0], root, root, _sha("".join(a + b for a, b in _siblings(tree, n) + _siblings(upper, k))))
        for k, tree in enumerate(trees)
        for n, leaf in enumerate(tree[0])
    ]
    assert found == sorted(expected)


def test_manifest_of_no_rows_and_of_one(spark):
    docs = spark.createDataFrame([(1, "a", "x")], "doc_id long, text string, lang string")
    for some, n in ((docs, 1), (docs.limit(0), 0)):
        manifest = build_manifest(some, ["text"], group="lang", order="doc_id")
        assert [(r.leaf, r.root, r.path) for r in proofs(manifest, manifest.leaves).collect()] == [(_sha("1:a"), _sha("1:a"), [])] * n


def test_digests_tell_null_empty_and_shifted_fields_apart(spark):
    rows = [(None, ""), ("", None), ("", ""), ("a", "bc"), ("ab", "c"), (None, None)]
    assert spark.createDataFrame(rows, "a string, b string").select(record_digest([F.col("a"), F.col("b")])).distinct().count() == len(rows)


@pytest.mark.parametrize("placed", [32768, 150])
def test_spelling_variants_equal_brute_force(spark, monkeypatch, placed):
    # With small places, common beginnings are cut into parts.
    monkeypatch.setattr(spelling, "PLACED", placed)
    random.seed(11)
    counts = {}
    for _ in range(120):
        word = "".join(random.choice("abé") for _ in range(random.randint(6, 9)))
        counts[word] = random.choice([5, 6, 30, 200])
        at = random.randrange(len(word))
        for near in (word[:at] + word[at + 1 :], word[:at] + "z" + word[at:], word[:at] + "z" + word[at + 1 :]):
            counts[near] = random.choice([2, 5, 7])
    words = [w for w, n in counts.items() for _ in range(n)]
    random.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)] + [None, "", "short 12345678"]
    found = {r.word: tuple(r) for r in spelling_variants(spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)).collect()}

    kept = {w: n for w, n in counts.items() if n >= 5 and len(w) >= 6}
    one_more = lambda a, b: any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
    near = lambda a, b: a != b and (one_more(a, b) or one_more(b, a) or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)
    around = {w: [v for v in kept if near(w, v)] for w in kept}
    best = {w: min(some, key=lambda v: (-kept[v], v)) for w, some in around.items() if some}
    form = {w: v for w, v in best.items() if kept[v] >= 5 * kept[w]}

    def root(word):
        return root(form[word]) if word in form else word

    assert found == {w: (w, form.get(w), root(w), n, len(around[w]), kept.get(form.get(w))) for w, n in kept.items()}


def test_spelling_of_an_empty_table(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).count() == 0


WORDS = [f"w{n}" for n in range(300)] + "you people never learn go back home house water tree".split() * 3


def _text():
    return [random.choice(WORDS) for _ in range(random.randint(20, 150))]


def test_quality_is_learned_from_n_grams_and_repetition(spark):
    random.seed(13)
    junk = lambda: random.choice([" !! ".join(_text()), " | ".join(_text()), " ".join([random.choice("xyz") + str(random.random())[2:]] * 40)])
    rows = [(n, junk() if n % 4 == 0 else " ".join(_text()), int(n % 4 > 0)) for n in range(1600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality(docs.filter("doc_id < 800"), entries=20_000)
    scores = score_quality(docs.filter("doc_id >= 800").drop("quality"), model).join(docs, "doc_id")
    assert scores.filter("quality = 1 and score >= 0.7").count() >= 590
    assert scores.filter("quality = 0 and score >= 0.7").count() <= 4
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "\0 \t"), (4, "word " * 300_000)], "doc_id long, text string")
    assert score_quality(odd, model).filter("score between 0 and 1").count() == 4
    assert score_quality(odd, fit_quality(docs.limit(0))).filter("score = 0.5").count() == 4


def test_toxic_expressions_of_ordinary_words_are_found(spark):
    random.seed(17)

    def text(toxic):
        words = _text()
        if toxic:
            at = random.randrange(len(words))
            # A made-up expression whose words are common in all texts.
            words[at:at] = ["you", "people", "never", "learn"]
        return " ".join(words)

    docs = spark.createDataFrame([(n, text(n % 8 == 0), int(n % 8 == 0)) for n in range(3200)], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.filter("doc_id < 1600"))
    scores = score_toxicity(docs.filter("doc_id >= 1600"), model).join(docs, "doc_id")
    assert scores.filter("toxic = 1 and score >= 0.7").count() >= 190
    assert scores.filter("toxic = 0 and score >= 0.7").count() <= 42
    named = docs.filter("doc_id >= 1600").withColumn("_value", F.lit(1)).withColumn("score", F.lit("x"))
    assert without_toxic(named, model, 0.7).columns == named.columns


def test_likeness_is_never_null(spark):
    docs = fingerprint_documents(spark.createDataFrame([(n, " ".join(map(str, range(n, n * n)))) for n in range(2, 30)] + [(0, None)], "doc_id long, text string"))
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id")).select(likeness(F.col("a.sketch"), F.col("b.sketch")).alias("x"))
    assert pairs.filter("x is null or x not between 0 and 1").isEmpty()


def test_a_long_chat_is_one_text(spark):
    # Made-up turns.
    turns = spark.createDataFrame([(1, n, "user" if n % 2 == 0 else "assistant", f"turn {n}") for n in range(700)], "conv_id long, turn long, role string, text string")
    (row,) = rendered_chats(turns).collect()
    assert row.n_turns == 700
    assert [line for line in row.text.split("\n") if line.startswith("turn")] == [f"turn {n}<|im_end|>" for n in range(700)]
