"""Corpus operators against brute force, round trips and held-out rows. All texts here are made up."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from caregraph.llm.bpe import SPLIT, decode, encode, read_ranks, replay_merges
from caregraph.llm.exact_dedup import distinct_documents, duplicate_groups
from caregraph.llm.repeats import repeated_passages
from caregraph.llm.simhash import near_groups, one_of_each_group, plan_probes
from caregraph.llm.sketch import as_text, fingerprint_documents, likeness
from caregraph.llm.toxicity import fit_toxicity, score_toxicity, without_toxic
from caregraph.operators.components import components

# Nulls, empty and odd texts, repeated texts, a long text, and columns named like those the operators use inside.
ODD = [
    (1, None, "a", 1),
    (2, "", None, 2),
    (3, "one two three four", "a", 3),
    (4, "one two three four", "b", None),
    (5, "\0   tab\tand\nline's 🙂 été 123456", "b", 5),
    (6, "word " * 30000, "c", 6),
    (None, "no id", "c", 7),
]
SCHEMA = "doc_id long, text string, _digest string, value int"


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_every_operator_takes_odd_and_empty_tables(odd, ranks):
    model = fit_toxicity(odd.select("text", F.lit(0).alias("toxic")))
    for docs, n in ((odd, len(ODD)), (odd.limit(0), 0)):
        assert duplicate_groups(docs).count() == n
        assert encode(docs, ranks).count() == n
        assert score_toxicity(docs, model).filter("score < 0.7").count() == n
        assert near_groups(docs).count() == n
        assert fingerprint_documents(docs).count() == n
        assert repeated_passages(docs).count() == n
        assert without_toxic(docs, model, 0.7).columns == docs.columns
        assert one_of_each_group(docs).columns == docs.columns


def test_exact_duplicates_keep_the_largest_id(odd):
    found = {r.doc_id: r for r in duplicate_groups(odd).collect()}
    assert (found[1].keep_id, found[1].group_size, found[1].kept) == (2, 2, False)
    assert (found[3].keep_id, found[4].kept) == (4, True)
    assert found[4].text_sha256 == hashlib.sha256(b"one two three four").hexdigest()
    kept = distinct_documents(odd)
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 2, 4, 5, 6]
    assert kept.columns == odd.columns
    assert [(r.text, r.value) for r in kept.filter("doc_id is null").collect()] == [("no id", 7)]


def test_exact_duplicates_agree_with_brute_force_where_one_text_fills_a_third(spark):
    random.seed(11)
    texts = [random.choice(["the same", None, "", "The same", "the same ", f"other {i % 9000}"]) for i in range(30000)]
    texts = ["the same" if i % 3 == 0 else t for i, t in enumerate(texts)]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(text or "", []).append(i)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in duplicate_groups(docs).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_texts_that_share_a_digest_stay_apart(spark):
    # Eight bits of digest, so most texts share one.
    docs = spark.createDataFrame([(i, f"text {i // 2}") for i in range(1200)], "doc_id long, text string")
    found = duplicate_groups(docs, digest_bits=8)
    assert found.filter("keep_id = doc_id + 1 - doc_id % 2 and group_size = 2").count() == 1200


def test_tokens_are_those_of_the_reference_tokenizer(spark, odd, ranks):
    random.seed(3)
    texts = ["".join(random.choice("ab'st  \n\té漢🙂9.") for _ in range(random.randint(0, 200))) for _ in range(200)] + [r[1] or "" for r in ODD]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    tokenizer = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    for row in decode(encode(docs, ranks), ranks).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == tokenizer.encode_ordinary(texts[row.doc_id])
        assert bytes(row.decoded).decode() == texts[row.doc_id]


def test_a_merge_of_lower_rank_goes_first_within_its_word():
    letters = {bytes([b]): b for b in range(256)}
    # "ab" makes "abc" possible, which has a lower rank and must come before the second "ab".
    ranks = letters | {b"abc": 300, b"ab": 400, b"ca": 350}
    tokenizer = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = [b"abcab", b"abab", b"cabca", b"aabbcc"]
    assert replay_merges(words, ranks) == [tokenizer.encode_ordinary(w.decode()) for w in words]


def test_toxic_texts_are_found_in_rows_not_learned_from(spark):
    random.seed(5)
    syllables = ["an", "er", "the", "on", "is", "ti", "en", "ou"]
    word = lambda: "".join(random.choices(syllables, k=random.randint(1, 3)))
    # Made-up insults, with endings that vary.
    rows = [(i, " ".join([word() for _ in range(80)] + ([f"zorgk{word()}"] if i % 5 == 0 else [])), int(i % 5 == 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = score_toxicity(docs.filter("doc_id >= 1000"), fit_toxicity(docs.filter("doc_id < 1000"))).join(docs, "doc_id")
    assert scores.filter("toxic = 1 and score >= 0.7").count() >= 95
    assert scores.filter("toxic = 0 and score >= 0.7").count() <= 4


def test_simhash_groups_equal_those_of_all_pairs(spark):
    random.seed(7)
    base = [[random.choice("abcdefghij") * random.randint(1, 3) for _ in range(120)] for _ in range(8)]
    texts = []
    for n in range(240):
        words = list(random.choice(base))
        for _ in range(random.randint(0, 3)):
            words[random.randrange(len(words))] = "x"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sorted(near_groups(docs).collect())
    bits = np.array([r.bits for r in rows]).astype(np.uint64)
    group = np.arange(len(rows))
    for _ in range(20):
        for i in range(len(rows)):
            near = np.bitwise_count(bits ^ bits[i]) <= 3
            group[near] = group[near].min()
    assert [r.component_id for r in rows] == group.tolist()


def test_texts_that_share_an_id_are_judged_one_by_one(spark):
    text = " ".join(str(n) for n in range(400))
    rows = [(2, text), (5, text.upper() + " "), (5, "something else altogether"), (7, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, one_of_each_group(docs).collect())) == [rows[0], rows[2], rows[3]]


def test_probe_plans_satisfy_the_pigeonhole_principle():
    both = np.full((64, 64), 250.0) + np.eye(64) * 250
    for distance in range(5):
        plan = plan_probes(both, 1000, distance)
        assert sum(t + 1 for _, t in plan) == distance + 1
        assert all(a & b == 0 for i, (a, _) in enumerate(plan) for b, _ in plan[:i])


def test_components_of_a_path_a_star_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(500, i) for i in range(501, 560)] + [(9, 9), (7, 8), (8, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 141)}, **{i: 500 for i in range(500, 560)}, 7: 7, 8: 7}


def test_sketches_estimate_containment(spark):
    random.seed(9)
    words = [str(random.random()) for _ in range(20000)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[5000:7000])), (3, " ".join(words[:1000]) + " x" * 1000)], "doc_id long, text string")
    a, b = fingerprint_documents(docs), fingerprint_documents(docs)
    pairs = a.alias("a").join(b.alias("b"), F.col("a.doc_id") < F.col("b.doc_id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.sketch"), F.col("b.sketch"))).collect()}
    assert near[1, 2] > 0.99 and near[2, 3] < 0.01 and near[1, 3] > 0.9


def test_short_texts_are_alike_only_if_their_shingles_agree(spark):
    texts = [f"note {n} of the day" for n in range(40)]
    longer = [f"{text} and then some more" for text in texts]
    docs = fingerprint_documents(spark.createDataFrame(list(enumerate(texts + longer)), "doc_id long, text string"))
    assert docs.select(as_text(F.col("sketch"))).distinct().count() == 80
    pairs = docs.alias("a").join(docs.alias("b"), F.col("a.doc_id") <= F.col("b.doc_id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.doc_id", "b.doc_id", likeness(F.col("a.sketch"), F.col("b.sketch"))).collect()}
    assert all(near[i, i] == near[i, i + 40] == 1.0 for i in range(40))
    assert all(near[i, j] == 0.0 for i in range(40) for j in range(i + 1, 40))


def _without_repeats(rows, length):
    first = {}
    for id_, text in sorted(rows):
        data = text.encode()
        for k in range(len(data) - length + 1):
            first.setdefault(data[k : k + length], id_)
    out = {}
    for id_, text in rows:
        data = text.encode()
        gone = [False] * len(data)
        for k in range(len(data) - length + 1):
            if first[data[k : k + length]] < id_:
                gone[k : k + length] = [True] * length
        out[id_] = bytes(c for c, g in zip(data, gone) if not g)
    return out


@pytest.mark.parametrize("group_bytes", [10**9, 5000])
def test_repeated_passages_equal_brute_force(spark, group_bytes):
    random.seed(1)
    base = ["".join(random.choice("abcé ") for _ in range(random.randint(0, 400))) for _ in range(30)]

    def part():
        if random.random() < 0.6:
            text = random.choice(base)
            return text[random.randint(0, len(text) // 2) :][: random.randint(0, 300)]
        return "".join(random.choice("xyz\0") for _ in range(random.randint(0, 80)))

    rows = [(3 * i, "".join(part() for _ in range(random.randint(0, 5)))) for i in range(300)]
    rows += [(2000, "ab" * 500), (2001, "ab" * 300 + "c"), (2002, ""), (2003, "a" * 49), (2004, "a" * 50), (2005, "a" * 50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = {r.doc_id: bytes(r.kept) for r in repeated_passages(docs, 50, group_bytes).collect()}
    assert found == _without_repeats(rows, 50)


def test_repeats_of_one_byte_are_found_whatever_it_is(spark):
    # Made-up texts of a single control character.
    docs = spark.createDataFrame([(1, "\0" * 60), (2, "\0" * 60)], "doc_id long, text string")
    assert {r.doc_id: len(r.kept) for r in repeated_passages(docs, 50).collect()} == {1: 60, 2: 0}
