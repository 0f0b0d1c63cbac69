"""Document operators against brute force, on small rows made up for these tests."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hearth.llm import (
    decontamination,
    language,
    likelihood,
    mixing,
    near_duplicates,
    personal_data,
    repeats,
    sharding,
    tokens,
    vectors,
)
from hearth.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, size string, n_tokens string"


def words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Texts with copies, near copies, shared passages, nulls, odd signs and one long word."""
    base = [words(i, 40 + 10 * i) for i in range(12)]
    near = base[11].split()
    near[70] = "changed"
    texts = [*base, base[3], base[3].upper(), " ".join(near), base[5] + " " + base[6][:200], None, "", "   ", "a" * 3000]
    texts += ["it's they're 's\t\n  x<|endoftext|>é　日本 🎉 ١٢", "short", "short", "12 34 !?"]
    return [(i, t, ("en", "fr", None)[i % 3], ("a", None, "b")[i % 3], "x", "y") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_token_counts_equal_the_tokenizer(docs, rows):
    file = tokens.read_tokenizer()
    own = Tokenizer.from_str(file)
    got = {r.doc_id: (r.n_tokens, r.over_limit) for r in tokens.count_tokens(docs, file).collect()}
    for i, text, *_ in rows:
        n = len(own.encode(text or "", add_special_tokens=False).ids)
        assert got[i] == (n, n > 512)


def test_repeats_equal_brute_force(docs, rows):
    seen, expected = set(), {}
    for i, text, *_ in rows:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        expected[i] = (len(data), int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    got = {r.doc_id: (r.n_bytes, r.n_removed, bytes(r.kept)) for r in repeats.without_repeats(docs).collect()}
    assert got == expected


def test_near_duplicates_form_groups(docs):
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    joined = {12: 3, 13: 3, 14: 11, 22: 21}
    assert got == {i: joined.get(i, i) for i in got} and len(got) == 24


def test_near_duplicates_of_one_text_among_many_join_it(spark):
    rng, texts = random.Random(5), []
    for seed in (50, 51):
        original = words(seed, 200).split()
        for edit in range(60):
            changed = list(original)
            for place in range(4):
                changed[20 + 50 * place + rng.randrange(10)] = f"edit{edit}x{place}"
            texts.append(" ".join(changed))
        texts.append(" ".join(original))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(df).collect()}
    assert got == {i: i // 61 * 61 for i in range(122)}


def test_texts_with_few_changed_words_are_found(spark):
    # One word in 20 is changed, dropped or doubled; the third text of each size is another one.
    rng, texts = random.Random(4), []
    for i in range(300):
        text = words(5000 + i, rng.choice([20, 30, 40, 80, 200, 500])).split()
        edited = list(text)
        for place in range(len(text) // 20):
            at = place * 20 + rng.randrange(20)
            edited[at] = rng.choice([f"other{at}", "", f"{edited[at]} {edited[at]}"])
        texts += [" ".join(text), " ".join(edited), words(9000 + i, len(text))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(df).collect()}
    assert all(got[i] == i for i in range(len(texts)) if i % 3 != 1)
    assert sum(got[i + 1] == i for i in range(0, len(texts), 3)) >= 0.9 * 300


def test_alignment_covers_words_in_order():
    units = lambda text: near_duplicates.text_units(*near_duplicates.utf8(pa.array([text])))[0]
    text = words(8, 40).split()
    changed = [*text[:17], "other", *text[18:]]
    swapped = text[20:] + text[:20]
    similarity = lambda other: near_duplicates.alignment_similarity(units(" ".join(text)), units(" ".join(other)))
    assert similarity(changed) == pytest.approx(39 / 41) and similarity(text) == 1
    assert similarity(swapped) <= 20 / 60 and similarity(words(9, 40).split()) == 0
    assert near_duplicates.longest_rise(np.array([5, 1, 2, 9, 3, 4])).tolist() == [1, 2, 4, 5]


def test_all_texts_of_a_bucket_are_compared(spark):
    # One bucket holds chains of texts whose neighbours alone are similar, in mixed order.
    chains = []
    for seed in range(3):
        text = words(60 + seed, 200).split()
        for step in range(100):
            text[(step * 37) % 200] = f"step{step}"
            if step % 4 == 3:
                chains.append(" ".join(text))
    random.Random(2).shuffle(chains)
    units = [near_duplicates.text_units(*near_duplicates.utf8(pa.array([t])))[0] for t in chains]
    label = list(range(len(chains)))
    for i, j in itertools.combinations(range(len(chains)), 2):
        if near_duplicates.alignment_similarity(units[i], units[j]) >= near_duplicates.SIMILARITY:
            low, high = sorted((label[i], label[j]))
            label = [low if x == high else x for x in label]
    keys = range(len(chains))
    shared = spark.createDataFrame([(7, i, len(units[i]), len(chains)) for i in keys], "bucket long, first long, units long, n long")
    texts = spark.createDataFrame(list(zip(keys, chains)), "key long, text string")
    for joined in ([], [(i, label[i]) for i in keys if label[i] == label[0] != i]):
        joined = spark.createDataFrame(joined, "member long, component long")
        links = joined.toDF("a", "b").union(near_duplicates._remaining_links(shared, joined, texts))
        found = {r.member: r.component for r in components(links).collect()}
        assert [found.get(i, i) for i in keys] == label and len(set(label)) < len(chains)


def test_only_texts_that_share_enough_words_are_aligned(monkeypatch):
    # Each text replaces another passage of 60 of the same 200 words; the last is a near copy of the first.
    text, texts = words(70, 200).split(), []
    for edit in range(3):
        texts.append(" ".join([*text[: 60 * edit], *words(71 + edit, 60).split(), *text[60 * edit + 60 :]]))
    texts.append(texts[0] + " end")
    aligned, align = [], near_duplicates.alignment_similarity
    monkeypatch.setattr(near_duplicates, "alignment_similarity", lambda a, b: aligned.append(1) or align(a, b))
    n = len(texts)
    rows = pa.table({"first": range(n), "component": range(n), "block": [0] * n, "low": [0] * n, "high": [0] * n, "text": texts})
    assert near_duplicates._compare_blocks(rows).to_pylist() == [{"a": 0, "b": 3}] and len(aligned) == 1


def test_languages_are_told_apart(spark):
    sides = {"aa": "bado kilu", "bb": "xerq wytz"}
    rng = random.Random(1)
    text = lambda lang: " ".join("".join(rng.choices(sides[lang].replace(" ", ""), k=5)) for _ in range(30))
    rows = [(i, text(lang), lang) for i in range(60) for lang in [("aa", "bb")[i % 2]]]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(i, text(lang), lang) for i in range(20) for lang in [("aa", "bb")[i % 2]]] + [(90, None, "und"), (91, "", "und"), (92, "12 !", "und")]
    found = language.identify(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in found) and len(found) == 23


def test_personal_data_spans(spark):
    # All addresses, numbers and secrets are made up for this test.
    text = 'é mail a.b@c.example.org x@y, 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 or +1 (212) 555-0100 and token = "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432" end'
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in personal_data.find_personal_data(df, personal_data.train()).collect()}
    spans = [s.split(":") for s in got[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.25"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (212) 555-0100"), ("secret", "9f8e7d6c5b4a39281706f5e4d3c2b1a098765432"),
    ]
    assert got[2].spans == got[3].spans == ""


def test_word_baseline_and_probabilities(docs, rows):
    counts = collections.Counter(w for _, t, *_ in rows for w in [*(t or "").encode().lower().split(), None])
    n, kinds = sum(counts.values()), len(counts)
    for r in likelihood.score_texts(docs, docs).collect():
        own = [*(rows[r.doc_id][1] or "").encode().lower().split(), None]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), len(own), n)
        assert r.base_score == pytest.approx(sum(np.log10((counts[w] + 1) / (n + kinds + 1)) for w in own))
        assert r.score < 0


def test_bytes_after_a_context_add_up_to_one(docs):
    model = likelihood.train(docs)
    context = int.from_bytes(b"abc de", "big") << 8
    costs = likelihood.string_costs(model, np.arange(256, dtype=np.uint64) + np.uint64(context))
    assert (10.0**costs).sum() == pytest.approx(1, abs=1e-4)


def test_mixing_is_fitted_to_all_texts(spark):
    """A choice of some texts by their keys would fit other weights to the same texts under other keys."""
    texts = [f"text {i} made up for this test has {i * i} and {i % 7} in it" for i in range(1500)]
    one, two = (likelihood.train(spark.createDataFrame([(i + k, t) for i, t in enumerate(texts)], "doc_id long, text string")) for k in (0, 10**6))
    assert np.allclose(one.weights, two.weights, atol=1e-4) and np.allclose(one.refined, two.refined, atol=1e-4)
    strings = likelihood.distinct_strings(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sum(np.frombuffer(r.n, np.int64).sum() for r in strings) == sum(len(t) + 1 for t in texts)
    found = np.concatenate([np.frombuffer(r.strings, np.uint64) for r in strings])
    assert len(found) == len(np.unique(found))


def test_shards_are_even_and_gapless(docs, rows):
    found = sharding.shard_layout(docs, 4).collect()
    assert sum(r["size"] for r in found) == sum(len((t or "").encode()) + 8 for _, t, *_ in rows)
    slots = collections.defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.doc_id, r.shard) for r in sharding.assign_shards(docs, 4).collect()} == {(r.doc_id, r.shard) for r in found}


def test_mix_comes_near_its_targets(spark):
    rows = [(i, words(i, 20), ("a", "b", None)[min(i % 10, 2)]) for i in range(400)]
    found = mixing.mix_plan(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    target, taken = {r.source: r.target for r in found}, collections.Counter()
    for r in found:
        taken[r.source] += r.times * r["size"]
        assert 0 <= r.times <= 3
    assert sum(target.values()) == pytest.approx(8000)
    assert target["a"] <= 3 * 800 and all(abs(taken[s] - target[s]) <= 20 for s in target)


def test_targets_of_equal_sources_add_up_to_all_words(spark):
    sizes = spark.createDataFrame([(s, 600) for s in ("a", "b", "c", "d", "e", None)], "source string, source_size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert target == pytest.approx({"a": 300, "b": 600, "c": 900, "d": 300, "e": 600, None: 900})


def test_benchmark_items_with_other_values_are_found(spark):
    item = "A train leaves the old station with 40 people and after 3 km only 40 minus 12 people stay on the train"
    moved = item.replace("40", "75").replace("12", "31")
    two_values = item.replace("with 40", "with 75").replace("only 40", "only 99")
    one_value = item.replace("40", "75").replace("12", "75")
    longer = moved.replace("A train leaves", "A train slowly leaves")
    one_typo = item.replace("only 40", "only 41") + " " + "until it comes to the last stop of the line near the sea"
    texts = [words(1, 50) + ". " + item + ". " + words(2, 50), moved, words(3, 90), None, "", two_values, one_value, longer, one_typo]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = one_typo.replace("41", "40")
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, ""), (10, whole)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.copied for r in decontamination.find_benchmark(df, benchmark).collect()}
    assert found.keys() == {(0, 7), (1, 7), (7, 7), (8, 10)}
    assert found[0, 7] == 1 and found[1, 7] < 0.8 <= found[8, 10] < 1


def test_variants_of_a_benchmark_item_do_not_hide_each_other(spark):
    item = "A train leaves the old station with 40 people and after 3 km only 12 people stay on the train"
    variant = item.replace("40", "75").replace("12", "31").replace("3 km", "8 miles")
    df = spark.createDataFrame([(0, f"{item}. {variant}."), (1, f"{variant}. {words(4, 30)}. {item}")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    found = decontamination.find_benchmark(df, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.share, r.copied) for r in found) == [(0, 7, 1, 1), (1, 7, 1, 1)]


def test_short_benchmark_items_are_found_inside_documents(spark):
    items = ["What is the capital of France?", "Define entropy", "17 3", "Add 5 and 6 to 7 twice now"]
    texts = [f"{words(1, 30)} 1) {items[0]} {words(2, 30)}", f"{words(3, 30)} (Define entropy) {words(4, 9)}", f"{words(5, 20)} 17 3 {words(6, 20)}"]
    texts += [f"{words(7, 20)} 18 4 {words(8, 20)}", f"{words(9, 20)}, add 8 and 9 to 2 twice now {words(10, 20)}", "What is the capital", "Define"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_benchmark(df, benchmark).collect()}
    assert found == {(0, 0), (1, 1), (2, 2), (4, 3)}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 8))
    rows = [(i, (centres[i % 6] + rng.normal(size=8) * 0.35).tolist()) for i in range(90)]
    rows += [(90, rows[0][1]), (91, None), (92, []), (93, [0.0] * 8), (94, [float("nan")] * 8), (95, [None] + [1.0] * 7)]
    unit = np.array([v / np.linalg.norm(v) for _, v in rows[:91]])
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    label = np.arange(91)
    for _ in range(91):
        label = np.minimum(label, np.where(linked, label, 99).min(1))
    found = {r.vec_id: (r.n_links, r.component_id) for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    expected = {i: (int(linked[i].sum()), int(label[i])) for i in range(91)} | {i: (0, i) for i in range(91, 96)}
    assert found == expected


def test_empty_tables_give_empty_results(docs, spark):
    none = docs.where("false")
    assert tokens.count_tokens(none, tokens.read_tokenizer()).isEmpty()
    assert language.identify(none, language.train(none)).isEmpty()
    assert personal_data.find_personal_data(none, personal_data.train(rounds=1)).isEmpty()
    assert likelihood.score_texts(none, none).isEmpty()
    assert sharding.shard_layout(none, 4).isEmpty() and sharding.assign_shards(none, 4).isEmpty()
    assert mixing.mix_plan(none).isEmpty() and mixing.mix(none).isEmpty()
    assert near_duplicates.near_duplicates(none).isEmpty() and repeats.without_repeats(none).isEmpty()
    items = none.selectExpr("doc_id AS item_id", "text")
    assert decontamination.find_benchmark(docs, items).isEmpty()
    assert vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()
