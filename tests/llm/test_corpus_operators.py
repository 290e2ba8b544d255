import math
import re
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import corpus_pipeline
from carebridge.llm import language_model, line_dedup, mixing, near_duplicates, sharding
from tests.llm.odd_rows import PROSE, odd_documents

WORD = re.compile("[^\x20\x09-\x0D]+")


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 50), max_size=9), st.integers(1, 4))
def test_cuts_reach_the_smallest_largest_shard(sizes, n_shards):
    def largest(cuts):
        edges = [0, *cuts, len(sizes)]
        return max(sum(sizes[a:b]) for a, b in zip(edges, edges[1:], strict=False))

    best = min(largest(cuts) for cuts in combinations(sorted(list(range(len(sizes) + 1)) * n_shards), n_shards - 1))
    cuts = sharding.minimax_cuts(sizes, n_shards)
    assert cuts == sorted(cuts) and len(cuts) == n_shards - 1 and largest(cuts) == best


def test_shards_keep_equal_texts_together_and_number_rows_without_gaps(spark):
    docs = odd_documents(spark)
    rows = sharding.shard_plan(docs, 3).collect()
    assert len(rows) == docs.count()
    slots, shards = defaultdict(list), defaultdict(set)
    for row in rows:
        slots[row.shard].append(row.slot)
        shards[row.text_crc32].add(row.shard)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert all(len(own) == 1 for own in shards.values())
    placed = sharding.assign_shards(docs, 3)
    assert placed.columns == docs.columns and {r.shard for r in placed.collect()} <= {0, 1, 2}
    assert sharding.shard_plan(docs.limit(0), 3).count() == 0


def test_source_targets_share_out_what_capped_sources_leave(spark):
    sizes = {"a": 100, "b": 1000, "c": 10, None: 400}
    weights, left, target = {"a": 5, "b": 2, "c": 1, None: 5}, 1.5 * sum(sizes.values()), dict.fromkeys(sizes, 0.0)
    while left > 1e-6:  # deal out by weight again and again; full sources take no more
        free = [s for s in sizes if target[s] < 2 * sizes[s]]
        share, total = left, sum(weights[s] for s in free)
        for s in free:
            more = min(share * weights[s] / total, 2 * sizes[s] - target[s])
            target[s], left = target[s] + more, left - more
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table).collect()}
    assert got == {s: pytest.approx(t) for s, t in target.items()}


def test_mix_meets_its_targets_and_repeats(spark):
    rows = [(k, " ".join(["word"] * (1 + k * 7919 % 60)), "abc"[k % 7 % 3]) for k in range(600)]
    docs = odd_documents(spark, rows)
    plan = mixing.mix_plan(docs)
    per_source = plan.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    assert all(abs(r.taken - r.target) <= 3 for r in per_source)
    assert plan.agg(F.max("copies")).first()[0] <= 2
    assert sorted(plan.collect()) == sorted(mixing.mix_plan(docs.repartition(5)).collect())
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_mix_takes_odd_rows(spark):
    docs = odd_documents(spark)
    assert mixing.mix_plan(docs).count() == docs.count()
    assert mixing.mixed_documents(docs).columns == docs.columns
    assert mixing.mix_plan(docs.limit(0)).count() == 0 and mixing.mixed_documents(docs.limit(0)).count() == 0


def shingles(text):
    words = WORD.findall(text or "")
    return {tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set())


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    base = PROSE.split()
    rows = [(100 + k, " ".join(base[:k % 40] + [f"new{k}"] + base[k % 40 + 1:]), "a") for k in range(40)]  # one large class
    chain = [f"c{k}" for k in range(400)]
    rows += [(200 + k, " ".join(chain[12 * k:12 * k + 150]), "a") for k in range(20)]  # only neighbours are similar
    rows += [(1, PROSE, None), (2, PROSE, None), (3, None, None), (4, "", None), (5, "a b", None), (6, "a b", None), (7, "a", None)]
    sets = {k: shingles(text) for k, text, _ in rows}
    links, class_of = Counter(), {k: k for k in sets}
    for a, b in combinations(sorted(sets), 2):
        if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            links.update((a, b))
            old, new = sorted((class_of[a], class_of[b]), reverse=True)
            class_of = {k: new if c == old else c for k, c in class_of.items()}
    docs = odd_documents(spark, [*rows, (None, PROSE, None)])
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicate_links(docs).collect()}
    assert found == {k: (class_of[k], links[k]) for k in sets} | {None: (None, 0)}
    kept = near_duplicates.first_of_each_class(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {*class_of.values(), None}
    assert near_duplicates.near_duplicate_links(docs.limit(0)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 6), max_size=12), st.lists(st.integers(0, 6), max_size=12))
def test_common_blocks_are_equal_and_in_order(earlier, later):
    blocks = sorted(line_dedup.common_blocks(earlier, later))
    assert all(earlier[a:a + n] == later[b:b + n] for a, b, n in blocks)
    assert all(a + n <= c and b + n <= d for (a, b, n), (c, d, _) in zip(blocks, blocks[1:], strict=False))
    assert line_dedup.common_blocks(earlier, earlier) == ([(0, 0, len(earlier))] if earlier else [])


def test_later_documents_lose_shared_passages(spark):
    passage = "\n".join(" ".join(f"w{line}x{k}" for k in range(12)) for line in range(5))
    rows = [(1, f"first\n{passage}\nend", None), (2, f"mine\n{passage}\n\nalso mine", None), (3, "first\nend", None),
            (4, passage, None), (5, None, None), (6, "", None), (None, passage, None)]
    found = {r.doc_id: (r.n_removed_lines, r.text) for r in line_dedup.without_repeats(odd_documents(spark, rows)).collect()}
    assert found == {1: (0, rows[0][1]), 2: (5, "mine\n\nalso mine"), 3: (0, "first\nend"), 4: (5, ""), 5: (0, None), 6: (0, ""),
                     None: (0, passage)}
    assert line_dedup.without_repeats(odd_documents(spark).limit(0)).count() == 0


def test_passages_go_whatever_else_holds_their_lines(spark):
    one, two, three, four = (" ".join(f"l{line}x{k}" for k in range(20)) for line in range(4))
    short = "\n".join(f"item{k}" for k in range(30))
    texts = {1: one, 2: two, 3: f"{one}\n{two}\n{three}", 4: f"mine\n{one}\n{two}\n{three}",  # lines with earlier holders
             5: f"{four}\n{short}\nbetween\n{four}\n{short}", 6: f"{four}\n{short}\nother",  # repeated by the earliest
             7: f"a\n{three}\n{four}", 8: f"b\n{three}\n{four}\nc\n{three}\n{four}\nd",  # repeated by a later one
             9: f"e\n{three}\n{four}\nf\n{one}\n{two}\ng", 10: f"{one}\n{two}\nh\n{three}\n{four}"}  # in another order
    docs = odd_documents(spark, [(k, text, None) for k, text in texts.items()])
    found = {r.doc_id: r.text for r in line_dedup.without_repeats(docs).collect()}
    assert found == {k: texts[k] for k in (1, 2, 3, 5, 7)} | {4: "mine", 6: "other", 8: "b\nc\nd", 9: "e\nf\ng", 10: "h"}


def test_scores_equal_a_plain_count_and_beat_it_on_held_out_texts(spark, monkeypatch):
    monkeypatch.setattr(language_model, "HEAD_WORDS", 40)  # so that the rarer words take the join
    line = ["the", "cat", "sat", "on", "a", "mat", "while", "it", "rained"]
    rows = [(k, " ".join(line[(k + i) % 9] for i in range(60)) + f" Rare{k % 30} rare{k % 30}b", "a") for k in range(120)]
    rows += [(500, None, None), (501, "", None), (502, "unseen words", None)]
    found = {r.doc_id: r for r in language_model.language_scores(odd_documents(spark, rows)).collect()}
    tokens = {k: [*WORD.findall((text or "").lower()), None] for k, text, _ in rows}
    held = {k: zlib.crc32(str(k).encode()) % 10 == 0 for k in tokens}
    counts = Counter(t for k, own in tokens.items() if not held[k] for t in own)
    total = counts.total()
    for k, own in tokens.items():
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        row = found[k]
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[k], len(own), total)
        assert row.n_known == sum(t in counts for t in own) and row.base_score == pytest.approx(base)
    assert sum(r.score - r.base_score for r in found.values() if r.held_out and r.n_tokens > 5) > 0
    assert language_model.language_scores(odd_documents(spark).limit(0)).count() == 0


def test_probabilities_are_normalised_and_learned_from_context():
    np = language_model.np
    tokens = np.arange(6000) * 7 % 300  # each token follows from the one before it
    examples = np.stack([np.roll(tokens, k) for k in range(language_model.CONTEXT + 1)], 1)
    model = language_model.Model(np.bincount(tokens)).train(np.tile(examples, (10, 1)))
    units = np.arange(300)
    for row in (0, 17, 250):
        chances = 10.0 ** model.log_probabilities(np.tile(examples[row, 1:], (300, 1)), units)
        assert chances.sum() == pytest.approx(1, abs=1e-4)
        assert chances.argmax() == tokens[row]


def test_the_model_learns_from_every_token_once(spark, monkeypatch):
    np, rounds = language_model.np, []
    texts = [f"text {k} " + "word " * (k % 50) for k in range(400)]
    docs = odd_documents(spark, [(k, text, None) for k, text in enumerate(texts)])
    vocabulary = language_model.build_vocabulary(language_model.count_words(docs, "text"))
    monkeypatch.setattr(language_model, "SHARE", 1)
    learn = language_model.learn_apart

    def learn_and_note(docs, *rest):
        rounds.append([row.text for row in docs.collect()])
        return learn(docs, *rest)

    monkeypatch.setattr(language_model, "learn_apart", learn_and_note)
    language_model.train_model(docs, "doc_id", "text", vocabulary)
    assert len(rounds) > 1 and sorted(sum(rounds, [])) == sorted(texts)
    doc = np.repeat([0, 1, 2], [1, 70, 40])
    runs = vocabulary.runs(np.arange(111) % vocabulary.n_units, doc)
    contexts = vocabulary.contexts(np.arange(111) % vocabulary.n_units, doc)
    found = [row[k:k + language_model.CONTEXT + 1].tolist() for row in runs for k in reversed(range(language_model.RUN))]
    assert [example for example in found if example[0] < vocabulary.n_units] == np.column_stack((range(111), contexts)).tolist()


def test_each_learner_sends_one_model_however_its_texts_are_partitioned(spark):
    np = language_model.np
    docs = spark.createDataFrame([(f"text {k} " + "word " * k, k) for k in range(5)], "text string, learner int")
    vocabulary = language_model.build_vocabulary(language_model.count_words(docs, "text"))
    one, many = (language_model.learn_apart(own, vocabulary, language_model.Model(vocabulary.unit_counts))
                 for own in (docs.coalesce(1), docs.repartition(9)))
    assert all(np.array_equal(a.values, b.values) for a, b in zip(one.parts, many.parts, strict=True))


def test_more_words_get_vectors_as_the_corpus_grows(spark):
    sizes = []
    for n in (10_000, 640_000):
        counts = spark.range(5000).selectExpr("id as word", "id % 700 as ending", f"{n} div 5000 as n")
        vocabulary = language_model.build_vocabulary(counts)
        assert vocabulary.unit_counts.sum() == vocabulary.n_tokens == n
        sizes.append(len(vocabulary.own))
    assert sizes == [689, 2758]


def test_each_stage_of_the_pipeline_takes_effect(spark, tmp_path):
    item = " ".join(f"token{k}" for k in range(30))
    texts = [" ".join(f"d{d}w{k}" for k in range(40)) for d in range(8)]
    rows = [*((k, text, "ab"[k % 2]) for k, text in enumerate(texts)), (20, texts[0], "a"), (21, "short", "a"), (22, f"x {item}", "b")]
    odd_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in kept} == set(range(8)) and {r.shard for r in kept} <= set(range(24)) and len(kept) > 8


def test_copies_linked_only_through_their_original_are_one_class(spark):
    # Each made-up copy replaces two words, so it is similar to the original and hardly to any other copy.
    random = Random(3)
    original = [f"w{random.randrange(10 ** 7)}" for _ in range(110)]
    texts = [original]
    for k in range(300):
        copy = list(original)
        copy[random.randrange(8, 50)], copy[random.randrange(58, 102)] = f"x{k}", f"y{k}"
        texts.append(copy)
    random.shuffle(texts)
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_links(docs).collect()
    assert len(found) == 301 and {row["class_id"] for row in found} == {0}
    assert max(row["n_links"] for row in found) == 300


def test_repeated_rows_count_as_copies_in_links(spark):
    edited = PROSE.replace("word5x5 ", "other ")
    rows = [(1, PROSE, None), (1, PROSE, None), (2, edited, None), (3, "another text that stands alone", None)]
    found = near_duplicates.near_duplicate_links(odd_documents(spark, rows)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 3, 0)]


@pytest.mark.parametrize(("families", "copies", "changed"), [(150, 4, 2), (40, 31, 3)])
def test_near_duplicates_on_one_template_are_all_found(spark, families, copies, changed):
    random, template, rows = Random(11), [f"t{k}" for k in range(160)], []
    for family in range(families):
        # The families are about 75 % alike, the texts of a family more than 80 %.
        own = [f"f{family}x{k}" if k % 40 in (7, 8, 9) else word for k, word in enumerate(template)]
        for copy in range(copies):
            words = own.copy()
            for place in random.sample(range(160), changed if copy else 0):
                words[place] = f"c{family}x{copy}x{place}"
            rows.append((len(rows), " ".join(words)))
    sets = [shingles(text) for _, text in rows]
    links, group = Counter(), list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        common = len(sets[i] & sets[j])
        if common >= 0.8 * (len(sets[i]) + len(sets[j]) - common):
            links.update((i, j))
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    got = near_duplicates.near_duplicate_links(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.class_id, r.n_links) for r in got} == {(i, group[i], links[i]) for i in range(len(rows))}
    assert len(set(group)) > families // 2
