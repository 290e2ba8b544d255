import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import permutations
from random import Random

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from carebridge.llm import byte_pairs, filter_audit, phrases
from tests.llm.odd_rows import ROWS, odd_documents

LOWER = {code: code + 32 for code in range(65, 91)}


def plain_collocations(docs, min_count, top):
    """Count every phrase of every text, one by one."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    rows = []
    for lang, found in counts.items():
        found = {phrase: n for phrase, n in found.items() if n >= min_count}
        within = Counter()
        for phrase, n in found.items():
            for i in range(len(phrase)):
                for j in range(i + 1, len(phrase) + (i > 0)):
                    within[phrase[i:j]] = max(within[phrase[i:j]], n)
        scored = []
        for phrase, a in found.items():
            if len(phrase) > 1 and within[phrase] < a:
                score, cut = min((1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k)
                                 for k in range(1, len(phrase)))
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:cut]], found[phrase[cut:]]))
        rows += [(lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                 for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


def test_collocations_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 3000)  # several shards a task
    random, common = Random(5), "the of and to in Über x\x01  ".split(" ")
    rows = [(k, "".join(random.choice([*common, "new york", "new york city hall", f"rare{random.randrange(400)}"])
                        + random.choice([" ", " ", " ", "\t", ", ", "\n"]) for _ in range(60)), random.choice(["en", "de", None]))
            for k in range(150)]
    rows += [(900, "New York " * 3000, "en"), (901, None, "en"), (902, "", None), (903, "one", "fr"), (903, "one", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr(
        "*", "'mine' AS n", "1 AS score", "2 AS phrase").repartition(3)
    got = phrases.collocations(docs, min_count=8, top=40)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    expected = plain_collocations([(lang, text) for _, text, lang in rows], 8, 40)
    assert len(expected) > 60 and sorted(map(tuple, got.collect())) == expected
    assert phrases.collocations(docs.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 5))
def test_index_finds_every_phrase_once(words, depth):
    found = {}
    for length, places, counts in phrases.WordIndex(np.array(words, np.int64), depth).phrases(depth):
        found |= {tuple(words[p:p + length]): n for p, n in zip(places.tolist(), counts.tolist(), strict=True)}
    spans = (tuple(words[i:i + k]) for k in range(1, depth + 1) for i in range(len(words) - k + 1))
    assert found == Counter(span for span in spans if 0 not in span)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    a, part, total = 3_000_000_000, 4_000_000_007, 9_000_000_000_011
    table = spark.createDataFrame([("en", "", total), ("en", "x", part), ("en", "y", part), ("en", "x y", a)],
                                  "lang string, phrase string, n long")
    monkeypatch.setattr(phrases, "phrase_counts", lambda *_: table)
    assert phrases.collocations(table).first().score == 1000 * a * total // part ** 2


def plain_audit(docs, labels):
    """Apply the five filters one after another in every order."""
    least, parts, rows = {}, defaultdict(list), {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            least[text or ""] = min(least.get(text or "", doc_id), doc_id)
    for doc_id, text, part in docs:
        text, words = text or "", re.findall("[^\x20\x09-\x0D]+", text or "")
        fails = (len(words) < 50, 100 * len(set(words)) < 65 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), bool(re.search(r"[#$%&*|]", text)),
                 doc_id is not None and least[text] < doc_id)
        parts[part or ""].append((set(np.array(list("ABCDE"))[list(fails)].tolist()), *labels.get(doc_id, (0, 0))))
    for part, all_docs in parts.items():
        share = Counter()
        for order in permutations("ABCDE"):
            left, gone = all_docs, []
            for step, name in enumerate(order, 1):
                removed = [doc for doc in left if name in doc[0]]
                left = [doc for doc in left if name not in doc[0]]
                share[name] += len(removed)
                rows[part, "".join(order), step] = [
                    len(left), len(removed), sum(name in doc[0] for doc in gone), sum(doc[0] == {name} for doc in all_docs),
                    sum(doc[1] for doc in removed), sum(doc[2] for doc in removed)]
                gone += removed
        for (own, order, step), row in rows.items():
            if own == part:
                row.append(share[order[step - 1]])
    return {(*key, *row) for key, row in rows.items()}


def test_filter_orders_equal_applying_the_filters(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "COPIES_PER_TASK", 3)  # the group of copies is dealt over several tasks
    long = " ".join(f"w{k}" for k in range(80))
    rows = ROWS + [(20 + k, long, "abc"[k % 3]) for k in range(12)] + [(40, long + " | x", "a"), (41, "A " * 70, None)]
    labels = {1: (1, 0), 2: (1, 1), 21: (0, 1), 25: (1, 0), 40: (1, 1)}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(1, None, None), (77, 1, 1)],
                                  "doc_id long, quality int, toxic int")
    docs = odd_documents(spark, rows)
    got = filter_audit.filter_orders(filter_audit.failure_combinations(docs, table))
    assert {tuple(row) for row in got.collect()} == plain_audit(rows, labels)
    assert filter_audit.filter_orders(filter_audit.failure_combinations(docs.limit(0), table)).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_pairs.Vocabulary.read(os.path.join(folder, byte_pairs.VOCABULARY))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=vocabulary.ranks, special_tokens={})


def test_tokens_are_those_of_the_library(spark, vocabulary, library):
    random, parts = Random(3), ["a", "th", "ing", " ", "  ", "\n", "é", "ß", "中文", "12", "!", "...", "\U0001f600", "'s", "д", "̈"]
    texts = ["".join(random.choices(parts, k=random.randrange(40))) for _ in range(2000)]
    texts += ["<|endoftext|>", "ab" * 30_000, " " * 5000, "\U0001f600" * 3000]
    docs = odd_documents(spark, ROWS + [(100 + k, text, None) for k, text in enumerate(texts)])
    encoded = byte_pairs.encoded_texts(docs, vocabulary)
    wanted = [(doc_id, text or "") for doc_id, text, _ in ROWS] + [(100 + k, text) for k, text in enumerate(texts)]
    got = Counter((row.doc_id, bytes(row.ids)) for row in encoded.collect())
    assert got == Counter((k, np.array(library.encode_ordinary(text), "<u4").tobytes()) for k, text in wanted)
    assert Counter((row.doc_id, bytes(row.decoded)) for row in byte_pairs.decoded_texts(encoded, vocabulary).collect()) == Counter(
        (k, text.encode()) for k, text in wanted)
    digests = byte_pairs.token_digests(encoded, vocabulary).where("doc_id = 1").first()
    ids = library.encode_ordinary(ROWS[0][1])
    assert digests[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                           hashlib.sha256(ROWS[0][1].encode()).hexdigest())
    assert byte_pairs.encoded_texts(docs.limit(0), vocabulary).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.data())
def test_changed_bytes_are_encoded_as_if_new(vocabulary, data):
    piece = st.text(st.sampled_from("abehinrst"), max_size=200).map(str.encode)
    old, new, more = data.draw(piece), data.draw(piece), data.draw(piece)
    start = data.draw(st.integers(0, len(old)))
    end = data.draw(st.integers(start, len(old)))
    prefixes = byte_pairs.Prefixes(vocabulary, old)
    prefixes.replace(start, end, new)
    prefixes.append(more)
    fresh = byte_pairs.Prefixes(vocabulary, old[:start] + new + old[end:] + more)
    assert (prefixes.data, prefixes.last, prefixes.tokens()) == (fresh.data, fresh.last, fresh.tokens())


def test_a_change_costs_little(vocabulary):
    prefixes = byte_pairs.Prefixes(vocabulary, b"thereinthebest" * 2000)
    assert prefixes.replace(9000, 9003, b"x") < 10 * vocabulary.longest
