"""Every operator against a plain version on small rows, odd ones included."""

import itertools
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialkit.llm import (decontamination, language_model, license_scan, near_duplicates, repeated_passages,
                         secret_scan, source_mix, token_files, toxicity, vector_search)
from dialkit.llm.tables import Workspace

SCHEMA = "doc_id bigint, text string, source string, score string, row int, n int"


def prose(rng, words):
    return " ".join(rng.choice("ab cd efg hij klm no pq rst uvw xyz".split()) + str(rng.randrange(60)) for _ in range(words))


def frame(spark, texts):
    """Documents with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x", 1, 2) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    base = prose(rng, 80)
    words = base.split()
    rows = [(i, prose(rng, rng.randrange(1, 120))) for i in range(40)]
    rows += [(100, base), (101, base), (102, base.upper()), (103, " ".join(["new", *words[1:]])),
             (104, " ".join(words[:-4])), (105, None), (106, ""), (107, " \n\t "), (108, "one"), (109, "One"),
             (110, prose(rng, 30000))]
    return rows


def test_near_duplicates_match_brute_force(spark, texts):
    rows = near_duplicates.near_duplicates(frame(spark, texts), Workspace(spark, "test"), 2).collect()
    sets = {}
    for i, t in texts:
        w = (t or "").lower().split()
        sets[i] = set(zip(w, w[1:])) if len(w) > 1 else set(w)
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                common = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * common >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_tiles_join_what_any_pair_joins(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 100)
    draw = random.Random(3)
    # Made-up sets: copies of a few with some members exchanged, around the threshold.
    bases = [draw.sample(range(10_000), 30) for _ in range(4)]
    sets = {i: sorted({draw.randrange(10_000) if draw.random() < 0.09 else x for x in bases[i % 4]}) for i in range(60)}
    root = {i: i for i in sets}

    def join(a, b, root):
        old, new = root[a], root[b]
        root.update({k: new for k, v in root.items() if v == old})

    for a, b in itertools.combinations(sets, 2):
        common = len(set(sets[a]) & set(sets[b]))
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            join(a, b, root)
    left = spark.createDataFrame([(7, i, i, 0, 60, i != 0) for i in sets],
                                 "bucket bigint, id bigint, component bigint, main bigint, components bigint, outside boolean")
    shingles = spark.createDataFrame(list(sets.items()), "id bigint, shingles array<bigint>")
    found = {i: i for i in sets}
    for a, b in near_duplicates._all_links(left, shingles, 80).collect():
        join(a, b, found)

    def groups(r):
        return {frozenset(k for k in r if r[k] == v) for v in r.values()}

    assert groups(found) == groups(root) and 4 < len(groups(root)) < 60


def test_token_files_round_trip(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = [(200, "a  b　c  d\n\n e's it's <|endoftext|> x'll"), (201, " lead and trail ")]
    path = f"{Workspace(spark, 'test').path}/segments"
    token_files.write_tokens(frame(spark, texts + odd), path, file)
    found = {r.doc_id: r for r in token_files.read_token_digests(spark, path).collect()}
    from tokenizers import Tokenizer
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, t in sorted(texts + odd):
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_codes_give_random_access():
    ids = np.array([random.Random(i).choice([0, 255, 256, 65536, 2**32 - 1]) for i in range(2000)], np.uint32)
    segment = token_files.Segment(token_files.encode_segment(ids))
    assert [segment[i] for i in range(len(segment))] == segment.all().tolist() == ids.tolist()


def test_secrets_match_plain_search(spark):
    # These credentials are made up for the test.
    texts = [(1, "a TOKEN = 'abcdefgh1234' and passKey"), (2, "AKIA" + "Q" * 16 + " api-key: x apikey:12345678"),
             (3, "0" * 31 + "g" + "a" * 32), (4, None), (5, ""), (6, "é" * 50 + "secret:0123456789")]
    rows = {r.doc_id: r for r in secret_scan.find_secrets(frame(spark, texts)).collect()}
    assert len(rows) == 6 and not rows[4].secrets and not rows[5].secrets
    for i, t in texts:
        for rule in secret_scan.BASE_RULES:
            want = [(m.start(), m.end()) for m in re.finditer(rule.pattern, t or "") if len(m[rule.group]) >= rule.length]
            assert want == [(s.start, s.end) for s in rows[i].secrets if s.kind == rule.kind]
    assert secret_scan.trigram_query("[0-9a-f]+") is None
    assert secret_scan.trigram_query("ab(cd|e)f") == {frozenset({"abc", "bcd", "cdf"}), frozenset({"abe", "bef"})}


def test_licenses(spark):
    mit = license_scan.TEMPLATES["MIT"]
    texts = [(1, f"code {mit} end"), (2, "Licensed under the Apache License, Version 2.0."), (3, None), (4, ""),
             (5, "a license to say anything at all"), (6, "x " * 500 + mit.replace("free of charge", "gratis") + " y")]
    rows = {(r.doc_id, r.license) for r in license_scan.find_licenses(frame(spark, texts), Workspace(spark, "test")).collect()}
    assert rows == {(1, "MIT"), (2, "Apache-2.0 notice"), (6, "MIT")}


def test_licenses_equal_a_plain_search(spark):
    """Every template, alone and with changed words, in made-up text; each window of each text is compared in full."""
    rng, texts = random.Random(5), []
    for text in license_scan.TEMPLATES.values():
        for changes in (0, 1, 3):
            words = text.split()
            for at in rng.sample(range(len(words)), min(changes, len(words) - 1)):
                words[at] = "changed"
            around = [rng.choice(["lorem", "ipsum", "license", "software"]) for _ in range(60)]
            texts.append((len(texts), " ".join(around[:rng.randrange(60)] + words + around)))

    def shingles(text):
        words = re.sub(r"[\W_]+", " ", text.lower()).split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    expected = {}
    for i, text in texts:
        there = shingles(text)
        for name, template in license_scan.TEMPLATES.items():
            wanted = shingles(template)
            share = max(len(set(there[at:at + len(wanted)]) & set(wanted)) for at in range(len(there))) / len(set(wanted))
            if share >= license_scan.CONTAINED:
                expected[i, name] = round(share, 9)
    found = license_scan.find_licenses(frame(spark, texts), Workspace(spark, "test")).collect()
    assert {(r.doc_id, r.license): round(r.containment, 9) for r in found} == expected
    assert {name for _, name in expected} == set(license_scan.TEMPLATES)


def test_language_model(spark, texts):
    rows = {r.doc_id: r for r in language_model.score_held_out(
        frame(spark, texts), F.col("doc_id") % 5 == 0, Workspace(spark, "test")).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts}
    train = [w for i, t in tokens.items() if i % 5 for w in t]
    counts = {w: train.count(w) for w in set(train)}
    total = math.log10(len(train) + 0.1 * (len(counts) + 1))
    for i, t in tokens.items():
        assert rows[i].base_score == pytest.approx(sum(math.log10(counts.get(w, 0) + 0.1) - total for w in t))
        assert (rows[i].n_tokens, rows[i].n_known) == (len(t), sum(w in counts for w in t))
    assert rows[100].score > rows[100].base_score  # copies of it were learned


def test_automaton_probabilities_match_plain_counts_and_sum_to_one(spark, texts, monkeypatch):
    monkeypatch.setattr(language_model, "READ_BYTES", 3000)
    rows = language_model.score_held_out(frame(spark, texts), F.col("doc_id") % 5 == 0, Workspace(spark, "test")).collect()
    tokens = {i: (*(t or "").lower().split(), None) for i, t in texts}
    counts = Counter(t[a:a + n] for i, t in tokens.items() if i % 5 for n in (1, 2, 3) for a in range(len(t) - n + 1))
    words = [g for g in counts if len(g) == 1]
    total, once, twice = sum(counts[w] for w in words), *(sum(counts[w] == n for w in words) for n in (1, 2))
    discount = min(0.9, max(0.1, once / (once + 2 * twice)))

    def chance(sequence):
        """Probability of the last word after the others."""
        if len(sequence) == 1:
            return (counts[sequence] - discount if counts[sequence] else discount * len(words)) / total
        return (counts[sequence] + 2 * chance(sequence[1:])) / (counts[sequence[:-1]] + 2)

    for before in [(), tokens[1][:1], tokens[1][:2], tokens[101][4:6], ("unseen",), ("unseen", tokens[1][0])]:
        assert sum(chance((*before, *w)) for w in [*words, ("never",)]) == pytest.approx(1)
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens[r.doc_id]
        assert r.score == pytest.approx(sum(math.log10(chance(t[max(0, i - 2):i + 1])) for i in range(len(t))))


def test_language_model_without_training(spark):
    rows = language_model.score_held_out(frame(spark, [(1, "a b"), (2, None)]), F.lit(True), Workspace(spark, "test")).collect()
    assert sorted((r.doc_id, r.n_tokens, r.n_known, r.score) for r in rows) == [(1, 3, 0, 0), (2, 1, 0, 0)]


def test_language_model_keeps_context_in_a_large_corpus(spark):
    filler = " ".join(f"w{i % 50}" for i in range(30_000))
    rows = [(i, filler) for i in range(1, 21)] + [(i, "needle thread") for i in range(31, 34)] + [(40, "needle thread"), (41, "thread needle")]
    found = {r.doc_id: r for r in language_model.score_held_out(
        frame(spark, rows), F.col("doc_id") >= 40, Workspace(spark, "test")).collect()}
    assert found[40].train_tokens > 600_000 and found[40].base_score == pytest.approx(found[41].base_score)
    assert found[40].score > found[41].score + 3


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.normal(size=6)], i) for i in range(300)]
    rows += [(300, rows[7][1], 0), (301, None, 0), (302, [1.0, None], 0), (303, [float("nan")] * 6, 0), (304, [1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, score int")
    found = vector_search.top_k(df, F.col("vec_id") % 50 == 0, Workspace(spark, "test")).collect()
    usable = {i: np.floor(256 * np.array([*v, *[0] * (6 - len(v))])) for i, v, _ in rows if i not in (301, 302, 303)}
    for q in range(0, 301, 50):
        want = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == want


def test_repeated_passages(spark, texts):
    passage = prose(random.Random(9), 60).replace(" ab", ". ab")
    rows = [(1, f"Alone here. {passage}. End one."), (2, f"Something else {passage} goes on."), (3, "Alone here. Short."),
            (4, None), (5, "")]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(frame(spark, rows), Workspace(spark, "test")).collect()}
    assert set(found) == {2} and found[2].first_doc_ids == [1]
    assert len(found[2].text.split()) < 35 and found[2].text.startswith("Something else")


def test_any_fifty_repeated_words_lose_most(spark):
    draw = random.Random(21)
    rows = []
    for i in range(400):
        words = prose(draw, 50).split()
        wrapped = "".join(w + draw.choice(["\n", " ", " ", " "]) for w in words)
        rows += [(2 * i, f"{prose(draw, 30)} {' '.join(words)} {prose(draw, 30)}"), (2 * i + 1, f"{prose(draw, 30)} {wrapped} {prose(draw, 30)}")]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(frame(spark, rows), Workspace(spark, "test")).collect()}
    assert set(found) == {2 * i + 1 for i in range(400)}
    assert all(25 <= sum(len(p.split()) for p in r.removed) <= 52 for r in found.values())


def test_first_copy_stays_in_texts_that_repeat_themselves(spark):
    passage = prose(random.Random(31), 60)
    rows = [(1, " ".join(["again"] * 200)), (2, " ".join(["again"] * 60)), (3, f"{passage} {passage}\n{passage}")]
    found = {r.doc_id: r for r in repeated_passages.remove_repeats(frame(spark, rows), Workspace(spark, "test")).collect()}
    assert set(found) == {1, 2, 3}
    assert 25 <= len(found[1].text.split()) <= 25 + repeated_passages.WINDOW
    assert len(found[2].text.split()) <= repeated_passages.WINDOW
    assert found[3].text.startswith(passage) and len(found[3].text.split()) <= 60 + 2 * repeated_passages.WINDOW
    assert all(p == p.strip() for r in found.values() for p in r.removed)


def test_source_mix(spark, texts):
    docs, work = frame(spark, texts), Workspace(spark, "test")
    mixed = source_mix.mix_sources(docs, work)
    rows = mixed.collect()
    assert sorted(rows) == sorted(source_mix.mix_sources(docs, work).collect())
    assert len(rows) == len(texts) and all(0 <= r.taken <= 3 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2 * source_mix.BLOCK_WORDS
    assert source_mix.repeat_documents(docs, mixed).columns == docs.columns
    assert source_mix.apportion(10, [1, 2, 3], [9, 9, 9]).tolist() == [2, 3, 5]
    assert source_mix.targets([10, 90], [1, 1]).tolist() == [30, 70]


def test_mix_keeps_small_sources(spark):
    rows = [(0, prose(random.Random(1), 3000)), (1, "one two three four five"), (2, "six"), (3, prose(random.Random(2), 2000))]
    taken = {r.doc_id: r.taken for r in source_mix.mix_sources(
        frame(spark, rows).withColumn("source", F.when(F.col("doc_id") == 3, "0").otherwise(F.col("doc_id").cast("string"))),
        Workspace(spark, "test")).collect()}
    assert (taken[1], taken[2]) == (15, 3) and abs(sum(taken.values()) - 5006) <= source_mix.BLOCK_WORDS


def test_repeated_documents_keep_rows_without_id(spark):
    docs = frame(spark, [(1, prose(random.Random(1), 300)), (2, prose(random.Random(2), 300)), (3, prose(random.Random(3), 300))])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") != 2, F.col("doc_id")))
    mixed = source_mix.mix_sources(docs, Workspace(spark, "test"), weights=(1,))
    rows = source_mix.repeat_documents(docs, mixed).collect()
    assert sorted((r.doc_id or 0, r.source) for r in rows) == [(0, "s2"), (1, "s1"), (3, "s0")]


def test_benchmark_passages(spark, texts):
    item = prose(random.Random(11), 30)
    words = item.split()
    changed = " ".join("other" if i % 9 == 4 else w for i, w in enumerate(words))
    rows = texts + [(300, f"before {item} after"), (301, f"before {changed.upper()}, after"), (302, " ".join(words[:6]))]
    benchmark = spark.createDataFrame([(1, item, "x"), (2, None, "x"), (3, "too short", "x")], "item_id int, text string, n string")
    found = decontamination.contaminated(frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(300, 1), (301, 1)}


def test_short_benchmark_items_with_any_words_changed(spark):
    draw = random.Random(4)
    items = {n: [f"item{n}x{i}" for i in range(n)] for n in (1, 3, 7, 8, 9, 10, 12, 15, 16)}
    rows, want = [], set()
    for n, words in items.items():
        for changes in range(4):
            for places in itertools.combinations(range(n), changes):
                text = " ".join("other" if i in places else w for i, w in enumerate(words))
                rows.append((len(rows), f"{prose(draw, 3)} {text} {prose(draw, 3)}"))
                if changes == 0 or n >= 8 and 5 * changes <= n:
                    want.add((rows[-1][0], n))
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id int, text string")
    found = decontamination.contaminated(frame(spark, rows), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want


def test_toxicity_learns_and_scores_odd_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 40) + (" worthless clown." if i % 4 == 0 else "")) for i in range(2000)] + [(9000, None), (9001, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(2000)] + [(5, None)], "doc_id bigint, toxic int")
    docs = frame(spark, rows)
    machine = toxicity.train(docs, labels, F.col("doc_id") < 1500)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, machine).collect()}
    held_out = range(1500, 2000)
    assert len(scores) == 2002
    assert np.mean([(scores[i] >= 0.3) == (i % 4 == 0) for i in held_out]) > 0.98
    assert 0 <= scores[9000] == scores[9001] <= 1


def test_empty_tables(spark):
    docs, work = frame(spark, []), Workspace(spark, "test")
    assert near_duplicates.near_duplicates(docs, work).count() == 0
    assert source_mix.mix_sources(docs, work).count() == 0
    assert language_model.score_held_out(docs, F.lit(False), work).count() == 0
    assert repeated_passages.remove_repeats(docs, work).count() == 0
    assert license_scan.find_licenses(docs, work).count() == 0
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels, F.lit(True))).count() == 0
    assert secret_scan.summarise(secret_scan.find_secrets(docs)).count() == 0
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert decontamination.contaminated(docs, benchmark).count() == 0
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert vector_search.top_k(vectors, F.lit(True), work).count() == 0
    path = f"{work.path}/segments"
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_token_digests(spark, path).count() == 0
