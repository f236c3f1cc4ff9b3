"""Text operators against plain versions on small tables with odd rows, all made up here."""

import math
import os
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from snaplinks.llm import backoff, batches, components, jaccard, line_store, maxscore, mixing, ordinal, packing, queries, repetition, token_counts, token_files

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, shard int, component string"
LINE = "This line of text stands in many documents."
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()


def prose(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + "."


ROWS = [
    (1, None), (2, ""), (3, "  \t "), (4, "word"), (5, "two words"), (6, f"{LINE}\nown line six"),
    (7, f"  {LINE.upper()} \nown line seven"), (8, f"{LINE}\n{LINE}\nown"), (9, LINE), (10, "a<|endoftext|>b Café ½ 漢字 ﬁ"),
    (11, prose(1, 400)), (12, prose(1, 400)), (13, prose(1, 398)), (14, prose(2, 30000)), (15, "x" * 20000),
    (16, "same words again and again " * 40), (17, "\r\nÉtat de\x1cl'art 12,5 % # $ | <b>"), (None, f"{LINE}\nno id"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if (i or 0) % 5 == 0 else f"s{(i or 0) % 3}", None, 1, 2, "c") for i, t in ROWS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokens():
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in ROWS}


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_token_counts_equal_the_library(docs, empty, tokens):
    got = by_id(token_counts.token_counts(docs))
    for i, text in ROWS:
        assert (got[i].n_bytes, got[i].n_tokens) == (len((text or "").encode()), len(tokens[i]))
        assert got[i].over_limit == (len(tokens[i]) > 2048)
    assert token_counts.token_counts(empty).count() == 0


def test_repetition_counts_equal_plain_counts(docs, empty):
    got = by_id(repetition.quality_rules(docs))
    for i, text in ROWS:
        data = (text or "").encode()
        words, lines, seen, dup = data.split(), data.split(b"\n"), set(), 0
        for line in lines:
            dup += line in seen
            if line.split():
                seen.add(line)
        windows = Counter(tuple(words[j : j + 5]) for j in range(len(words) - 4))
        repeated = {j + k for j in range(len(words) - 4) if windows[tuple(words[j : j + 5])] > 1 for k in range(5)}
        expected = (len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), dup, len(repeated))
        assert tuple(got[i])[1:6] == expected
        assert got[i].base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
    assert not got[16].kept and not got[1].kept
    assert repetition.quality_rules(empty).count() == 0


def cleaned(rows, held):
    key = lambda line: line.encode().strip().lower().decode()
    owners = defaultdict(set)
    for i, text in held:
        if i is not None:
            for line in (text or "").split("\n"):
                owners[key(line)].add(i)
    shared = {k: max(v) for k, v in owners.items() if len(k) >= 20 and len(v) >= 3}
    return {i: "\n".join(x for x in (t or "").split("\n") if key(x) not in shared or shared[key(x)] == i) for i, t in rows}


def test_line_store_follows_additions_and_deletions(spark, docs, empty):
    store = line_store.LineStore(spark, batches.new_folder(spark, "test-lines"), shards=4)
    store.add(docs)
    assert {r.doc_id: r.text for r in store.clean(docs).collect()} == cleaned(ROWS, ROWS)
    store.delete(docs.filter("doc_id = 9"))
    rest = [r for r in ROWS if r[0] != 9]
    assert {r.doc_id: r.text for r in store.clean(docs).collect()} == cleaned(ROWS, rest)
    store.delete(docs.filter("doc_id in (7, 8)"))
    assert {r.doc_id: r.text for r in store.clean(docs).collect()} == {i: t or "" for i, t in ROWS}
    store.add(docs.filter("doc_id in (7, 8, 9)"))
    assert {r.doc_id: r.text for r in store.clean(docs).collect()} == cleaned(ROWS, ROWS)
    assert line_store.drop_shared_lines(empty).count() == 0


def test_line_store_finds_all_lines_after_a_filter_overflows(spark):
    # Made-up documents; the second load repeats far more lines than the first filter has room for.
    loads = [
        [(i, "\n".join(f"{name} line number {n} of many" for n in range(count))) for i in range(first, first + 3)]
        for first, name, count in ((1, "early", 5), (4, "later", 300), (7, "last", 1))
    ]
    store = line_store.LineStore(spark, batches.new_folder(spark, "test-overflow"), shards=1)
    for rows in loads:
        store.add(spark.createDataFrame(rows, "doc_id long, text string"))
    rows = sum(loads, [])
    got = store.clean(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in got.collect()} == cleaned(rows, rows)


def plain_scores(rows):
    words = {i: (t or "").encode().split() for i, t in rows}
    single = Counter(w for ws in words.values() for w in ws)
    pairs, total = Counter(p for ws in words.values() for p in zip(ws, ws[1:])), sum(map(len, words.values()))
    for i, ws in words.items():
        if not ws:
            yield i, 0, None
            continue
        score = math.log(single[ws[0]] / total)
        for a, b in zip(ws, ws[1:]):
            score += math.log(pairs[a, b] / single[a]) if pairs[a, b] > 1 else math.log(0.4 * single[b] / total)
        yield i, len(ws), pytest.approx(score / len(ws))


def test_pair_scores_equal_a_plain_model(docs, empty):
    got = by_id(backoff.score_documents(docs))
    for i, n, score in plain_scores(ROWS):
        assert (got[i].n_words, got[i].log_score) == (n, score)
    assert backoff.score_documents(empty).count() == 0


@pytest.mark.parametrize("vocabulary", [0, 20, 900])
def test_rare_words_keep_their_own_counts(spark, vocabulary):
    rng = np.random.default_rng(5)
    # Made-up words, a few of them frequent and most of them rare, in phrases that recur.
    phrases = [" ".join(f"w{int(w)}" for w in 3000 * rng.random(4) ** 3) for _ in range(1500)]
    rows = [(i, " ".join(rng.choice(phrases, 40))) for i in range(120)]
    texts = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = by_id(backoff.score_documents(texts, backoff.BackoffParams(vocabulary=vocabulary)))
    for i, n, score in plain_scores(rows):
        assert (got[i].n_words, got[i].log_score) == (n, score)


def grams(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_similar_documents_miss_no_link(spark, empty):
    rng, rows = np.random.default_rng(5), list(ROWS)
    for family in range(12):
        base = [f"w{x}" for x in rng.integers(0, 5000, int(rng.integers(8, 400)))]
        for copy in range(12):
            words = list(base)
            for at in rng.integers(0, len(words), int(rng.integers(0, max(2, len(words) // 25)))):
                words[at] = f"v{rng.integers(0, 99)}"
            rows.append((100 + family * 20 + copy, " ".join(words)))
    rows.append((None, rows[-1][1] + " more"))  # a text of its own without an id
    made = spark.createDataFrame([(i, t, 7) for i, t in [*rows, rows[-2]]], "doc_id long, text string, node int")
    for n, percent in ((3, 90), (5, 80)):
        sets = {i: grams(t, n) for i, t in rows if i is not None}
        group = {i: i for i in sets}

        def root(i):
            return i if group[i] == i else root(group[i])

        ids = sorted(sets)
        for x, a in enumerate(ids):
            for b in ids[x + 1 :]:
                shared = len(sets[a] & sets[b])
                if shared and 100 * shared >= percent * len(sets[a] | sets[b]) and root(a) != root(b):
                    one, other = sorted((root(a), root(b)))
                    group[other] = one
        got = by_id(jaccard.similar_documents(made, n, percent))
        assert {i: (got[i].n_shingles, got[i].component_id) for i in ids} == {i: (len(sets[i]), root(i)) for i in ids}
        assert len(got) == len(ids) + 1 and jaccard.similar_documents(made, n, percent).count() == len(rows) + 1
    assert jaccard.similar_documents(empty).count() == 0


def test_links_through_a_text_without_id_and_texts_that_share_an_id(spark):
    base = [f"w{x}" for x in range(200)]
    bridge = base[:190] + [f"x{x}" for x in range(10)]
    far = base[:180] + [f"y{x}" for x in range(10)] + [f"x{x}" for x in range(10)]
    other = [f"z{x}" for x in range(200)]
    rows = [(5, base), (None, bridge), (9, far), (7, other), (7, [*other[:-1], "end"]), (7, base[:199]), (8, other)]
    made = spark.createDataFrame([(i, " ".join(t)) for i, t in rows], "doc_id long, text string")
    got = Counter((r.doc_id, r.component_id) for r in jaccard.similar_documents(made, 3, 85).collect())
    assert got == {(5, 5): 1, (None, 5): 1, (9, 5): 1, (7, 7): 2, (7, 5): 1, (8, 7): 1}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = np.random.default_rng(3)
    base = [f"w{x}" for x in range(60)]
    rows = []
    for i in range(240):  # made-up texts that differ in their last words, in three families
        words = base + [f"f{i % 3}"] * (i % 3) * 9 + [f"e{rng.integers(0, 50)}"]
        rows.append((i, " ".join(words), 7))
    nodes = [tuple(sorted(grams(t, 1))) for _, t, _ in rows]
    made = spark.createDataFrame(rows, "doc_id long, text string, node int")
    whole = {r.doc_id: r.component_id for r in jaccard.similar_documents(made, 1, 96).collect()}
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    assert {r.doc_id: r.component_id for r in jaccard.similar_documents(made, 1, 96).collect()} == whole
    group = list(range(240))
    for i in range(240):
        for j in range(i):
            one, other = set(nodes[i]), set(nodes[j])
            if 100 * len(one & other) >= 96 * len(one | other) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert whole == dict(enumerate(group))


def test_large_texts_that_share_much_are_told_apart_by_sketches(spark, monkeypatch):
    common = " ".join(f"w{x}" for x in range(4860))
    rows = [(i, " ".join([common, *(f"t{i}x{x}" for x in range(3240))])) for i in range(4)]
    rows.append((9, " ".join([rows[0][1], *(f"u{x}" for x in range(200))])))
    left, store = [], batches.Scratch.stored

    def watched(scratch, df, name):
        table = store(scratch, df, name)
        if name == "undecided":
            left.append(table.select("node").distinct().count())
        return table

    monkeypatch.setattr(batches.Scratch, "stored", watched)
    made = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard.similar_documents(made, 1, 80).collect()}
    assert got == {0: 0, 1: 1, 2: 2, 3: 3, 9: 0}
    assert left[-1] <= 2  # at most the two similar texts are compared word by word


def test_stored_tables_leave_no_shuffle_files(spark):
    roots = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()

    def files():
        return {f for root in roots for _, _, names in os.walk(root.getPath()) for f in names if f.startswith("shuffle_")}

    before = files()
    table = batches.stored(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.time() + 20
    while files() - before and time.time() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 1000


@pytest.mark.parametrize("held", [3, 1000])
def test_components_equal_a_plain_search(spark, monkeypatch, held):
    monkeypatch.setattr(components, "HELD", held)
    rng = np.random.default_rng(4)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 300, (170, 2))] + [(i, i + 1) for i in range(400, 460)] + [(None, 3), (5, 5)]
    least = {x: x for pair in pairs for x in pair if x is not None}
    for _ in least:
        for a, b in pairs:
            if a is not None:
                least[a] = least[b] = min(least[a], least[b])
    with batches.Scratch(spark) as scratch:
        links = spark.createDataFrame(pairs, "a long, b long").repartition(5)
        got = [tuple(r) for r in components.components(links, scratch).collect()]
        folders = scratch.folders
        assert all(map(os.path.exists, folders))
    assert sorted(got) == sorted((x, low) for x, low in least.items() if x != low)
    assert folders and not any(map(os.path.exists, folders))


def test_quality_grades_hold_on_documents_not_used_for_fitting(spark, docs, empty):
    rng, rows, grades = np.random.default_rng(9), [], []
    for i in range(600):  # invented texts: insults are the worst grade, shouting is poor
        words, grade = list(rng.choice(WORDS, 60)), i % 3
        if grade == 0:
            words[int(rng.integers(0, 60))] = "nincompoop"
        if grade == 1:
            words = [w.upper() + "!!" for w in words]
        rows.append((i, " ".join(words)))
        grades.append((i, grade))
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    rated = spark.createDataFrame(grades + [(None, 1), (5, None)], "doc_id long, grade int")
    model = ordinal.fit(texts, rated.filter("doc_id < 300 or doc_id is null"))
    got = by_id(ordinal.grade_documents(texts.filter("doc_id >= 300"), model))
    assert np.mean([got[i].kept == (i % 3 == 2) for i in range(300, 600)]) > 0.97
    assert all(np.diff(model.thresholds) >= 0)
    assert len(ordinal.grade_documents(docs, model).collect()) == len(ROWS)
    assert ordinal.grade_documents(empty, ordinal.fit(empty, rated.limit(0))).count() == 0


def test_token_files_round_trip(spark, docs, empty, tokens):
    folder = batches.new_folder(spark, "test-tokens")
    token_files.write_token_files(docs, folder)
    got = token_files.with_global_start(token_files.read_token_files(spark, folder)).collect()
    before = 0
    for row in sorted(got, key=lambda r: (r.doc_id is not None, r.doc_id)):
        expected = np.array(tokens[row.doc_id] + [1], "<u4").tobytes()
        assert bytes(row.ids) == expected and row.ids_crc32 == zlib.crc32(expected)
        assert (row.start, row.n_tokens) == (before, len(expected) // 4)
        before += row.n_tokens
    assert len(got) == len(ROWS)
    values = np.array([0, 255, 256, 65535, 65536, 1 << 24, (1 << 32) - 1], np.uint32)
    assert (token_files.expand(*token_files.compress(values), len(values)) == values).all()
    nothing = batches.new_folder(spark, "test-tokens")
    token_files.write_token_files(empty, nothing)
    assert token_files.read_token_files(spark, nothing).count() == 0


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.normal(0, 0.2, (5000, 12)), 2)
    vectors[100:400] = vectors[100]
    rows = [(i, [float(x) for x in v], "a") for i, v in enumerate(vectors)]
    rows += [(6000, None, "b"), (6001, [None] * 12, "b"), (6002, [float("nan")] * 12, "b"), (None, [1.0] * 12, "b")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, shard string").repartition(3)
    got = defaultdict(list)
    for r in maxscore.top_products(table.filter("vec_id % 100 = 0"), table).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.score, r.vec_id))
    whole = np.floor(vectors * 64).astype(int)
    for q in range(0, 5000, 100):
        scores = whole @ whole[q]
        assert got[q] == sorted(((int(s), i) for i, s in enumerate(scores) if i != q), key=lambda x: (-x[0], x[1]))[:20]
    assert set(got) == set(range(0, 5000, 100))
    assert maxscore.top_products(table.limit(0), table.limit(0)).count() == 0


def test_top_products_never_broadcast_the_queries(spark):
    table = spark.range(40).selectExpr("id as vec_id", "array(double(id % 7), 1d) as embedding")
    plan = maxscore.top_products(table.filter("vec_id % 4 = 0"), table, k=2)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_packing_holds_every_token_once_with_little_padding(docs, empty, tokens):
    got = packing.pack_documents(docs, size=256).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for r in got:
        found[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) and r.length == len(r.ids)
    for i, _ in ROWS:
        assert [t for _, ids in sorted(found[i]) for t in ids] == tokens[i] + [1]
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    assert sum(r.length for r in got) / 256 / len(sequences) > 0.95
    assert packing.pack_documents(empty).count() == 0


def test_cuts_cost_no_more_than_any_other_choice():
    rng = np.random.default_rng(1)
    for _ in range(50):
        cuts = np.concatenate([[0], np.cumsum(rng.integers(1, 6, 12))])
        penalties = rng.integers(0, 5, len(cuts))
        best = {0: 0}
        for j in range(1, len(cuts)):
            best[j] = min(best[i] + 12 - (cuts[j] - cuts[i]) for i in range(j) if cuts[j] - cuts[i] <= 12) + penalties[j]
        chosen = [0, *packing.best_cuts(cuts, penalties, 12)]
        at = {int(c): int(p) for c, p in zip(cuts, penalties)}
        assert sum(12 - (b - a) + at[b] for a, b in zip(chosen, chosen[1:])) == best[len(cuts) - 1]


def test_mix_reaches_targets_and_repeats_itself(spark, empty):
    rng = np.random.default_rng(2)
    rows = [(i, None if i % 11 == 0 else f"s{i % 4 if i % 2 else 0}", int(rng.integers(0, 300)), 1.0 + i % 2) for i in range(3000)]
    table = spark.createDataFrame(rows + [(None, "s9", None, None)], "doc_id long, source string, size long, quality double")
    got = mixing.mix_sources(table).collect()
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(table.repartition(5)).collect()), key=str)
    taken, target, size = defaultdict(int), {}, {}
    for r in got:
        taken[r.source] += r.copies * r.size
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.copies <= 2
    assert len(got) == 3001 and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    weights = dict(zip(sorted(s for s in size if s) + [None], (3, 1, 2) * 2))
    level = {s: target[s] / weights[s] for s in size if size[s] and target[s] < 2 * size[s] - 1e-6}
    assert max(level.values()) == pytest.approx(min(level.values()))
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 1 for s in size)
    nothing = empty.select("doc_id", "source", F.lit(1).alias("size"), F.lit(1.0).alias("quality"))
    assert mixing.mix_sources(nothing).count() == 0


def test_pipeline_prefers_good_documents_in_the_mix(spark, tmp_path):
    # Made-up documents of equal size; every second one is graded good, the others bad.
    rows = [(i, f"s{i % 3}", "some words of text") for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id long, source string, text string")
    texts.write.parquet(f"{tmp_path}/documents.parquet")
    texts.selectExpr("doc_id", "cast(doc_id div 3 % 2 as int) quality").write.parquet(f"{tmp_path}/labels.parquet")
    chosen = Counter(r.doc_id for r in corpus_pipeline.mix_by_weight(spark, texts, str(tmp_path)).collect())
    taken = {r.doc_id: r.taken // r.size for r in queries.mix_documents(spark, str(tmp_path)).collect() if r.taken}
    assert chosen == taken
    assert len([i for i in chosen if i // 3 % 2]) > len([i for i in chosen if not i // 3 % 2])


def test_stages_keep_rows_without_id_and_repeated_rows_apart(spark, tmp_path):
    shared = "A line that three of these made-up documents share."
    rows = [
        (None, f"{shared}\n{prose(21, 40)}", "a"), (None, f"{shared}\n{prose(22, 40)}", "a"), (3, f"{shared}\n{prose(23, 40)}", "b"),
        (4, prose(24, 40), "b"), (4, prose(24, 40), "b"), (5, prose(25, 40), None), (5, prose(26, 40), None), (6, None, "b"),
    ]
    texts = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, source string, n_chars long")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    cleaned = [(r.doc_id, r.text) for r in corpus_pipeline.drop_lines(spark, texts, "").collect()]
    assert len(cleaned) == len(rows) and sum(shared in (t or "") for _, t in cleaned) == 1
    bare = Counter((i, t and t.replace(f"{shared}\n", "")) for i, t, _ in rows)
    assert Counter((i, t and t.replace(f"{shared}\n", "")) for i, t in cleaned) == bare
    single = corpus_pipeline.keep_one_copy(spark, texts, "")
    assert sorted(map(str, single.select("doc_id", "text", "source").collect())) == sorted({str(r) for r in texts.select("doc_id", "text", "source").collect()})
    mixed = {(r.doc_id, r.text) for r in corpus_pipeline.mix_by_weight(spark, single, str(tmp_path)).collect()}
    assert mixed and mixed <= {(i, t) for i, t, _ in rows}
    packed = corpus_pipeline.pack(spark, single, "").groupBy("doc_id").sum("length").count()
    assert packed == 5


def test_rejected_texts_go_even_without_an_id(spark, tmp_path):
    rng = np.random.default_rng(12)  # invented texts: shouting is poor, prose is good
    texts = [" ".join(rng.choice(WORDS, 50)) if i % 2 else " ".join(rng.choice(["BUY", "NOW", "WIN"], 50)) for i in range(400)]
    docs = spark.createDataFrame([(i if i < 390 else None, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(390)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = Counter(r.text for r in corpus_pipeline.keep_good(spark, docs, str(tmp_path)).collect())
    assert kept == Counter(t for t in texts if "BUY" not in t)
