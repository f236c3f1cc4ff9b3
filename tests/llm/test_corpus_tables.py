"""Operators that count over all documents, against plain versions on small made-up tables."""

import hashlib
import os
import re
import string
import tempfile
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from snaplinks.llm import alignment, phrases
from snaplinks.llm.digest_index import DigestIndex, exact_copies
from snaplinks.llm.vocabulary import byte_characters

# Columns named like those the operators make themselves.
SCHEMA = "doc_id long, text string, lang string, digest string, n long, w0 string, row int"
TEXTS = [
    (1, None, "en"), (2, "", None), (3, " \t\n ", "en"), (4, "one  two\tthree", "en"), (5, "one two three", "en"), (5, "one two three", "en"),
    (6, "One two three", None), (7, "naïve café ▁ mark", "fr"), (8, "a\0b <|endoftext|> <s> <0x41>", "fr"), (9, "漢字 and　more \r\n", "en"),
    (10, "x" * 30000, "en"), (11, "ab cd, ef. " * 4000, "en"), (12, " one two three", "en"), (None, "no id here", "en"), (None, "one two three", "en"),
    (13, "no id here ", "en"),
]


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, None, 1, "w", 2) for i, t, lang in rows], SCHEMA).repartition(3)


def test_first_copy_of_equal_texts_stays(spark):
    rows = set(TEXTS)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[hashlib.sha256(re.sub("[\x20\x09-\x0d]+", " ", text or "").encode()).digest()].append(i)
    want = set()
    for digest, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        want |= {(i, first, len(ids), i == first, digest) for i in ids}
    got = [(r.doc_id, r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in exact_copies(table(spark, TEXTS)).collect()]
    assert len(got) == len(want) and set(got) == want
    assert exact_copies(table(spark, [])).count() == 0


def test_later_loads_meet_the_stored_index(spark):
    folder = tempfile.mkdtemp()
    first = [(5, "a b", "en"), (6, "c", "en")]
    DigestIndex(spark, folder, 3).add(table(spark, first))
    index = DigestIndex(spark, folder)
    later = {r.doc_id: (r.keep_id, r.kept) for r in index.add(table(spark, [(1, "a  b", "en"), (2, "d", "en"), (3, "d", "en")])).collect()}
    assert later == {1: (5, False), 2: (2, True), 3: (2, False)}
    # A repeated load gives the same verdicts and adds nothing.
    assert {r.doc_id: r.kept for r in index.add(table(spark, first)).collect()} == {5: True, 6: True}
    assert sorted(r.keep_id for r in index.kept().collect()) == [2, 5, 6]
    plan = index.kept().hint("merge").join(index.kept().withColumnRenamed("keep_id", "other").hint("merge"), "digest")._jdf.queryExecution().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan


def plain_phrases(rows, least, covered, top):
    counts, totals, found = defaultdict(Counter), Counter(), []
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for _, text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for phrase, a in frequent.items():
            for size in range(2, len(phrase)):
                for i in range(len(phrase) - size + 1):
                    longer[phrase[i : i + size]] = max(longer[phrase[i : i + size]], a)
        scored = []
        for p, a in frequent.items():
            if 100 * longer[p] < covered * a:
                score, _, left, right = min((2000000 * a // (count[p[:k]] + count[p[k:]]), k, count[p[:k]], count[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.mark.parametrize("least,top", [(2, 50), (30, 3)])
def test_phrases_equal_a_plain_count(spark, least, top):
    words = ["New York", "new york city", "the", "of the", "café au lait", "York", "x\x1cy", "a a a a a"]
    made = [(i, "; ".join(" ".join(words[(i * j + k) % 8] for k in range(i % 5 + 1)) for j in range(40)), ["en", None, "fr"][i % 3]) for i in range(60)]
    rows = TEXTS + made
    got = sorted(map(tuple, phrases.mine_phrases(table(spark, rows), least=least, top=top).collect()))
    assert got == plain_phrases(rows, least, 80, top)
    assert phrases.mine_phrases(table(spark, [])).count() == 0


def plain_alignment(rows):
    """Both sides' tokens, groups and links of each text, by walking along its bytes."""
    folder, back = os.environ["TOKENIZER_DIR"], {c: bytes([b]) for b, c in byte_characters().items()}
    one = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    found = []
    for _, text, _ in rows:
        a, b = (one.encode(" " + text, add_special_tokens=False).ids, other.encode(text)) if text else ([], [])
        a_bytes = [b"".join(back[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(other.id_to_piece(i)[3:5], 16)]) if other.is_byte(i) else other.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups, links = [], []
        if text and b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
            owners = [[i for i, t in enumerate(side) for _ in t] for side in (a_bytes, b_bytes)]
            links = sorted(set(zip(*owners)))
            ends = [{sum(map(len, side[: i + 1])) for i in range(len(side))} if len(side) < 999 else None for side in (a_bytes, b_bytes)]
            cuts = sorted(ends[0] & ends[1]) if None not in ends else None
            groups = [tuple([ids[i] for i in dict.fromkeys(o[s:e])] for ids, o in zip((a, b), owners)) for s, e in zip([0, *cuts], cuts)] if cuts else None
        found.append((len(a) if links else 0, len(b) if links else 0, groups, [(a[i], b[j]) for i, j in links]))
    return found


@pytest.mark.parametrize("frequent", [1 << 19, 20, 1])
def test_alignment_equals_a_walk_along_the_bytes(spark, frequent):
    rows = [r for r in TEXTS if r[0] not in (None, 5)] + [(20 + i, t, None) for i, t in enumerate(["the cat sat", "ends in blanks  ", "unbelievable  \n tales", " x", "  "])]
    want = plain_alignment(rows)
    counts = Counter(link for *_, links in want for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    got = {r.doc_id: r for r in alignment.align_documents(table(spark, rows), frequent_pairs=frequent).collect()}
    for (i, _, _), (n_a, n_b, groups, links) in zip(rows, want):
        best = sum(counts[link] == highest[link[1]] for link in links)
        assert tuple(got[i])[1:3] + tuple(got[i])[4:7] == (n_a, n_b, len(links), best, sum(counts[link] for link in links)), i
        if groups is not None:
            spelled = ";".join("|".join(",".join(map(str, ids)) for ids in group) for group in groups)
            assert got[i].n_groups == len(groups)
            assert got[i].groups_sha256 == (hashlib.sha256(spelled.encode()).hexdigest() if groups else "")


def test_alignment_of_null_ids_repeated_rows_and_no_rows(spark):
    got = alignment.align_documents(table(spark, [(None, "two words", "en"), (1, "two words", "en"), (1, "two words", "en"), (1, "other", "en")]), frequent_pairs=1)
    rows = sorted(tuple(r)[1:] for r in got.collect())
    assert len(rows) == 4 and len(set(rows)) == 2
    assert alignment.align_documents(table(spark, [])).count() == 0
