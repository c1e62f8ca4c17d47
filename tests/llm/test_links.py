"""Token alignment, word overlap and conversation prefixes against brute force.

All rows are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
import tokenizers

from cabmeter.llm import alignment, overlap, prefixes

ODD_TEXTS = [None, "", "   ", "one", "Ünïcode ﬁ 🎉 naïve\n\nx\ty", "it's 12%", "a\x00b", "same text here now", "same text here now",
             "long " * 6000, "<|endoftext|> </s> <0x41>", "▁x", "x" * 3000, " " * 3000 + "y", "日本語のテキスト。", "=-" * 900]


@pytest.mark.parametrize("sizes", [(30, 40), (5, 60), (60, 60)])
def test_galloping_finds_all_common_ends(sizes):
    rng = random.Random(1)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(90), size)) for size in sizes)
        left, right = alignment.common_ends(a, b)
        assert [a[i] for i in left] == [b[i] for i in right] == sorted(set(a) & set(b))


def test_galloping_finds_distant_places():
    values, ends = np.array([*range(20), 5000, 5001, 99_999]), np.append(np.arange(0, 100_000, 3), 10**9)
    assert alignment.gallop(values, ends).tolist() == [next(i for i, end in enumerate(ends) if end >= v) for v in values]
    assert alignment.common_ends([], [1, 2]) == alignment.common_ends([1, 2], []) == ([], [])


def cut(ids, sizes, ends):
    groups, at = [[]], 0
    for i, size in zip(ids, sizes):
        groups[-1].append(i)
        at += size
        if at in ends:
            groups.append([])
    return groups[:-1]


def test_alignment_matches_brute_force(spark):
    folder = os.environ["TOKENIZER_DIR"]
    bytes_file, model_file = f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "one", "x")],
                                 "doc_id long, text string, n_a string")
    first = tokenizers.Tokenizer.from_file(bytes_file)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(bytes_file, encoding="utf-8") as file:
        token = {i: t for t, i in alignment.byte_vocabulary(file.read()).items()}
    aligned, count = {}, defaultdict(int)
    for n, text in enumerate([*ODD_TEXTS, "one"]):
        a = first.encode(" " + (text or ""), add_special_tokens=False).ids
        b = second.encode(text or "")
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i)
                  else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(pieces) != b" " + text.encode():
            continue
        sizes_a, sizes_b = [len(token[i]) for i in a], [len(p) for p in pieces]
        ends = set(accumulate(sizes_a)) & set(accumulate(sizes_b))
        groups = list(zip(cut(a, sizes_a, ends), cut(b, sizes_b, ends)))
        links = Counter()
        for x, y in groups:
            for i, times in Counter(x).items():
                links.update({(i, j): times * more for j, more in Counter(y).items()})
        aligned[n] = a, b, groups, links
        for pair in links:
            count[pair] += 1
    best = defaultdict(int)
    for (i, _), docs_with in count.items():
        best[i] = max(best[i], docs_with)
    rows = alignment.align_tokenizers(docs, bytes_file, model_file).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        n = len(ODD_TEXTS) if row.doc_id is None else row.doc_id
        if n not in aligned:
            assert tuple(row)[1:] == (0, 0, 0, 0, 0, 0, "")
            continue
        a, b, groups, links = aligned[n]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(row)[1:] == (
            len(a), len(b), len(groups), sum(links.values()),
            sum(times for pair, times in links.items() if count[pair] == best[pair[0]]),
            sum(times * count[pair] for pair, times in links.items()), hashlib.sha256(text.encode()).hexdigest())
    assert alignment.align_tokenizers(docs.limit(0), bytes_file, model_file).count() == 0


def test_large_groups_are_paired_by_distinct_ids(monkeypatch):
    rng = np.random.default_rng(1)
    a, b = rng.integers(0, 9, 300), rng.integers(0, 7, 200)
    cuts_a, cuts_b = np.array([0, 3, 250, 300]), np.array([0, 5, 199, 200])
    whole = alignment.linked_pairs(a, b, cuts_a, cuts_b, 10)
    monkeypatch.setattr(alignment, "LARGE_GROUP", 10**9)
    plain = alignment.linked_pairs(a, b, cuts_a, cuts_b, 10)
    assert all((x == y).all() for x, y in zip(whole, plain))


def overlapping(texts):
    """Shingle count and smallest linked id of each text, by comparing all pairs."""
    sets = {}
    for key, text in texts.items():
        words = (text or "").encode().lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {key: key for key in texts}
    for a in texts:
        for b in texts:
            if a < b and group[a] != group[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {key: low if at == high else at for key, at in group.items()}
    return {key: (len(sets[key]), group[key]) for key in texts}


def test_star_links_keep_what_is_connected():
    rng = np.random.default_rng(2)
    for size in (0, 1, 5, 40):
        a, b = rng.integers(-30, 30, (2, size))
        group = {n: n for n in [*a.tolist(), *b.tolist()]}
        for x, y in zip(a.tolist(), b.tolist()):
            low, high = sorted((group[x], group[y]))
            group = {n: low if g == high else g for n, g in group.items()}
        least, other = overlap.star_links(a, b)
        assert dict(zip(other.tolist(), least.tolist())) == {n: g for n, g in group.items() if n != g}


@pytest.mark.parametrize("tile", [4_000_000, 3_000])
def test_overlap_matches_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(overlap, "BROADCAST_ROWS", tile // 1_000_000)  # both ways to find the texts
    rng = random.Random(3)
    texts = dict(enumerate([None, "", "  ", "a", "A", "a b c d", "a b c d e", "a b\x0bc d e"]))
    passage = [str(rng.randrange(500)) for _ in range(60)]
    for size in (3, 5, 6, 9, 17, 60, 100, 300, 900):
        base = [str(rng.randrange(500)) for _ in range(size)] + passage * (size == 300)
        for _ in range(12):
            words = list(base)
            for _ in range(rng.randrange(2 + size // 40)):
                words[rng.randrange(len(words))] = str(rng.randrange(500))
            texts[len(texts)] = " ".join(words)
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, component_id string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in overlap.overlapping_documents(docs, tile=tile).collect()}
    assert got == overlapping(texts)


def test_few_rows_pass_the_sieve_besides_the_wanted_ones(spark):
    rows = spark.range(-50_000, 50_000).selectExpr("id", "xxhash64(id) AS mark")
    wanted = rows.where("id % 10 = 0")
    passed = {r.id for r in overlap.sieved(rows, wanted.select("mark")).collect()}
    assert passed >= {*range(-50_000, 50_000, 10)} and len(passed) < 17_000
    assert overlap.sieved(rows, wanted.select("mark").limit(0)).count() == 0


def test_overlap_of_repeated_and_keyless_rows(spark):
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, "x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter(tuple(r) for r in overlap.overlapping_documents(docs).collect())
    assert got == Counter({(None, 2, 7): 1, (7, 2, 7): 2, (None, 1, None): 1, (None, 0, None): 1})
    assert overlap.overlapping_documents(docs.limit(0)).count() == 0


def tree(conversations):
    """All nodes of the prefix tree, from lists of (role, text) by conversation id."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = Counter(node[:-1] for node in members if node), Counter(), Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    return Counter((
        min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node], saved[node],
        hashlib.sha256(",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node)).encode()).hexdigest())
        for node, own in members.items())


def test_prefix_tree_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "CHUNK", 3)
    rng = random.Random(5)
    talks = {c: [(rng.choice(["user", "assistant", ""]), rng.choice(["hi", "hello 🎉", ""])) for _ in range(rng.randrange(6))]
             for c in range(-3, 150)}
    turns = [(c, turn if turn else None, role or None, text or None, 1) for c, own in talks.items()
             for turn, (role, text) in enumerate(own)]
    rng.shuffle(turns)
    schema = "conv_id long, turn long, role string, text string, depth int"
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,), (5,)], "conv_id long")
    table = spark.createDataFrame([*turns, (None, 1, "user", "lost", 1)], schema)
    assert Counter(tuple(r) for r in prefixes.prefix_tree(table, ids).collect()) == tree(talks)
    spoken = {c: own for c, own in talks.items() if own}
    assert Counter(tuple(r) for r in prefixes.prefix_tree(table).collect()) == tree(spoken)


def test_prefix_tree_without_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefixes.prefix_tree(none).count() == 0
    silent = prefixes.prefix_tree(none, spark.createDataFrame([(4,), (9,)], "conv_id long")).collect()
    assert [tuple(r) for r in silent] == [(4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,9").hexdigest())]


def test_turns_with_equal_numbers_are_taken_by_role_and_text(spark):
    rows = [(1, 1, "b", "x"), (1, 1, "a", "y"), (2, 1, "a", "y"), (2, 1, "b", "x"), (2, 1, "b", "x")]
    got = prefixes.prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.conv_id, r.depth, r.n_convs) for r in got.collect()) == [(1, 0, 2), (1, 1, 2), (1, 2, 2), (2, 3, 1)]
