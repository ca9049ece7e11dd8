"""Token alignment, line removal and the conversation tree against brute force.

All texts and chat turns are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from quotalens.llm import conversation_trie, jobs, line_dedup, tokenizer_alignment

SCHEMA = "doc_id long, text string, version string, n_dropped long"


@pytest.fixture(scope="module")
def rows():
    """Lines from a small stock, with odd texts, repeated rows, repeated ids and a long text."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(1, 9))) for _ in range(200)] + ["é", "12", "<|endoftext|>", "</s>", "don't"]
    stock = [" ".join(rng.choices(words, k=rng.randint(1, 8))) for _ in range(40)]
    texts = ["\n".join(rng.choices(stock, k=rng.randint(1, 6))) for _ in range(50)]
    texts += ["", None, " ", "\n", "a  b", " lead", "end ", "tab\t x", "é\n\nb \n c  d", "▁ b", "one\n" + stock[0].upper() + " ", "\U0001f600 漢字 b"]
    out = [(k, t, "x", 1) for k, t in enumerate(texts)]
    return out + [out[3], out[3], (4, "other text", "x", 1), (None, stock[1], "x", 1), (900, "\n".join(rng.choices(stock, k=20_000)), "x", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def aligned(text, one, two, codes):
    """Tokens and (group text, linked pair) of a text, or None if the tokens don't spell it."""
    wanted = (" " + text).encode()
    a = one.encode(" " + text, add_special_tokens=False).ids
    b = two.encode(text)
    spelled = ([bytes(codes[c] for c in one.id_to_token(k)) for k in a],
               [bytes([int(two.id_to_piece(k)[3:5], 16)]) if two.is_byte(k) else two.id_to_piece(k).replace("▁", " ").encode() for k in b])
    if any(b"".join(s) != wanted for s in spelled):
        return None
    ends = [[], []]
    for side, tokens in enumerate(spelled):
        total = 0
        for token in tokens:
            total += len(token)
            ends[side].append(total)
    groups, links, start = [], [], (0, 0)
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = ends[0].index(end) + 1, ends[1].index(end) + 1
        groups.append("|".join(",".join(map(str, ids[s:e])) for ids, s, e in zip((a, b), start, stop)))
        links.append((a[stop[0] - 1], b[stop[1] - 1]))
        start = stop
    return len(a), len(b), groups, links


def test_alignment_equals_brute_force(spark, docs, rows):
    import sentencepiece
    from tokenizers import Tokenizer
    one = Tokenizer.from_file(jobs.tokenizer_file())
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model_file())
    codes = tokenizer_alignment.byte_of_symbol()
    short = [r for r in rows if r[0] != 900]
    found = [(r[0], aligned(r[1], one, two, codes) if r[1] else None) for r in short]
    counts = Counter(link for _, x in found if x for link in x[3])
    holders = Counter(link for _, x in found if x for link in set(x[3]))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    want = [(k, x[0], x[1], len(x[2]), len(x[3]), sum(counts[p] == best[p[1]] for p in x[3]), sum(counts[p] for p in x[3]),
             hashlib.sha256(";".join(x[2]).encode()).hexdigest()) if x else (k, 0, 0, 0, 0, 0, 0, "") for k, x in found]
    index = tokenizer_alignment.link_index(docs.where("doc_id is null or doc_id != 900"), jobs.tokenizer_file(), jobs.piece_model_file())
    pairs = tokenizer_alignment.pair_counts(index)
    assert {(r["a"], r["b"]): (r["n_links"], r["n_docs"]) for r in pairs.collect()} == {p: (n, holders[p]) for p, n in counts.items()}
    assert sorted(map(tuple, tokenizer_alignment.document_links(index, pairs).collect()), key=str) == sorted(want, key=str)


def test_alignment_of_texts_that_end_with_white_space(spark):
    import sentencepiece
    from tokenizers import Tokenizer
    one = Tokenizer.from_file(jobs.tokenizer_file())
    two = sentencepiece.SentencePieceProcessor(model_file=jobs.piece_model_file())
    codes = tokenizer_alignment.byte_of_symbol()
    texts = ["one two", "a ", "12 \n", "b\r\n c ", " lead", "the\n\n", "d  e"]
    index = tokenizer_alignment.link_index(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1),
                                           jobs.tokenizer_file(), jobs.piece_model_file())
    found = index.where("plane is null").select("doc_id", "n_a", "n_b", "n_groups", "groups_sha256").collect()
    want = [(k, x[0], x[1], len(x[2]), hashlib.sha256(";".join(x[2]).encode()).hexdigest())
            for k, x in enumerate(aligned(t, one, two, codes) for t in texts)]
    assert sorted(map(tuple, found)) == want


def test_alignment_of_long_and_missing_texts(spark, docs):
    long = docs.where("doc_id = 900")
    index = tokenizer_alignment.link_index(long, jobs.tokenizer_file(), jobs.piece_model_file())
    row = tokenizer_alignment.document_links(index, tokenizer_alignment.pair_counts(index)).first()
    assert row["n_groups"] > 100_000 and row["n_best"] <= row["n_links"]
    runs = spark.createDataFrame([(1, "ab" * 600_000), (2, " " * 1_200_000)], "doc_id long, text string")
    index = tokenizer_alignment.link_index(runs, jobs.tokenizer_file(), jobs.piece_model_file())
    assert index.where("plane is null and n_a > 0").count() == 2
    index = tokenizer_alignment.link_index(docs.limit(0), jobs.tokenizer_file(), jobs.piece_model_file())
    assert tokenizer_alignment.document_links(index, tokenizer_alignment.pair_counts(index)).count() == 0


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(line_dedup.SPACES))


@pytest.mark.parametrize("keep_first", [False, True])
def test_lines_equal_brute_force(docs, rows, keep_first):
    holders, first = defaultdict(set), {}
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    lines = [(doc_id, (text or "").split("\n")) for doc_id, text, *_ in order]
    for doc_id, own in lines:
        for at, line in enumerate(own):
            holders[line_key(line)].add(doc_id)
            first.setdefault(line_key(line), (doc_id, at))
    want = []
    for doc_id, own in lines:
        kept = [line for at, line in enumerate(own)
                if not line_key(line) or len(holders[line_key(line)]) < 4 or keep_first and first[line_key(line)] == (doc_id, at)]
        want.append((doc_id, "\n".join(kept), len(own), len(own) - len(kept)))
    bitmaps = line_dedup.line_bitmaps(docs, min_docs=4, keep_first=keep_first)
    out = line_dedup.drop_lines(docs, bitmaps)
    assert out.columns == ["doc_id", "text", "version", "n_lines", "n_dropped"]
    found = sorted((tuple(r) for r in out.select("doc_id", "text", "n_lines", "n_dropped").collect()), key=str)
    if keep_first:
        # Texts that share an id are ordered by a hash, so only their total is fixed.
        assert sum(r[3] for r in found) == sum(r[3] for r in want)
    else:
        assert found == sorted(want, key=str)


def test_lines_without_white_space_and_no_rows(spark, docs):
    assert line_dedup.line_bitmaps(docs.limit(0)).count() == 0
    blank = spark.createDataFrame([(1, "\n \n"), (2, "\n"), (3, None)], "doc_id long, text string")
    assert line_dedup.line_bitmaps(blank, min_docs=2).count() == 0


def brute_tree(conversations):
    """Nodes of {conv_id: turns}, worked out by listing every beginning."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        ends[tuple(turns)].append(conv_id)
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved, out = defaultdict(list), {}, {}, []
    for path in sorted(members, key=len, reverse=True):
        if path:
            children[path[:-1]].append(path)
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        own = len(re.findall(conversation_trie.WORD, path[-1][1])) * (len(members[path]) - 1) if path else 0
        saved[path] = own + sum(saved[c] for c in children[path])
        out.append((min(members[path]), len(path), min(members[path[:-1]]) if path else None, len(members[path]), len(children[path]),
                    leaves[path], saved[path], hashlib.sha256(",".join(map(str, sorted(ends[path]))).encode()).hexdigest()))
    return sorted(out, key=str)


def test_conversation_tree(spark):
    rng = random.Random(7)
    turns = [("user", "hi there"), ("assistant", "hello\tyou  two"), ("user", ""), ("", "bye")]
    conversations = {c: rng.choices(turns, k=rng.randint(1, 5)) for c in range(1, 400)}
    conversations |= {c: turns[:2] for c in range(1000, 1300)}        # a large group of copies
    conversations |= {c: rng.choices(turns, k=40) for c in (2000, 2001)}
    conversations |= {c: conversations[2000][:7] + turns * 9 for c in (2002, 2003)}        # a shared tail, and copies of it
    rows = [(c, k - 1 if k else None, role or None, text or None, "x") for c, own in conversations.items() for k, (role, text) in enumerate(own)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows + [(None, 1, "user", "no conversation", "x")], "conv_id long, turn long, role string, text string, path string")
    paths = conversation_trie.conversation_paths(table)
    assert sorted(map(tuple, conversation_trie.conversation_trie(paths).collect()), key=str) == brute_tree(conversations)
    bare = paths.selectExpr("conv_id + 5000", "slice(path, 1, 0)").limit(2).toDF("conv_id", "path")
    with_turnless = conversation_trie.conversation_trie(paths.unionAll(bare)).where("depth = 0").first()
    assert with_turnless["n_convs"] == len(conversations) + 2
    assert conversation_trie.conversation_trie(paths.limit(0)).count() == 0
