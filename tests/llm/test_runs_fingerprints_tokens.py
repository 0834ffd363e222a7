"""Runs, fingerprint groups and aligned tokens against plain Python versions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from tokenizers import Tokenizer

from cabcarbon.llm import fingerprint_groups, periodic_runs, token_alignment
from tests.llm.conftest import SCHEMA, prose

ODD = {90: None, 91: "", 92: " \n\t ", 93: "one", 94: "Ünï x\x1cy 漢字 ▁"}
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_runs(words):
    """Every stretch that has a period, with the smallest one."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i - start + p >= max(24, 3 * p):
                found.setdefault((start, i - start + p), p)
            i += 1
    return sorted((start, length, p) for (start, length), p in found.items())


def test_runs_match_plain_search():
    rng = random.Random(5)
    for _ in range(600):
        words = [rng.randrange(rng.choice([1, 2, 3, 40])) for _ in range(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            start, period = rng.randrange(len(words) + 1), rng.randint(1, 12)
            for i in range(start + period, rng.randint(start, len(words))):
                words[i] = words[i - period]
        assert periodic_runs.find_runs(np.array(words, np.uint64)) == plain_runs(words)


def test_a_very_long_run_is_found_whole():
    assert periodic_runs.find_runs(np.tile(np.arange(3, dtype=np.uint64), 100_000)) == [(0, 300_000, 3)]


def test_repeats_fold_to_one_period(make_docs):
    period = prose(1, 10)
    docs = {0: f"{prose(2, 5)}\n{' '.join([period] * 4)} {prose(3, 5)}", 1: prose(4, 60), 2: " ".join([period] * 2)} | ODD
    got = {r.doc_id: r for r in periodic_runs.fold_runs(make_docs(docs)).collect()}
    assert got[0].text == f"{prose(2, 5)} {period} {prose(3, 5)}" and [tuple(r) for r in got[0].runs] == [(5, 40, 10)]
    assert all(not got[i].runs for i in docs if i)
    assert {i: r.text for i, r in got.items() if i} == {i: t if t is None else " ".join(WORD.findall(t)) for i, t in docs.items() if i}


def plain_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    root = {i: i for i in prints}
    for i in sorted(prints):
        for j in sorted(prints):
            if (prints[i] ^ prints[j]).bit_count() <= 2 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    return root


def test_fingerprint_groups_match_all_pairs(make_docs):
    base = prose(1, 300).split()
    docs = {i: " ".join([*base[:i * 7], "Other", *base[i * 7 + 1:]]) for i in range(40)} | ODD | {i: prose(i, 40) for i in range(100, 130)}
    prints = {i: plain_fingerprint(t) for i, t in docs.items()}
    root = plain_groups(prints)
    assert len(set(root.values())) < len(docs) - 5
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component_id) for r in fingerprint_groups.group_by_fingerprint(make_docs(docs)).collect()}
    assert got == {i: (prints[i], root[i]) for i in docs}


def test_crowded_shards_are_dealt_again(spark, monkeypatch):
    monkeypatch.setattr(fingerprint_groups, "SHARD", 8)
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    prints = {i: centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))) for i in range(150)}
    prints = dict(zip(range(len(prints)), set(prints.values())))
    signed = [(v - (1 << 64) if v >> 63 else v, i) for i, v in prints.items()]
    links = fingerprint_groups.near_links(spark.createDataFrame(signed, "fingerprint long, id long"))
    found = {r.node: r.component for r in fingerprint_groups.connected(links).collect()}
    assert {i: found.get(i, i) for i in prints} == plain_groups(prints)


def test_tokens_align_as_a_plain_walk_does(make_docs):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"]
    docs = {i: prose(i, 30 + i) for i in range(12)} | ODD | {20: "<|endoftext|> </s> 12  \n\n it's", 21: "é" * 3000}
    one = Tokenizer.from_file(paths[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=paths[1])
    tables = [token_alignment.byte_level(paths[0])[1], token_alignment.sentence_pieces(paths[1])[1]]
    tokens, links, groups = {}, {}, {}
    for i, text in docs.items():
        own = [one.encode(f" {text}", add_special_tokens=False).ids, two.encode(text)] if text else [[], []]
        if any(b"".join(t[x] for x in ids) != f" {text}".encode() for t, ids in zip(tables, own)):
            own = [[], []]
        ends = [np.cumsum([len(t[x]) for x in ids]).tolist() for t, ids in zip(tables, own)]
        spans = [list(zip([0, *e], e, ids)) for e, ids in zip(ends, own)]
        tokens[i] = own
        links[i] = [(x, y) for s, e, x in spans[0] for s2, e2, y in spans[1] if s < e2 and s2 < e]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups[i] = ["|".join(",".join(str(x) for s, e, x in side if a < e <= b) for side in spans) for a, b in zip([0, *cuts], cuts)]
    count = Counter(pair for pairs in links.values() for pair in pairs)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    want = {i: (len(tokens[i][0]), len(tokens[i][1]), len(groups[i]), len(links[i]), sum(count[p] == most[p[1]] for p in links[i]),
                sum(count[p] for p in links[i]), ";".join(groups[i])) for i in docs}
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment.align_tokenizers(make_docs(docs), *paths).collect()}
    assert got == want and want[20][0] > 5 and want[90] == (0, 0, 0, 0, 0, 0, "")


@pytest.mark.parametrize("operator", [periodic_runs.fold_runs, fingerprint_groups.group_by_fingerprint,
                                      lambda docs: token_alignment.align_tokenizers(docs, *(os.environ["TOKENIZER_DIR"] + f for f in ("/byte_bpe_50k.json", "/piece_bpe_32k.model")))])
def test_empty_and_repeated_rows(spark, make_docs, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = operator(make_docs([(1, prose(1, 30)), (1, prose(1, 30)), (2, None)])).collect()
    assert sorted(r.doc_id for r in rows) == [1, 1, 2] and len({str(r) for r in rows}) == 2
