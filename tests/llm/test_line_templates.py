"""Recurring line templates against a plain version, and among unrelated lines."""

from __future__ import annotations

import random
import re
from itertools import combinations

from cabcarbon.llm import line_templates
from tests.llm.conftest import prose


def plain_result(docs):
    """Compares every choice of parts of every two lines, as the module's text says."""
    lines = []
    for doc, text in sorted(docs.items()):
        for at, written in enumerate((text or "").split("\n")):
            words = ["0" if re.search("[0-9]", w) else w for w in written.split()]
            fixed = len(words) - words.count("0")
            if words:
                lines.append((doc, at, written, words, fixed if fixed >= 0.6 * len(words) else 0))
    groups = {}
    for doc, at, written, words, size in lines:
        cut = [3 + k * max(len(words) - 3, 0) // 7 for k in range(8)]
        parts = [words[a:b] for a, b in zip(cut, cut[1:])]
        keys = [(" ".join(words), size)] if size else []
        keys += [("written", written, len(words))] if "0" in words and re.search("[a-zA-Z]", written) else []
        for n in range(4, 7) if size else ():
            for kept in combinations(range(7), n):
                same = size - sum(len(parts[k]) - parts[k].count("0") for k in range(7) if k not in kept)
                if same >= 0.5 * len(words):
                    keys.append((len(words), *words[:3], kept, *[tuple(parts[k]) for k in kept], same))
        for *key, same in keys:
            groups.setdefault(tuple(key), []).append((doc, at, same, tuple(words)))
    gone = set()
    for key, found in groups.items():
        each = {(doc, words): same for doc, _, same, words in found}
        if len({doc for doc, *_ in found}) > 1 and sum(each.values()) >= 20:
            gone |= {(doc, at) for doc, at, *_ in found} - {min((doc, at) for doc, at, *_ in found)}
    return {d: t and "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in docs.items()}


def test_templates_match_a_plain_version(make_docs):
    rng = random.Random(4)
    # Log lines made up for the test.
    bases = [prose(s, rng.randint(4, 20)).split() for s in range(8)]
    docs = {}
    for doc in range(30):
        lines = []
        for _ in range(rng.randint(0, 4)):
            words = list(rng.choice(bases))
            for i in rng.sample(range(len(words)), rng.randint(0, min(4, len(words)))):
                words[i] = rng.choice(["7", "x12", prose(rng.random(), 1)])
            lines.append(" ".join(words))
        docs[doc] = "\n".join(lines)
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make_docs(docs)).collect()}
    want = plain_result(docs)
    assert got == want and sum(t.count("\n") for t in want.values()) < sum(t.count("\n") for t in docs.values())


def test_unrelated_lines_never_hide_a_template(make_docs):
    # Log lines made up for the test: three fields of each vary, and none is a number.
    word = lambda seed: prose(seed, 1)
    log = {i: f"the courier left the depot for {word(50 + i)} with nine parcels and {word(i)} and returned to {word(90 + i)} before the evening shift began" for i in range(5)}
    size = len(log[0].split())
    others = {100 + i: "the courier left " + prose(200 + i, size - 3) for i in range(40)}
    alone = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make_docs(log)).collect()}
    among = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make_docs(log | others)).collect()}
    assert among == alone | others and list(alone.values()).count("") == 4
