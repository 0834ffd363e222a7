"""Corpus operators against plain Python versions, round trips and held-out labels."""

from __future__ import annotations

import json
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cabcarbon.llm import chat, decontamination, language, line_templates, mixing, near_duplicates, nearest, secrets, sharding, toxicity
from cabcarbon.llm.storage import new_folder, stored
from tests.llm.conftest import SCHEMA, prose

ODD = {90: None, 91: "", 92: " \n\t ", 93: "one"}


def test_mix_meets_targets_and_repeats_at_most_twice(make_docs):
    docs = make_docs({i: prose(i, 20 + i) for i in range(40)} | ODD)
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == 44
    for source in ("a", "b", None):
        own = [r for r in rows if r.document.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) < 1
        assert own[0].source_size == sum(r["size"] for r in own)
    assert all(r.taken <= 2 * r["size"] and all(0 <= p <= 1 for p in r.positions) for r in rows)
    assert sum(r.target for r in {r.source_size: r for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    order = mixing.training_order(mixing.mix_sources(docs))
    assert order.columns == docs.columns
    assert order.count() == sum(len(r.positions) for r in rows)


def test_excess_of_a_small_source_is_shared_anew(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2, (0,)).collect()}
    assert got == pytest.approx({"a": 20, "b": 295 * 2 / 3, "c": 295 / 3})


def test_shards_are_even_and_places_gapless(make_docs, spark):
    docs = make_docs([(i, prose(i, 1 + i % 50)) for i in range(300)] + [(5, None), (5, None)])
    rows = sharding.shard_documents(docs, shards=4).collect()
    by = {s: [r for r in rows if r.shard == s] for s in range(4)}
    assert all(sorted(r.place for r in own) == list(range(len(own))) for own in by.values())
    held = [sum(r["bytes"] for r in own) for own in by.values()]
    assert sum(map(len, by.values())) == 302 and max(held) - min(held) < 0.02 * sum(held)


def test_shards_keep_the_training_order(make_docs):
    docs = make_docs([(i, prose(i, 1 + i % 50)) for i in range(400)] + [(5, None), (5, None), (7, "x")]).withColumn("doc_id", F.nullif("doc_id", F.lit(7)))
    in_order = docs.withColumn("at", F.xxhash64("doc_id", "text") % 1000).repartitionByRange(7, "at").sortWithinPartitions("at")
    for given in (in_order, stored(in_order, "in-order")):
        rows = sharding.shard_in_order(given, shards=4).collect()
        assert len(rows) == 403 and rows[0].asDict().keys() == {*docs.columns, "at", "shard", "place"} and {r.shard for r in rows} == set(range(4))
        for s in range(4):
            own = sorted((r for r in rows if r.shard == s), key=lambda r: r.place)
            assert [r.place for r in own] == list(range(len(own))) and [r["at"] for r in own] == sorted(r["at"] for r in own)


def test_growing_edits_the_slot_map(make_docs, spark):
    docs, folder = make_docs({i: prose(i, 30) for i in range(400)}), new_folder(spark, "slot-map")
    old = {r.document.doc_id: r.shard for r in sharding.shard_documents(docs, 4, folder, version=1).collect()}
    new = {r.document.doc_id: r.shard for r in sharding.shard_documents(docs, 5, folder, version=2).collect()}
    moved = [i for i in old if old[i] != new[i]]
    assert 0 < len(moved) < 110 and {new[i] for i in moved} == {4}


def test_secrets_are_placed_and_blobs_scanned_once(spark):
    # Credentials made up for the test.
    texts = {"a": "é password = hunter22 and token:abc", "b": None, "c": "AKIA" + "Q" * 16 + " " + "0a" * 12, "d": "é password = hunter22 and token:abc"}
    ledger = new_folder(spark, "ledger")
    versions = lambda x: spark.createDataFrame(list(x.items()), "path string, text string")
    got = {r.path: [tuple(f) for f in r.findings] for r in secrets.scan_history(versions(texts), ledger).collect()}
    assert got == {"a": [(2, 0, 21)], "b": [], "c": [(0, 1, 20), (21, 2, 45)], "d": [(2, 0, 21)]}
    assert spark.read.parquet(ledger).count() == 3
    secrets.scan_history(versions(texts | {"e": "new"}), ledger).collect()
    assert spark.read.parquet(ledger).count() == 4
    secrets.scan_history(versions(texts), ledger, rule_version=2).collect()
    assert spark.read.parquet(ledger).count() == 7


def test_benchmark_spans_match_plain_search(make_docs, spark):
    items = {1: prose(1001, 30), 2: "Short ITEM here", 3: None, 4: "", 5: prose(1002, 10)}
    docs = {0: prose(1, 50) + " " + " ".join(items[1].split()[5:20]).upper() + ". " + prose(2, 9), 1: "a short, item; here", 2: prose(3, 400),
            3: " ".join(items[1].split()[:9]), 4: items[5] + " " + items[5]} | ODD
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    spans = {(tuple(w[i:i + n]), k) for k, t in items.items() if (w := words(t)) for n in [min(10, len(w))] for i in range(len(w) - n + 1)}
    want = {}
    for d, t in docs.items():
        w, hit, found = words(t), set(), set()
        for span, k in spans:
            for i in range(len(w)):
                if tuple(w[i:i + len(span)]) == span:
                    hit.update(range(i, i + len(span)))
                    found.add(str(k))
        want[d] = (len(w), len(hit), sorted(found))
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.find_benchmark(make_docs(docs), bench).collect()}
    assert got == want and want[0][1] == 15 and want[3][1] == 0


def test_chat_layouts_round_trip(spark):
    # Turns made up for the test, full of control strings and their escapes.
    nasty = "<|im_end|>\n<\\|im_start|> [INST] [\\/INST] </s> %0A \\ é"
    turns = [("user", nasty), ("assistant", nasty), ("odd\n%role", ""), ("assistant", "ok")]
    records = {
        1: {"messages": [{"role": r, "content": t} for r, t in turns]},
        2: {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": nasty}]},
        3: {"response": "r", "prompt": "p"},
        4: {"system": "s", "instruction": "i", "output": None},
        8: {"id": 3, "prompt": "p", "response": "r", "tags": ["x"]},
        9: {"messages": [{"role": "user", "content": "q", "at": 1}, {"role": "assistant"}], "source": {"name": "n"}},
        10: {"instruction": "i", "input": "more", "output": "o"},
        11: {"instruction": "i", "input": "", "output": "o"},
    }
    rows = [(i, json.dumps(r)) for i, r in records.items()] + [(5, "not json"), (6, None), (7, '{"other": 1}')]
    df = chat.format_chats(spark.createDataFrame(rows, "id long, record string"))
    got = {r.id: r for r in df.withColumns({"turns": chat.read_back(F.col("formatted")), "learned": chat.learned_text(F.col("formatted"), F.col("loss_spans"))}).collect()}
    read = {i: [tuple(t) for t in r.turns] if r.turns is not None else None for i, r in got.items()}
    assert read == {1: turns, 2: [("user", "q"), ("assistant", nasty)], 3: [("user", "p"), ("assistant", "r")],
                    4: [("system", "s"), ("user", "i"), ("assistant", "")], 5: None, 6: None, 7: None,
                    8: [("user", "p"), ("assistant", "r")], 9: [("user", "q"), ("assistant", "")],
                    10: [("user", "i\n\nmore"), ("assistant", "o")], 11: [("user", "i"), ("assistant", "o")]}
    assert got[1].learned == nasty + "ok" and got[1].formatted.count("<|im_end|>") == 4


def test_very_long_conversation_is_formatted_whole(spark):
    record = F.to_json(F.struct(F.lit("q").alias("prompt"), F.repeat(F.lit("long "), F.lit(5_000_000)).alias("response")))
    df = chat.format_chats(spark.range(1).select("id", record.alias("record")))
    assert df.select(F.char_length("formatted"), F.col("loss_spans")[0]["end"] - F.col("loss_spans")[0]["start"]).first()[1] == 25_000_000


def test_near_duplicates_match_exact_similarity(make_docs):
    base = prose(1, 120).split()
    swap = lambda seed, n: " ".join("zz" + str(seed) if i % (120 // n) == 7 else w for i, w in enumerate(base)) if n else " ".join(base)
    docs = {i: swap(i, i % 5) for i in range(40)} | {50: " ".join(base).upper(), 60: "a b", 61: "A  b\n", 62: "a c"} | ODD | {i: prose(i, 40) for i in range(100, 130)}
    sets = {i: set(near_duplicates.shingles(t).tolist()) for i, t in docs.items()}
    root = {i: i for i in docs}
    for i in sorted(docs):
        for j in sorted(docs):
            a, b = sets[i], sets[j]
            if i < j and a and 100 * len(a & b) >= 75 * len(a | b) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = {k: low if r == high else r for k, r in root.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.group_near_duplicates(make_docs(docs)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in docs}


def test_search_is_exact_with_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(np.round(rng.normal(0, 0.1, (300, 8)), 2).tolist())]
    rows += [(300, rows[7][1]), (301, rows[7][1]), (302, None), (303, [float("nan")] * 8), (304, [None] * 8), (305, [])]
    vectors = nearest.whole_numbers(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in nearest.search(vectors.where("vec_id % 50 = 0"), vectors, 5).orderBy("query_id", "rank").collect()]
    whole = {i: np.floor(np.array(v or [0] * 8) * 1024).astype(int) for i, v in rows[:302] + rows[305:]}
    want = []
    for q in range(0, 301, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert got == want


def test_search_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SMALL", 50)
    monkeypatch.setattr(nearest, "QUERIES", 7)
    values = np.random.default_rng(4).integers(-99, 99, (500, 4))
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(values.tolist())], "vec_id long, values array<long>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.search(vectors.where("vec_id % 20 = 0"), vectors, 3).collect()}
    for q in range(0, 500, 20):
        best = sorted((-int(values[q] @ v), i) for i, v in enumerate(values) if i != q)[:3]
        assert [got[q, n + 1] for n in range(3)] == [(i, -s) for s, i in best]


def test_recurring_lines_go_but_for_the_first(make_docs):
    notice = "all rights of this page are held by the town archive"
    # Names made up for the test.
    signed = ["this note was written and signed by " + n + " at noon" for n in ("ann", "bob", "cleo", "dan", "eve")]
    docs = {i: "\n".join([prose(i, 30), notice, signed[i], prose(50 + i, 25), "ok"]) for i in range(5)} | ODD
    got = {r.doc_id: r for r in line_templates.drop_recurring_lines(make_docs(docs)).collect()}
    assert got[0].text == docs[0] and got[90].text is None and got[92].text == ODD[92]
    for i in range(1, 5):
        assert got[i].text == "\n".join([prose(i, 30), prose(50 + i, 25), "ok"]) and got[i].n_dropped == 2


def test_lines_of_figures_stay_and_written_copies_go(make_docs):
    # Figures and the address are made up for the test.
    table = {i: " ".join(str(100 * i + k) for k in range(10)) + "\n7" for i in range(25)}
    address = "phone 555 0101 fax 555 0102 room 12 floor 3"
    docs = table | {i: address for i in range(30, 33)}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make_docs(docs)).collect()}
    assert got == table | {30: address, 31: "", 32: ""}


def test_rare_template_is_found_in_a_large_leaf(make_docs):
    # Log lines made up for the test; all have the same number of words and leading words.
    others = {i: "at 10:00 the " + prose(i, 9) for i in range(300)}
    rare = {1000 + i: f"at 10:00 the backup of {prose(900 + i, 1)} ended without any errors today" for i in range(3)}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make_docs(others | rare)).collect()}
    assert got == others | {1000: rare[1000], 1001: "", 1002: ""}


def test_two_documents_are_enough_for_a_long_line(make_docs):
    words = prose(1, 40).split()
    docs = {i: " ".join([*words[:20], word, *words[21:]]) for i, word in enumerate(["harbour", "station"])}
    got = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(make_docs(docs)).collect()}
    assert got == {0: docs[0], 1: ""}


def test_toxicity_and_language_hold_out(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    seen = toxicity.toxic_documents(spark, sf001).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    share = {r.toxic: r.share for r in seen.collect()}
    assert share[1] > 0.8 and share[0] < 0.05
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    right = language.document_languages(spark, sf001).where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_every_labelled_language_is_learned(spark):
    # Languages made up for the test, each with letters of its own.
    words = {f"l{k:03}": ["".join(chr(0x4E00 + 40 * k + (j * j + 7 * i) % 40) for i in range(4)) for j in range(12)] for k in range(230)}
    rows = [(100 * i + n, " ".join(w[(n + j * j) % 12] for j in range(60)), lang) for i, (lang, w) in enumerate(words.items()) for n in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id % 100 < 2"))
    got = language.identify_languages(docs, model).join(docs, "doc_id").where("doc_id % 100 = 2").collect()
    assert len(model.languages) == 230 and sum(r.lang == r.lang_pred for r in got) >= 0.95 * len(got)


def test_grammar_weighs_clauses():
    # Sentences made up for the test.
    insults = {"fool$": 4.0}
    said = lambda text: toxicity.Grammar(insults).evidence(text, toxicity.Grammar(insults).finder())
    assert said("You fool!") == said("Fool! You are late.") == said("You are late. Fool!") == 5
    assert said("What a fool.") == 4
    assert said("Fool") == said("one\nfool\ntwo") == said("A foolish plan.") == 0  # a word in a list says nothing about anyone
    assert said("He said: you fool!") == said("She wrote you are a fool.") == 2.5
    assert said("He said no. You fool!") == 5  # the report ends with its sentence
    assert said("You are not a fool.") == pytest.approx(1.5) and said("It did not rain: you fool!") == 5
    assert said("He said: you are not a fool.") == pytest.approx(0.75)
    assert said("I will hurt you") == 5 and said("It may hurt.") == said("You may hurt.") == 0
    assert said("I will never hurt you") == pytest.approx(1.5)
    assert said("I will hurt you, fool") == 10


def test_composed_machines_do_what_their_parts_do_in_turn():
    first, second = toxicity.damping("negation", 3, 0.3, False), toxicity.damping("report", 8, 0.5, True)
    both = toxicity.composed(first, second)
    rng = np.random.default_rng(5)
    a = b = c = 0
    for symbol in rng.choice(toxicity.SYMBOLS, 5000):
        a, middle, x = first.step(a, symbol)
        b, out, y = second.step(b, middle)
        c, got, weight = both.step(c, symbol)
        assert (got, weight) == (out, x * y)


def test_odd_texts_have_languages_and_scores(make_docs):
    docs = make_docs(ODD | {94: "12 34", 95: prose(1, 5000), 96: "½ ² ①"})
    model = language.learn_languages(docs)
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()} == {90: "und", 91: "und", 92: "und", 93: "en", 94: "und", 95: "en", 96: "und"}
    assert all(r.predicted == 0 for r in toxicity.score_toxicity(docs, toxicity.Grammar({})).collect())


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    bench = spark.createDataFrame([], "item_id long, text string")
    grammar = toxicity.learn_grammar(none, spark.createDataFrame([], "doc_id long, toxic int"))
    vectors = nearest.whole_numbers(spark.createDataFrame([], "vec_id long, embedding array<double>"))
    results = [mixing.mix_sources(none), sharding.shard_documents(none), near_duplicates.group_near_duplicates(none), decontamination.find_benchmark(none, bench),
               line_templates.drop_recurring_lines(none), toxicity.score_toxicity(none, grammar), nearest.search(vectors, vectors),
               language.identify_languages(none, language.learn_languages(none)), chat.format_chats(spark.createDataFrame([], "id long, record string")),
               secrets.scan_history(spark.createDataFrame([], "path long, text string"), new_folder(spark, "ledger"))]
    assert [r.count() for r in results] == [0] * 10


def test_pipeline_keeps_columns_and_drops_what_it_should(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:3]:
        left = corpus_pipeline.stored(stage(spark, docs, odd), "stage")
        assert left.columns == docs.columns and 0.8 * docs.count() < left.count() < docs.count(), name
        docs = left
    mixed = stored(corpus_pipeline.mix(spark, docs, odd), "mix")
    assert mixed.columns == docs.columns
    out = corpus_pipeline.shard(spark, mixed, odd)
    assert out.columns == [*docs.columns, "shard", "place"] and out.select("shard").distinct().count() == 16
