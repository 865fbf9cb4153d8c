"""Corpus jobs on small made-up rows, against plain Python versions and known answers."""

import itertools
import math
import random

import numpy as np
import pytest

from corpus_pipeline import keep_one_of_each
from triscore.llm.decontamination import LeakSettings, common_subsequence, drop_leaks, find_leaks
from triscore.llm.languages import predict_languages, train_languages
from triscore.llm.licenses import NOTICES, scan_licenses
from triscore.llm.mixing import block_order, mix_sources
from triscore.llm.near_duplicates import NearDuplicateSettings, near_duplicates
from triscore.llm.repeated_passages import cut_copies, repeated_passages
from triscore.llm.resampling import kth_largest, resample
from triscore.llm.secrets import find_secrets, redact_secrets, spans_text
from triscore.llm.toxicity import score_toxicity, train_toxicity
from triscore.llm.vector_search import SearchSettings, top_inner_products

DOCS = "doc_id long, text string, lang string, source string, score string"


def words(seed, count, stem="w"):
    picked = random.Random(seed)
    return [f"{stem}{picked.randrange(5000)}" for _ in range(count)]


def docs_of(spark, texts):
    rows = [(i, text, "en", f"s{i % 3}", "kept") for i, text in enumerate(texts)]
    odd = [(900, None, None, None, None), (901, "", "en", None, ""), (None, "no id here", "en", "s0", None)]
    return spark.createDataFrame(rows + odd, DOCS)


def near_copies():
    """Families of edited copies, so that some members are linked only through others."""
    texts = []
    for family in range(6):
        base = words(family, 60)
        for copy in range(12):
            edited, picked = list(base), random.Random(100 * family + copy)
            for _ in range(copy % 5):
                edited[picked.randrange(60)] = f"edit{picked.randrange(9)}"
            texts.append(" ".join(edited))
    return texts + ["one two", "ONE  two", "one two three"]


@pytest.mark.parametrize("block", [256, 4])
def test_near_duplicates_equal_exact_components(spark, block):
    texts = near_copies()
    settings = NearDuplicateSettings(shingle_words=4, block_documents=block)
    found = {r.doc_id: r for r in near_duplicates(docs_of(spark, texts), settings).collect()}
    sets = []
    for text in texts:
        split = text.lower().split()
        sets.append({tuple(split[i : i + 4]) for i in range(max(1, len(split) - 3))})
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    assert {i: found[i].component_id for i in range(len(texts))} == dict(enumerate(label))
    assert all(found[i].n_shingles == len(sets[i]) for i in range(len(texts)))
    assert found[900].component_id == 900 and found[901].n_shingles == 0 and None not in found


def test_near_duplicates_of_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    insult = lambda i: " ".join([*words(i, 30), "idiot", *words(i + 500, 5), "moron"])
    texts = [insult(i) if i % 4 == 0 else " ".join(words(i, 40)) for i in range(200)]
    docs = docs_of(spark, texts)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)] + [(None, 1)], "doc_id long, toxic int")
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    scores = {r.doc_id: r.score for r in scored.collect()}
    right = sum((scores[i] >= 0.7) == (i % 4 == 0) for i in range(100, 200))
    assert right >= 97 and scores[900] == scores[901] < 0.7
    unlabelled = score_toxicity(docs, train_toxicity(docs, labels.where("toxic = 5")))
    assert unlabelled.where("score < 0.01").count() == docs.count()


def test_benchmark_leaks_and_paraphrases(spark):
    passages = [words(1000 + i, 30, "b") for i in range(8)]
    changed = [word if i % 6 else "other" for i, word in enumerate(passages[2])]
    texts = [" ".join(words(i, 150)) for i in range(12)]
    texts[3] = " ".join([*words(3, 70), *passages[1], *words(4, 70)])
    texts[5] = " ".join([*words(5, 10), *changed, *words(6, 99)])
    texts[7] = " ".join([*words(7, 90), *passages[4][:9]])
    docs = docs_of(spark, texts)
    benchmark = spark.createDataFrame(
        [(i, " ".join(passage)) for i, passage in enumerate(passages)] + [(50, None), (51, "")], "item_id long, text string"
    )
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(3, 1), (5, 2)}
    kept = drop_leaks(docs, benchmark)
    assert kept.count() == docs.count() - 2 and kept.columns == docs.columns
    assert find_leaks(docs, benchmark.where("item_id = 50")).count() == 0


def test_short_paraphrases_are_found_in_a_large_benchmark(spark):
    passages = [words(2000 + i, 20, "b") for i in range(1500)]
    changed = [[passages[i + 700][j] if j % 4 == 1 else word for j, word in enumerate(passages[i])] for i in range(200)]
    texts = [" ".join([*words(i, 60), *words(i, 8, "b"), *held, *words(i + 300, 60)]) for i, held in enumerate(changed)]
    benchmark = spark.createDataFrame([(i, " ".join(held)) for i, held in enumerate(passages)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(docs_of(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(200)}


def test_cosine_search_loses_few_pairs(spark):
    passages = [words(4000 + i, 15 + i % 45, "b") for i in range(400)]
    picked = random.Random(6)
    texts = []
    for i, passage in enumerate(passages[:150]):
        changed = [word if picked.random() > 0.25 else f"w{picked.randrange(5000)}" for word in passage]
        texts.append(" ".join([*words(i, 50), *words(i, 9, "b"), *changed, *words(i + 300, 50)]))
    benchmark = spark.createDataFrame([(i, " ".join(held)) for i, held in enumerate(passages)], "item_id long, text string")
    found, every = (
        {(r.doc_id, r.item_id) for r in find_leaks(docs_of(spark, texts), benchmark, settings).collect()}
        for settings in (LeakSettings(), LeakSettings(cosine=-1.0))
    )
    assert len(every) > 80 and found <= every and len(found) >= 0.9 * len(every)


def test_common_subsequence_equals_table(spark):
    picked = random.Random(1)
    for _ in range(50):
        a, b = ([picked.randrange(5) for _ in range(picked.randrange(1, 12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, j in itertools.product(range(len(a)), range(len(b))):
            best[i + 1][j + 1] = best[i][j] + 1 if a[i] == b[j] else max(best[i][j + 1], best[i + 1][j])
        assert common_subsequence(np.array(a), np.array(b), 1)[0] == best[-1][-1]


def test_secrets_and_linked_parts(spark):
    # All credentials here are made up for the test.
    texts = [
        'é token = "0123456789abcdef0123" end',
        "user: alice then Zx81qPLm4Tt0aBcD9eFg7 at https://db.example.com",
        "alone Zx81qPLm4Tt0aBcD9eFg7 here",
        "password: short",
    ]
    docs = docs_of(spark, texts)
    found = {r.doc_id: r.spans for r in find_secrets(docs).select("doc_id", spans_text("spans").alias("spans")).collect()}
    assert found[0] == "assign:2:31,hex:11:31"
    assert found[1] == "identifier:0:11,secret:17:38,endpoint:42:64"
    assert found[2] == found[3] == found[900] == found[901] == ""
    clean = {r.doc_id: r.text for r in redact_secrets(docs).collect()}
    assert clean[0] == 'é [SECRET]" end' and clean[2] == texts[2] and clean[900] is None and len(clean) == 7


def test_rows_that_share_a_doc_id_are_cleaned_one_by_one(spark):
    # All credentials here are made up for the test.
    secret, clean = 'token = "0123456789abcdef0123"', "nothing to hide in this text of mine"
    rows = [(1, secret), (1, clean), (1, None), (1, f"then {secret}"), (None, secret), (None, clean)]
    found = redact_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, '[SECRET]"'), (1, clean), (1, None), (1, 'then [SECRET]"'), (None, '[SECRET]"'), (None, clean)]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_one_row_of_each_group_stays_when_ids_repeat(spark):
    a, b, c = (" ".join(words(i, 40)) for i in range(3))
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, c), (4, None), (4, None)]
    kept = keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [(1, a), (2, b), (3, c), (4, None), (4, None)]))


def test_mix_keeps_every_source_within_a_block(spark):
    rows = [(i, "x", "en", "a" if i % 2 else "b" if i % 3 else None, "") for i in range(3000)]
    weights = spark.createDataFrame([("a", 0.5), ("b", 0.3), (None, 0.2)], "source string, weight double")
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), weights).collect()
    assert len({r.position for r in mixed}) == len({r.doc_id for r in mixed}) == 3000
    taken = {}
    slots = sorted({(r.slot, r.source or "") for r in mixed if r.on_target})
    assert len(slots) > 50 and [slot for slot, _ in slots] == list(range(len(slots)))
    for slot, source in slots:
        taken[source] = taken.get(source, 0) + 1
        for name, weight in (("a", 0.5), ("b", 0.3), ("", 0.2)):
            assert abs(taken.get(name, 0) - weight * (slot + 1)) < 1
    assert mix_sources(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize(
    "weights", [[1 / 3] + [2 / 57] * 19, [1 / (i + 1) for i in range(300)], [1.0] * 1500], ids=["third", "zipf", "many"]
)
def test_block_order_stays_within_a_block_of_any_weights(weights):
    taken, total = np.zeros(len(weights)), sum(weights)
    shares = np.array(weights) / total
    for slot, (source, block, on_target) in enumerate(itertools.islice(block_order([10**9] * len(weights), weights), 20_000)):
        assert on_target and block == taken[source]
        taken[source] += 1
        assert np.abs(taken - shares * (slot + 1)).max() < 1


def test_mix_of_many_sources_gives_each_its_share(spark):
    rows = [(i, "x", "en", f"s{i % 1200}", "") for i in range(1200 * 32)]
    mixed = mix_sources(spark.createDataFrame(rows, DOCS)).select("doc_id", "source", "slot", "position").collect()
    assert len({r.position for r in mixed}) == len({r.doc_id for r in mixed}) == len(rows)
    assert len({r.source for r in mixed if r.slot < 1200}) == 1200


def test_mix_puts_sources_without_a_weight_last(spark):
    rows = [(i, "x", "en", "abc"[i % 3], "") for i in range(300)]
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "source string, weight double")
    mixed = mix_sources(spark.createDataFrame(rows, DOCS), weights).collect()
    assert {r.source for r in sorted(mixed, key=lambda r: r.position)[:100]} == {"a"} and len(mixed) == 300


def test_top_inner_products_equal_brute_force(spark):
    picked = random.Random(2)
    vectors = {i: [picked.choice([-1.0, 0.0, 0.5, picked.random()]) for _ in range(6)] for i in range(120)}
    rows = [*vectors.items(), (500, None), (501, [1.0, None]), (502, [math.inf] * 6), (3, vectors[3])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    stored = {r.vec_id: r.embedding for r in table.where("vec_id < 500").collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in stored.items()}
    settings = SearchSettings(block_vectors=30, group_queries=4)
    found = {tuple(r) for r in top_inner_products(table, table.vec_id % 10 == 0, settings).collect()}
    expected = set()
    for query in range(0, 120, 10):
        scores = sorted((-sum(map(int.__mul__, whole[query], v)), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])}
    assert found == expected


def test_licenses(spark):
    notice = "You may not use this file except in compliance with the License. You may obtain a copy of this License at"
    texts = ["Released under the MIT License. Under the MIT licence.", notice, "cc-by-nc, CC BY NC", "plain words"]
    found = {r.doc_id: r for r in scan_licenses(docs_of(spark, texts)).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].labels) == (9, 1, 1, "mit")
    assert (found[1].n_base, found[1].base_labels, found[1].first_word, found[1].labels) == (0, "", None, "apache-2")
    assert (found[2].n_base, found[2].first_word, found[2].last_word, found[2].labels) == (2, 0, 3, "cc-by-nc")
    assert found[3].labels == "" and found[900].n_words == 0


def test_long_notices_are_found_after_one_replaced_word(spark):
    texts, labels = [], []
    for notice, label in NOTICES.items():
        split = notice.replace("*", "").split()
        for place in range(1, len(split) - 1) if len(split) > 16 and "*" not in notice else []:
            texts.append(" ".join(["before", *split[:place], "other", *split[place + 1 :], "after"]))
            labels.append(label)
    found = {r.doc_id: r.labels for r in scan_licenses(docs_of(spark, texts)).collect()}
    assert len(texts) > 80 and [found[i] for i in range(len(texts))] == labels


def test_notices_that_are_nearly_alike_are_told_apart(spark):
    gpl = "under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
    texts = {
        gpl.format("", 3): "gpl-3",
        gpl.format("", 2): "gpl-2",
        gpl.format("", 2).replace("either ", ""): "gpl-2",
        gpl.format("Lesser ", 3): "lgpl",
        gpl.format("Affero ", 3): "agpl-3",
        gpl.format("", 1).replace(" of the License", ""): "gpl-1",
        "GNU Free Documentation License, Version 1.2": "gfdl",
        "Creative Commons Attribution-NonCommercial 4.0 International": "cc-by-nc",
        "Creative Commons Attribution 4.0 International": "cc-by",
        "Eclipse Public License - v 2.0": "epl-2",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to it": "cc0",
        "modify it under the terms of the Artistic License": "artistic",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Neither the name of the University nor the names of its contributors may be used "
        "to endorse or promote products derived from this software without specific prior written permission": "bsd,bsd-3-clause",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted": "isc",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without "
        "fee is hereby granted": "",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license": "",
    }
    found = {r.doc_id: r.labels for r in scan_licenses(docs_of(spark, list(texts))).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())


def test_repeated_passages_are_found_and_cut(spark):
    shared = words(9, 60)
    texts = [" ".join([*words(i, 40 + i), *(shared if i in (2, 5) else []), *words(50 + i, 40)]) for i in range(8)]
    docs = docs_of(spark, texts)
    spans = repeated_passages(docs)
    assert {(r.doc_id, r.first_doc_id, r.is_copy) for r in spans.collect()} == {(2, 2, False), (5, 2, True)}
    cut = {r.doc_id: r.text for r in cut_copies(docs, spans).collect()}
    assert cut[2] == texts[2] and len(cut[5].split()) <= len(texts[5].split()) - 25 and cut[900] is None


def test_languages_on_held_out_texts(spark):
    stems = {"aa": "bar", "bb": "qu"}
    rows = [(i, " ".join(words(i, 20, stems[lang])), lang) for i in range(100) for lang in stems]
    docs = spark.createDataFrame(rows + [(900, None, "aa"), (901, "12 34", "aa")], "doc_id long, text string, lang string")
    pieces = [bytes([i]) for i in range(256)] + [b"bar", b"qu", b" ba", b" q"]
    model = train_languages(docs.where("doc_id < 50"), pieces)
    found = predict_languages(docs.where("doc_id >= 50"), model).join(docs, "doc_id").where("lang = lang_pred or lang_pred = 'und'")
    assert {r.doc_id for r in found.where("lang_pred = 'und'").collect()} == {900, 901}
    assert found.where("lang_pred <> 'und'").count() == 100


def test_resampling_prefers_good_texts(spark):
    texts = [" ".join(words(i, 40, "good" if i % 2 else "junk")) for i in range(100)]
    good = spark.createDataFrame([(i,) for i in range(1, 60, 2)], "doc_id long")
    found = {r.doc_id: r.selected for r in resample(docs_of(spark, texts), good).collect()}
    assert len(found) == 103 and all(found[i] for i in range(1, 100, 2)) and sum(found.values()) == 87


def test_kth_largest(spark):
    values = [1.0, 1.0, 2.0, 5.5, -3.0, 5.5, 1e9]
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    for k, value in enumerate(sorted(values, reverse=True), 1):
        assert kth_largest(frame, "v", k, 4) == value
