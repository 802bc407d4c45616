"""Corpus operators against brute force on small made-up rows, and their defined results for odd ones."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelmart.llm import decontamination, fingerprints, jaccard, licenses, mixing, passages, privacy, sharding, toxicity
from tests.llm.odd_rows import ODD, documents

ITEMS = "item_id bigint, text string"
LABELS = "doc_id bigint, toxic int"


def sentence(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=4)) for _ in range(n))


def items(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), ITEMS)


@pytest.mark.parametrize("rows", [ODD, []], ids=["odd rows", "no rows"])
def test_every_row_gets_a_result(spark, rows):
    docs = documents(spark, rows)
    bench = spark.createDataFrame([(1, "three four"), (None, None), (2, "")], ITEMS)
    results = {
        "contamination": decontamination.contamination(docs, bench),
        "shards": sharding.assign_shards(docs, 3),
        "mix": mixing.sample_mix(docs),
        "licenses": licenses.license_scan(docs),
        "personal data": privacy.find_personal_data(docs),
        "fingerprints": fingerprints.edited_fingerprints(docs),
    }
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, len(rows))


def test_similar_documents_of_odd_rows(spark):
    found = jaccard.similar_documents(documents(spark, ODD)).collect()
    got = sorted((r["key"]["doc_id"] or 0, r["n_shingles"], r["component_id"] or 0) for r in found)
    assert got == [(0, 0, 0), (0, 1, 0), (1, 3, 1), (1, 3, 1), (2, 0, 2), (3, 0, 3), (4, 0, 4), (5, 1, 5), (6, 2, 6)]


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(3)
    rows, texts = [], [sentence(rng, n).split() for n in (3, 40, 60, 60)]
    for i in range(120):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(len(words))] = sentence(rng, 1)
        rows.append((i, " ".join(words), None))
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} for i, t, _ in rows}
    name = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and name[a] != name[b]:
                low, high = sorted((name[a], name[b]))
                name = {k: low if v == high else v for k, v in name.items()}
    found = jaccard.similar_documents(documents(spark, rows)).collect()
    assert {r["key"]["doc_id"]: r["component_id"] for r in found} == name


def test_regions_with_pivots_lose_no_link():
    rng = random.Random(5)
    groups = [set(rng.sample(range(10**6), 40)) for _ in range(60)]
    sets = []
    for i in range(400):
        near = set(groups[i % 60])
        for _ in range(rng.randrange(5)):
            near ^= {rng.choice(sorted(near))}
        sets.append(near)
    got = jaccard.similar_groups([np.array(sorted(s)) for s in sets])
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            if 100 * len(x & y) >= 80 * len(x | y):
                assert got[a] == got[b]


def test_contaminated_words_are_counted_once(spark):
    rng = random.Random(1)
    passage = sentence(rng, 20)
    docs = documents(spark, [(1, f"x {passage.upper()} y", None), (2, passage[:40], None), (3, "say YES now", None)])
    found = decontamination.contamination(docs, items(spark, passage, "yes")).collect()
    got = sorted((r["doc"]["doc_id"], r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) for r in found)
    assert got == [(1, 22, 20, [0], True), (2, 8, 0, [], False), (3, 3, 1, [1], True)]


def test_smallest_capacity_is_minimal():
    rng = random.Random(2)

    def best(sizes, shards):
        if shards == 1:
            return sum(sizes)
        return min(max(sum(sizes[:k]), best(sizes[k:], shards - 1)) for k in range(len(sizes) + 1))

    for _ in range(30):
        sizes = [rng.randint(1, 30) for _ in range(rng.randint(1, 8))]
        assert sharding.smallest_capacity(sizes, 3) == best(sizes, 3)
        cuts = [0, *sharding.cut_points(sizes, 3), len(sizes)]
        assert max(sum(sizes[a:b]) for a, b in zip(cuts, cuts[1:])) == best(sizes, 3)


def test_equal_texts_share_a_shard_and_slots_have_no_gaps(spark):
    docs = documents(spark, [(i, f"text {i % 9}", None) for i in range(60)])
    rows = sharding.assign_shards(docs, 4, keep=["doc_id", "text"]).collect()
    assert len({(r["doc"]["text"], r["shard"]) for r in rows}) == 9
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))


def test_mix_reaches_targets_within_the_cap(spark):
    rng = random.Random(4)
    docs = documents(spark, [(i, "w " * rng.randint(5, 30), "abc"[i % 7 % 3]) for i in range(900)])
    rows = mixing.sample_mix(docs, keep=["doc_id", "source"]).collect()
    assert max(r["copies"] for r in rows) <= 3
    for source in "abc":
        own = [r for r in rows if r["doc"]["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.03)
    assert sum({r["doc"]["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))


def test_very_long_texts_keep_the_mix_near_its_targets(spark):
    rng = random.Random(13)
    sizes = [int(rng.lognormvariate(4, 1.3)) + 1 for _ in range(240)] + [9000, 4000, 2500, 7000]
    rows = [(i, "w " * n, "abcd"[i % 4]) for i, n in enumerate(sizes)] + [(900, "w " * 50, "e"), (901, "", "f")]
    docs = documents(spark, rows)
    taken = mixing.sample_mix(docs, keep=["doc_id", "source"]).collect()
    assert max(r["copies"] for r in taken) == 3 and len(taken) == len(rows)
    for source in "abcdef":
        own = [r for r in taken if r["doc"]["source"] == source]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)
    again = mixing.sample_mix(docs.repartition(5), keep=["doc_id", "source"]).collect()
    assert sorted((r["doc"]["doc_id"], r["copies"]) for r in again) == sorted((r["doc"]["doc_id"], r["copies"]) for r in taken)


def test_license_phrases_and_templates(spark):
    docs = documents(spark, [(1, "CC-BY cc by! All rights reserved", None), (2, "x\nLicensed under Apache License version 2.0", None)])
    got = {r["doc"]["doc_id"]: r for r in licenses.license_scan(docs).collect()}
    assert (got[1]["n_phrases"], got[1]["first_word"], got[1]["last_word"], got[1]["phrase_labels"]) == (3, 0, 4, ["cc-by", "reserved"])
    assert got[2]["labels"] == ["apache-2.0"] and got[2]["n_phrases"] == 0


def test_other_licenses_are_not_taken_for_those_of_templates(spark):
    texts = [
        "Released under the BSD License", "Licensed under the Educational Community License, Version 2.0",
        "This work is licensed under the Mozilla Public License",
        "Released in May, " + "so on " * 20 + "under the bridge " + "so on " * 20 + "mit license",
    ]
    found = licenses.license_scan(documents(spark, [(i, t, None) for i, t in enumerate(texts)])).collect()
    assert [r["labels"] for r in found] == [[]] * len(texts)


def test_a_license_header_may_be_wrapped(spark):
    header = "own words " * 70 + "\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided"
    assert licenses.license_scan(documents(spark, [(1, header, None)])).first()["labels"] == ["bsd"]


def test_personal_data_is_found_and_replaced(spark):
    # Invented data in the ranges kept for examples.
    text = "𝄞 a.b@c.example.com_d@e.example.org 192.0.2.1 192.0.2.256; 4111 1111 1111 1111 or +1 (212) 555-0100."
    found = privacy.find_personal_data(documents(spark, [(1, text, None)]), keep=["doc_id", "text"])
    row = privacy.sanitise(found).first()
    assert [(s["kind"], text[s["start"] : s["end"]]) for s in row["spans"]] == [
        ("email", "a.b@c.example.com"), ("email", "_d@e.example.org"), ("ip", "192.0.2.1"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0100"),
    ]
    assert row["clean_text"] == "𝄞 [email][email] [ip] 192.0.2.256; [card] or [phone]."


def test_words_that_reveal_personal_data(spark):
    # Invented: one word only ever stands beside one address.
    rows = [(i, f"common words zanzibar x@y.example.com common words {i}", None) for i in range(4)]
    rows += [(i, f"common words and others {i}", None) for i in range(4, 40)]
    found = privacy.find_personal_data(documents(spark, rows), keep=["doc_id", "text"]).collect()
    told = {r["doc"]["text"][s["start"] : s["end"]] for r in found for s in r["spans"] if s["kind"] in ("remove", "generalise")}
    assert told == {"zanzibar"}


def test_a_name_beside_an_address_seen_once_is_marked(spark):
    # An invented person and address.
    rows = [(0, "write to Zebedee at x@y.example.com about common words", None)]
    rows += [(i, f"write to them at home about common words {i}", None) for i in range(1, 60)]
    row = privacy.find_personal_data(documents(spark, rows), keep=["doc_id", "text"]).where("doc.doc_id = 0").first()
    assert [row["doc"]["text"][s["start"] : s["end"]] for s in row["spans"]] == ["Zebedee", "x@y.example.com"]


def test_a_revealing_name_is_marked_in_the_whole_document(spark):
    # An invented letter.
    common = "write to them at home about common words "
    letter = f"Zebedee, {common * 5} zebedee@x.example.com {common * 5} ZEBEDEE"
    rows = [(0, letter, None), *[(i, common + str(i), None) for i in range(1, 60)]]
    row = privacy.find_personal_data(documents(spark, rows)).where("doc.doc_id = 0").first()
    assert [letter[s["start"] : s["end"]] for s in row["spans"]] == ["Zebedee", "zebedee@x.example.com", "ZEBEDEE"]


def test_rare_words_beside_an_address_stay(spark):
    # An invented note; its rare words stand in no other text.
    note = "Quaint lanterns flicker; ask Zebedee (x@y.example.com) about velvet marmalade. Gloomy harbours beckon."
    rows = [(0, note, None), (70, note, None), *[(i, f"ask them about common words {i}", None) for i in range(1, 60)]]
    found = privacy.find_personal_data(documents(spark, rows), keep=["doc_id", "text"]).where("doc.doc_id in (0, 70)").collect()
    assert [[note[s["start"] : s["end"]] for s in r["spans"]] for r in found] == [["Zebedee", "x@y.example.com"]] * 2


def test_revealing_words_of_a_very_long_text(spark):
    # Made up: every word is a name that stands nowhere else.
    letters = "abcdefghij"
    names = ["N" + "".join(letters[int(d)] for d in str(i)) + "x" for i in range(60_000)]
    rows = [(0, "so x@y.example.com " + " ".join(names), None), (1, "so " + "a." * 300_000, None), *[(i, "so", None) for i in range(2, 60)]]
    start = time.monotonic()
    found = privacy.find_personal_data(documents(spark, rows)).where("doc.doc_id = 0").first()
    assert len(found["spans"]) == len(names) + 1 and time.monotonic() - start < 60


def test_later_passages_are_removed_with_their_places(spark):
    rng = random.Random(6)
    passage = ". ".join(sentence(rng, 12) for _ in range(5)) + "."
    docs = documents(spark, [(1, f"Ä own. {passage}", None), (2, f"Other ö text. {passage} End.", None), (3, "Other ö text.", None), (4, None, None)])
    row, = passages.repeated_passages(docs).collect()
    text = f"Other ö text. {passage} End."
    assert (row["doc_id"], row["first_doc_ids"]) == (2, [1]) and text[row["start"] : row["end"]] == passage[:-1]


def test_fingerprints_and_their_search(spark):
    rng = random.Random(7)
    prints = ["%032x" % rng.getrandbits(128) for _ in range(200)]
    prints += ["%032x" % (int(p, 16) ^ 1 << rng.randrange(128) ^ 1 << rng.randrange(128)) for p in prints[:50]]
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint string")
    got = {(r["query"], r["fingerprint"]) for r in fingerprints.near_fingerprints(df, df.limit(60)).collect()}
    asked = {r[0] for r in df.limit(60).collect()}
    assert got == {(a, b) for a in asked for b in prints if (int(a, 16) ^ int(b, 16)).bit_count() <= 3}
    assert fingerprints.simhash(None) == fingerprints.simhash("") == "0" * 32
    assert fingerprints.edit("abcdefgh", "xyz") == "abcdefxy"


def test_near_documents_are_counted(spark):
    rng = random.Random(11)
    prints = [rng.getrandbits(128) for _ in range(60)]
    prints = [p ^ sum({1 << rng.randrange(128) for _ in range(k)}) for k in range(4) for p in prints] + prints[:9]
    rows = [(i if i % 7 else None, "%032x" % p) for i, p in enumerate(prints)]
    got = fingerprints.count_near(spark.createDataFrame(rows, "doc_id bigint, fingerprint string"), every=5).collect()
    want = [
        (str(i), p, sum((int(p, 16) ^ q).bit_count() <= 3 for q in prints) - 1 if i is not None and i % 5 == 0 else None) for i, p in rows
    ]
    assert sorted(map(str, want)) == sorted(str((str(r["doc_id"]), r["fingerprint"], r["n_near"])) for r in got)


def test_edited_texts_take_the_start_of_the_next_document(spark):
    rng = random.Random(12)
    texts = [sentence(rng, rng.randrange(9)) + "é𝄞" * rng.randrange(3) for _ in range(40)]
    ids = rng.sample(range(-50, 1000), 40)
    follows = dict(zip(sorted(ids), sorted(ids)[1:] + sorted(ids)[:1]))
    text = dict(zip(ids, texts))
    for r in fingerprints.edited_fingerprints(documents(spark, [(i, t, None) for i, t in text.items()])).collect():
        own, other = text[r["doc_id"]], text[follows[r["doc_id"]]]
        edited = own[: len(own) - len(own) // 4] + other[: len(own) // 4]
        bits = (int(fingerprints.simhash(own), 16) ^ int(fingerprints.simhash(other), 16)).bit_count()
        assert r["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and r["near_next"] == 1 - bits / 128


def test_toxicity_learns_from_positive_and_unlabelled_texts():
    # Made-up words stand for insults.
    rng = random.Random(8)
    clean = [sentence(rng, 40) for _ in range(400)]
    toxic = [sentence(rng, 30) + " zzbad zzawful " + sentence(rng, 8) for _ in range(120)]
    score = toxicity.fit(toxic[:60], clean[:300] + toxic[60:90], prior=0.1).scorer()
    assert min(score(t) for t in toxic[90:]) > 0.7 > max(score(t) for t in clean[300:])
    assert score(None) == score("") < 0.5
    assert toxicity.fit([], clean, 0.0).scorer()("x") < 0.01


def test_toxicity_is_learned_where_half_of_the_texts_are_toxic():
    # Made-up words stand for insults.
    rng = random.Random(10)
    clean = [sentence(rng, 40) for _ in range(250)]
    toxic = [sentence(rng, 30) + " zzbad zzawful " + sentence(rng, 8) for _ in range(350)]
    score = toxicity.fit(toxic[:100], clean[:200] + toxic[100:300], prior=0.5).scorer()
    assert min(score(t) for t in toxic[300:]) > toxicity.TOXIC > max(score(t) for t in clean[200:])


def test_pipeline_stages_keep_columns_and_drop_what_they_should(spark, tmp_path):
    rng = random.Random(9)
    same, passage = sentence(rng, 50), sentence(rng, 20)
    rows = [(i, sentence(rng, 50), "ab"[i % 2]) for i in range(30)]
    rows += [(40, same, "a"), (41, same, "b"), (42, f"{passage} more", "a"), (None, None, None), (1, rows[1][1], "b")]
    folder = f"file://{tmp_path}"
    documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
    items(spark, passage).write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 0), (2, None)], LABELS).write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        sizes.append(docs.count())
    assert sizes == [35, 33, 32]
    placed = corpus_pipeline.run(spark, folder)
    assert {"doc_id", "text", "shard", "slot"} <= set(placed.columns) and placed.where(F.col("doc_id") == 42).count() == 0
