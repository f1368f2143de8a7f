"""Operators on documents, against brute force, round trips and held-out accuracy. All rows are made up here."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlink.llm import bpe, fingerprints, importance, infill, language, leaks, licences, near_copies, repeats

SYLLABLES = {"aa": "tha ing ou er ent wh st ly".split(), "bb": "sch ung ein ver ö zu ach ß".split()}


def prose(seed: int, n: int, lang: str = "aa") -> str:
    """Invented words of one invented language."""
    rng = random.Random(f"{seed}-{lang}")
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, repeated texts, and columns that clash with those the operators add."""
    long_one = prose(1, 30_000)
    rows = [(1, None), (2, ""), (3, " \n "), (4, "word"), (5, long_one), (6, long_one), (7, "ab" * 400), (8, "é" * 300), (9, "!?"), (10, prose(2, 60))]
    return spark.createDataFrame([(i, t, "x", -1, "y") for i, t in rows], "doc_id long, text string, ids string, n_words long, lang_pred string")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_tokens_equal_the_library_and_decode_to_the_text(spark, odd):
    path = bpe.default_tokenizer()
    library, rng = Tokenizer.from_file(path), random.Random(5)
    letters = "the ing'll\n\t  éß½²٣漢🙂_-=+<|>​x1"
    texts = ["<|endoftext|>a  <|endoftext|> b", "a" * 3_000, *("".join(rng.choices(letters, k=80)) for _ in range(60))]
    texts += [r["text"] or "" for r in odd.select("text").collect()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in bpe.decode(bpe.encode(df, path), path).collect():
        assert np.frombuffer(row["ids"], "<u4").tolist() == library.encode(row["text"], add_special_tokens=False).ids
        assert row["decoded"] == row["text"]
    assert bpe.encode(odd, path).filter("text IS NULL").first()["ids"] == b""
    assert bpe.token_digests(empty(spark), path).count() == 0


def test_language_of_held_out_texts(spark, odd):
    rows = [(i, prose(i, 8 + i % 50, lang), lang) for i in range(120) for lang in SYLLABLES]
    df = spark.createDataFrame([(n, t, g) for n, (_, t, g) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language.fit(df.filter(~language.held_out()))
    found = language.identify(df.filter(language.held_out()), model).collect()
    assert sum(r["lang"] == r["lang_pred"] for r in found) > 0.95 * len(found) > 0
    judged = {r["doc_id"]: r for r in language.identify(odd, model).collect()}
    assert len(judged) == 10 and {judged[i]["lang_pred"] for i in (1, 2, 3, 9)} == {"und"}
    assert judged[5]["lang_pred"] == "aa" and 0 <= judged[5]["lang_score"] <= 1
    nothing = language.fit(empty(spark))
    assert {r["lang_pred"] for r in language.identify(odd, nothing).collect()} == {"und"}


def test_code_lengths_are_those_of_a_probability_distribution(spark):
    df = spark.createDataFrame([(1, prose(3, 200), "aa")], "doc_id long, text string, lang string")
    model = language.fit(df)
    size = int(model.symbol.max()) + 1
    assert np.allclose(np.exp2(-model.bits.astype(float)).reshape(-1, size).sum(1), 1, atol=1e-4)


def test_sampling_prefers_target_like_texts(spark):
    # "rubbish" marks the invented texts that are not wanted
    rows = [(i, prose(i, 60) + (" rubbish" if i % 4 == 0 else ""), i % 4 != 0 and i % 3 == 0) for i in range(800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, target boolean")
    weighed = importance.log_weights(df, importance.fit_log_ratios(df))
    kept = [r["doc_id"] for r in importance.gumbel_top(weighed.select("doc_id", "log_weight"), 0.5).collect()]
    assert len(kept) == len(set(kept)) == 400
    assert sum(i % 4 == 0 for i in kept) < 40
    ties = spark.range(50).selectExpr("id doc_id", "0D log_weight")
    assert importance.gumbel_top(ties, 1.0).count() == 50 and importance.gumbel_top(ties.limit(0), 0.5).count() == 0


def test_licence_places_equal_a_plain_scan(spark, odd):
    texts = ["MIT License. mit LICENSE", "x Apache License, Version 2.0", "CC-BY-NC 4", "the mit of license", "All rights reserved.", "Mit license" + " a" * 50 + " cc by nc"]
    rows = [(i, t) for i, t in enumerate(texts, 100)]
    df = odd.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    names = {"mit": "mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    for row in licences.summarise(df).join(df, "doc_id").collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        places = sorted((i, label) for label, name in names.items() for i in range(len(words)) if words[i : i + len(name.split())] == name.split())
        assert row["n_words"] == len(words) and row["n_base"] == len(places)
        assert (row["first_word"], row["last_word"]) == ((places[0][0], places[-1][0]) if places else (None, None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in places}))
        assert set(row["base_labels"].split(",")) <= {*row["labels"].split(","), ""} and 0 <= row["score"] <= 1
    assert "n_words" in licences.scan(odd, licences.NAMES, dict.fromkeys("mit license apache version 2 cc by nc".split(), 1.0)).columns


def test_licence_words_keep_letters_beyond_ascii(spark):
    # The Kelvin sign and the dotted capital I have lower-case forms with ASCII letters.
    texts = ["MIT License", "M\u0130T License", "cc by nc", "the \u212a MIT LICENSE"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = {r[0]: r[1] for r in df.select("doc_id", licences.words_of(F.col("text"))).collect()}
    assert words == {0: ["mit", "license"], 1: ["m\u0130t", "license"], 2: ["cc", "by", "nc"], 3: ["the", "\u212a", "mit", "license"]}
    assert {r["doc_id"]: r["n_base"] for r in licences.summarise(df).collect()} == {0: 1, 1: 0, 2: 1, 3: 1}


def test_licence_notices_need_their_key_phrases(spark):
    header = "This program is free; under the terms of the GNU General Public License as published by the Free Software Foundation, either version {} of the License"
    texts = {
        "gpl-3": header.format(3),
        "gpl-2": "x\n" * 500 + header.format(2).replace("Free Software Foundation", "free software people"),
        "gpl-2,gpl-3": header.format(2) + " " + header.format(3),
        "": header.format(9) + " either version 3 of the license",
        "bsd": "Redistribution and use in source and binary forms",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    }
    rows = [(label, text) for label, text in texts.items()] * 2
    df = spark.createDataFrame(rows, "doc_id string, text string")
    found = licences.summarise(df).collect()
    assert len(found) == len(rows) and all(r["labels"] == r["doc_id"] for r in found)
    score = {r["doc_id"]: r["score"] for r in found}
    assert score["gpl-3"] == pytest.approx(1) == score["isc"]
    assert 0.99 > score["gpl-2"] > score["bsd"] > score[""] == 0
    assert licences.summarise(df.limit(0)).count() == 0


def shingle_set(text: str) -> frozenset:
    words = re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copies_equal_brute_force(spark, odd):
    rng, rows = random.Random(9), []
    for group in range(12):
        base = prose(group, 120).split()
        for _ in range(10):
            changed = list(base)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(120)] = "other"
            rows.append(" ".join(changed))
    rows += [r["text"] for r in odd.orderBy("doc_id").select("text").collect()]
    sets = [shingle_set(t or "") for t in rows]
    links = {i: {j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)}
    found = {r["doc_id"]: r for r in near_copies.group_near_copies(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert len(found) == len(rows)
    for i, linked in links.items():
        reached, new = {i}, {i}
        while new := {k for j in new for k in links[j]} - reached:
            reached |= new
        assert found[i]["n_links"] == len(linked) and found[i]["class_id"] == min(reached)
    assert near_copies.group_near_copies(empty(spark)).count() == 0


def test_repeated_keys_are_told_apart_by_their_texts(spark):
    near = prose(1, 100) + " end"
    rows = [(1, prose(1, 100)), (1, prose(1, 100)), (1, prose(1, 100)), (2, near), (2, prose(8, 50)), (3, prose(1, 100)), (None, "alone"), (None, "alone")]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1, 2), (2, 1, 2), (2, 2, 0), (3, 1, 2), (None, None, 0)]


def test_short_items_are_found_as_words_of_their_own(spark):
    items = [(1, "Yes"), (2, "yes"), (3, "7 x 8 = 56"), (4, "é!"), (5, ""), (6, None), (7, "y")]
    texts = ["yes", "", "eyes yesterday", None, "oh YES. yes", "so 7\tx 8 = 56!", "7 x 8 = 567", "é! né!", "y" * 5_000, "yes", "no"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for doc, text in enumerate(texts):
        given = re.sub(r"\s", " ", (text or "").lower())
        for item, short in items:
            for m in re.finditer(rf"(?<!\w){re.escape(short.lower())}(?!\w)", given) if short else ():
                start = len(given[: m.start()].encode())
                want.add((doc, item, start, start + len(m[0].encode()), 0))
    assert {tuple(r) for r in leaks.find_leaks(docs, benchmark).collect()} == want and len(want) > 8
    assert leaks.without_leaks(docs, benchmark).count() == len(texts)


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 7)
    base = prose(4, 200).split()
    rows = [(i, " ".join([*base[:i], f"w{i}", *base[i + 1 :]])) for i in range(40)]
    found = near_copies.group_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["class_id"], r["n_links"]) for r in found} == {(0, 39)}


def test_pruning_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    for n in range(near_copies.STEP, near_copies.HASHES + 1, near_copies.STEP):
        agreed = rng.binomial(n, near_copies.THRESHOLD, 20_000)
        assert (agreed < near_copies.fewest_agreements(n)).mean() < 0.001


def test_leaks_are_found_with_edits_and_only_there(spark, odd):
    items = [(i, prose(1_000 + i, 30)) for i in range(20)] + [(50, None), (51, "short"), (52, "")]
    rows = []
    for i, text in items[:20]:
        edited = text[:40] + "#" + text[41:90] + text[91:]  # one character changed, one left out
        rows += [(i, f"{prose(i, 40)} {text.upper()} {prose(i + 1, 9)}"), (100 + i, edited), (200 + i, prose(5_000 + i, 300)), (300 + i, prose(i, 9) + text[: len(text) // 2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in leaks.find_leaks(docs, benchmark).collect()}
    assert set(found) == {(i, i) for i in range(20)} | {(100 + i, i) for i in range(20)}
    texts = dict(rows)
    for (doc, item), row in found.items():
        assert row["edits"] == (0 if doc < 100 else 2)
        assert texts[doc][row["start"] : row["end"]].lower() == (dict(items)[item] if doc < 100 else texts[doc])
    assert leaks.find_leaks(odd, benchmark).count() == 0
    assert leaks.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert leaks.without_leaks(docs, benchmark).count() == 40


def test_repetitive_texts_are_searched_in_parts(spark, monkeypatch):
    monkeypatch.setattr(leaks, "HITS", 50_000)
    line = "-" * 80
    items = spark.createDataFrame([(i, f"{prose(i, 12)} {line} {prose(i + 50, 12)}") for i in range(5)], "item_id long, text string")
    docs = spark.createDataFrame([(1, "-" * 20_000), (2, "-" * 9_000 + items.filter("item_id = 3").first()["text"] + "-" * 9_000)], "doc_id long, text string")
    assert [(r["doc_id"], r["item_id"], r["edits"], r["start"]) for r in leaks.find_leaks(docs, items).collect()] == [(2, 3, 0, 9_000)]


def test_repeats_equal_brute_force(spark, odd):
    rng, rows = random.Random(2), []
    passages = [prose(i, 40) for i in range(5)]
    for i in range(60):
        parts = [prose(100 + i, rng.randint(0, 60)), rng.choice(passages)[rng.randint(0, 50) :], prose(200 + i, 5), rng.choice(passages)]
        rows.append(" é ".join(parts))
    rows += [rows[3], *(r["text"] for r in odd.filter("doc_id != 6").orderBy("doc_id").select("text").collect())]
    seen, want = set(), {}
    for i, text in enumerate(rows):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for start in range(len(data) - 99):
            part = data[start : start + 100]
            if part in seen:
                gone[start : start + 100] = b"\1" * 100
            seen.add(part)
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[i] = (bytes(c for c, g in zip(data, gone, strict=True) if not g), sum(gone), runs)
    df = spark.createDataFrame([(i, t, 0) for i, t in enumerate(rows)], "doc_id long, text string, n_spans long").repartition(5)
    found = repeats.without_repeats(df).collect()
    assert {r["doc_id"]: (bytes(r["text"]), r["n_removed"], r["n_spans"]) for r in found} == want
    assert repeats.without_repeats(empty(spark)).count() == 0


def test_repeated_rows_are_one_document(spark):
    import corpus_pipeline

    one, other = prose(1, 60), prose(2, 60)
    rows = [(1, one, 0), (1, one, 0), (1, other, 0), (2, one, 0), (3, prose(3, 60), 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_spans long").repartition(3)
    found = sorted((r["doc_id"], bytes(r["text"]).decode(), r["n_spans"]) for r in repeats.without_repeats(df).collect())
    assert found == sorted([*rows[:3], (2, "", 1), rows[4]])
    kept = corpus_pipeline.keep_one_of_near_copies(spark, df, "").collect()
    assert sorted(map(tuple, kept)) == sorted([rows[0], rows[2], rows[4]])


def test_language_stage_uses_what_texts_read_as(spark):
    import corpus_pipeline

    rows = [(i, prose(i, 60, lang), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    wrong = [(100, prose(100, 60, "bb"), "aa"), (101, prose(101, 60, "aa"), None), (102, "...", "aa"), (103, None, None)]
    schema = "doc_id long, text string, lang string"
    found = corpus_pipeline.identify_languages(spark, spark.createDataFrame(rows + wrong, schema), "").collect()
    assert {r["doc_id"]: r["lang"] for r in found} == {i: g for i, _, g in rows} | {100: "bb", 101: "aa"}
    for stated in (None, "und"):
        unlabelled = spark.createDataFrame([(i, t, stated) for i, t, _ in rows + wrong], schema)
        found = corpus_pipeline.identify_languages(spark, unlabelled, "").collect()
        assert {r["doc_id"]: r["lang"] for r in found} == dict.fromkeys([*range(40), 100, 101], stated)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    item = prose(77, 30)
    rows = [(i, prose(i, 80), "aa" if i % 2 else None) for i in range(40)]
    rows += [(100, rows[5][1], "aa"), (101, rows[6][1] + " more", "aa"), (102, f"{prose(300, 50)} {item} {prose(301, 20)}", "aa"), (103, None, None), (104, "...", "aa")]
    spark.createDataFrame([(i, t, g, "s", 0) for i, t, g in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == set(range(40)) and all(r["exact"] for r in found)


def test_sketches_equal_plain_sets(spark, odd):
    base = prose(8, 4_000)
    texts = ["a b c d e f", "A, b; c d E f!", "one", "one two", base, base[: len(base) // 5], prose(9, 4_000)]
    df = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    found = {r["doc_id"]: r for r in fingerprints.with_sketches(df.withColumn("sketch", F.lit("old")), {"sketch": F.col("text")}).collect()}
    for row in found.values():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (row["text"] or "").lower())
        shingles = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
        assert row["sketch"] == sorted(set(row["sketch"])) and len(row["sketch"]) <= len(shingles)
        assert bool(row["sketch"]) == bool(shingles)
        assert abs(len(row["sketch"]) - len(shingles) / fingerprints.SCALE) <= 1 + 4 * len(shingles) ** 0.5
    assert found[100]["sketch"] == found[101]["sketch"] and found[5]["sketch"] == found[6]["sketch"]
    pairs = fingerprints.with_sketches(spark.createDataFrame([(texts[5], base), (base, texts[6]), (None, "")], "a string, b string"), {"x": F.col("a"), "y": F.col("b")})
    x, y = F.col("x"), F.col("y")
    part, other, nothing = pairs.select(fingerprints.containment(x, y), fingerprints.likeness(x, y), fingerprints.likeness(y, fingerprints.merged(x, y)), F.length(fingerprints.as_text(x))).collect()
    assert part[0] > 0.99 and abs(part[1] - 0.2) < 0.05 and part[2] == 1 and other[1] < 0.01 and tuple(nothing) == (1, 1, 1, 0)
    assert fingerprints.with_sketches(empty(spark), {"sketch": F.col("text")}).count() == 0


def test_rearranged_texts_equal_a_plain_loop(spark, odd):
    texts = ["a b", " a\u00a0b \n c ", "x <P> y", "<S", "<<S> ", "\t\n", "a<", *(prose(i, i) for i in range(1, 60))]
    df = odd.drop("n_words").withColumn("form", F.lit("z")).select("doc_id", "text", "form").union(spark.createDataFrame([(i, t, "z") for i, t in enumerate(texts, 100)], "doc_id long, text string, form string"))
    rows = infill.rearrange(df).withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = row["text"] or ""
        ends = [0, *(m.end() for m in re.finditer(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text))]
        digest = hashlib.sha256(f"42:{row['doc_id']}".encode()).hexdigest()
        one, other, chance, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
        a, b = sorted((ends[one % len(ends)], ends[other % len(ends)]))
        plain = not text or re.search("<[PSM]>", text) or chance % 100 >= 50
        form = "plain" if plain else "spm" if order % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        assert (row["n_units"], row["form"], row["output"], row["restored"]) == (len(ends) - 1, form, output, text)
        assert (row["prefix_chars"], row["middle_chars"]) == ((None, None) if plain else (a, b - a))
    assert infill.rearrange(empty(spark)).count() == 0
