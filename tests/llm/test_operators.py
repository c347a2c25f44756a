"""Every operator on small tables that the tests make up, odd rows included."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
import sentencepiece

from tessera.llm import chat, decontamination, embeddings, licenses, line_dedup, quality, sentencepiece_bpe, sharding, simhash, suffix_dedup
from tessera.llm.queries import tokenizer_model

DOCUMENT = "doc_id long, text string, size string, _row string"  # two columns whose names an operator also uses


def _words(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("aeioustrnlé", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies, near copies, shared passages, nulls, empty and long texts, repeated ids."""
    passage = _words(0, 40)
    texts = [_words(i, 60) for i in range(1, 12)] + [passage + " " + _words(20, 9), _words(21, 9) + " " + passage, _words(1, 60), _words(1, 60)]
    texts += [None, "", "   ", "a", "!" * 300, _words(30, 5000), "first line\nsecond\n\nthird\nfourth", "other\nsecond\nthird\nfourth\nend", "x" * 49]
    rows = [(i, t, "s", "r") for i, t in enumerate(texts)] + [(3, texts[3], "s", "r"), (3, "another text", None, None), (None, texts[4], None, None)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


def _empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_shards_are_even_and_gapless(spark, docs, tmp_path):
    found = sharding.shard_documents(docs, 4).toPandas()
    assert len(found) == docs.count() and set(found["law"]) == {"bytes"}
    for _, slots in found.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    even = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'one hot text', concat('text ', id)) text")
    sizes = sharding.shard_documents(even, 8).groupby("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    pairs = spark.range(20000).selectExpr("id doc_id", "if(id % 5 < 2, 'one hot text', concat('text ', id div 5)) text")
    found = sharding.shard_documents(pairs, 8).toPandas()
    homes = found.groupby("text_crc32")["shard"].nunique()
    assert (homes > 1).sum() == 1 and len(homes) == 4001  # only the hot text is divided
    sizes = found.groupby("shard")["size"].sum()
    assert len(sizes) == 8 and sizes.max() < 1.02 * sizes.min()
    assert sharding.shard_documents(_empty(spark)).count() == 0
    sharding.write_shards(docs, str(tmp_path / "shards"), 2)
    assert spark.read.parquet(str(tmp_path / "shards")).select("doc.*").columns == docs.columns


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=(12, 16))
    vectors = [(base[i % 12] + rng.normal(size=16) * 0.08 * (i % 5)).tolist() for i in range(240)]
    rows = [(i, v, i % 3 if i % 12 else 0) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, vectors[0], None), (904, [*vectors[0][:15], None], 0), (905, vectors[0], 0), (905, vectors[0], 0)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    ok = [i for i, (_, v, label) in enumerate(rows) if label is not None and v and None not in v and np.isfinite(v).all() and np.any(v)]
    near = {i: set() for i in range(len(rows))}
    for i in ok:
        for j in ok:
            a, b = np.array(rows[i][1]), np.array(rows[j][1])
            if i != j and rows[i][2] == rows[j][2] and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                near[i].add(j)
    expected = []
    for i, (vec_id, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        low = min(rows[j][0] for j in seen)
        expected.append((vec_id, len(near[i]), low, vec_id == low))
    assert sorted(map(tuple, found)) == sorted(expected)


def test_quality_on_held_out_documents(spark):
    vocabulary = _words(0, 200).split()
    prose = [" ".join(random.Random(i).choices(vocabulary, k=80)) for i in range(600)]
    good = [(i, prose[i], 1) for i in range(400)]
    bad = [(i, prose[i].upper().replace(" ", "!! "), 0) for i in range(400, 600)]
    odd = [(1000, None, 1), (1001, "", 0), (1002, _words(5, 20000), None)]
    table = spark.createDataFrame(good + bad + odd, "doc_id long, text string, quality int")
    found = quality.score_documents(table.drop("quality"), table.select("doc_id", "quality"))
    rows = found.join(table, "doc_id").filter("held_out and doc_id < 600").collect()
    assert found.count() == 603 and found.filter("score is null or score < 0 or score > 1").count() == 0
    assert sum(r["predicted"] == r["quality"] for r in rows) >= 0.95 * len(rows) > 50
    unlabelled = quality.score_documents(table.drop("quality"), table.select("doc_id", "quality").limit(0))
    assert {r["score"] for r in unlabelled.collect()} == {0.5}


def test_quality_keeps_the_share_of_good_documents_in_a_sample(spark):
    vocabulary = _words(0, 200).split()
    rows = [(i, " ".join(random.Random(i).choices(vocabulary, k=80)), int(i % 7 > 0)) for i in range(2100)]  # labels say nothing about the text
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit_on_labels(table.drop("quality"), table.select("doc_id", "quality"), sample=150)
    assert abs(np.mean(model.score([text for _, text, _ in rows])) - 6 / 7) < 0.1


def test_tokens_equal_the_library(spark, docs):
    model = tokenizer_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    texts = ["".join(rng.choices(" \n\t.,-'aeithsrnXYZ019é▁中😀", k=rng.randint(0, 90))) for _ in range(2000)] + ["<s> </s> <unk> <0x41>", "e" * 700, " " * 70, "\x00a"]
    coder = sentencepiece_bpe.encoder(model)
    assert all(coder.encode(t) == library.encode(t, add_eos=True) for t in texts)
    expected = sorted((str(i), library.encode(t or "", add_eos=True), library.decode(library.encode(t or ""))) for i, t, *_ in docs.collect())
    assert sorted((str(r["doc_id"]), r["ids"], r["decoded"]) for r in sentencepiece_bpe.tokenized_documents(docs, model).collect()) == expected


def test_fingerprint_links_against_all_pairs(spark):
    rng = np.random.default_rng(1)
    codes = set(rng.integers(-(2**63), 2**63 - 1, 300).tolist())
    crowd = int(rng.integers(0, 2**62))
    codes |= {crowd ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in rng.integers(0, 60, (400, 3))} | {crowd ^ (3 << 40), min(codes) ^ 5}
    links = [tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame([(c,) for c in codes], "code long")).collect()]
    ordered = np.array(sorted(codes))
    near = np.bitwise_count((ordered[:, None] ^ ordered[None, :]).view(np.uint64)) <= 2
    place = {c: i for i, c in enumerate(ordered.tolist())}
    a, b = (np.array([place[x[k]] for x in links]) for k in (0, 1))
    assert near[a, b].all()
    assert np.array_equal(embeddings._lowest_reachable(a, b, len(ordered)), embeddings._lowest_reachable(*np.nonzero(near), len(ordered)))


def test_near_duplicates(spark, docs):
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    groups = {i: low for (i, _), low in found.items() if i is not None}
    assert groups[13] == groups[14] == groups[0] == 0
    assert groups[16] == groups[17] == groups[15] == 15 and found[(16, "0" * 16)] == 15
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert None not in ids and sorted(ids) == sorted([*({*range(24)} - {13, 14, 16, 17}), 3])  # two different texts have id 3
    assert simhash.near_duplicates(_empty(spark)).count() == 0


def test_every_group_of_near_duplicates_keeps_a_row(spark):
    texts = [_words(i, 60) for i in range(5)]
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (None, None), (None, ""), (7, texts[2]), (7, texts[3]), (7, texts[3]), (8, texts[3]), (None, texts[4]), (9, texts[4])]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(i), t or "") for i, t in kept) == sorted([("None", texts[0]), ("None", texts[1]), ("None", ""), ("7", texts[2]), ("7", texts[3]), ("9", texts[4])])


def test_benchmark_passages(spark, docs):
    passage = docs.filter("doc_id = 5").first()["text"].split()
    shouted = " ".join(passage[10:25]).translate(str.maketrans("aeioustrnl", "AEIOUSTRNL"))
    items = [(1, shouted), (2, "first, LINE; second third"), (3, None), (4, "?!"), (1, shouted), (5, _words(77, 30))]
    found = {r["doc_id"]: r for r in decontamination.contamination(docs.filter("doc_id != 3"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert (found[5]["n_words"], found[5]["n_hit"], found[5]["n_items"], found[5]["items_sha256"]) == (60, 15, 1, hashlib.sha256(b"1").hexdigest())
    assert found[21]["n_hit"] == 4 and found[15]["n_words"] == 0
    assert {i for i, r in found.items() if r["contaminated"]} == {5, 21}
    clean = decontamination.decontaminate(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == docs.count() - 2
    assert decontamination.decontaminate(docs, spark.createDataFrame([], "item_id long, text string")).count() == docs.count()


def test_repeated_bytes_against_all_strings(spark, docs):
    rows = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    first: dict[bytes, int] = {}
    for i, data in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for p in range(len(data) - 49):
            first.setdefault(data[p : p + 50], i)
    expected = []
    for i, data in rows:
        gone = np.zeros(len(data), dtype=bool)
        for p in range(len(data) - 49 if i is not None else 0):
            if first[data[p : p + 50]] < i:
                gone[p : p + 50] = True
        runs = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        expected.append((str(i), len(data), int(gone.sum()), runs, hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest()))
    assert sum(r[2] for r in expected) > 500
    assert sorted((str(r[0]), *r[1:]) for r in suffix_dedup.repeat_digests(docs).collect()) == sorted(expected)
    assert suffix_dedup.repeat_digests(_empty(spark)).count() == 0


def test_every_speaker_gets_a_view(spark):
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (1, 3, "ann", "Bye"), (2, 0, None, "alone")]
    turns += [(3, i, "ab"[i % 2], f"turn {i}") for i in range(150)] + [(4, 0, "system", "nobody speaks"), (None, None, "ann", "lost")]  # made-up talk
    found = {(r["conv_id"], r["speaker"], r["part"]): r for r in chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (2, "unknown", 0), (None, "ann", 0), *((3, s, p) for s in "ab" for p in range(3))}
    view = found[(1, "ann", 0)]
    assert view["text"] == (
        "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHello <| im_end|><|im_end|>\n"
        "<|im_start|>user name=bob\n<|im_end|>\n<|im_start|>assistant\nBye<|im_end|>\n"
    )
    assert [view["text"][m["start"] : m["start"] + m["length"]] for m in view["masks"]] == ["Hello <| im_end|><|im_end|>", "Bye<|im_end|>"]
    assert sum(found[(3, "a", p)]["n_turns"] for p in range(3)) == 150


def test_later_parts_open_with_the_system_turns(spark):
    turns = [(c, i, "system" if i in (0, 70) else "ab"[i % 2], f"turn {i}") for c in (1, None) for i in range(150)]  # made-up talk
    found = chat.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).filter("speaker = 'a'").collect()
    first, second = (f"<|im_start|>system\nturn {i}<|im_end|>\n" for i in (0, 70))
    assert len(found) == 6
    for r in found:
        opening = ["", first, first + second][r["part"]]
        assert r["text"].startswith(opening + ["<|im_start|>system\nturn 0<", "<|im_start|>assistant\nturn 64<", "<|im_start|>assistant\nturn 128<"][r["part"]])
        assert r["n_turns"] == [64, 64, 22][r["part"]] and len(r["masks"]) == r["n_own"]
        assert all(r["text"][m["start"] :].startswith("turn ") and r["text"][: m["start"]].endswith("assistant\n") for m in r["masks"])


def test_repeated_lines_go(spark, docs):
    found = line_dedup.remove_repeated_lines(docs)
    assert found.columns == [*docs.columns, "lines_removed"] and found.count() == docs.count()
    texts = {r["doc_id"]: r["text"] for r in found.collect()}
    assert texts[21] == "first line\nsecond\n\nthird\nfourth" and texts[22] == "other\nend" and texts[15] is None
    again = spark.createDataFrame([(1, "a\nb\nc\nx\na\nb\nc\ny")], "doc_id long, text string")
    assert line_dedup.remove_repeated_lines(again).first()["text"] == "a\nb\nc\nx\ny"
    assert line_dedup.remove_repeated_lines(_empty(spark)).count() == 0


def test_long_passages_on_few_lines_go(spark):
    line, half, rest, short = _words(1, 50), _words(2, 25), _words(3, 25), _words(4, 49)
    rows = [(1, f"{line}\nown\n{half}\n\n{rest}\n{short}"), (2, f"new\n {line}"), (3, line), (4, f"{half}\n{rest}\nend"), (5, f"{half}\nother\n{rest}"), (6, short)]
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {**dict(rows), 2: "new", 3: "", 4: "end"}


def test_licence_notices(spark):
    rows = [
        (1, "Text. Released under the MIT License."), (2, "Licensed under the Apache License, Version 2.0. See the apache-license!"),
        (3, "The General  Public\nLICENSE is named here."), (4, None), (5, "a license for mit"), (6, "Licensed under CC BY-NC 4.0."), (1, "no notice"), (None, "MIT License"),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    seen = {(r["doc_id"], r["n_words"]): (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in found}
    assert seen[(1, 6)] == (1, 4, 4, "mit", "mit") and seen[(1, 2)] == (0, None, None, "", "")
    assert seen[(2, 12)] == (2, 3, 10, "apache", "apache,apache-2.0")
    assert seen[(3, 7)] == (1, 1, 1, "gpl", "gpl") and seen[(4, 0)] == (0, None, None, "", "")
    assert seen[(5, 4)][0] == 0 and seen[(6, 7)][3:] == ("", "cc-by-nc-4.0") and seen[(None, 2)][0] == 1
    assert all(0 <= r["score"] <= 1 for r in found) and len(found) == len(rows)
    assert licenses.scan_licenses(_empty(spark)).count() == 0


def test_notices_in_file_headers(spark):
    header = "# it under the terms of the GNU {} as published by\n# the Free Software Foundation{} of the License, or\n# (at your option) any later version."
    rows = [
        (1, header.format("General Public License", ", either version 3")), (2, header.format("General Public License", "; either version 2")),
        (3, header.format("General Public License", "; version 2")), (4, "under the terms of version 3 of the GNU General Public License"),
        (5, header.format("Lesser General Public License", ", either version 3")),
    ]
    found = {r["doc_id"]: (r["labels"], r["score"] > 0.99) for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: ("gpl,gpl-3.0", True), 2: ("gpl,gpl-2.0", True), 3: ("gpl,gpl-2.0", True), 4: ("gpl,gpl-3.0", True), 5: ("gpl,lgpl", True)}


def test_single_and_extreme_vectors(spark):
    schema = "vec_id long, embedding array<double>, label int"
    alone = [(1, [1.0, 2.0], 1), (2, [1.0, 2.0, 3.0], 1), (3, None, 1)]
    assert sorted(map(tuple, embeddings.near_duplicate_vectors(spark.createDataFrame(alone, schema)).collect())) == [(i, 0, i, True) for i in (1, 2, 3)]
    extreme = [(i, [x * k for k in (1.0, 2.0, 3.0)], 1) for i, x in enumerate([1e-200, 1e200, 1.0, 1e-310])] + [(9, [3.0, -1.0, 0.5], 1)]
    found = embeddings.near_duplicate_vectors(spark.createDataFrame(extreme, schema)).collect()
    assert sorted(map(tuple, found)) == [(0, 3, 0, True), (1, 3, 0, False), (2, 3, 0, False), (3, 3, 0, False), (9, 0, 9, True)]
    assert embeddings.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
