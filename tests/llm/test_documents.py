"""Near duplicates, benchmark passages, languages and licences, on small texts that the tests make up."""

import random

from molspark.llm import language
from molspark.llm.decontaminate import find_leaks, longest_common_subsequence
from molspark.llm.license_scan import find_licenses
from molspark.llm.near_duplicates import near_duplicates

DOCS = "doc_id long, text string, id string, n int"


def sentence(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("abcdefghij") for _ in range(pick.randint(3, 8))) for _ in range(n)]


def shingles(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def components(texts: dict[int, str | None]) -> dict[int, int]:
    """Brute force over all pairs."""
    sets = {i: shingles(text) for i, text in texts.items()}
    label = {i: i for i in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_match_all_pairs(spark):
    pick = random.Random(5)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n", 3: "two words", 4: "Two\twords", 5: "two"}
    for group in range(6):
        base = sentence(group, 150)
        for _ in range(12):
            words = list(base)
            for _ in range(pick.randint(0, 5)):
                words[pick.randrange(len(words))] = "changed"
            texts[len(texts)] = " ".join(words)
    rows = [(i, text, "x", 1) for i, text in texts.items()]
    out = near_duplicates(spark.createDataFrame([*rows, rows[-1]], DOCS)).collect()
    expected = components(texts)
    assert len(out) == len(texts) + 1
    assert {r.doc_id: r.component_id for r in out} == expected
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) and r.kept == (expected[r.doc_id] == r.doc_id) for r in out)
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_copies_alike_only_through_their_original(spark):
    pick = random.Random(9)
    base = sentence(50, 300)
    texts = {500: " ".join(base)}
    for i in (i for i in range(1001) if i != 500):
        words = list(base)
        for k, place in enumerate(pick.sample(range(300), 4)):
            words[place] = f"edit{i}x{k}"
        texts[i] = " ".join(words)
    # Linked with one of the copies only, and not with the original.
    words = texts[700].split()
    words[10] = words[150] = words[290] = "further"
    texts[2000] = " ".join(words)
    assert len(shingles(texts[0]) & shingles(texts[1])) < 0.85 * len(shingles(texts[0]) | shingles(texts[1]))
    assert len(shingles(texts[500]) & shingles(texts[2000])) < 0.85 * len(shingles(texts[500]) | shingles(texts[2000]))
    out = near_duplicates(spark.createDataFrame([(i, text, "x", 1) for i, text in texts.items()], DOCS)).collect()
    assert len(out) == 1002
    assert {r.component_id for r in out} == {0}


def test_leaks_are_found_and_clean_documents_are_not(spark):
    items = [sentence(100 + i, 30) for i in range(8)]
    filler = sentence(1, 4000)
    docs: list[tuple] = [(i, " ".join(filler[40 * i : 40 * i + 90]), "x", 1) for i in range(60)]
    docs.append((100, " ".join(filler[:500] + items[0] + filler[500:900]).upper(), "x", 1))
    docs.append((101, " ".join(items[1]), "x", 1))
    rephrased = [word if k % 4 else "other" for k, word in enumerate(items[2][:22])] + items[2][22:]
    docs.append((102, " ".join(filler[:77] + rephrased + filler[77:99]), "x", 1))
    docs.append((103, " ".join(filler[:50] + items[3][:10]), "x", 1))
    docs += [(104, None, None, None), (105, "", "x", 1), docs[60]]
    benchmark = [(i, " ".join(words[:22]) + ". " + " ".join(words[22:])) for i, words in enumerate(items)] + [(50, None), (51, "")]
    questions = spark.createDataFrame(benchmark, "item_id long, text string")
    found = find_leaks(spark.createDataFrame(docs, DOCS), questions).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 0), (101, 1), (102, 2)}
    assert {r.doc_id: r.coverage for r in found}[100] == 1
    assert find_leaks(spark.createDataFrame([], DOCS), questions).count() == 0
    assert find_leaks(spark.createDataFrame(docs, DOCS), questions.limit(0)).count() == 0


def test_long_items_are_found(spark):
    sizes = [20, 60, 100, 150, 250, 700]
    items = [sentence(200 + i, n) for i, n in enumerate(sizes)]
    filler = sentence(2, 6000)
    docs = [(i, " ".join(filler[40 * i : 40 * i + 90]), "x", 1) for i in range(100)]
    for i, words in enumerate(items):
        docs.append((200 + i, " ".join(filler[: 300 + 7 * i] + words + filler[400:700]), "x", 1))
        # Two of five words replaced, but not in the answer.
        rephrased = [word if k % 5 > 1 or k >= len(words) - 8 else "other" for k, word in enumerate(words)]
        docs.append((300 + i, " ".join(filler[: 311 + 5 * i] + rephrased + filler[400:700]), "x", 1))
    # An item that says the same few words again and again.
    items.append(sentence(300, 12) * 10)
    docs.append((206, " ".join(filler[:333] + items[-1] + filler[400:700]), "x", 1))
    benchmark = [(i, " ".join(words[:-8]) + ". " + " ".join(words[-8:])) for i, words in enumerate(items)]
    found = find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(benchmark, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(200 + i, i) for i in range(7)} | {(300 + i, i) for i in range(6)}


def test_longest_common_subsequence():
    pick = random.Random(6)
    for _ in range(200):
        a, b = ([pick.randrange(4) for _ in range(pick.randint(1, 12))] for _ in range(2))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
        assert longest_common_subsequence(a, b) == table[-1][-1]


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language.train(docs.where("doc_id % 4 <> 2"))
    rows = docs.where("doc_id % 4 = 2").select("text", "lang").collect()
    found = model.predict([row.text for row in rows])
    assert sum(lang == row.lang for (lang, _), row in zip(found, rows, strict=True)) >= 0.97 * len(rows)
    assert all(0 <= score <= 1 for _, score in found)
    assert model.predict([None, "", "12 + 3 ²"]) == [("und", 0.0)] * 3


def test_no_labels_give_no_language(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert language.train(docs).predict(["text"]) == [("und", 0.0)]


def test_license_notices(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy"
    templates = {"grant": mit, "short": "Released under the MIT License."}
    docs = [
        (1, f"Ünter.\nReleased under the MIT license. And {mit.replace('free of', 'without')}", "x", 1),
        (2, "released on a license", "x", 1),
        (3, None, "x", 1),
        (4, "", "x", 1),
        (5, "Released under the MIT License. " * 3, "x", 1),
        (5, "Released under the MIT License. " * 3, "x", 1),
    ]
    rows = find_licenses(spark.createDataFrame(docs, DOCS), templates=templates).collect()
    texts = {doc[0]: doc[1] for doc in docs}
    found = sorted((r.doc_id, r.license, texts[r.doc_id][r.start : r.start + r.length]) for r in rows)
    assert found == [(1, "grant", mit.replace("free of", "without")), (1, "short", "Released under the MIT license"), *[(5, "short", "Released under the MIT License")] * 6]
