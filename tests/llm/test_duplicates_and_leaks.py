import random

import numpy as np
import pytest

from quarry.llm.components import connected_components
from quarry.llm.decontamination import drop_leaks, find_leaks, tile
from quarry.llm.near_duplicates import drop_near_duplicates, near_duplicates

#: Made-up words.
WORDS = [a + b + c for a in "bdfgklm" for b in "aeiou" for c in ("n", "r", "st", "x")]


def shingles(text, size):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def expected_groups(rows, size):
    """Brute force: all pairs of rows, then labels spread until nothing changes."""
    sets = [shingles(text, size) for _, text in rows]
    label = [row[0] for row in rows]
    changed = True
    while changed:
        changed = False
        for i in range(len(rows)):
            for j in range(i):
                if sets[i] and sets[j] and label[i] != label[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return sorted((row[0], len(own), root) for row, own, root in zip(rows, sets, label, strict=True))


@pytest.fixture(scope="module")
def edited(spark):
    """Texts with chains of edited copies: each copy changes a few words of the one before."""
    pick, rows = random.Random(3), []
    for _ in range(30):
        words = pick.choices(WORDS, k=pick.randint(3, 120))
        for _ in range(pick.choice([1, 1, 2, 9])):
            rows.append((len(rows), " ".join(words)))
            words = [pick.choice(WORDS) if pick.random() < 0.03 else word for word in words]
    pick.shuffle(rows)
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(edited, size):
    rows, docs = edited
    got = near_duplicates(docs, size).collect()
    assert sorted((row.doc_id, row.n_shingles, row.component_id) for row in got) == expected_groups(rows, size)
    assert all(row.kept == (row.doc_id == row.component_id) for row in got)
    assert {row.doc_id for row in drop_near_duplicates(docs, size).collect()} == {row.doc_id for row in got if row.kept}


def test_groups_of_odd_rows(odd_docs, no_docs):
    got = near_duplicates(odd_docs, 2).collect()
    assert len(got) == odd_docs.count()
    by_id = {row.doc_id: row for row in got}
    assert by_id[5].component_id == 4 and not by_id[5].kept
    assert all(by_id[i].n_shingles == 0 and by_id[i].kept for i in (0, 1, 2))
    assert not by_id[None].kept
    kept = drop_near_duplicates(odd_docs, 2)
    assert kept.columns == odd_docs.columns
    assert sorted(str(row.doc_id) for row in kept.collect()) == sorted(map(str, [0, 1, 2, 3, 4, 6, 7, 8, 9, 10, None]))
    assert near_duplicates(no_docs).count() == drop_near_duplicates(no_docs).count() == 0


def test_components_of_a_long_path(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame([*zip(order[:-1], order[1:], strict=True), (1000, 1001)], "a int, b int")
    roots = {row.node: row.root for row in connected_components(edges).collect()}
    assert len({roots[i] for i in range(200)}) == 1 and roots[1000] == roots[1001] != roots[0]


def test_tiles_cover_reordered_parts_once():
    item = np.arange(10, 40, dtype=np.uint64)
    assert tile(item, np.concatenate([item[15:], [5], item[:15]]).astype(np.uint64), 4) == 30
    assert tile(item, item[::-1].copy(), 4) == 0
    assert tile(np.concatenate([item[:5], item[:5]]), item[:5], 4) == 5


def test_leaks_with_reordered_edited_and_common_text(spark, odd_docs, no_docs):
    pick = random.Random(5)
    items = [(i, " ".join(["one", "of", "the", "following", "answers", *pick.choices(WORDS, k=30)])) for i in range(20)]
    items += [(100, None), (101, ""), (102, "too short"), (0, items[0][1])]
    noise = lambda: " ".join(pick.choices(WORDS, k=200))
    docs = []
    for i in range(20):
        words = items[i][1].split()
        docs += [(3 * i, f"{noise()} {' '.join(words[18:])}. {noise()} {' '.join(words[:18]).upper()}!"), (3 * i + 1, noise() + " one of the following answers"),
                 (3 * i + 2, noise() + " " + " ".join(words[:9]))]
    benchmark, table = spark.createDataFrame(items, "item_id long, text string"), spark.createDataFrame(docs, "doc_id long, text string")
    found = find_leaks(table, benchmark).collect()
    assert sorted((row.doc_id, row.item_id) for row in found) == [(3 * i, i) for i in range(20)]
    assert all(row.coverage == 1 for row in found)
    assert drop_leaks(table, benchmark).count() == 40
    assert find_leaks(odd_docs, benchmark).count() == find_leaks(no_docs, benchmark).count() == 0
    assert find_leaks(table, benchmark.where("false")).count() == 0
    assert drop_leaks(odd_docs, benchmark).count() == odd_docs.count()
