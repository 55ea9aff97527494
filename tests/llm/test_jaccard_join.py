"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

from lexitally.llm import jaccard_join
from lexitally.llm.components import connected_components
from lexitally.llm.jaccard_join import keep_one_of_each_group, near_duplicates


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def smallest_linked(ids, sets):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def family(rng, words, copies, edits):
    """Copies of one text, each with a few words replaced."""
    out = []
    for _ in range(copies):
        own = list(words)
        for _ in range(rng.randrange(edits + 1)):
            own[rng.randrange(len(own))] = f"n{rng.random()}"
        out.append(" ".join(own))
    return out


def corpus(rng):
    shared = [f"s{i}" for i in range(60)]
    texts = [None, "", "  ", "a b", "A  b", "a b c", "x y z w v", "X Y Z W V", "dup " * 40, "dup " * 90]
    for size, copies, edits in [(30, 8, 3), (80, 90, 6), (200, 12, 10), (1500, 3, 40)]:
        texts += family(rng, [f"w{rng.randrange(10 ** 6)}" for _ in range(size)], copies, edits)
    texts += [" ".join([*shared, *(f"r{rng.random()}" for _ in range(40))]) for _ in range(60)]
    texts += [texts[12]] * 5
    return texts


def test_groups_agree_with_all_pairs(spark):
    texts = corpus(random.Random(11))
    random.Random(2).shuffle(texts)
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, node string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df.repartition(5)).collect()}
    want = smallest_linked(list(range(len(texts))), [shingles(t) for t in texts])
    assert got == want
    kept = keep_one_of_each_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, (_, c) in want.items() if i == c)


def test_large_clusters_are_multiplied_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 25)
    rng = random.Random(4)
    texts = family(rng, [f"w{i}" for i in range(80)], 120, 7)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    assert got == smallest_linked(list(range(len(texts))), [shingles(t) for t in texts])


def test_large_clusters_of_several_groups(spark, monkeypatch):
    """Rows that share most of their text with others without being similar end up in one cluster and stay apart."""
    monkeypatch.setattr(jaccard_join, "BLOCK_ROWS", 12)
    rng = random.Random(9)
    words = [f"w{i}" for i in range(100)]
    texts = family(rng, words, 60, 3)
    for k in range(25):
        own = words[:84 - k // 5] + [f"k{k}x{i}" for i in range(16 + k // 5)]
        texts += family(rng, own, 1 + k % 4, 2)
    rng.shuffle(texts)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
    want = smallest_linked(list(range(len(texts))), [shingles(t) for t in texts])
    assert got == want and len({c for _, c in want.values()}) > 3


def test_few_links_among_rows_with_text_of_their_own(spark):
    """Rows that share less with any other than a copy would are still linked."""
    base = [f"w{i}" for i in range(104)]
    longer = base + [f"b{i}" for i in range(31)]
    near_miss = base[:102] + [f"c{i}" for i in range(32)]
    template = [f"t{i}" for i in range(204)]
    pages = [template + [f"p{page}x{i}" for i in range(20 + 10 * (page % 4))] for page in range(12)]
    for texts in ([base, longer, near_miss], pages):
        texts = [" ".join(words) for words in texts]
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(df).collect()}
        assert got == smallest_linked(list(range(len(texts))), [shingles(t) for t in texts])
        assert got[1][1] == 0


def test_no_documents_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert near_duplicates(spark.createDataFrame([], schema)).count() == 0
    df = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, None), (2, None), (None, "a b c")], schema)
    assert sorted(r.doc_id or 0 for r in keep_one_of_each_group(df).collect()) in ([1, 2], [0, 1, 2])


def test_one_id_with_different_texts_and_null_ids(spark):
    say = lambda word, n=40, end="": " ".join(f"{word}{i}" for i in range(n)) + end
    rows = [(1, say("a")), (1, say("b")), (2, say("a", end=" z")), (3, say("c")), (4, say("d")), (4, say("c", end=" z")),
            (None, say("e")), (None, say("e", end=" z")), (None, say("d", end=" z")), (None, say("f")), (None, say("f")), (5, None), (5, "")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in keep_one_of_each_group(df).collect()]
    named = [rows[i] for i in (0, 1, 3, 4, 11, 12)]
    assert sorted(map(str, (r for r in kept if r[0]))) == sorted(map(str, named))
    assert sorted(t.split()[0] for i, t in kept if i is None) == ["e0", "f0"]


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 200), (300, 300)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert {got[i] for i in [*range(41), 200]} == {0} and {got[i] for i in range(100, 160)} == {100}
