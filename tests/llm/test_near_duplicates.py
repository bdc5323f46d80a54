import random
import re
from collections import Counter, defaultdict

from motionml.llm.components import connected_components
from motionml.llm.near_duplicates import group_near_duplicates, near_duplicate_documents


def least_reachable(count, links):
    label = list(range(count))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def brute_force(rows):
    sets, holders = [], defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
        for shingle in sets[-1]:
            holders[shingle].append(i)
    common = Counter((a, b) for held in holders.values() for k, b in enumerate(held) for a in held[:k])
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 85 * (len(sets[a]) + len(sets[b]) - n)]
    label = least_reachable(len(rows), links)
    first = {}
    for (doc_id, _), group in zip(rows, label):
        first[group] = min((i for i in (doc_id, first.get(group)) if i is not None), default=None)
    return [(doc_id, len(s), first[g], doc_id == first[g]) for (doc_id, _), s, g in zip(rows, sets, label)]


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_equals_brute_force(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(150)]
    rows = [(90, None), (91, ""), (92, " \n"), (93, "One two"), (94, "one\ttwo"), (95, "one two three"), (96, None)]
    for i in range(60):  # a chain of copies that drift away from the first one
        if i % 2:
            base = [*base]
            base[rng.randrange(150)] = f"new{i}"
        copy = [*base]
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(150)] = f"own{i}"
        rows.append((200 - i, " ".join(copy).title() if i % 3 == 0 else "\n".join(copy)))
    rows += [(7, " ".join(rng.choices(words, k=80))) for _ in range(3)] + [rows[-1]] * 4 + [(None, rows[-1][1])]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, node string, bucket int")
    assert ordered(group_near_duplicates(docs).collect()) == [
        r if r[0] is not None else r for r in ordered(brute_force(rows))]


def test_odd_rows_of_a_whole_table(spark, odd):
    rows = [tuple(r) for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()]
    assert ordered(near_duplicate_documents(spark, odd).collect()) == ordered(brute_force(rows))


def test_no_documents(spark):
    assert group_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(8)
    links = [(i, i + 1) for i in range(30)] + [(40, i) for i in range(41, 60)] + [(70, 70)]
    links += [(rng.randrange(80, 140), rng.randrange(80, 140)) for _ in range(45)] + [(3, None)]
    label = least_reachable(140, [x for x in links if x[1] is not None])
    linked = {i for x in links if x[1] is not None and x[0] != x[1] for i in x}
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, found)) == sorted((i, label[i]) for i in linked)
