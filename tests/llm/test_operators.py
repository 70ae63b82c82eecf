"""Operators on training text against plain Python, on small rows made up for
the tests: nulls, blanks, copies, repeated rows, one very long text, empty tables
and columns whose names clash with the operators' own."""

import heapq
import os
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabgrade.llm.chunk_encoding import ChunkEncoder, encode_and_decode, read_tokenizer
from tabgrade.llm.components import connected_components
from tabgrade.llm.conversation_repair import repair_conversations
from tabgrade.llm.filter_audit import audit_filters
from tabgrade.llm.importance_resampling import resample_by_quality
from tabgrade.llm.language_mixture import identify_languages
from tabgrade.llm.latent_retrieval import common_subsequence, find_benchmark_passages
from tabgrade.llm.merge_queries import SPLIT_PATTERN, MergeQueries, encode_bytes, read_ranks
from tabgrade.llm.near_duplicates import near_duplicates
from tabgrade.llm.repeated_passages import remove_repeated_passages
from tabgrade.llm.reply_trees import escape, format_threads, read_turns, unescape
from tabgrade.llm.site_lines import drop_boilerplate_lines
from tabgrade.llm.vector_lists import nearest_vectors
from tabgrade.llm.virtual_slots import read_slot_map, rebalance, shard_rows

WORDS = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("a", "en", "ist", "or", "ä")]
COLUMNS = "doc_id long, text string, lang string, source string, n_words long, kept string, anchors string, cluster int"


def texts(seed=1):
    """Texts with exact and near copies, shared passages and odd cases."""
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, first = prose(50), prose(200).split()
    near = lambda changes: " ".join(["x" if i in changes else w for i, w in enumerate(first)])
    return [" ".join(first), " ".join(first), near({3}), near({90, 150}), near(set(range(0, 200, 9))), prose(60) + " " + passage,
            passage + "\n" + prose(60), prose(300), "ab " * 80, "Ab  cd\tef", "AB cd ef", "solo", "solo", "", None, " \n ", prose(20_000)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"s{i % 2}", 1, "x", "y", 2) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", None, None, None, None, None, None)], COLUMNS)


def test_repeated_passages(docs):
    rows = [(r.doc_id, (r.text or "").split()) for r in docs.collect()]
    runs = Counter(tuple(w[i:i + 35]) for _, w in rows for i in range(len(w) - 34))
    want = []
    for doc_id, words in rows:
        gone = {j for i in range(len(words) - 34) if runs[tuple(words[i:i + 35])] > 1 for j in range(i, i + 35)}
        want.append((doc_id or -1, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert sorted((r[0] or -1, *r[1:]) for r in remove_repeated_passages(docs).collect()) == sorted(want)
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def shingles(text, size):
    words = (text or "").replace("A", "a").replace("B", "b").split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [1 << 19, 300])
def test_near_duplicates(docs, monkeypatch, block):
    """The smaller block size spreads one cluster over several blocks."""
    monkeypatch.setattr("tabgrade.llm.near_duplicates.BLOCK_SHINGLES", block)
    sets = {r.doc_id: shingles(r.text, 2) for r in docs.where("doc_id IS NOT NULL").collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs, shingle_words=2).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        (i, len(s), group[i]) for i, s in sets.items()}
    assert [r.component_id for r in got if r.doc_id is None] == [None]
    assert near_duplicates(docs.limit(0)).count() == 0


def thue_morse(a, b, n=1024):
    """A pattern and its mirror, which many polynomial hashes take for equal."""
    return [b if bin(i).count("1") % 2 else a for i in range(n)]


def test_patterned_words_and_texts_stay_apart(spark):
    """Made-up texts of the same length that differ by a regular exchange of two
    letters or words."""
    table = lambda *texts: spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    long_words = ["".join(thue_morse("a", "b")), "".join(thue_morse("b", "a"))]
    rest = " ".join(WORDS[:34])
    assert [r.n_removed for r in remove_repeated_passages(table(*(f"{w} {rest}" for w in long_words))).collect()] == [0, 0]
    assert sorted(r.component_id for r in near_duplicates(table(*long_words), shingle_words=2).collect()) == [0, 1]
    from tokenizers import Tokenizer

    vocabulary = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    mirrored = [" ".join(thue_morse("the", "of")), " ".join(thue_morse("of", "the"))]
    got = {r.doc_id: r.ids for r in encode_and_decode(table(*mirrored).coalesce(1), vocabulary).collect()}
    assert [got[i] for i in (0, 1)] == [Tokenizer.from_str(vocabulary).encode(t, add_special_tokens=False).ids for t in mirrored]


def test_words_that_differ_in_two_letters_stay_apart(spark):
    """Made-up words, in pairs of which one text's ids must not be taken for the other's."""
    from tokenizers import Tokenizer

    vocabulary = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pairs = ["ththanble. ththenble,", "thndshing. thndwhing,", "ofthininou ofthoninor"]
    got = {r.doc_id: r.ids for r in encode_and_decode(spark.createDataFrame(list(enumerate(pairs)), "doc_id long, text string"), vocabulary).collect()}
    assert got == {i: Tokenizer.from_str(vocabulary).encode(t, add_special_tokens=False).ids for i, t in enumerate(pairs)}


def test_connected_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (50, 60), (7, 7), (None, 3), (50, 40)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(2, 31)}, 50: 40, 60: 40}


def test_encoding_equals_the_tokenizer(docs):
    from tokenizers import Tokenizer

    odd = docs.union(docs.limit(1).select(F.lit(90).cast("long"), F.lit("It's <|endoftext|> é ́a\tİ\r\n 12,5 ΑΣ x"), *docs.columns[2:]))
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        vocabulary = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
        plain = Tokenizer.from_str(vocabulary)
        given = {r.doc_id: r.text or "" for r in odd.collect()}
        rows = encode_and_decode(odd, vocabulary).collect()
        assert len(rows) == odd.count()
        for r in rows:
            ids = plain.encode(given[r.doc_id], add_special_tokens=False).ids
            assert r.ids == ids and r.decoded == plain.decode(ids, skip_special_tokens=False)
    assert ChunkEncoder(vocabulary).encode(__import__("pyarrow").array([], "string")) == []


def test_byte_encoding_equals_tiktoken(docs):
    """Made-up texts: long words, which take many merges, and odd white space."""
    import tiktoken

    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=SPLIT_PATTERN, mergeable_ranks=MergeQueries(ranks).ranks, special_tokens={})
    rng = random.Random(3)
    odd = ["a" * 5000, "".join(rng.choice("etaoin") for _ in range(400)), "<|endoftext|> it's 12½ \x1c", "日本語のテキスト" * 9, " \n ", "x  "]
    odd += ["".join(rng.choice("ab' \n\t1.é ") for _ in range(30)) for _ in range(300)]
    table = docs.select("doc_id", "text", "kept").union(docs.sparkSession.createDataFrame([(i, t, "") for i, t in enumerate(odd, 100)], "doc_id long, text string, kept string"))
    given = {r.doc_id: r.text or "" for r in table.collect()}
    rows = encode_bytes(table, ranks).collect()
    assert len(rows) == len(docs.collect()) + len(odd)
    for r in rows:
        ids = plain.encode_ordinary(given[r.doc_id])
        assert r.n_tokens == len(ids) and np.frombuffer(r.ids, "<u4").tolist() == ids and r.decoded.decode() == given[r.doc_id]
    assert encode_bytes(docs.limit(0), ranks).count() == 0


def fails(text, earlier):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}


def test_filter_audit_equals_applying_the_filters(spark):
    """Made-up texts, good and bad in many ways, against filtering them in every order."""
    rng = random.Random(8)
    kinds = [" ".join(rng.choice(WORDS) for _ in range(n)) for n in (10, 55, 60, 70)] + ["SHOUT " * 3, "a|b", "", None, "ab " * 60, "\x0b \n"]
    more = lambda: rng.choice(["", "", " AB CD EFG HI", " 5 %", " \xa0é😀"])
    rows = [(i, (rng.choice(kinds) or "") + more() if i % 3 else rng.choice(kinds), rng.choice(["s1", "s1", "s2", None, ""]), 1) for i in range(300)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 320, 2)] + [(2, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, failed int")
    labels_table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    failed, seen = {}, set()
    for i, text, _, _ in rows:
        failed[i] = fails(text or "", seen)
        seen.add(text or "")
    got = {(r.part, r.filter_order, r.step): r for r in audit_filters(docs, labels_table).collect()}
    assert len(got) == 3 * 600
    for part in ("", "s1", "s2"):
        ids, removals = [i for i, _, source, _ in rows if (source or "") == part], Counter()
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if failed[i][name]}
                fail = {i for i in ids if failed[i][name]}
                left -= gone
                removals[name] += len(gone)
                r = got[part, "".join(order), step]
                assert (r.kept, r.removed, r.redundant) == (len(left), len(gone), len(fail - gone))
                assert r.unique_fails == sum(sum(failed[i].values()) == 1 for i in fail)
                assert (r.good_lost, r.toxic_lost) == (len(gone & good), len(gone & toxic))
        assert all(r.shapley == removals[order[step - 1]] for (p, order, step), r in got.items() if p == part)
    assert audit_filters(docs.limit(0), labels_table).count() == 0


def test_shards_are_even_and_remembered(spark, scratch):
    """Made-up rows with a null text and a repeated row. Growing moves few rows, and
    looking up some of them moves none."""
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.expr("if(id = 7, null, repeat('ä', int(id % 97)))").alias("text"), F.lit(1).alias("shard"))
    docs = docs.union(docs.where("doc_id = 9"))
    shards = lambda rows: {r.doc_id: r.shard for r in shard_rows(rows, f"{scratch}/map").collect()}
    rebalance(docs, 8, f"{scratch}/map")
    sizes, places = Counter(), {}
    for r in shard_rows(docs, f"{scratch}/map").collect():
        assert r["size"] == (0 if r.doc_id == 7 else 2 * (r.doc_id % 97)) + 16
        sizes[r.shard] += r["size"]
        places.setdefault(r.shard, []).append(r.position)
    assert len(sizes) == 8 and max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    first = shards(docs)
    assert shards(docs.where("doc_id % 10 = 0")).items() <= first.items() and shards(docs) == first
    rebalance(docs.where("doc_id % 10 = 0"), 8, f"{scratch}/map")
    assert sum(shard != first[i] for i, shard in shards(docs).items()) < 0.1 * len(first)
    rebalance(docs, 9, f"{scratch}/map")
    grown = shards(docs)
    assert sum(grown[i] != shard for i, shard in first.items()) < 0.25 * len(first) and set(grown.values()) == set(range(9))
    assert read_slot_map(spark, f"{scratch}/map").groupBy("version").count().orderBy("version").collect() == [(1, 8192), (2, 8192), (3, 8192)]
    assert shard_rows(docs.limit(0), f"{scratch}/map").count() == 0
    rebalance(docs.limit(0), 8, f"{scratch}/none")
    assert len(set(shards(docs).values())) == 9 and shard_rows(docs, f"{scratch}/none").select("shard").distinct().count() == 8


def test_site_lines(spark):
    rows = [("a", f"menu \nown line {i}\n\nfooter") for i in range(20)] + [("b", "menu\nonly here")] + [
        ("a", "copied page\nits end")] * 30 + [(None, None), (None, "menu"), ("a", "")]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, "source string, text string").withColumns({"keys": F.lit(1), "_keys": F.lit(2), "_site": F.lit(3)}))
    assert got.columns == ["source", "text", "keys", "_keys", "_site", "lines_dropped"]
    want = [("a", f"own line {i}\n", 2) for i in range(20)] + [("b", "menu\nonly here", 0)] + [
        ("a", "copied page\nits end", 0)] * 30 + [(None, None, 0), (None, "menu", 0), ("a", "", 0)]
    assert Counter((r.source, r.text, r.lines_dropped) for r in got.collect()) == Counter(want)


def test_lines_of_a_section(spark):
    """A footer on 3 % of a site's pages goes; a line on four pages stays."""
    rows = [(i, "a", f"{WORDS[i % 60]} own line {i}" + "\nsection footer" * (i % 33 == 0) + "\nrare" * (i % 100 == 1)) for i in range(400)]
    got = drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert {(r.doc_id, r.text, r.lines_dropped) for r in got.collect()} == {
        (i, text.removesuffix("\nsection footer"), int(i % 33 == 0)) for i, _, text in rows}


def test_near_copies_keep_their_lines(spark):
    """One article stored ten times with a few words changed, among other pages."""
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    article = [prose(40) for _ in range(6)]
    rows = [(i, "a", "\n".join([*article[:i % 6], f"{article[i % 6]} change {i}", *article[i % 6 + 1:]])) for i in range(10)]
    rows += [(i, "a", f"{prose(60)}\nfooter") for i in range(10, 50)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string")
    want = {(i, text.removesuffix("footer").rstrip("\n"), int(i >= 10)) for i, _, text in rows}
    assert {(r.doc_id, r.text, r.lines_dropped) for r in drop_boilerplate_lines(pages).collect()} == want
    assert {(r.text, r.lines_dropped) for r in drop_boilerplate_lines(pages.drop("doc_id")).collect()} == {w[1:] for w in want}


def test_threads_of_a_tree(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "poor", 0.1), (1, 3, 1, "assistant", "good <|im_end|>", 0.9),
            (1, 4, 3, "user", "thanks", 0.8), (2, 5, None, None, None, None), (3, 6, 7, "user", "lost", 1.0)]
    table = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    best = {(r.tree, r.rank): r for r in format_threads(table, per_tree=2).collect()}
    assert set(best) == {(1, 1), (1, 2), (2, 1)}
    assert read_turns(best[1, 1].formatted) == [("user", "q"), ("assistant", "good <|im_end|>"), ("user", "thanks")]
    start, end = best[1, 1].learned[0]
    assert unescape(best[1, 1].formatted[start:end]) == "good <|im_end|>" and read_turns(best[2, 1].formatted) == [("", "")]
    for text in ("a<|b", "<\\|", "<\\\\||<|<|", "<"):
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def cheapest(turns):
    """Least cost and audit of (speaker, fault) turns, by trying all edits in order of cost."""
    goes_to = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
    waiting, seen = [(0, "", 0, 0)], set()
    while waiting:
        cost, audit, at, state = heapq.heappop(waiting)
        if at == len(turns) and state in (0, 3):
            return cost, audit
        if (at, state) in seen:
            continue
        seen.add((at, state))
        named = 3 if state == 2 else 2
        ways = [(3, "I", at, named)]
        if at < len(turns):
            speaker, fault = turns[at]
            ways.append((4, "D", at + 1, state))
            if fault not in ("blank", "duplicate"):
                more = 3 if fault else 0
                ways.append((3 + more, "R", at + 1, named))
                if (speaker, state) in goes_to:
                    ways.append((more, "K", at + 1, goes_to[speaker, state]))
        for more, edit, *to in ways:
            heapq.heappush(waiting, (cost + more, audit + edit, *to))


def first_faults(turns):
    seen = set()
    for role, text in turns:
        words = re.findall(r"[^\x20\x09-\x0D]", text)
        yield "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else ""
        seen.add((role, text))


def test_repair_is_the_cheapest_and_first_by_alphabet(spark, monkeypatch):
    """Made-up conversations with all faults, one much longer than a block, against
    trying all edits."""
    monkeypatch.setattr("tabgrade.llm.conversation_repair.BLOCK", 7)
    rng = random.Random(6)
    turn = lambda: (rng.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                    rng.choice(["Yes.", "No!", "a b?", "well", "cut of", " \n", "", None]) if rng.random() < 0.5 else f"Made up {rng.random()}.")
    talks = {i: [turn() for _ in range(200 if i == 5 else i % 9 + 1)] for i in range(120)}
    rows = [(i, None if at == 0 and i % 4 == 0 else 2 * at + (at > 3), role, text, "x") for i, talk in talks.items() for at, (role, text) in enumerate(talk)]
    table = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, edit string")
    report, edits = (part.collect() for part in repair_conversations(table))
    assert sorted(r.conv_id for r in report) == list(talks)
    repaired = {i: [] for i in talks}
    for r in sorted(edits, key=lambda r: (r.conv_id, r.number)):
        repaired[r.conv_id].append(r)
    for r in report:
        talk = [(role or "", text or "") for role, text in talks[r.conv_id]]
        faults = list(first_faults(talk))
        speakers = [role[:1] for role, _ in talk]
        assert (r.cost, r.audit) == cheapest(list(zip(speakers, faults)))
        assert (r.blank, r.duplicate, r.truncated) == tuple(faults.count(f) for f in ("blank", "duplicate", "truncated"))
        assert r.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(speakers, speakers[1:]))
        turns = [t for i, t, *_ in rows if i == r.conv_id and t is not None]
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
        left = [e for e in repaired[r.conv_id] if e.edit != "D"]
        assert "".join(e.edit for e in repaired[r.conv_id]) == r.audit and re.fullmatch("(s?(ua)+)?", "".join(e.role[:1] for e in left))
        kept = [text for text, e in zip((t for _, t in talk), (e for e in repaired[r.conv_id] if e.edit != "I")) if e.edit != "D"]
        assert [e.text for e in left if e.edit != "I"] == kept and all(e.text == "" for e in left if e.edit == "I")
    assert [part.count() for part in repair_conversations(table.limit(0))] == [0, 0]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 8)) * rng.uniform(0.5, 2, (3000, 1))
    points[100:700] = points[100]  # many copies of one vector
    odd = [(5000, None), (5001, [0.0] * 8), (5002, [float("nan")] + [1.0] * 7), (5003, [None] + [1.0] * 7)]
    table = spark.createDataFrame([*((i, p.tolist()) for i, p in enumerate(points)), *odd], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id % 50 = 0"), k=5).toPandas()
    hits = 0
    for i, rows in got.groupby("query_id"):
        scores = points @ points[i]
        order = [j for j in np.lexsort((np.arange(3000), -scores.round(12))) if j != i][:5]
        hits += len(set(order) & set(rows["vec_id"]))
        assert np.allclose(rows["score"], scores[rows["vec_id"]]) and sorted(rows["rank"]) == [1, 2, 3, 4, 5]
    assert got["query_id"].nunique() == 60 and hits >= 0.9 * 300
    assert nearest_vectors(table.limit(0), table).count() == 0


def test_far_off_vectors_get_all_their_neighbours(spark):
    """Two vectors far from all others, near each other."""
    points = np.random.default_rng(1).standard_normal((3000, 8))
    points[:2] = [[-60.0] + [0.0] * 7, [-60.0, 1.0] + [0.0] * 6]
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    got = nearest_vectors(table, table.where("vec_id < 2 OR vec_id % 100 = 0")).toPandas()
    assert (got.groupby("query_id").size() == 20).all()
    for i in (0, 1):
        want = [j for j in np.argsort(-points @ points[i]) if j != i][:20]
        assert got[got["query_id"] == i].sort_values("rank")["vec_id"].tolist() == want


def test_benchmark_passages(spark, docs):
    rng = random.Random(9)
    item = [rng.choice(WORDS) + rng.choice("xyz") for _ in range(40)]
    reworded = [w if i % 6 else "other" for i, w in enumerate(item)]
    more = docs.select("doc_id", "text").union(spark.createDataFrame(
        [(70, "so " * 30 + " ".join(item)), (71, " ".join(reworded) + " end" * 9)], "doc_id long, text string"))
    items = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_benchmark_passages(more, items).collect()} == {(70, 1), (71, 1)}
    assert find_benchmark_passages(more, items.limit(0)).count() == 0
    assert common_subsequence(np.array([1, 2, 3, 4]), np.array([2, 9, 4, 1])) == 2


def test_all_languages_of_a_text_are_found(spark):
    """Five made-up languages, each with letters of its own, and a text in all of them."""
    rng = random.Random(7)
    letters = ["abcde", "fghij", "klmno", "pqrst", "uvwxyz"]
    prose = lambda i, n: " ".join("".join(rng.choice(letters[i]) for _ in range(5)) for _ in range(n))
    known = spark.createDataFrame([(f"l{i}", prose(i, 400)) for i in range(5)], "lang string, text string")
    shares = [50, 40, 30, 20, 10]
    mixed = spark.createDataFrame([(1, " ".join(prose(i, n) for i, n in enumerate(shares))), (2, prose(3, 60)), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r for r in identify_languages(mixed, known).collect()}
    assert got[1].languages == ["l0", "l1", "l2", "l3", "l4"] and abs(got[1].score - 1 / 3) < 0.01
    assert got[2].languages == ["l3"] and (got[3].lang_pred, got[3].languages) == ("und", [])


def test_languages_and_quality_on_held_out_documents(spark, tables_root):
    folder = f"{tables_root}/sf0.01"
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("score", F.lit(1))
    known = documents.where("doc_id % 4 <> 0")
    found = identify_languages(documents.where("doc_id % 4 = 0"), known).join(documents.select("doc_id", "lang"), "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 5"), (4, "the and of that")], "doc_id long, text string")
    assert [r.lang_pred for r in identify_languages(odd, known).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]
    folder = f"{tables_root}/sf0.1"
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    kept = resample_by_quality(documents, labels.where("doc_id % 5 <> 0"))
    checked = kept.join(labels.where("doc_id % 5 = 0"), "doc_id").groupBy((F.col("quality") == 1) & (F.col("toxic") == 0)).agg(
        F.avg(F.col("kept").cast("int"))).collect()
    shares = {bool(good): share for good, share in checked}
    assert kept.count() == documents.count() and shares[True] > 0.9 and shares[False] < 0.1
    assert resample_by_quality(odd, labels.limit(0)).where("kept").count() == 4
