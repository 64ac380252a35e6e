"""Operators on document texts against plain computations on small rows made up for the tests."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from custodia.llm import byte_bpe, ngram_join, passage_dedup, quality_classifier, sequence_packing, sharding, winnowing
from custodia.llm.common import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, ids string, id string, row string, token string"


def corpus():
    """Random words with copies, near copies and shared passages, and odd rows: nulls, empty and unbroken texts."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgé ñO'", k=rng.randint(2, 9))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage = text(40)
    base = text(120).split(" ")
    texts = [text(rng.randint(1, 150)) for _ in range(30)]
    texts += [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (5, 50, 90, 119)]
    texts += [text(10) + "\n" + passage + " " + text(7) for _ in range(5)] + [passage, passage.upper()]
    texts += ["", None, " \t\n ", "one", "two words", "x" * 3000, "ab" * 900, "   it's 12's\r\n", texts[3], texts[3], texts[4] + " tail"]
    return [(i, t) for i, t in enumerate(texts)]


def frame(spark, rows):
    """With columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, None, "s", None, "x", "y", "z", "t") for i, t in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def docs(spark):
    return frame(spark, corpus()).cache()


@pytest.fixture(scope="module")
def odd(spark):
    """Missing and repeated ids, and repeated rows."""
    return frame(spark, [(None, "a b c d e f " * 12), (None, None), (7, "a b c d e f " * 12), (7, "other"), (7, "other"), (9, "a b c d e f " * 12)])


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_byte_bpe_round_trip(spark, docs, odd):
    ranks = byte_bpe.read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("whole", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    for rows in (docs, odd, frame(spark, [(1, "same words again")] * 6).coalesce(1).union(frame(spark, [(2, "same words again")]).coalesce(1))):
        want = sorted((str(r.doc_id), library.encode_ordinary(r.text or ""), (r.text or "").encode()) for r in rows.collect())
        got = byte_bpe.decode(byte_bpe.encode(rows, ranks), ranks).collect()
        assert sorted((str(r.doc_id), list(r.ids), bytes(r.decoded)) for r in got) == want
    assert byte_bpe.decode(byte_bpe.encode(empty(spark), ranks), ranks).count() == 0


def test_packing_holds_every_piece_once(spark, docs, odd):
    path, capacity = vocabulary_path("word_bpe_49k.json"), 256
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for rows in (docs, odd):
        want = []
        for r in rows.collect():
            ids = np.array(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1], "<u4")
            want += [(str(r.doc_id), k, at, len(ids[at : at + capacity]), zlib.crc32(ids[at : at + capacity].tobytes())) for k, at in enumerate(range(0, len(ids), capacity))]
        got = sequence_packing.pack(sequence_packing.token_pieces(rows, path, capacity), capacity).toPandas()
        found = [("None" if a != a or a is None else str(int(a)), *b) for a, *b in got[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False, name=None)]
        assert sorted(found) == sorted(want)
        for _, sequence in got.sort_values("offset").groupby("sequence_id"):
            assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= capacity
        assert got.sequence_id.nunique() <= got.length.sum() / capacity * 1.1 + 1
    assert sequence_packing.pack(sequence_packing.token_pieces(empty(spark), path)).count() == 0


def test_sequences_of_full_pieces_have_their_own_ids(spark):
    pieces = spark.range(200).select("id", F.lit(10).alias("length"))
    got = sequence_packing.pack(pieces, 10, region_pieces=8).toPandas()
    assert got.sequence_id.nunique() == len(got) == 200 and set(got.offset) == {0}


def test_regions_share_their_last_sequences(spark):
    pieces = spark.range(1000).select("id", F.lit(3).alias("length"))
    got = sequence_packing.pack(pieces, 100, region_pieces=20).toPandas()
    assert len(got) == got.id.nunique() == 1000 and got.sequence_id.nunique() == 31
    for _, sequence in got.groupby("sequence_id"):
        assert sorted(sequence.offset) == list(range(0, 3 * len(sequence), 3)) and len(sequence) <= 33


def test_evolution_beats_a_bad_start():
    sizes = [60, 50, 40, 30, 20, 100, 70, 30] * 6
    start = [[i] for i in range(len(sizes))]
    best = sequence_packing.evolve(sizes, 100, [start], seed=1)
    assert sorted(i for b in best for i in b) == list(range(len(sizes)))
    assert max(sum(sizes[i] for i in b) for b in best) <= 100 and len(best) <= sum(sizes) // 100 + 1


@pytest.mark.parametrize("block_limit", [20_000, 1])
def test_repeated_passages_go_once(spark, docs, odd, monkeypatch, block_limit):
    monkeypatch.setattr(passage_dedup, "ANCHOR_BLOCKS", block_limit)
    least = passage_dedup.LEAST_BYTES
    for rows in (docs, odd):
        texts = [(r.doc_id, (r.text or "").encode()) for r in rows.collect()]
        first = {}
        for i, t in sorted((x for x in texts if x[0] is not None)):
            for at in range(len(t) - least + 1):
                first.setdefault(t[at : at + least], i)
        want = []
        for i, t in texts:
            gone = np.zeros(len(t), bool)
            for at in range(len(t) - least + 1) if i is not None else ():
                if first[t[at : at + least]] < i:
                    gone[at : at + least] = True
            want.append((str(i), np.frombuffer(t, np.uint8)[~gone].tobytes()))
        got = passage_dedup.remove_repeats(rows).collect()
        assert sorted((str(r.doc_id), bytes(r.kept)) for r in got) == sorted(want)
    assert passage_dedup.remove_repeats(empty(spark)).count() == 0


def test_cut_characters_go_whole(spark):
    text = "é" * 60
    rows = spark.createDataFrame([(1, "x" + text, 5, "a"), (2, "y" + text + "ñ", 6, "b")], "doc_id long, text string, _id long, _start string")
    cut = passage_dedup.remove_repeats(rows, 51, whole_characters=True)
    assert cut.columns == [*rows.columns, "kept", "removed"] and {(r._id, r._start) for r in cut.collect()} == {(5, "a"), (6, "b")}
    kept = {r.doc_id: r.kept for r in cut.collect()}
    assert kept == {1: "x" + text, 2: "y"}  # é and ñ share their first byte


def test_texts_are_shuffled_once_for_cutting(spark, tmp_path):
    path = f"{tmp_path}/texts"
    spark.createDataFrame([(k, f"text {k} " * 20) for k in range(50)], "doc_id long, text string").write.parquet(path)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        plan = passage_dedup.remove_repeats(spark.read.parquet(path))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert plan.count("ReusedExchange") == 1


def test_only_blocks_with_common_text_beside_the_anchor_are_compared():
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)).encode()
    anchor = letters(16)
    related = lambda *texts: _related_blocks(texts)
    shared = letters(20)
    assert not related(letters(40) + anchor + letters(40), letters(40) + anchor + letters(40))
    for cut in range(35):  # a common string of 50 bytes with the anchor anywhere in it
        left, right = letters(cut), letters(34 - cut)
        assert related(*(letters(40) + left + anchor + right + letters(40) for _ in range(2)))
    assert related(shared * 5 + letters(9), letters(9) + shared * 5)


def _related_blocks(texts):
    """Whether blocks of different texts with one anchor are still compared."""
    found = np.concatenate([np.stack(passage_dedup.blocks(t)[:2]) for t in texts], axis=1)
    found = found[:, np.lexsort((found[1], found[0] >> np.uint64(24)))]
    return passage_dedup._related(found[0] >> np.uint64(24), found[1], found[0] & np.uint64(passage_dedup.ANY_SIDES)).any()


def test_components_take_only_the_rounds_they_need(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(ngram_join, "stored", lambda df, purpose, store=ngram_join.stored: rounds.append(purpose) or store(df, purpose))
    find = lambda edges: sorted(tuple(r) for r in ngram_join.components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert find([(2, 1), (1, 3), (3, 1), (7, 5), (4, 4)]) == [(1, 1), (2, 1), (3, 1), (5, 5), (7, 5)]
    assert len(rounds) == 1
    chain = random.Random(2).sample(range(40), 40)
    assert find(list(zip(chain, chain[1:], strict=False)) + [(50, 60), (60, 55)]) == [(k, 0) for k in range(40)] + [(50, 50), (55, 50), (60, 50)]
    assert find([]) == []


def _groups(rows, words, percent):
    """Components by comparing all pairs."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
        sets[i] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("rare,block", [(32, 128), (2, 3)])
def test_near_duplicates_equal_all_pairs(spark, docs, monkeypatch, rare, block):
    monkeypatch.setattr(ngram_join, "RARE", rare)
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(docs, percent=70).collect()}
    assert got == _groups([(r.doc_id, r.text) for r in docs.collect()], 4, 70)


def test_similar_sets_share_index_keys():
    """Sets of tokens that are all frequent, partly, or rare: whatever is similar has enough keys in common."""
    rng = np.random.default_rng(5)
    similar = 0
    for trial in range(3000):
        percent, rare_below = (51, 70, 85, 100)[trial % 4], rng.choice([0, 100, 10_000])
        a = rng.permutation(10_000)[: rng.integers(1, 120)].astype(np.uint64)
        b = np.unique(np.concatenate([a[rng.integers(0, len(a) // 3 + 1) :], rng.integers(0, 10_000, rng.integers(0, len(a) // 3 + 1)).astype(np.uint64)]))
        a = np.sort(a)
        shared = len(np.intersect1d(a, b))
        if 100 * shared >= percent * (len(a) + len(b) - shared) and set(a) != set(b):
            (keys, k), (others, l) = (ngram_join.index_keys(x, int((x < rare_below).sum()), percent) for x in (a, b))
            assert len(np.intersect1d(keys, others)) >= min(k, l) > 0
            similar += 1
    assert similar > 300


def test_common_template_makes_no_candidates(spark):
    """A thousand texts of one template, a fifth of each being its own, and no two similar."""
    template = " ".join(f"t{i}" for i in range(120))
    docs = spark.createDataFrame([(i, template + " " + " ".join(f"d{i}w{j}" for j in range(30))) for i in range(1000)], "doc_id long, text string")
    slots = np.zeros(ngram_join.SLOTS, np.int64)
    for found in ngram_join.shingles(r.text for r in docs.collect()):
        slots += np.bincount((found % np.uint64(ngram_join.SLOTS)).astype(np.int64), minlength=ngram_join.SLOTS)
    assert ngram_join._candidates(docs, slots, 4, 85).count() == 0


def test_near_duplicates_on_odd_rows(spark, odd):
    got = sorted(str(r.doc_id) + ":" + str(r.component_id) for r in ngram_join.similar_documents(odd).collect())
    assert got == ["7:7", "7:7", "7:7", "9:7", "None:None", "None:None"]
    assert ngram_join.similar_documents(empty(spark)).count() == 0


def test_fingerprints_follow_shared_words(spark, docs, odd):
    by_text = {}
    for r in winnowing.with_fingerprint(docs.select("doc_id", "text"), "text", "keys").collect():
        assert by_text.setdefault(r.text or "", r["keys"]) == r["keys"]
    words = [f"w{i}" for i in range(60)]
    shared = words[20 : 20 + winnowing.GRAM + winnowing.WINDOW - 1]
    pair = spark.createDataFrame([(" ".join(words), " ".join(["other", "start", *shared, "end"]), " ".join(f"v{i}" for i in range(60)))], "a string, b string, c string")
    for c in "abc":
        pair = winnowing.with_fingerprint(pair, c, f"k{c}")
    near = lambda x, y: winnowing.likeness(winnowing.hashes(F.col(x)), winnowing.hashes(F.col(y)))
    row = pair.select(near("ka", "kb").alias("ab"), near("ka", "kc").alias("ac"), near("ka", "ka").alias("aa")).first()
    assert row.ab > 0 and row.ac == 0 and row.aa == 1
    rows = docs.where("doc_id != 4").collect()
    texts = [r.text or "" for r in sorted(rows, key=lambda r: r.doc_id)]
    got = {r.id: r.next_text for r in winnowing.with_next_text(docs.where("doc_id != 4")).collect()}
    assert [got[i] for i in sorted(got)] == texts[1:] + texts[:1]
    following = sorted(f"{r.id} {str(r.next_text)[:5]}" for r in winnowing.with_next_text(odd).collect())
    assert following == ["7 a b c", "7 other", "7 other", "9 a b c", "None None", "None None"]
    assert winnowing.with_next_text(empty(spark)).count() == 0


def test_shards_fit_their_limit(spark, docs, odd):
    for rows, limit in ((docs, 2000), (odd, 100), (docs, 1 << 30)):
        got = sharding.assign_shards(rows, limit).toPandas()
        assert len(got) == rows.count()
        for shard, part in got.groupby("shard"):
            assert part.bytes.sum() == part.shard_bytes.iloc[0] and len(shard) == part.depth.iloc[0]
            assert part.bytes.sum() <= limit or part.bytes.max() > limit or limit == 100
        shards = sorted(set(got.shard))
        assert not any(b.startswith(a) for a, b in zip(shards, shards[1:], strict=False))
    assert sharding.assign_shards(empty(spark)).count() == 0


def test_shards_equal_splitting_one_by_one(spark):
    """One large row among many small ones, and rows that are equal."""
    rows = spark.createDataFrame([(i, "x" * (5000 if i == 7 else i % 9)) for i in range(3000)] + [(8000, "same" * 100)] * 9, "doc_id long, text string")
    hashed = [(r.h, r.b) for r in rows.select(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("h"), F.octet_length("text").alias("b")).collect()]
    limit, want, waiting = 1500, {}, [("", hashed)]
    while waiting:
        bits, part = waiting.pop()
        if sum(b for _, b in part) <= limit or len({h for h, _ in part}) == 1:
            want[bits] = (sum(b for _, b in part), len(part))
            continue
        halves = [[r for r in part if r[0] >> (62 - len(bits)) & 1 == bit] for bit in (0, 1)]
        waiting += [(bits + str(bit), half) for bit, half in enumerate(halves) if half]
    got = sharding.assign_shards(rows, limit).groupBy("shard", "shard_bytes", "shard_rows").count().collect()
    assert {r.shard: (r.shard_bytes, r.shard_rows) for r in got} == want and all(r.shard_rows == r["count"] for r in got)
    entries, bits = sharding.directory(rows.select(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("hash"), F.octet_length("text").alias("bytes")), limit)
    assert entries.count() < (1 << bits[0]) + 32 * len(bits)


def test_quality_on_held_out_documents(spark, sf01):
    scored = quality_classifier.document_quality(spark, sf01).toPandas()
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).toPandas()
    held = scored.merge(labels, on="doc_id").query("held_out")
    assert len(held) > 50 and (held.predicted == held.quality).mean() > 0.95 and scored.score.between(0, 1).all()


def test_quality_without_labels_or_texts(spark, docs, odd):
    none = quality_classifier.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    for rows in (docs, odd, empty(spark)):
        assert {r.score for r in quality_classifier.score(rows, none).collect()} <= {0.5}
    one = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id long, quality int")
    assert quality_classifier.score(docs, quality_classifier.train(docs, one)).where("score between 0 and 1").count() == docs.count()


def test_attention_gradients():
    """Against differences of the loss."""
    rng = np.random.default_rng(0)
    model = quality_classifier.fit(rng.random((9, quality_classifier.FEATURES)), np.array([0, 4, 6]), np.array([1.0, 0, 1]), steps=1)
    x, starts, labels = rng.normal(size=(9, quality_classifier.FEATURES)), np.array([0, 4, 6]), np.array([1.0, 0, 1])
    w = {k: v.astype(float) for k, v in model.weights.items()}

    def loss():
        p = quality_classifier._forward(w, x, starts)["score"]
        return -(labels * np.log(p) + (1 - labels) * np.log(1 - p)).mean()

    for name, slope in quality_classifier._gradients(w, x, starts, labels).items():
        at = tuple(0 for _ in w[name].shape)
        w[name][at] += 1e-5
        up = loss()
        w[name][at] -= 2e-5
        assert abs((up - loss()) / 2e-5 - slope[at]) < 1e-5, name
        w[name][at] += 1e-5


def test_digest_of_known_text(spark):
    one = spark.createDataFrame([(1, "hello world")], "doc_id long, text string")
    ranks = byte_bpe.read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    row = byte_bpe.decode(byte_bpe.encode(one, ranks), ranks).select(F.sha2("decoded", 256).alias("d")).first()
    assert row.d == hashlib.sha256(b"hello world").hexdigest()


def test_fingerprints_follow_passages_without_spaces(spark):
    rng = random.Random(8)
    for first, last in ((0x4E00, 0x9000), (97, 122)):
        passage = "".join(chr(rng.randint(first, last)) for _ in range(200))
        rows = spark.createDataFrame([(1, passage), (2, chr(first) + passage)], "doc_id long, text string")
        keys = winnowing.with_fingerprint(rows, "text", "keys").select("doc_id", winnowing.hashes(F.col("keys")).alias("h"))
        a, b = (set(r.h) for r in keys.orderBy("doc_id").collect())
        assert len(a & b) >= 0.9 * len(a)
