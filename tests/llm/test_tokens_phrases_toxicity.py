"""Token alignment, collocations and toxicity against plain computations on small rows made up for the tests."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from custodia.llm import collocations, token_alignment, toxicity
from custodia.llm.common import vocabulary_path

SCHEMA = "doc_id long, text string, lang string, block string, pairs string, words string, score string"


def frame(spark, rows):
    """With columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, lang, "b", "p", "w", "s") for i, t, lang in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def rows():
    """Sentences of few words, so that phrases recur; copies, missing values, and odd white space, letters and marks."""
    rng = random.Random(4)
    words = ["the", "New", "york", "Times", "naïve", "ÉCOLE", "x1", "o'clock", "日本語", "a"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", ", ", ".\n", "\t"]) for _ in range(n))
    texts = [text(rng.randint(1, 60)) for _ in range(40)]
    texts += ["", None, " ", "   ", "\n", " \n  x", "a \n b", "x" * 3000, "日本" * 500, "▁a", "a ▁b", "<|endoftext|> <s> </s> <0x41>", "a b　 c", "tab\there \r\n", "é 🙂🙂", "New York Times. " * 12, "\x1c a", "nul \x00 byte"]
    langs = ["en", "fr", None, "und"]
    return [(i, t, langs[i % 4]) for i, t in enumerate(texts)] + [(3, texts[3], "en"), (None, texts[4], "en")]


def _pieces(texts):
    """Tokens of both libraries over the whole texts, as (id, bytes)."""
    a = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=vocabulary_path("piece_bpe_32k.model"))
    alphabet = token_alignment.byte_alphabet()
    for text in texts:
        if not text:
            yield [], []
            continue
        x = [(i, bytes(alphabet[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        y = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
        whole = (" " + text).encode()
        yield (x, y) if b"".join(t for _, t in x) == whole == b"".join(t for _, t in y) else ([], [])


def test_alignment_equals_comparing_all_tokens(spark, rows):
    known, pairs = [], Counter()
    for (i, _, _), (x, y) in zip(rows, _pieces([t for _, t, _ in rows]), strict=True):
        spans = [np.cumsum([0, *(len(t) for _, t in side)]).tolist() for side in (x, y)]
        links = [(a, b) for k, (a, _) in enumerate(x) for m, (b, _) in enumerate(y) if max(spans[0][k], spans[1][m]) < min(spans[0][k + 1], spans[1][m + 1])]
        pairs.update(set(links))
        cuts = sorted(set(spans[0]) & set(spans[1]))
        part = lambda side, ids, low, high: ",".join(str(t) for (t, _), end in zip(ids, spans[side][1:], strict=True) if low < end <= high)
        groups = ";".join(f"{part(0, x, low, high)}|{part(1, y, low, high)}" for low, high in zip(cuts, cuts[1:], strict=False))
        known.append((i, len(x), len(y), len(cuts) - 1, links, hashlib.sha256(groups.encode()).hexdigest() if x else ""))
    best = {}
    for (a, _), n in pairs.items():
        best[a] = max(best.get(a, 0), n)
    want = [(str(i), x, y, g, len(k), sum(pairs[p] == best[p[0]] for p in k), sum(pairs[p] for p in k), d) for i, x, y, g, k, d in known]
    files = [vocabulary_path(f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
    got = [tuple(str(r[c]) if c == "doc_id" else r[c] for c in columns) for r in token_alignment.align(frame(spark, rows), *files).collect()]
    assert sorted(got) == sorted(want) and sum(w[1] > 0 for w in want) > 45
    assert token_alignment.align(spark.createDataFrame([], SCHEMA), *files).count() == 0


def _collocations(rows, least, best):
    phrases, total = {}, Counter()
    for _, text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            phrases.setdefault(lang or "und", Counter()).update(tuple(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1))
    out = []
    for lang, f in phrases.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k + 1, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


@pytest.mark.parametrize("least,best,chars", [(10, 2000, 6 << 20), (3, 20, 300)])
def test_collocations_equal_counting_all_phrases(spark, rows, monkeypatch, least, best, chars):
    monkeypatch.setattr(collocations, "SHARD_CHARS", chars)
    monkeypatch.setattr(collocations, "SUMMED_PHRASES", 500)
    got = sorted(tuple(r) for r in collocations.collocations(frame(spark, rows), least, best).collect())
    want = _collocations(rows, least, best)
    assert got == want and len(want) > 4
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_toxicity_slopes():
    """Against differences of the loss."""
    texts = ["one two three four", "two five", "six one seven eight nine ten eleven", "five five"]
    bags, labels = toxicity.Bags.of(texts), np.array([1.0, 0, 1, 0])
    rng = np.random.default_rng(1)
    model = toxicity.Model(rng.normal(size=(toxicity.BUCKETS, 2)), rng.normal(size=(2, 2)), np.array([0.3, -0.2]))
    _, slopes = toxicity.loss_and_gradients(model, bags, labels)
    for name, at in (("vectors", (bags.subword[3], 1)), ("weights", (0, 1)), ("bias", (1,))):
        values = getattr(model, name)
        values[at] += 1e-5
        up = toxicity.loss_and_gradients(model, bags, labels)[0]
        values[at] -= 2e-5
        assert abs((up - toxicity.loss_and_gradients(model, bags, labels)[0]) / 2e-5 - slopes[name][at]) < 1e-6, name
        values[at] += 1e-5


def test_toxicity_on_misspellings_and_odd_rows(spark):
    """Insults are invented; the misspelt ones never occur in the training texts."""
    rng = random.Random(6)
    plain = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 9))) for _ in range(300)]
    text = lambda extra, n: " ".join(rng.sample([*rng.choices(plain, k=n), *extra], n + len(extra)))
    insults = ["zwackhead", "kwizzlepod"]
    train = [(i, text([insults[i // 2 % 2]] if i % 2 else [], rng.randint(4, 40)), "en") for i in range(600)]
    labels = spark.createDataFrame([(i, i % 2) for i, _, _ in train] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = toxicity.train(frame(spark, train), labels)
    odd = [(1, None, "en"), (2, "", "en"), (3, " \n", None), (None, text([], 30), "en"), (4, text([], 3000), "en")]
    new = [(k, text([w], n), "en") for k, (w, n) in enumerate([("zwackheads", 10), ("zwackhed", 20), ("kwizzlepodd", 2000), ("kwizlepod", 5)], 10)]
    got = {r.text: r.score for r in toxicity.score(frame(spark, odd + new), model).collect()}
    assert all(got[t] < 0.5 for _, t, _ in odd) and all(got[t] > 0.7 for _, t, _ in new)
    none = toxicity.train(frame(spark, odd), labels.limit(0))
    assert len({r.score for r in toxicity.score(frame(spark, [*odd, new[0]]), none).select("score").collect()}) <= 6
    assert toxicity.score(spark.createDataFrame([], SCHEMA), model).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    """Labels of this folder name about 140 toxic documents to learn from."""
    folder = os.path.join(data_root, "sf0.1")
    held = toxicity.document_toxicity(spark, folder).where("held_out").toPandas()
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet")).toPandas()
    held = held.merge(labels, on="doc_id")
    toxic = held.toxic == 1
    assert (held.predicted == held.toxic).mean() > 0.95 and held.predicted[toxic].mean() > 0.8
