"""Operators on web pages and embeddings, and the pipeline, on small rows made up for the tests."""

import gzip
import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from custodia.llm import page_templates, vector_search, warc_archive

PAGES = "page_id long, url string, html string, text string, host string, slot string"


def pages(spark, rows):
    """With columns whose names the operators also use."""
    return spark.createDataFrame([(i, u, h, "x", "y", "z") for i, u, h in rows], PAGES).repartition(3)


def test_archive_reads_back(spark, tmp_path):
    long = "<p>é" + "x" * 120
    rows = [(5, "http://a/1", long), (2, "http://a/ b\r\nX: 1", long), (9, None, long), (1, "http://b", "short"), (3, "http://b", "short"), (4, "u", None), (None, "u", long), (9, "twice", "other" * 30), (2, "again", long)]
    manifest = warc_archive.write_archive(pages(spark, rows), str(tmp_path / "a"), file_bytes=400)
    assert manifest.agg(F.sum("records")).first()[0] == len(rows) and manifest.count() > 2
    got = warc_archive.read_archive(spark, str(tmp_path / "a")).collect()
    want = []
    for i, _, html in rows:
        payload = (html or "").encode()
        revisit = html == long and i is not None and i > 2
        want.append((str(i), len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", "2" if revisit else "None"))
    assert sorted((str(r.page_id), r.payload_bytes, r.payload_digest, r.record_type, str(r.refers_to)) for r in got) == sorted(want)
    assert all((r.payload is None) == (r.record_type == "revisit") for r in got)
    files = sorted(f for f in os.listdir(tmp_path / "a") if f.endswith(".gz"))
    assert not [f for f in os.listdir(tmp_path / "a") if f.endswith(".tmp")]
    assert gzip.open(tmp_path / "a" / files[0]).read().startswith(b"WARC/1.0\r\nWARC-Type: response\r\n")


def test_empty_archive(spark, tmp_path):
    assert warc_archive.write_archive(pages(spark, []), str(tmp_path / "e")).count() == 0
    assert warc_archive.read_archive(spark, str(tmp_path / "e")).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">Cookies</div><div class=content><h1>{0}</h1><p>First &amp; <b>bo</b>ld\n  text {0}<p>Second<br>line<script>var a = "</p>";</script><!-- <p>no --></div>
<aside>Side</aside><form><p>Mail</form><section id="comments"><p>{0} comment</section><footer>&copy; F</footer>"""


def test_main_text_without_boilerplate(spark):
    rows = [(i, f"http://Site.org:80/{i}", PAGE.format(name)) for i, name in enumerate("ABCD")]
    rows += [(10, "http://site.org/short", "<div class=content>Just this</div><div>and stray</div>"), (11, None, None), (12, "no url", ""), (13, "http://solo.net", "<article>One <p>Two</article><p>Other"), (13, "http://solo.net", "plain < text")]
    got = sorted((r.page_id, r.text, r.n_chars) for r in page_templates.extract(pages(spark, rows)).collect())
    want = [(i, f"{name}\nFirst & bold text {name}\nSecond line") for i, name in enumerate("ABCD")]
    want += [(10, "Just this\nand stray"), (11, ""), (12, ""), (13, "One\nTwo"), (13, "plain < text")]
    assert got == sorted((i, text, len(text)) for i, text in want)
    assert page_templates.extract(pages(spark, [])).count() == 0


def test_sections_named_like_boilerplate_stay():
    sections = '<section id="related-work"><p>Earlier</section><div class="social history"><p>Later</div>'
    assert page_templates.main_text(f"<article><p>Now{sections}</article>") == "Now\nEarlier\nLater"
    assert page_templates.main_text('<div><p>Now<section id="search-algorithms"><p>Trees</section></div><div id="site-footer">Foot</div>') == "Now\nTrees"


def texts(spark, htmls):
    rows = [(i, f"http://a.org/{i}", html) for i, html in enumerate(htmls)]
    return [r.text for r in page_templates.extract(pages(spark, rows)).orderBy("page_id").collect()]


def test_every_slot_that_differs_stays(spark):
    long = ["long " * 5000, *"bcde"]
    got = texts(spark, [f"<body><div class=head><h1>Title {x[0]}</h1></div><div class=body>{x}</div><div class=end>End {x[0]}</div>" for x in long])
    assert got == [f"Title {x[0]}\n{x.strip()}\nEnd {x[0]}" for x in long]
    got = texts(spark, [f"<div class=head>Title {x}</div><article class=one>One {x}</article><article class=two>Two {x}</article>" for x in "abcd"])
    assert got == [f"Title {x}\nOne {x}\nTwo {x}" for x in "abcd"]


def test_text_that_the_template_repeats_goes(spark):
    box = "<div class=x1>Same on all pages</div>"
    got = texts(spark, [f"<body class=page-{x}>{box}<article id=post-{k}>Text {x}{box}<section>{'Summary' if k else 'Other'}</section></article>{box}" for k, x in enumerate("abcd")])
    # "Summary" is frequent, but its place also holds another text.
    assert got == [f"Text {x}\n{'Summary' if k else 'Other'}" for k, x in enumerate("abcd")]
    assert texts(spark, ["<article>Copy</article>"] * 4) == ["Copy"] * 4


@pytest.mark.parametrize("vectors", [4096, 7])
def test_search_equals_all_products(spark, monkeypatch, vectors):
    monkeypatch.setattr(vector_search, "VECTORS", vectors)
    monkeypatch.setattr(vector_search, "QUERIES", 5)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(4, 6))
    x = [(int(i), (centres[i % 4] + 0.1 * rng.normal(size=6)).tolist()) for i in range(120)] + [(200 + i, [0.5] * 6) for i in range(40)]
    odd = [(None, [1.0] * 6), (300, None), (301, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (302, [float("nan")] * 6), (303, [float("inf")] * 6), (304, []), (305, [0.25, -0.5])]
    frame = spark.createDataFrame([(i, v, "l", 1.0) for i, v in x + odd], "vec_id long, embedding array<double>, cell string, score double").repartition(3)
    got = sorted(tuple(r) for r in vector_search.top_products(frame, F.col("vec_id") % 20 == 0, 5).collect())
    ids = np.array([i for i, _ in x] + [305])
    whole = np.floor(64 * np.array([v for _, v in x] + [[0.25, -0.5, 0, 0, 0, 0]]))
    want = []
    for q in np.flatnonzero(ids % 20 == 0):
        scores = whole @ whole[q]
        order = [k for k in np.lexsort((ids, -scores)) if k != q][:5]
        want += [(int(ids[q]), rank, int(ids[k]), int(scores[k])) for rank, k in enumerate(order, 1)]
    assert got == sorted(want)


def test_search_of_few_vectors(spark):
    schema = "vec_id long, embedding array<double>"
    assert vector_search.top_products(spark.createDataFrame([], schema), F.lit(True), 3).count() == 0
    two = spark.createDataFrame([(1, [1.0]), (2, [2.0])], schema)
    assert sorted(tuple(r) for r in vector_search.top_products(two, F.lit(True), 3).collect()) == [(1, 1, 2, 8192), (2, 1, 1, 8192)]


def test_pipeline_decisions(spark, sf01):
    import corpus_pipeline

    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet"))
    kept = corpus_pipeline.keep_quality(spark, docs, sf01)
    assert kept.columns == docs.columns
    wrong = labels.join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left").where("coalesce(kept, 0) != quality")
    assert wrong.count() <= 0.02 * labels.count()
    rows = [(1, "a b c d e f g h i j " * 30), (2, "a b c d e f g h i j " * 30), (3, "k l m n o p q " * 40 + "end"), (4, "start " + "k l m n o p q " * 9 + " ".join(f"w{i}" for i in range(90)))]
    small = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], docs.schema)
    one = corpus_pipeline.keep_one_of_similar(spark, small, sf01)
    assert sorted(r.doc_id for r in one.collect()) == [1, 3, 4]
    cut = {r.doc_id: r for r in corpus_pipeline.cut_repeated_passages(spark, one, sf01).collect()}
    assert cut[3].text == rows[2][1] and cut[4].text.startswith("start") and "k l m" not in cut[4].text and cut[4].text.endswith("w89") and cut[4].n_chars == len(cut[4].text)
    packed = corpus_pipeline.pack(spark, one, sf01)
    assert packed.select("doc_id").distinct().count() == 3


@pytest.mark.parametrize("rows", [[], [(99, 1), (1, None)]])
def test_pipeline_without_usable_labels_keeps_all(spark, tmp_path, rows):
    import corpus_pipeline

    spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    docs = spark.createDataFrame([(1, "some text"), (2, "other text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_quality(spark, docs, str(tmp_path)).collect()) == [1, 2]
