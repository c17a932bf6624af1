"""Quality rules, licences, the web archive, both classifiers and the pipeline."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from attainlens.llm import queries
from attainlens.llm.licenses import scan_licenses, standard_templates
from attainlens.llm.quality_model import ByteConvNet, fit_quality
from attainlens.llm.toxicity import SubwordBags, fit_toxicity
from attainlens.llm.web_archive import read_archive, write_archive

from .conftest import documents


def prose(seed, n):
    return " ".join(f"w{chr(97 + seed % 26)}{chr(97 + seed // 26)}{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(n))


def test_licences(spark):
    files = [(1, "LICENSE", "Released under the MIT License."), (2, "a/x.py", "code"), (3, "a/b/COPYING", "licensed under the apache license, version 2.0"),
             (4, "a/b/c/y.py", "code\nmore"), (5, "a/b/z.py", "All rights reserved.\ncode"), (6, None, None), (7, "a/x.py", ""),
             (7, "a/x.py", ""), (None, "a/b/q", "x"), (8, "a/w.py", "a licence to print money is not what these words grant")]
    table = spark.createDataFrame([(*f, "x") for f in files], "file_id long, path string, text string, license string")
    got = {(r.file_id, r.path): (r.license, r.origin) for r in scan_licenses(table).collect()}
    assert scan_licenses(table).count() == len(files)
    assert got[1, "LICENSE"] == ("MIT", "notice") and got[2, "a/x.py"] == ("MIT", "directory")
    assert got[3, "a/b/COPYING"] == ("Apache-2.0", "notice") and got[4, "a/b/c/y.py"] == ("Apache-2.0", "directory")
    assert got[5, "a/b/z.py"] == ("Proprietary", "notice") and got[None, "a/b/q"] == ("Apache-2.0", "directory")
    assert got[6, None] == ("MIT", "directory") and got[8, "a/w.py"] == ("MIT", "directory")
    assert scan_licenses(table.where("file_id = 2")).first()["license"] is None
    assert scan_licenses(table.limit(0)).count() == 0


def test_licences_by_whole_headers_and_files(spark):
    gnu = """Copyright (C) 2020 A. Writer

This program is free software; you can redistribute it and/or modify
it under the terms of the GNU{} General Public License as published by
the Free Software Foundation; either version {} of the License, or
(at your option) any later version."""

    def comment(text):
        return "\n".join(f"# {line}" for line in text.split("\n")) + "\nimport os\nprint(os.name)"

    cases = [("GPL-3.0", "a.py", comment(gnu.format("", 3))), ("GPL-2.0", "b.py", comment(gnu.format("", 2))),
             ("AGPL-3.0", "c.py", comment(gnu.format(" Affero", 3))), ("GPL-3.0", "d.txt", gnu.format("", 3))]
    full = {r.license: r.words for r in standard_templates(spark).orderBy(F.length("words")).collect()}
    cases += [(name, f"{name}/LICENSE", f"Copyright (c) 2021, A. Writer\nAll rights reserved.\n\n{full[name]}") for name in (
        "BSD-2-Clause", "BSD-3-Clause", "ISC", "Unlicense", "AGPL-3.0", "GPL-3.0", "GPL-2.0", "MIT", "Apache-2.0")]
    files = spark.createDataFrame([(i, p, t) for i, (_, p, t) in enumerate(cases)], "file_id long, path string, text string")
    got = {r.path: r.license for r in scan_licenses(files).collect()}
    assert got == {p: name for name, p, _ in cases}
    own = spark.createDataFrame([("House", "You may read this licence at home.")], "license string, words string")
    assert scan_licenses(files.select("file_id", "path", F.lit("You may read this licence at home.").alias("text")),
                         own).where("license = 'House'").count() == len(cases)


def test_licence_cosines(spark):
    """Against the plain formula, for texts with and without words that no template has; few rows are moved for it."""
    templates = [("A", "this licence lets you use the work"), ("B", "this licence lets you copy the work and the notes")]
    texts = ["this licence lets you use the work", "this licence lets you use the work on sunny days", "a licence for boats",
             "this licence lets you copy the work and notes 2.0", "work work work licence gratis", "licence licence"]
    known, files = dict(templates), [Counter(t.split()) for t in {*texts, *(w for _, w in templates)}]

    def vector(text):
        weights = {t: n * (np.log((1 + len(files)) / (1 + sum(t in f for f in files))) + 1) for t, n in Counter(text.split()).items()}
        return {t: w / np.sqrt(sum(x * x for x in weights.values())) for t, w in weights.items()}

    want = {}
    for text in texts:
        own = vector(text)
        cosine, name = max((sum(w * own.get(t, 0) for t, w in vector(words).items()), name) for name, words in known.items())
        want[text] = (name, pytest.approx(cosine)) if cosine >= 0.6 else (None, None)
    assert {name for name, _ in want.values()} == {"A", "B", None}
    scan = scan_licenses(spark.createDataFrame([(i, f"{i}/x", t) for i, t in enumerate(texts)], "file_id long, path string, text string"),
                         spark.createDataFrame(templates, "license string, words string"))
    assert {texts[r.file_id]: (r.license, r.cosine) for r in scan.collect()} == want
    assert scan._jdf.queryExecution().sparkPlan().toString().count("Generate") <= 1  # terms are no part of the last step


def test_archive_round_trip(spark, scratch):
    big = "<p>café</p>" * 20
    pages = [(3, "http://a/\r\nx", big), (1, None, big), (2, "u", big), (4, "u", None), (5, "u", ""), (6, "u", "same"),
             (7, "u", "same"), (8, "u", "z" * 3_000_000), (2, "u", big), (None, "u", "w" * 200)]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string")
    write_archive(table, f"{scratch}/archive")
    rows = read_archive(spark, f"{scratch}/archive").collect()
    want = sorted((str(i), (h or "").encode()) for i, _, h in pages)
    assert sorted((str(r.page_id), bytes(r.payload)) for r in rows) == want
    assert {r.page_id: (r.record_type, r.refers_to) for r in rows if r.payload == big.encode()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("revisit", 1)}
    assert all(r.record_type == "response" for r in rows if len(r.payload) < 100)
    for r in rows:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and len(body) == int(re.search(rb"Content-Length: (\d+)", head)[1]) + 4
    write_archive(table.limit(0), f"{scratch}/empty")
    assert read_archive(spark, f"{scratch}/empty").count() == 0


def test_archive_job(spark, sf01):
    pages = spark.read.parquet(os.path.join(sf01, "pages.parquet")).collect()
    first = {}
    for p in sorted(pages, key=lambda p: p.page_id):
        first.setdefault(p.html or "", p.page_id)
    want = []
    for p in pages:
        data, of = (p.html or "").encode(), first[p.html or ""]
        again = len(data) >= 100 and of != p.page_id
        want.append((p.page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if again else "response",
                     of if again else None))
    assert sorted(map(tuple, queries.archived_pages(spark, sf01).collect())) == sorted(want)


def made_up_texts(rng, n):
    """Made-up words from few syllables."""
    syllables = ["an", "the", "or", "ti", "on", "re", "sh", "ed"]
    return [" ".join("".join(rng.choice(syllables, rng.integers(1, 4))) for _ in range(rng.integers(20, 200))) for _ in range(n)]


def test_quality_network_learns_and_its_gradients_are_right():
    rng = np.random.default_rng(1)
    good = made_up_texts(rng, 260)
    bad = [t.replace(" ", "### ") if i % 2 else (t[:9] + " ") * 60 for i, t in enumerate(made_up_texts(rng, 260))]
    texts, labels = [t.encode() for t in good + bad], np.repeat([1.0, 0.0], 260).astype(np.float32)
    train = np.arange(520) % 4 > 0
    model = ByteConvNet()
    model.fit([t for t, x in zip(texts, train) if x], labels[train], epochs=12)
    scores = model.scores([t for t, x in zip(texts, train) if not x])
    assert ((scores > 0.5) == labels[~train]).mean() > 0.95
    assert np.allclose(model.scores([b"", texts[0], texts[1] * 900])[:2], model.scores([b"", texts[0]]))  # batches don't matter

    small, y = texts[:3] + texts[-3:], labels[[0, 0, 0, -1, -1, -1]]
    model = ByteConvNet(seed=2)
    model.weights = {k: v.astype(np.float64).astype(np.float32) for k, v in model.weights.items()}
    grads = model.gradients(small, y)
    for name in ("out", "layer", "filters", "embed"):
        at = np.unravel_index(np.abs(grads[name]).argmax(), grads[name].shape)
        loss = []
        for step in (1e-2, -2e-2):
            model.weights[name][at] += step
            p = model.scores(small)
            loss.append(-np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))
        model.weights[name][at] += 1e-2
        assert np.isclose((loss[0] - loss[1]) / 2e-2, grads[name][at], rtol=0.2), name


def test_toxicity_reaches_unseen_misspellings():
    rng = np.random.default_rng(2)
    clean, other = made_up_texts(rng, 300), made_up_texts(rng, 300)
    insults = ["blockhead", "nincompoop", "scoundrel"]
    toxic = [f"{t[:len(t) // 2]} {insults[i % 3]} {t[len(t) // 2:]}" for i, t in enumerate(other)]
    texts, labels = [t.encode() for t in clean + toxic], np.repeat([0.0, 1.0], 300).astype(np.float32)
    model = SubwordBags()
    model.fit(texts, labels)
    base = made_up_texts(rng, 60)
    assert (model.scores([t.encode() for t in base]) < 0.3).mean() > 0.9
    for word in ("blockhedd", "nincompooop", "SCOUNDREL", "scoundrell"):
        assert (model.scores([f"{t} {word} {t}".encode() for t in base]) >= 0.3).mean() > 0.9, word


def test_classifiers_without_labels_and_on_odd_rows(spark, odd_documents):
    docs = documents(spark, odd_documents)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for model in (fit_quality(docs, labels), fit_toxicity(docs, labels)):
        scores = model.scores([(t or "").encode() for _, t, _ in odd_documents])
        assert len(scores) == len(odd_documents) and ((scores >= 0) & (scores <= 1)).all()


def test_near_duplicate_stage_keeps_texts_with_null_and_repeated_ids(spark):
    texts = [" ".join(f"{word}{i}" for i in range(80)) for word in ("apple", "birch", "cedar", "daisy", "elder")]
    rows = [(None, texts[0], "a"), (None, texts[1], "a"), (7, texts[2], "a"), (7, texts[3], "a"), (7, texts[3], "a"),
            (3, texts[3], "b"), (None, texts[3], "b"), (9, texts[4], "a"), (9, texts[4], "a")]
    kept = corpus_pipeline.drop_near_duplicates(spark, documents(spark, rows), "").collect()
    assert sorted((str(r.doc_id), r.text) for r in kept) == sorted(
        zip(("None", "None", "7", "3", "9"), texts))


def test_toxicity_stage_keeps_all_documents_without_labels(spark, scratch, odd_documents):
    docs = documents(spark, odd_documents)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    with pytest.warns(UserWarning, match="all documents are kept"):
        assert corpus_pipeline.drop_toxic(spark, docs, str(scratch)).count() == len(odd_documents)


def test_pipeline(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    now = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, now, sf001)
        assert after.columns == docs.columns
        assert after.select("doc_id").exceptAll(now.select("doc_id")).count() == 0, name
        now = after
    packed = corpus_pipeline.run(spark, sf001)
    assert packed.select("doc_id").distinct().count() == now.count() > 0
