"""All stages of the corpus pipeline on a small table made up for the test."""

import random

import corpus_pipeline

WORDS = [a + b for a in ("ba", "de", "fi", "go", "lu", "me", "ni", "po", "ra", "so") for b in ("n", "rt", "lla", "st", "m")]


def test_known_documents_pass_all_stages(spark, scratch):
    """Of 60 clean pages, one comes twice with a word changed, one holds a benchmark
    item, and every page ends in the site's footer. The quality filter draws by chance
    and may take a few clean pages; the later stages take none."""
    rng = random.Random(3)
    prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    footer, item = "all rights reserved by the site", prose(40)
    texts = [prose(150) for _ in range(60)]
    texts += [texts[0] + " again", prose(80) + " " + item + " " + prose(80), None]
    rows = [(i, None if t is None else f"{t}\n{footer}", "en", "site", len(t or "")) for i, t in enumerate(texts)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "labels": ([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item)], "item_id long, text string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(f"{scratch}/{name}.parquet")
    got = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, scratch).collect()}
    documents = spark.read.parquet(f"{scratch}/documents.parquet")
    good = {r.doc_id for r in corpus_pipeline.keep_quality(spark, documents, scratch).collect()}
    assert len(good & set(range(60))) > 54 and {0, 60, 61} <= good
    assert set(got) == good - {60, 61} and all(n >= 150 for i, n in got.items() if i < 60)
    without_footer = corpus_pipeline.drop_site_lines(spark, documents, scratch)
    assert all(footer not in r.text for r in without_footer.where("text IS NOT NULL").collect())
