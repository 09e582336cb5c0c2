"""The corpus pipeline from documents to tokens. All texts are made up for the test."""

import numpy as np

import corpus_pipeline


def test_each_stage_drops_what_it_should(spark, tmp_path):
    rng = np.random.default_rng(2)
    text = lambda n: " ".join(f"w{i}" for i in rng.integers(5000, size=n))
    passage, line = text(40), text(12)
    texts = {i: text(60) for i in range(200)}
    toxic = {i: f"{text(30)} grumblefoot {text(5)} grumblefoot" for i in range(200, 260)}
    texts |= toxic | {300: f"{line}\n{text(50)}", 301: f"{line}\n{text(50)}", 302: texts[0], 303: passage + " " + text(5), 304: None, 305: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(260) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    done = {r.doc_id: bytes(r.decoded).decode() for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # Of the three texts without words, the copy included, the first one stays.
    assert set(done) == set(range(200)) | {300, 301, 302}
    assert done[302] == "" and all(done[i] == texts[i] for i in [*range(200), 300])
    assert done[301] == texts[301].split("\n")[1]
