"""The corpus pipeline on made-up documents, row by row."""

import random

import corpus_pipeline
from airq.llm import bpe, decontamination


def test_each_document_meets_its_fate(spark, tmp_path):
    draw = random.Random(1)
    names = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("ado", "eri", "ilu", "omen", "usta")]

    def prose(n=60):
        return " ".join(draw.choices(names, k=n))

    passage = prose(12)
    texts = {n: prose() for n in range(200)}
    foul = set(range(0, 200, 10))
    texts |= {n: f"{texts[n]} scurvy swine {prose(9)}" for n in foul}
    texts |= {300: texts[1] + " end", 301: f"{prose()} {passage} {prose()}", 302: f"{prose()} write to me@b.org",
              303: None, 304: "", 305: f"scurvy swine {prose()} swine"}
    rows = [(n, t, "en", "web", len(t or ""), "kept", 1.5, "kept", "kept", 7) for n, t in texts.items()]
    rows += [rows[5]] * 3
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, toxic string, "
                                "p_toxic double, _found string, ids string, n_tokens int").write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(n, 1, int(n in foul)) for n in range(200)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    assert {"toxic", "p_toxic", "_found", "ids_given", "n_tokens_given", "ids", "n_tokens"} <= set(out.columns)
    back = {r["doc_id"]: r for r in bpe.decode(out).collect()}
    assert out.count() == len(back)
    gone = foul | {300, 301, 304, 305}
    assert set(back) == set(texts) - gone
    for n, row in back.items():
        assert row["text"] == (texts[n] or "").replace("me@b.org", "[email]")
        assert (row["toxic"], row["p_toxic"], row["_found"], row["ids_given"], row["n_tokens_given"]) == (
            "kept", 1.5, "kept", "kept", 7)


def test_documents_without_an_id_keep_their_items(spark):
    items = spark.createDataFrame([(7, "red green blue"), (8, "green blue grey"), (None, "one two")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(None, "a red green blue grey"), (None, "none"), (1, "red green blue one two")],
                                 "doc_id long, text string")
    found = decontamination.contamination(docs, "doc_id", "text", items, "item_id", "text", 3).collect()
    assert sorted((tuple(r) for r in found), key=str) == sorted(
        [(None, 5, 4, ["7", "8"]), (None, 1, 0, []), (1, 5, 5, ["7"])], key=str)
