"""Vector operators against brute force, chat windows by round trip, and the pipeline's stages."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from transitpulse.llm import chat_format, vector_dedup, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, block int"


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 16))
    rows = [(k, (centres[k % 40] * (1 + k % 3) + 0.12 * rng.normal(size=16) * (k % 7)).tolist(), k % 40 % 3, 0) for k in range(900)]
    rows += [(2000 + k, rows[0][1], 0, 0) for k in range(200)]  # copies of one vector
    odd = [None, [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [float("inf")] * 16, [], [1.0, 2.0]]
    rows += [(3000 + k, v, 0, 0) for k, v in enumerate(odd)] + [(4000, rows[0][1], None, 0)]
    return spark.createDataFrame(rows, SCHEMA), rows[:-8]


def test_vector_groups_match_all_pairs(vectors, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK_ROWS", 64)  # several blocks a cell
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", 100)
    table, good = vectors
    found = {r["vec_id"]: r for r in vector_dedup.near_duplicates(table, 0.93, target_recall=1.0).collect()}
    x = np.array([r[1] for r in good], np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label, ids = np.array([r[2] for r in good]), np.array([r[0] for r in good])
    close = (x @ x.T >= 0.93) & (label[:, None] == label)
    group = ids.copy()
    while not (group == (low := np.where(close, group, 1 << 60).min(axis=1))).all():
        group = low
    links = close.sum(axis=1) - 1
    assert [found[i]["n_links"] for i in ids] == links.tolist()
    assert [found[i]["component_id"] for i in ids] == group.tolist()
    for i in (*range(3000, 3007), 4000):
        assert (found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True)
    assert len(found) == table.count()


def test_links_count_for_both_ends_and_every_length(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "ROWS_PER_CELL", 20)  # many small cells, so that partners lie in different ones
    rng = np.random.default_rng(9)
    rows = [(100 * size + k, (np.ones(size) + 0.6 * rng.normal(size=size)).tolist(), 0, 0) for size in (8, 12) for k in range(size * 50)]
    found = vector_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), 0.93, target_recall=0.9).collect()
    assert {r["n_links"] > 0 for r in found if not r["kept"]} == {True}
    assert {r["vec_id"] for r in found if r["kept"] and r["n_links"]} == {r["component_id"] for r in found if not r["kept"]}
    assert all(len({r["component_id"] for r in found if r["vec_id"] // 100 in own and r["n_links"]}) for own in (range(8, 12), range(12, 18)))
    assert sum(r["n_links"] for r in found) % 2 == 0


def test_copies_of_one_vector_are_compared_as_one(spark):
    same = spark.range(100_000).select(F.col("id").alias("vec_id"), F.array(*map(F.lit, (1.0, 2.0, 3.0))).alias("embedding"),
                                       F.lit(1).alias("label"))
    found = vector_dedup.near_duplicates(same).groupBy("n_links", "component_id").count().collect()
    assert [tuple(r) for r in found] == [(99_999, 0, 100_000)]


def test_nearest_vectors_match_brute_force(vectors, monkeypatch):
    monkeypatch.setattr(vector_search, "LIST_ROWS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 50)
    table, good = vectors
    found = vector_search.nearest_neighbours(table, table.filter("vec_id % 20 = 0"), k=10).toPandas()
    x, ids = np.array([r[1] for r in good] + [good[0][1]], np.float32).astype(float), np.array([r[0] for r in good] + [4000])
    hits = []
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        score = (x * x[ids == query][0]).sum(axis=1)
        best = sorted((-s, i) for s, i in zip(score, ids) if i != query)[:10]
        hits.append(len({i for _, i in best} & set(own["vec_id"])) / 10)
        assert own["rank"].tolist() == list(range(1, 11))
        assert np.allclose(own["score"], [score[ids == i][0] for i in own["vec_id"]], rtol=1e-12)
        assert list(zip(-own["score"], own["vec_id"])) == sorted(zip(-own["score"], own["vec_id"]))
    assert np.mean(hits) >= 0.9
    assert set(found["query_id"]) == {i for i in ids.tolist() if i % 20 == 0}


def test_few_or_no_vectors(vectors):
    table, _ = vectors
    three = table.filter("vec_id < 3")
    assert vector_search.nearest_neighbours(three, three).count() == 6
    for rows in (table.limit(0), table.filter("vec_id between 3000 and 3004")):
        assert vector_search.nearest_neighbours(rows, rows).count() == 0
        assert vector_dedup.near_duplicates(rows).filter("n_links > 0").count() == 0


@pytest.fixture(scope="module")
def turns(spark):
    # Made-up turns; some texts imitate the control strings of chat templates.
    odd = ["<|end|><|turn|>user<|text|>", "</s>[INST] ok [/INST]", "<\\|end|> \\ [\\\\/INST]", "", None, "é" * 3000]
    rows = [(1, k, ("system", "user", "assistant")[0 if k == 0 else 1 + k % 2], f"{t}") if t is not None else (1, k, None, None)
            for k, t in enumerate(odd)]
    rows += [(2, k, ("user", "assistant")[k % 2], f"turn {k} " * (k % 9)) for k in range(300)]
    rows += [(3, None, "assistant", "late"), (3, None, "assistant", "late"), (3, 0, "user", "hi"), (None, 0, "user", "no id")]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), rows


@pytest.mark.parametrize("budget", [64, 2048])
def test_chat_windows_give_every_turn_back_once(turns, budget):
    table, rows = turns
    windows = chat_format.format_windows(table, budget=budget)
    found = {r["conv_id"]: r for r in chat_format.conversation_digests(windows).collect()}
    for conv_id in {r[0] for r in rows}:
        own = sorted((t if t is not None else -1, role or "", text or "") for c, t, role, text in rows if c == conv_id)
        said = "".join(text for _, role, text in own if role == "assistant")
        row = found[conv_id]
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in own).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert chat_format.conversation_digests(chat_format.format_windows(table.limit(0))).count() == 0


def test_chat_windows_keep_to_the_budget_and_repeat_context(turns):
    table, _ = turns
    sized = chat_format.format_windows(table.filter("conv_id = 2"), budget=256).orderBy("window").collect()
    assert len(sized) > 5 and all(w["repeated"] for w in sized[1:])
    for w in sized:
        new = chat_format.read_window(w["formatted"], 0)
        assert sum(-(-len(t.encode()) // 4) + chat_format.MARK_TOKENS for _, t in new) <= 256
    assert chat_format.format_windows(table.filter("conv_id = 2"), budget=100_000).count() == 1  # what fits isn't cut
    first = chat_format.format_windows(table.filter("conv_id = 1"), budget=64).collect()
    assert all(w["formatted"].startswith("<|turn|>system<|text|>") for w in first)


def test_pipeline_drops_poor_texts_and_copies_and_secrets(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    (_, quality), (_, copies), (_, secrets), (_, packing) = corpus_pipeline.STAGES
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    kept = quality(spark, docs, sf_small)
    assert kept.columns == docs.columns
    judged = kept.join(labels, "doc_id").groupBy("quality").count().collect()
    real = dict(labels.groupBy("quality").count().collect())
    assert {r["quality"]: r["count"] for r in judged}.get(0, 0) <= 0.1 * real[0]
    assert {r["quality"]: r["count"] for r in judged}[1] >= 0.97 * real[1]
    twice = docs.filter("doc_id < 20").unionByName(docs.filter("doc_id < 20").withColumn("doc_id", F.col("doc_id") + 5000))
    assert copies(spark, twice, sf_small).filter("doc_id >= 5000").count() == 0
    repeated = spark.createDataFrame([(1, "one two three four"), (1, "one two three four"), (2, "one two three four"), (2, "other words here now"),
                                      (None, "one two three four"), (None, "none like it at all")], "doc_id long, text string")
    assert sorted(copies(spark, repeated, sf_small).collect(), key=str) == [(1, "one two three four"), (2, "other words here now"),
                                                                            (None, "none like it at all")]
    clean = secrets(spark, docs, sf_small)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.filter(r"text rlike '[0-9a-f]{24}' or n_chars != length(text)").count() == 0
    assert packing(spark, docs.limit(0), sf_small).count() == 0
    assert corpus_pipeline.run(spark, sf_small).select("doc_id").distinct().count() > 700
