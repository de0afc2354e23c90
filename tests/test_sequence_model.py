"""The message network: gradients, what it learns, and how its rows are cut. Messages are made up."""

import tempfile

import numpy as np
from pyspark.sql import functions as F

from lexiwatch.functions.text import CleaningConfig
from lexiwatch.operators import lstm
from lexiwatch.operators import sequence_model as S
from lexiwatch.plans.spam_model import SpamModelJob
from lexiwatch.sources.model_store import SequenceModel, load_sequence_model, save_sequence_model


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    params = {**lstm.init_network(3, 4, seed=1), "embedding": np.stack([lstm.init_embedding(i, 3) for i in range(5)])}
    ids, y = rng.integers(0, 5, (6, 4)), rng.integers(0, 2, 6).astype(float)
    grads = lstm.loss_and_grads(params, ids, y)[1]
    for name, value in params.items():
        for at in [np.unravel_index(i, value.shape) for i in rng.integers(0, value.size, 5)]:
            if name == "embedding" and at[0] == 0:
                assert grads[name][at] == 0  # padding is not trained
                continue
            before, sides = value[at], []
            for step in (1e-5, -1e-5):
                value[at] = before + step
                sides.append(lstm.loss_and_grads(params, ids, y)[0])
            value[at] = before
            assert abs((sides[0] - sides[1]) / 2e-5 - grads[name][at]) < 1e-6


def test_a_step_computes_only_with_the_tokens_of_its_batch_and_moves_all(monkeypatch):
    rng = np.random.default_rng(5)
    params = {**lstm.init_network(3, 4), "embedding": np.stack([lstm.init_embedding(i, 3) for i in range(60)])}
    ids, y = rng.integers(0, 60, (12, 4)), rng.integers(0, 2, 12).astype(float)
    expected = {k: value.copy() for k, value in params.items()}
    m, v = ({k: np.zeros_like(value) for k, value in params.items()} for _ in range(2))
    order = np.random.default_rng(9).permutation(12)
    for step in range(1, 5):  # Adam as defined, over the whole embedding
        rows = order[3 * step - 3:3 * step]
        for k, grad in lstm.loss_and_grads(expected, ids[rows], y[rows])[1].items():
            m[k], v[k] = 0.9 * m[k] + 0.1 * grad, 0.999 * v[k] + 0.001 * grad ** 2
            expected[k] = expected[k] - 0.01 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    sizes, plain = [], lstm.loss_and_grads
    monkeypatch.setattr(lstm, "loss_and_grads", lambda p, *rest: sizes.append(len(p["embedding"])) or plain(p, *rest))
    state = lstm.AdamState(*({k: np.zeros_like(value) for k, value in params.items()} for _ in range(2)))
    lstm.train_rows(params, state, ids, y, batch_size=3, lr=0.01, seed=9)
    assert len(sizes) == 4 and max(sizes) <= 3 * 4 + 1
    assert all(np.allclose(params[k], expected[k], rtol=0, atol=1e-12) for k in params)


def _train(spark, epochs=4):
    """Token 2 or 3 decides the class, among neutral tokens; returns the rows, embedding, network and figures."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(400):
        words = rng.integers(4, 9, 4).tolist()
        words[rng.integers(0, 4)] = 2 + i % 2
        rows.append((i, words + [0] * 4, float(i % 2)))
    seqs = spark.createDataFrame(rows, "msg_id long, input_ids array<long>, label double")
    network = S.flat_network(lstm.init_network(8, 8))
    network = np.concatenate([network, np.zeros(2 * len(network) + 1)])
    embedding = S.initial_embedding(spark.range(10).withColumnRenamed("id", "token_id"), 8, 42)
    work = tempfile.mkdtemp(prefix="run-")
    for epoch in range(epochs):
        embedding, network, figures = S.train_epoch(
            S.sharded(seqs, "msg_id", 400), embedding, network, f"{work}/{epoch}", embed_dim=8, hidden=8, batch_size=8,
            lr=0.02, dropout=0.0, seed=epoch)
    return seqs, embedding.selectExpr("token_id", "slice(vector, 1, 8) AS vector"), S.shaped_network(network, 8, 8), figures


def test_network_learns_on_several_shards_and_scores_alike_however_cut(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARD_ROWS", 150)
    seqs, embedding, network, figures = _train(spark)
    assert figures[0] == 400 and figures[2] > 0.95
    score = lambda n: {r.msg_id: r.probability for r in S.score_sequences(seqs, "msg_id", n, embedding, network).collect()}
    one, many = score(1), score(2000)
    assert len(one) == 400 and max(abs(one[k] - many[k]) for k in one) < 1e-9


def test_training_finds_the_tokens_of_its_shards_once(spark, monkeypatch):
    data = tempfile.mkdtemp(prefix="run-")
    spark.createDataFrame([(i, f"win prize {i % 3}" if i % 2 else "see you home", "spam" if i % 2 else "ham") for i in range(60)],
                          "msg_id long, text string, label string").write.parquet(f"{data}/spam_messages.parquet")
    searched, plain = [], S.met_tokens
    monkeypatch.setattr(S, "met_tokens", lambda rows: searched.append(1) or plain(rows))
    history = SpamModelJob(spark, data, epochs=3, embed_dim=4, hidden=4).trained[1]
    assert len(searched) == 1 and [figures[1] for figures in history] == [48] * 3


def test_each_shard_has_a_task_to_itself(spark, monkeypatch):
    monkeypatch.setattr(S, "SHARD_ROWS", 50)
    seqs = spark.range(400).select(F.col("id").alias("msg_id"), F.array(F.col("id") % 5, F.lit(0)).alias("input_ids"))
    embedding = S.initial_embedding(spark.range(5).withColumnRenamed("id", "token_id"), 4, 42)
    scores = S.score_sequences(seqs, "msg_id", 400, embedding.selectExpr("token_id", "slice(vector, 1, 4) AS vector"),
                               lstm.init_network(4, 4))
    tasks = scores.select("msg_id", F.spark_partition_id().alias("task")).collect()
    assert len(tasks) == 400 and len({r.task for r in tasks}) == 8


def test_saved_model_scores_raw_text_like_the_first(spark):
    vectors = [(i, lstm.init_embedding(i, 4).tolist()) for i in range(4)]
    model = SequenceModel(
        spark.createDataFrame([("<PAD>", 0), ("<UNK>", 1), ("win", 2), ("home", 3)], "token string, token_id long"),
        spark.createDataFrame(vectors, "token_id long, vector array<double>"), lstm.init_network(4, 4), CleaningConfig(), 5, 0.5)
    path = f"{tempfile.mkdtemp(prefix='run-')}/model"
    save_sequence_model(spark, path, model)
    texts = spark.createDataFrame([(1, "WIN  <b>home"), (2, "win home"), (3, None), (4, ""), (5, "new word")], "id int, text string")
    first, second = ({r.id: r.probability for r in m.score_texts(texts, "id", "text").collect()}
                     for m in (model, load_sequence_model(spark, path)))
    assert first == second and len(first) == 5
    assert first[1] == first[2] and first[3] == first[4] and first[1] != first[3]
