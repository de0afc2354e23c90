"""Training and scoring of the sequence classifier, spread over Spark tasks.

Training is local SGD. Rows are cut into shards of at most about ``SHARD_ROWS``, whatever the
number of cores; in each epoch every shard trains from the current weights, and the results are
averaged, weighted by rows. With one shard this is ordinary mini-batch training.

Embeddings live in a table with a row per token, so the vocabulary may grow with the data: a
task gets only the rows of the tokens that it meets, and Spark averages them per token. The
other weights have a fixed size and travel as one row with the token id ``NETWORK``. Adam's
moments are kept from epoch to epoch beside the weights that they belong to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiwatch.operators import lstm

SHARD_ROWS = 4096
NETWORK = -1


def flat_network(params: dict) -> np.ndarray:
    return np.concatenate([params[k].ravel() for k in params if k != "embedding"])


def shaped_network(flat: np.ndarray, embed_dim: int, hidden: int) -> dict[str, np.ndarray]:
    out, start = {}, 0
    for name, shape in lstm.network_shapes(embed_dim, hidden).items():
        size = int(np.prod(shape))
        out[name] = np.array(flat[start:start + size]).reshape(shape)
        start += size
    return out


def initial_embedding(vocabulary: DataFrame, embed_dim: int, seed: int) -> DataFrame:
    """``(token_id, vector)``: the first vector of each token and its two Adam moments, all zero."""

    def draw(batches):
        for pdf in batches:
            vectors = [np.concatenate([lstm.init_embedding(int(t), embed_dim, seed), np.zeros(2 * embed_dim)])
                       for t in pdf["token_id"]]
            yield pd.DataFrame({"token_id": pdf["token_id"], "vector": vectors})

    return vocabulary.select("token_id").mapInPandas(draw, "token_id long, vector array<double>")


def shard_count(n_rows: int) -> int:
    return max(1, -(-n_rows // SHARD_ROWS))


def sharded(seqs: DataFrame, key_col: str, n_rows: int) -> DataFrame:
    return seqs.withColumn("shard", F.pmod(F.xxhash64(key_col), F.lit(shard_count(n_rows))).cast("int"))


def met_tokens(rows: DataFrame) -> DataFrame:
    """``(met_in, token_id)``: the distinct tokens of each shard."""
    return rows.select(F.col("shard").alias("met_in"), F.explode(F.array_distinct("input_ids")).alias("token_id")).distinct()


def with_vectors(rows: DataFrame, shards: int, met: DataFrame, embedding: DataFrame, fn, schema: str) -> DataFrame:
    """Apply ``fn(rows, vectors)`` to each shard and the embedding rows of the tokens in it.

    Each shard has a task to itself: it is few bytes but much work, so tasks cut by size would take many in turn.
    """
    rows = rows.repartitionById(shards, "shard")
    vectors = met.join(embedding, "token_id").repartitionById(shards, "met_in")
    return rows.groupBy("shard").cogroup(vectors.groupBy("met_in")).applyInPandas(fn, schema)


def local_table(pdf: pd.DataFrame, vectors: pd.DataFrame, width: int):
    """Token ids of a shard (padding first), their vectors, and the sequences as positions among them."""
    tokens = np.union1d([0], vectors["token_id"].to_numpy(dtype=np.int64))
    table = np.zeros((len(tokens), width))
    if len(vectors):
        table[np.searchsorted(tokens, vectors["token_id"])] = np.stack(vectors["vector"].to_numpy())
    return tokens, table, np.searchsorted(tokens, np.stack(pdf["input_ids"].to_numpy()))


def shard_trainer(network: np.ndarray, embed_dim: int, hidden: int, batch_size: int, lr: float, dropout: float,
                  seed: int):
    """One epoch on one shard. ``network`` holds the fixed-size weights, their moments and Adam's step count."""

    def train(pdf: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        if pdf.empty:
            return pd.DataFrame({"token_id": [], "vector": [], "rows": [], "loss_sum": [], "correct": []})
        pdf = pdf.sort_values("msg_id")
        tokens, table, ids = local_table(pdf, vectors, 3 * embed_dim)
        params, m, v = ({**shaped_network(flat, embed_dim, hidden), "embedding": part.copy()} for flat, part in
                        zip(np.split(network[:-1], 3), np.split(table, 3, axis=1)))
        state = lstm.AdamState(m, v, network[-1])
        loss_sum, correct = lstm.train_rows(params, state, ids, pdf["label"].to_numpy(dtype=np.float64), batch_size,
                                            lr, dropout, seed=[seed, int(pdf["shard"].iloc[0])])
        parts = (params, state.m, state.v)
        new = np.concatenate([flat_network(p) for p in parts] + [[state.t]])
        table = np.concatenate([p["embedding"] for p in parts], axis=1)
        return pd.DataFrame({"token_id": [NETWORK, *tokens], "vector": [new, *table], "rows": len(pdf),
                             "loss_sum": loss_sum, "correct": correct})

    return train


def train_epoch(rows: DataFrame, embedding: DataFrame, network: np.ndarray, out: str, met: DataFrame | None = None,
                **settings):
    """One epoch over ``rows`` (msg_id, input_ids, label, shard), stored under ``out``.

    ``met`` holds the ``met_tokens`` of the rows, which stay the same from epoch to epoch.
    Returns the new embedding, the new network and the row count, mean loss and accuracy.
    """
    spark = rows.sparkSession
    shards = rows.agg(F.max("shard")).first()[0] + 1
    trained = with_vectors(rows, shards, met_tokens(rows) if met is None else met, embedding, shard_trainer(network, **settings),
                           "token_id long, vector array<double>, rows long, loss_sum double, correct long")
    trained.groupBy("token_id").agg(
        vector_to_array(Summarizer.mean(array_to_vector("vector"), F.col("rows").cast("double"))).alias("vector"),
        F.sum("rows").alias("rows"), F.sum("loss_sum").alias("loss_sum"), F.sum("correct").alias("correct")
    ).write.parquet(f"{out}/averages")
    averages = spark.read.parquet(f"{out}/averages")
    new = averages.where(F.col("token_id") == NETWORK).first()
    embedding.join(averages.select("token_id", F.col("vector").alias("new")), "token_id", "left").select(
        "token_id", F.coalesce("new", "vector").alias("vector")).write.parquet(f"{out}/embedding")
    return (spark.read.parquet(f"{out}/embedding"), np.array(new["vector"]),
            (new["rows"], new["loss_sum"] / new["rows"], new["correct"] / new["rows"]))


def score_sequences(seqs: DataFrame, key_col: str, n_rows: int, embedding: DataFrame, network: dict,
                    batch: int = 256) -> DataFrame:
    """``(key, probability)`` for ``(key, input_ids)``; ``n_rows`` only sets how finely the rows are cut."""
    rows = sharded(seqs.select(key_col, "input_ids"), key_col, n_rows)
    embed_dim = network["w_ih"].shape[1]

    def score(pdf: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        _, table, ids = local_table(pdf, vectors, embed_dim)
        p = []
        for start in range(0, len(ids), batch):
            tokens, at = lstm.batch_tokens(ids[start:start + batch])
            p.append(lstm.forward({**network, "embedding": table[tokens]}, at))
        return pd.DataFrame({key_col: pdf[key_col], "probability": np.concatenate(p)})

    return with_vectors(rows, shard_count(n_rows), met_tokens(rows), embedding, score,
                        f"{key_col} {dict(seqs.dtypes)[key_col]}, probability double")
