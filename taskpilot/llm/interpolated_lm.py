"""Score texts with a deleted-interpolation n-gram language model.

The model predicts each word from the two words before it.  The estimates of all
orders (trigram, bigram, unigram, uniform) are mixed with weights that depend on how
often the longest known context was seen; expectation-maximisation learns the
weights on counts from texts held out of the estimates.

No table of n-grams has to fit in one place.  Texts are stored in blocks of tokens.
Each block asks for the counts of its distinct n-grams, which are dealt to buckets
by hash; a bucket adds up what the blocks of training texts hold and answers every
block in its own order.  A block names an n-gram once, however often it has it, so
frequent n-grams burden no bucket.  Only sums by context frequency are gathered.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from ..session import materialize
from .text_arrays import TextBlock, hash_spans, mix, row_sums, spans, text_blocks
from .text_columns import BATCH_BYTES

ORDER = 3
BLOCK_TOKENS = 1 << 20
BUCKET_TOKENS = 1 << 20
# The end of a text, as a token.
END = np.uint64(0x656E64)
# What a block's texts are for: estimates, mixture weights, or only to be scored.
ESTIMATES, WEIGHTS, SCORES = 0, 1, 2
# Context frequencies are told apart by their log2, for each order.
_LEVELS = 64
_MULT = np.uint64(0x9E3779B97F4A7C15)
# A key is an n-gram's order above this many bits of its hash.
_HASH_BITS = np.uint64(54)


def text_tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's words (A-Z as a-z) and its end, and each text's first token."""
    starts, ends, first = spans(block)
    words = hash_spans(block.data, starts, ends, lower=True)
    return np.insert(words, first[1:], END), first + np.arange(len(first))


def ngram_keys(tokens: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Keys of the n-grams that end at each token, a row for each order; a text follows an end."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    keys = np.empty((ORDER, len(tokens)), np.uint64)
    keys[0] = mix(tokens)
    for k in range(1, ORDER):
        before = np.full(len(tokens), END)
        inside = np.flatnonzero(place >= k)
        before[inside] = tokens[inside - k]
        keys[k] = mix(keys[k - 1] * _MULT + before)
    return keys >> (np.uint64(64) - _HASH_BITS) | np.arange(ORDER, dtype=np.uint64)[:, None] << _HASH_BITS


def _to_bytes(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of each, then the next ones."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _from_bytes(raw: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(raw[8:], int.from_bytes(raw[:8], "little"), "zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def _block_tokens(words: bytes, codes: bytes, lengths: bytes) -> tuple[np.ndarray, np.ndarray]:
    first = np.concatenate([[0], np.cumsum(_from_bytes(lengths, np.int64))])
    return _from_bytes(words, np.uint64)[_from_bytes(codes, np.int32)], first


def token_blocks(docs: DataFrame, text: str, use: Column, keep: dict[str, Column]) -> DataFrame:
    """The texts' tokens in stored blocks with one ``use`` each, and what ``keep`` names of their rows."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    row = F.struct(*[c.alias(k) for k, c in keep.items()])
    rows = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")), use.cast("int"), row.alias("row"))
    schema = StructType.fromDDL("use int, n_tokens long, words binary, codes binary, lengths binary")
    schema = StructType([*schema.fields, StructField("rows", ArrayType(rows.schema["row"].dataType))])

    def block(kind: int, parts: list) -> pa.RecordBatch:
        tokens, lengths, kept = (list(p) for p in zip(*parts, strict=True))
        words, codes, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order))
        kept = pa.concat_arrays(kept)
        columns = [
            pa.array([kind], pa.int32()),
            pa.array([len(codes)], pa.int64()),
            *[pa.array([_to_bytes(v)], pa.binary()) for v in (words[order], rank[codes], np.concatenate(lengths))],
            pa.ListArray.from_arrays(pa.array([0, len(kept)], pa.int32()), kept),
        ]
        return pa.RecordBatch.from_arrays(columns, names=schema.names)

    def run(batches):
        waiting: dict[int, list] = {}
        for batch in batches:
            uses = batch.column(1).to_numpy()
            for texts in text_blocks(batch.column(0)):
                tokens, first = text_tokens(texts)
                own, lengths = uses[texts.first : texts.last], np.diff(first)
                for kind in np.unique(own).tolist():
                    mine = own == kind
                    kept = batch.column(2).slice(texts.first, texts.rows).filter(pa.array(mine))
                    parts = waiting.setdefault(kind, [])
                    parts.append((tokens[np.repeat(mine, lengths)], lengths[mine], kept))
                    if sum(len(p[0]) for p in parts) >= BLOCK_TOKENS:
                        yield block(kind, waiting.pop(kind))
        for kind, parts in waiting.items():
            yield block(kind, parts)

    stored = rows.mapInArrow(run, schema).withColumn("block", F.monotonically_increasing_id())
    return materialize(stored, "token-blocks")


def count_ngrams(blocks: DataFrame, tokens: int) -> DataFrame:
    """Counts of every block's distinct n-grams by ascending key, in stored parts (block, bucket).

    ``total`` counts all training texts, ``estimates`` those that are not for the weights (only given to
    blocks that are).  ``new_words`` add up to the number of distinct words in the training texts.
    """
    shift = _HASH_BITS - np.uint64((tokens // BUCKET_TOKENS).bit_length())

    def ask(batches):
        for batch in batches:
            for row in batch.to_pylist():
                for grams in ngram_keys(*_block_tokens(row["words"], row["codes"], row["lengths"])):
                    keys, n = np.unique(grams, return_counts=True)
                    buckets, begin = np.unique(keys >> shift, return_index=True)
                    steps = [np.diff(k, prepend=np.uint64(0)) for k in np.split(keys, begin[1:])]
                    parts = {
                        "bucket": pa.array(buckets.astype(np.int64)),
                        "block": pa.array([row["block"]] * len(buckets), pa.int64()),
                        "use": pa.array([row["use"]] * len(buckets), pa.int32()),
                        "keys": pa.array([_to_bytes(k) for k in steps], pa.binary()),
                        "n": pa.array([_to_bytes(k) for k in np.split(n, begin[1:])], pa.binary()),
                    }
                    yield pa.RecordBatch.from_pydict(parts)

    def answer(table: pa.Table) -> pa.Table:
        keys = [np.cumsum(_from_bytes(k, np.uint64)) for k in table.column("keys").to_pylist()]
        n = np.concatenate([_from_bytes(k, np.int64) for k in table.column("n").to_pylist()])
        uses, lengths = table.column("use").to_numpy(), [len(k) for k in keys]
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        use = np.repeat(uses, lengths)
        estimates, weights = (
            np.bincount(at[use == u], n[use == u], minlength=len(distinct)).astype(np.int64) for u in (ESTIMATES, WEIGHTS)
        )
        total = estimates + weights
        new_words = np.zeros(len(keys), np.int64)
        new_words[0] = np.count_nonzero((distinct >> _HASH_BITS == 0) & (total > 0))
        asked = np.split(at, np.cumsum(lengths)[:-1])
        return pa.table(
            {
                "block": table.column("block"),
                "bucket": table.column("bucket"),
                "use": table.column("use"),
                "total": pa.array([_to_bytes(total[a]) for a in asked], pa.binary()),
                "estimates": pa.array(
                    [_to_bytes(estimates[a]) if u == WEIGHTS else None for a, u in zip(asked, uses, strict=True)], pa.binary()
                ),
                "new_words": pa.array(new_words),
            }
        )

    asked = blocks.select("block", "use", "words", "codes", "lengths").mapInArrow(
        ask, "bucket long, block long, use int, keys binary, n binary"
    )
    answers = "block long, bucket long, use int, total binary, estimates binary, new_words long"
    return materialize(asked.groupBy("bucket").applyInArrow(answer, answers), "ngram-counts")


def _token_counts(block: pa.Table, answers: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the n-grams that end at each token of a block, a row for each order, and each text's first token."""
    tokens, first = _block_tokens(*[block.column(c)[0].as_py() for c in ("words", "codes", "lengths")])
    parts = answers.sort_by("bucket").column(column).to_pylist()
    known = np.concatenate([_from_bytes(p, np.int64) for p in parts])
    counts, begin = np.empty((ORDER, len(tokens)), np.int64), 0
    for k, grams in enumerate(ngram_keys(tokens, first)):
        distinct, at = np.unique(grams, return_inverse=True)
        counts[k] = known[begin + at]
        begin += len(distinct)
    return counts, first


def ngram_estimates(counts: np.ndarray, first: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Maximum-likelihood estimates (order, token), and the bucket of each token's longest known context."""
    context = np.empty_like(counts)
    context[0] = tokens
    context[1:, 1:] = counts[:-1, :-1]
    context[1:, first[:-1]] = counts[0, -1]  # every text follows an end, and ends with one
    buckets = np.zeros(counts.shape[1], np.int64)
    for k in range(1, ORDER):
        known = context[k] > 0
        buckets[known] = k * _LEVELS + np.log2(context[k][known]).astype(np.int64)
    return counts / np.maximum(context, 1), buckets


def mixture_weights(
    estimates: list[np.ndarray], held_out: np.ndarray, buckets: np.ndarray, rounds: int = 50
) -> np.ndarray:
    """Weights (bucket, order) that make the held-out counts most likely, by expectation-maximisation."""
    p = np.stack(estimates, axis=1)
    weights = np.full((int(buckets.max(initial=0)) + 1, p.shape[1]), 1 / p.shape[1])
    for _ in range(rounds):
        share = weights[buckets] * p
        share *= (held_out / np.maximum(share.sum(axis=1), 1e-300))[:, None]
        sums = np.stack([np.bincount(buckets, s, minlength=len(weights)) for s in share.T], axis=1)
        total = sums.sum(axis=1, keepdims=True)
        # a bucket without held-out counts keeps even weights
        weights = np.where(total > 0, sums / np.maximum(total, 1e-300), weights)
    return weights


def learn_weights(blocks: DataFrame, counts: DataFrame, tokens: int, distinct: int) -> np.ndarray:
    """Weights (bucket, order) of the estimates and, last, of the uniform one.

    What is gathered are numbers of held-out tokens by bucket and by the estimates' ratios to the uniform
    one, in steps of a half in log2.
    """

    def cells(block: pa.Table, answers: pa.Table) -> pa.Table:
        p, cell = ngram_estimates(*_token_counts(block, answers, "estimates"), tokens)
        for own in p:
            step = np.zeros(len(own), np.int64)
            seen = own > 0
            step[seen] = np.clip(np.rint(2 * np.log2(own[seen] * (distinct + 1))) + 128, 1, 255)
            cell = cell << 8 | step
        cell, n = np.unique(cell, return_counts=True)
        return pa.table({"cell": pa.array(cell), "n": pa.array(n)})

    own = F.col("use") == WEIGHTS
    found = blocks.where(own).groupBy("block").cogroup(counts.where(own).groupBy("block")).applyInArrow(cells, "cell long, n long")
    cell, n = (c.to_numpy() for c in found.groupBy("cell").agg(F.sum("n").alias("n")).toArrow().columns)
    steps = [cell >> 8 * (ORDER - 1 - k) & 255 for k in range(ORDER)]
    ratios = [np.where(s > 0, 2.0 ** ((s - 128) / 2), 0) for s in steps]
    buckets = cell >> 8 * ORDER
    learned = mixture_weights([*ratios, np.ones(len(cell))], n, buckets)
    # contexts of a frequency without held-out tokens take the weights of the next rarer or shorter ones
    weights = np.full((ORDER * _LEVELS, ORDER + 1), 1 / (ORDER + 1))
    for b in np.unique(buckets):
        weights[b:] = learned[b]
    return weights


def score_texts(
    docs: DataFrame, training: Column, tuning: Column, keep: dict[str, Column], text: str = "text"
) -> DataFrame:
    """``keep`` for every row with its tokens, a smoothed unigram score and the model's score (both log10).

    The model learns from rows where ``training`` is true; ``tuning`` marks the part of them
    whose counts set the mixture weights.  ``base_score`` adds one to each count.  A null or
    empty text has one token, its end.
    """
    use = F.when(training & tuning, WEIGHTS).when(training, ESTIMATES).otherwise(SCORES)
    blocks = token_blocks(docs, text, use, keep)
    sizes = {r["use"]: r["n"] for r in blocks.groupBy("use").agg(F.sum("n_tokens").alias("n")).collect()}
    tokens = sizes.get(ESTIMATES, 0) + sizes.get(WEIGHTS, 0)
    counts = count_ngrams(blocks, sum(sizes.values()))
    distinct = counts.agg(F.sum("new_words")).first()[0] or 0
    weights = learn_weights(blocks, counts, sizes.get(ESTIMATES, 0), distinct)
    added = StructType.fromDDL("n_tokens long, n_known long, train_tokens long, base_score double, score double")
    schema = StructType([*blocks.schema["rows"].dataType.elementType.fields, *added.fields])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        found, first = _token_counts(block, answers, "total")
        p, buckets = ngram_estimates(found, first, tokens)
        w = weights[buckets].T
        model = np.log10(np.maximum((w[:-1] * p).sum(axis=0) + w[-1] / (distinct + 1), 1e-300))
        base = np.log10((found[0] + 1) / (tokens + distinct + 1))
        lengths = np.diff(first)
        columns = [
            *block.column("rows").combine_chunks().flatten().flatten(),
            pa.array(lengths),
            pa.array(row_sums((found[0] > 0).astype(np.int64), first)),
            pa.array(np.full(len(lengths), tokens)),
            pa.array(row_sums(base, first)),
            pa.array(row_sums(model, first)),
        ]
        return pa.table(columns, names=schema.names)

    return blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(score, schema)
