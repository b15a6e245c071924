"""Scoring texts with a context tree over bytes.

The next byte is predicted bit by bit.  For each bit, every context (the last 0,
1, ... bytes) has a Krichevsky-Trofimov estimate from its counts, and context-tree
weighting mixes the estimates of all depths by how well each explains the
training text.  A text's score is the logarithm of its probability.

Spark counts the byte runs of the whole corpus: a byte with the ones before it.
Every run that occurs is in the tree, which is a table and grows with the corpus.
Runs whose last bytes agree are weighed together, in as many groups as needed,
and only contexts of up to two bytes meet in one place.  The logarithms of the most
frequent runs travel to all tasks; those of all others are joined to the texts.

:func:`build_tree` and :func:`score_texts` do the same for a small tree in memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxoffice.llm.corpus import staged

DEPTH = 6
NEAR = 3  # runs that agree in so many bytes before the last are weighed by one task
RUNS_AT_ONCE = 1 << 18  # runs weighed at a time, about
COMMON_RUNS = 1 << 21  # runs whose logarithms travel to all tasks; those of others are joined
TABLE_BITS = (22, 20, 18)  # sizes of the tables that hold them
COMMON_WORDS = 1 << 17  # words whose counts travel to all tasks; counts of others are joined
AT_ONCE = 1_000_000  # bytes handled at a time
COUNTED_AT_ONCE = 2_000_000  # distinct runs that one task adds up before it passes them on
LANE = 1024

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
END = b"\n"


def words_of(text: str | None) -> list[bytes]:
    """The words of a text with A-Z in lower case."""
    return (text or "").encode("utf-8", "replace").translate(LOWER).split()


def joined(documents: list[list[bytes]]) -> np.ndarray:
    """Texts as one run of bytes: words parted by a blank, an end after each text, ends before it as first context."""
    return np.frombuffer(b"".join(END * DEPTH + b" ".join(words) + END for words in documents), np.uint8)


def in_portions(batch: pd.DataFrame) -> Iterator[tuple[int, list[list[bytes]]]]:
    """The texts of a batch in portions of bounded size, each with the place of its first text."""
    start, portion, size = 0, [], 0
    for place, text in enumerate(batch["text"]):
        portion.append(words_of(text))
        size += len(text or "")
        if size >= AT_ONCE or place == len(batch) - 1:
            yield start, portion
            start, portion, size = place + 1, [], 0


def _runs(documents: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of some texts, where each text's runs start, and which runs end inside a text.

    A run is a number: the byte to predict, then the ones before it, nearest first.
    """
    text = joined(documents)
    # Eight bytes from each place on, read as one number, of which the first seven count.
    runs = np.ndarray(len(text) - DEPTH, "<i8", np.append(text, np.uint8(0)), strides=(1,)) & (1 << 8 * (DEPTH + 1)) - 1
    lengths = np.array([len(b" ".join(d)) + DEPTH + 1 for d in documents])
    starts = np.cumsum(lengths) - lengths
    # What follows the end of a text is the next text's first context, not text.
    inside = np.ones(len(text), dtype=bool)
    inside[(starts[:, None] + np.arange(DEPTH)).ravel()] = False
    return runs, starts, inside[DEPTH:]


def _starts(keys: np.ndarray) -> np.ndarray:
    """Where each group of equal neighbours starts."""
    return np.flatnonzero(np.concatenate([np.ones(min(1, len(keys)), dtype=bool), keys[1:] != keys[:-1]]))


def _added_up(counts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of runs from several portions as one."""
    every = np.sort(np.concatenate([runs for runs, _ in counts]))
    every = every[_starts(every)]
    total = np.zeros(len(every), dtype=np.int64)
    for runs, n in counts:
        total[np.searchsorted(every, runs)] += n
    return every, total


def _counts(docs: DataFrame) -> DataFrame:
    """Partial counts per task: ``run`` or ``word`` (NULL for ends), and ``n``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words: Counter[bytes] = Counter()
        counts: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for _, portion in in_portions(batch):
                for document in portion:
                    words.update(document)
                runs, _, inside = _runs(portion)
                counts.append(np.unique(runs[inside], return_counts=True))
                if sum(len(runs) for runs, _ in counts) > 2 * COUNTED_AT_ONCE:
                    counts = [_added_up(counts)]
                    if len(counts[0][0]) > COUNTED_AT_ONCE:
                        yield pd.DataFrame({"run": counts[0][0], "word": None, "n": counts[0][1]})
                        counts = []
            if len(words) > 1_000_000:
                yield pd.DataFrame({"run": None, "word": list(words), "n": list(words.values())})
                words.clear()
        if counts:
            runs, n = _added_up(counts)
            yield pd.DataFrame({"run": runs, "word": None, "n": n})
        yield pd.DataFrame({"run": None, "word": list(words), "n": list(words.values())})

    return docs.select("text").mapInPandas(count, "run long, word binary, n long")


def _decisions(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each of the eight decisions that lead to a byte: the runs' order, keys, counts and bits.

    A key is the decision's number among 255 and then the context, nearest byte first,
    so that in order of the keys the runs of each context stand together at every depth.
    """
    runs, n = rows["run"].to_numpy(), rows["n"].to_numpy()
    byte, context = runs >> 8 * DEPTH, runs & ((1 << 8 * DEPTH) - 1)
    for k in range(8):
        keys = (byte | 256) >> (8 - k) << 8 * DEPTH | context
        order = np.argsort(keys)
        yield order, keys[order], n[order], (byte[order] >> (7 - k)) & 1


def _shortened(keys: np.ndarray, depth: int) -> np.ndarray:
    """Keys of the contexts that are the last ``depth`` bytes."""
    return keys & -(1 << 8 * (DEPTH - depth))


def _weigh(keys, zeros, ones, longer, depths):
    """From longer contexts up: how much each trusts its own estimate against those of longer ones.

    ``longer`` holds what the next longer contexts make of the counts.  Returns the keys,
    zeros, ones and logarithms of the shortest contexts, and what :func:`_mix` needs of each depth.
    """
    levels = []
    for depth in depths:
        shorter = _shortened(keys, depth)
        starts = _starts(shorter)
        sizes = np.diff(np.append(starts, len(keys)))
        keys, zeros, ones = shorter[starts], np.add.reduceat(zeros, starts), np.add.reduceat(ones, starts)
        own = _estimate_counts(zeros, ones)
        if depth == DEPTH:
            longer, trust = own, np.ones(len(own))
        else:
            longer = np.logaddexp(own, np.add.reduceat(longer, starts)) - math.log(2)
            trust = np.exp(own - math.log(2) - longer)
        levels.append((sizes, trust, (ones + 0.5) / (zeros + ones + 1)))
    return keys, zeros, ones, longer, levels


def _mix(levels, mixed: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From shorter contexts down: the mixed probability of a one, and the weight left for longer contexts."""
    for sizes, trust, one in reversed(levels):
        mixed, left = np.repeat(mixed + left * trust * one, sizes), np.repeat(left * (1 - trust), sizes)
    return mixed, left


def run_logs(runs: DataFrame) -> DataFrame:
    """The logarithm (base 10) of the probability of each run's last byte after the ones before.

    ``runs`` has each ``run`` once with its count ``n``; a run with count 0 is only
    looked up.  Returns ``run``, ``n`` and ``log``.
    """
    groups = max(1, math.ceil(runs.count() / RUNS_AT_ONCE))
    near = F.shiftright("run", 8 * (DEPTH - NEAR)).bitwiseAND(F.lit((1 << 8 * NEAR) - 1))
    together = runs.select("run", "n", F.pmod(F.xxhash64(near), F.lit(groups)).alias("part")).groupBy("part")
    depths = range(DEPTH, NEAR - 1, -1)

    def weigh(rows: pd.DataFrame) -> pd.DataFrame:
        parts = []
        for _, keys, n, bit in _decisions(rows):
            parts.append(pd.DataFrame(dict(zip(("key", "zeros", "ones", "log"), _weigh(keys, n * (1 - bit), n * bit, None, depths)))))
        return pd.concat(parts)

    weighed = together.applyInPandas(weigh, "key long, zeros long, ones long, log double")
    short = weighed.groupBy(F.col("key").bitwiseAND(F.lit(-(1 << 8 * (DEPTH - NEAR + 1)))).alias("key"))
    top = short.agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones"), F.sum("log").alias("log")).toArrow().to_pandas()
    top = top.sort_values("key")
    top_keys = top["key"].to_numpy(dtype=np.int64)
    first, *_, levels = _weigh(top_keys, *(top[c].to_numpy() for c in ("zeros", "ones", "log")), range(NEAR - 1, -1, -1))
    shared = runs.sparkSession.sparkContext.broadcast((top_keys, *_mix(levels, np.zeros(len(first)), np.ones(len(first)))))

    def log(rows: pd.DataFrame) -> pd.DataFrame:
        short_keys, mixed, left = shared.value
        logs = np.zeros(len(rows))
        for order, keys, n, bit in _decisions(rows):
            nearest, *_, levels = _weigh(keys, n * (1 - bit), n * bit, None, depths)
            at = np.searchsorted(short_keys, _shortened(nearest, NEAR - 1))
            one = np.clip(_mix(levels, mixed[at], left[at])[0], 1e-12, 1 - 1e-12)
            logs[order] += np.log10(np.where(bit == 1, one, 1 - one))
        return pd.DataFrame({"run": rows["run"], "n": rows["n"], "log": logs})

    return together.applyInPandas(log, "run long, n long, log double")


def _slots(runs: np.ndarray, bits: int) -> np.ndarray:
    """A place in a table of ``2 ** bits`` rows for each run."""
    return ((runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - bits)).view(np.int64)


def _tables(runs: np.ndarray, logs: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Tables to look runs up in; of runs with one place the last has it, others go to the next table or are left out."""
    tables = []
    for bits in TABLE_BITS:
        held, values = np.full(1 << bits, -1, dtype=np.int64), np.zeros(1 << bits, dtype=np.float32)
        slots = _slots(runs, bits)
        held[slots] = runs
        placed = held[slots] == runs
        values[slots[placed]] = logs[placed]
        tables.append((bits, held, values))
        runs, logs = runs[~placed], logs[~placed]
    return tables


def _look_up(runs: np.ndarray, tables: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The logarithms of runs (0 where no table has them), and the places of those not found."""
    logs, missing = np.zeros(len(runs)), np.arange(len(runs))
    for bits, held, values in tables:
        slots = _slots(runs[missing], bits)
        found = held[slots] == runs[missing]
        logs[missing[found]] = values[slots[found]]
        missing = missing[~found]
    return logs, missing


def _bits(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zeros and ones seen at each of the 255 decisions that lead to a byte, from counts per byte."""
    sums = np.zeros((len(counts), 512))
    sums[:, 256:] = counts
    for node in range(255, 0, -1):
        sums[:, node] = sums[:, 2 * node] + sums[:, 2 * node + 1]
    return sums[:, 2::2], sums[:, 3::2]


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series from x + 8 on."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    y = x + 8
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(shift)


# Of small counts, which most contexts have, the logarithms are kept.
KEPT = 1 << 12
GAMMA_HALF, GAMMA_ONE = _log_gamma(np.arange(KEPT) + 0.5), _log_gamma(np.arange(KEPT) + 1.0)


def _estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1.0)


def _estimate_counts(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """:func:`_estimate` of whole numbers, mostly small ones."""
    large = np.flatnonzero(zeros + ones >= KEPT)
    zero, one, both = (np.minimum(n, KEPT - 1) for n in (zeros, ones, zeros + ones))
    logs = GAMMA_HALF[zero] + GAMMA_HALF[one] - math.log(math.pi) - GAMMA_ONE[both]
    logs[large] = _estimate(zeros[large], ones[large])
    return logs


def _block(counts: np.ndarray) -> np.ndarray:
    """The logarithm of the Krichevsky-Trofimov probability of all that was seen at each decision."""
    return _estimate(*_bits(counts))


def _next_one(counts: np.ndarray) -> np.ndarray:
    """The Krichevsky-Trofimov probability that the next decision is a one."""
    zeros, ones = _bits(counts)
    return ((ones + 0.5) / (zeros + ones + 1)).astype(np.float32)


def _byte_logs(one: np.ndarray) -> np.ndarray:
    """Logarithms (base 10) of the 256 byte probabilities from those of the decisions."""
    one = np.clip(one.astype(np.float64), 1e-12, 1 - 1e-12)
    logs = np.zeros((len(one), 512))
    for node in range(1, 256):
        logs[:, 2 * node] = logs[:, node] + np.log10(1 - one[:, node - 1])
        logs[:, 2 * node + 1] = logs[:, node] + np.log10(one[:, node - 1])
    return logs[:, 256:].astype(np.float32)


def _by_rows(function, rows: np.ndarray) -> np.ndarray:
    """``function`` applied to a thousand rows at a time, which bounds its working memory."""
    return np.concatenate([function(rows[i : i + 1000]) for i in range(0, len(rows), 1000)])


def build_tree(counts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """For each context and byte, the logarithm (base 10) of the byte's probability and the next context.

    Context 0 is the empty one, where reading starts.
    """
    keys = [(0, 0), *sorted(set(zip(counts["depth"], counts["context"])) - {(0, 0)})]
    place = {key: i for i, key in enumerate(keys)}
    seen = np.zeros((len(keys), 256))
    seen[[place[k] for k in zip(counts["depth"], counts["context"])], counts["byte"]] = counts["n"]
    depth = np.array([d for d, _ in keys])
    shorter = np.array([place[max(0, d - 1), c & ((1 << 8 * max(0, d - 1)) - 1)] for d, c in keys])
    rest = seen.copy()  # what no longer context in the tree holds
    np.subtract.at(rest, shorter[1:], seen[1:])
    rest = np.maximum(rest, 0)

    # From the longest contexts up: how much each trusts its own estimate against those of longer ones.
    trust = np.ones((len(keys), 255), dtype=np.float32)
    own, below = _by_rows(_block, seen), _by_rows(_block, rest)
    for d in range(DEPTH, -1, -1):
        at = np.flatnonzero(depth == d)
        weighted = own[at]
        if d < DEPTH:
            weighted = np.logaddexp(own[at], below[at]) - math.log(2)
            trust[at] = np.exp(own[at] - math.log(2) - weighted)
        if d:
            np.add.at(below, shorter[at], weighted)
    del own, below

    # From the empty context down: the mix of estimates, and the weight left for longer contexts.
    mixed, left = trust * _by_rows(_next_one, seen), 1 - trust
    following = np.zeros((len(keys), 256), dtype=np.int32)
    for d in range(DEPTH + 1):
        at = np.flatnonzero(depth == d)
        if d:
            mixed[at] = mixed[shorter[at]] + left[shorter[at]] * mixed[at]
            left[at] *= left[shorter[at]]
            following[at] = following[shorter[at]]
        for i in np.flatnonzero(depth == d + 1):
            before = place.get((d, keys[i][1] >> 8))
            if before is not None:
                following[before, keys[i][1] & 255] = i
    mixed += left * _by_rows(_next_one, rest)
    return _by_rows(_byte_logs, mixed), following


def score_texts(documents: list[list[bytes]], logs: np.ndarray, following: np.ndarray) -> np.ndarray:
    """The logarithm (base 10) of each text's probability.

    A context depends on the last few bytes only, so the texts are read in
    many lanes at once, each starting a few bytes early.
    """
    text = joined(documents)
    lanes = -(-len(text) // LANE)
    padded = np.full(lanes * LANE + DEPTH, END[0], dtype=np.uint8)
    padded[DEPTH : DEPTH + len(text)] = text
    scores = np.zeros((LANE, lanes), dtype=np.float32)
    at, start = np.zeros(lanes, dtype=np.int32), np.arange(lanes) * LANE
    for step in range(-DEPTH, LANE):
        byte = padded[start + step + DEPTH]
        if step >= 0:
            scores[step] = logs[at, byte]
        at = following[at, byte]
    lengths = np.array([len(b" ".join(d)) + DEPTH + 1 for d in documents])
    starts = np.cumsum(lengths) - lengths
    sums = np.concatenate([[0.0], np.cumsum(scores.T.ravel()[: len(text)], dtype=np.float64)])
    return sums[starts + lengths] - sums[starts + DEPTH]


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Scores every row of ``docs`` (``doc_id``, ``text``) with a context tree learned from ``training`` (``text``).

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (tokens that
    occur in training), ``train_tokens``, ``base_score`` (tokens drawn one by one
    by their smoothed share of the training tokens), ``score`` and
    ``bits_per_byte``, the code length.  Scores are logarithms to base 10.  A
    NULL text counts as empty; repeated rows are scored each.  Without training rows every bit is a coin toss and no token is known.
    """
    counts = staged(_counts(training), "context_tree")
    words = counts.where("word IS NOT NULL").groupBy("word").agg(F.sum("n").alias("c"))
    words = staged(words, "context_tree")
    texts = training.count()
    seen = words.agg(F.coalesce(F.sum("c"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("distinct")).first()
    train_tokens, distinct = seen["n"] + texts, seen["distinct"] + (texts > 0)
    top = words.orderBy(F.desc("c"), "word").limit(COMMON_WORDS).toArrow()
    common = dict(zip(top["word"].to_pylist(), top["c"].to_pylist()))
    runs = staged(counts.where("run IS NOT NULL").groupBy("run").agg(F.sum("n").alias("n")), "context_tree")
    rarest = F.percentile_approx("n", max(0.0, 1 - COMMON_RUNS / max(1, runs.count())))
    frequent = run_logs(runs).where(F.col("n") > (runs.agg(rarest).first()[0] or 0))
    frequent = frequent.select("run", F.col("log").cast("float"), F.col("n").cast("float")).toArrow()
    order = np.argsort(frequent["n"].to_numpy())
    frequent = (frequent["run"].to_numpy()[order], frequent["log"].to_numpy()[order])
    model = docs.sparkSession.sparkContext.broadcast((*frequent, common))
    divisor = train_tokens + 0.1 * (distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        *frequent, known = model.value
        tables = _tables(*frequent)
        row = TaskContext.get().partitionId() << 33
        shares = {word: math.log10((c + 0.1) / divisor) for word, c in known.items()}
        end = math.log10((texts + 0.1) / divisor)
        for batch in batches:
            for start, portion in in_portions(batch):
                looked_up = [list(map(shares.get, document)) for document in portion]
                found = [[s for s in of_words if s is not None] for of_words in looked_up]
                runs, starts, inside = _runs(portion)
                logs, missing = _look_up(runs, tables)
                logs[~inside] = 0
                missing = missing[inside[missing]]
                yield pd.DataFrame(
                    {
                        "row": np.arange(row, row + len(portion)),
                        "doc_id": batch["doc_id"].iloc[start : start + len(portion)].to_numpy(),
                        "n_tokens": [len(d) + 1 for d in portion],
                        "n_common": [len(f) + (texts > 0) for f in found],
                        "common_score": [math.fsum(f) + end for f in found],
                        "n_bytes": [len(b" ".join(d)) + 1 for d in portion],
                        "common_runs": np.add.reduceat(logs, starts),
                        "rare_runs": np.split(runs[missing], np.searchsorted(missing, starts[1:])),
                        "rare": [[w for w, s in zip(d, of_words) if s is None] for d, of_words in zip(portion, looked_up)],
                    }
                )
                row += len(portion)

    schema = (
        "row long, doc_id long, n_tokens long, n_common long, common_score double, n_bytes long, "
        "common_runs double, rare_runs array<long>, rare array<binary>"
    )
    scored = staged(docs.select("doc_id", "text").mapInPandas(score, schema), "context_tree")
    share = F.log10((F.coalesce("c", F.lit(0)) + 0.1) / divisor)
    rare = (
        scored.select("row", F.explode("rare").alias("word"))
        .join(words, "word", "left")
        .groupBy("row")
        .agg(F.sum(share).alias("rare_score"), F.count("c").alias("n_rare"))
    )
    rare_runs = scored.select("row", F.explode("rare_runs").alias("run"))
    every = runs.unionByName(rare_runs.select("run", F.lit(0).cast("long").alias("n")).distinct())
    logs = run_logs(staged(every.groupBy("run").agg(F.sum("n").alias("n")), "context_tree"))
    rest = rare_runs.join(logs, "run").groupBy("row").agg(F.sum("log").alias("rest"))
    likelihood = F.col("common_runs") + F.coalesce("rest", F.lit(0.0))
    return scored.join(rare, "row", "left").join(rest, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("n_common") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("common_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        likelihood.alias("score"),
        (-likelihood * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
    )
