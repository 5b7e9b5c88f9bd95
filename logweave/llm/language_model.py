"""Document probabilities from word counts, with spellings weighted by a subword lattice.

Words seen in training are scored by their counts.  What a word's count leaves open goes
to its spelling: the total probability of all ways to build it from the pieces of an
existing vocabulary, whose scores are first fitted to the training words.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from ahocorasick import Automaton
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.pieces import SPACE, log_probabilities, read_pieces
from logweave.llm.tables import stored

# The end of a text is counted as a word that no text can hold.
END = " "
# Words with at least this share of all tokens are scored while reading; there are at most 20,000.
FREQUENT = 1 / 20_000


def piece_finder(logs: dict[str, float]) -> Automaton:
    """Automaton that finds all pieces in a text in one pass, with their log probabilities."""
    finder = Automaton()
    for piece, weight in logs.items():
        finder.add_word(piece, (len(piece), piece, weight))
    finder.make_automaton()
    return finder


def _lattice(text: str, finder: Automaton, byte: float) -> tuple[list[list[tuple[int, str, float]]], list[float]]:
    """Edges ``start, piece, weight`` into each position, and the log probability of reaching it."""
    edges: list[list[tuple[int, str, float]]] = [[] for _ in range(len(text) + 1)]
    for last, (size, piece, weight) in finder.iter(text):
        edges[last + 1].append((last + 1 - size, piece, weight))
    forward = [0.0]
    for end in range(1, len(text) + 1):
        into = edges[end]
        # Longer pieces come first, so a single letter that is a piece comes last.
        if not into or into[-1][0] != end - 1:
            into.append((end - 1, "", byte * len(text[end - 1].encode())))
        forward.append(_log_sum([forward[start] + weight for start, _, weight in into]))
    return edges, forward


def _log_sum(values: list[float]) -> float:
    if len(values) == 1:
        return values[0]
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


def spelling_log10(word: str, finder: Automaton, byte: float) -> float:
    """Log10 of the probability of ``word`` over all its segmentations, by forward recursion."""
    return _lattice(SPACE + word, finder, byte)[1][-1] / math.log(10)


def add_expected_pieces(totals: dict[str, float], word: str, finder: Automaton, byte: float) -> None:
    """Add to ``totals`` how often each piece is expected in ``word``, over all its segmentations."""
    edges, forward = _lattice(SPACE + word, finder, byte)
    share = [0.0] * len(forward)
    share[-1] = 1.0
    for end in range(len(forward) - 1, 0, -1):
        if share[end]:
            for start, piece, weight in edges[end]:
                part = share[end] * math.exp(forward[start] + weight - forward[end])
                share[start] += part
                if piece:
                    totals[piece] += part


def fit_weights(words: DataFrame, logs: dict[str, float], byte: float, rounds: int = 2, prior: float = 1000.0) -> dict[str, float]:
    """The pieces' log probabilities fitted to the distinct ``words``.

    The given probabilities count like ``prior`` pieces seen before.  Each round sums the
    expected pieces of all words; one number per piece of the vocabulary is collected.
    """
    for _ in range(rounds):

        def expect(batches: Iterator[pa.RecordBatch], now: dict[str, float] = logs) -> Iterator[pa.RecordBatch]:
            totals: dict[str, float] = defaultdict(float)
            finder = piece_finder(now)
            for batch in batches:
                for word in batch.column(0).to_pylist():
                    add_expected_pieces(totals, word, finder, byte)
            yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array(list(totals.values()), pa.float64())], ["piece", "n"])

        found = dict(map(tuple, words.select("word").mapInArrow(expect, "piece string, n double").groupBy("piece").agg(F.sum("n")).collect()))
        total = math.log(sum(found.values()) + prior)
        logs = {p: math.log(found.get(p, 0.0) + prior * math.exp(v)) - total for p, v in logs.items()}
    return logs


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return (text or "").encode("utf-8").lower().split()


def _strings(words: list[bytes]) -> pa.Array:
    return pa.array(words, pa.binary()).cast(pa.string())


def word_table(docs: DataFrame, training: Column, model_file: str | None = None, text_col: str = "text") -> DataFrame:
    """``word, count, spelling`` of all words: how often training texts hold it, and its spelling's log10 probability."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                counts, others = Counter(), set()
                for text, learn in zip(*(c.slice(at, 1000).to_pylist() for c in batch.columns), strict=True):
                    words = words_of(text)
                    if learn:
                        counts.update(words)
                        counts[END.encode()] += 1
                    else:
                        others.update(words, (END.encode(),))
                words = [*counts, *(others - counts.keys())]
                yield pa.RecordBatch.from_arrays([_strings(words), pa.array([counts[w] for w in words], pa.int64())], ["word", "count"])

    counted = docs.select(text_col, F.coalesce(training, F.lit(False)).alias("learn")).mapInArrow(count, "word string, count long")
    counted = stored(counted.groupBy("word").agg(F.sum("count").alias("count")), "word-counts")
    given, byte = log_probabilities(read_pieces(model_file))
    logs = fit_weights(counted.filter((F.col("count") > 0) & (F.col("word") != END)), given, byte)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = piece_finder(logs)
        for batch in batches:
            spelled = [byte / math.log(10) if w == END else spelling_log10(w, finder, byte) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spelled, pa.float64())], ["word", "count", "spelling"])

    return stored(counted.mapInArrow(spell, "word string, count long, spelling double"), "words")


def document_probabilities(
    docs: DataFrame, training: Column, model_file: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Log10 probability of every document under a model of the rows where ``training`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``, one row per
    input row.  Tokens are words and one end per text.  ``base_score`` adds 0.1 to every
    word's count, with one place for all unseen words; ``score`` gives each word
    ``(count + V * spelling) / (N + V)``, for N training tokens of V kinds.

    A null or empty text is its end alone.  Repeated rows each get their row, null ids
    stay null, and an empty table gives no rows.  Where no row is for training, spellings
    alone decide.  Other columns are ignored.
    """
    words = word_table(docs, training, model_file, text_col)
    n, v = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count_if(F.col("count") > 0)).first()
    open_mass = max(v, 1)
    count = F.col("count")
    by_count = F.log10((count + open_mass * F.pow(F.lit(10.0), "spelling")) / (n + open_mass))
    scored = words.select(
        "word",
        (count > 0).cast("long").alias("known"),
        F.log10((count + 0.1) / (n + 0.1 * (v + 1))).alias("base"),
        # A spelling alone can be too improbable for anything but its logarithm.
        F.when(count > 0, by_count).otherwise(F.col("spelling") + math.log10(open_mass / (n + open_mass))).alias("model"),
        (count >= max(1, n * FREQUENT)).alias("frequent"),
    )
    frequent = {r["word"].encode(): (r["known"], r["base"], r["model"]) for r in scored.filter("frequent").collect()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = pa.list_(pa.struct([("word", pa.string()), ("n", pa.int64())]))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                some = batch.slice(at, 1000)
                sums, rare, times, sizes = [], [], [], [0]
                for text in some.column(2):
                    tokens = Counter(words_of(text.as_py()))
                    tokens[END.encode()] = 1
                    known = base = model = 0
                    for word, k in tokens.items():
                        if word in frequent:
                            a, b, c = frequent[word]
                            known, base, model = known + k * a, base + k * b, model + k * c
                        else:
                            rare.append(word)
                            times.append(k)
                    sizes.append(len(rare))
                    sums.append((tokens.total(), known, float(base), float(model)))
                values = pa.StructArray.from_arrays([_strings(rare), pa.array(times, pa.int64())], ["word", "n"])
                columns = [pa.array(c, t) for c, t in zip(zip(*sums, strict=True), (pa.int64(), pa.int64(), pa.float64(), pa.float64()), strict=True)]
                lists = pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values).cast(rest)
                yield pa.RecordBatch.from_arrays([some.column(0), some.column(1), *columns, lists], ["doc_id", "key", "n_tokens", "known", "base", "model", "rare"])

    # Rows with one id and text get equal sums, which are shared out again at the end.
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, key long, n_tokens long, known long, base double, model double, rare array<struct<word:string,n:long>>"
    parts = stored(rows.mapInArrow(read, schema), "document-words")
    looked_up = (
        parts.select("doc_id", "key", F.inline("rare"))
        .join(scored.filter("not frequent"), "word")
        .select("doc_id", "key", F.lit(0).alias("rows"), F.lit(0).alias("n_tokens"), *((F.col("n") * F.col(c)).alias(c) for c in ("known", "base", "model")))
    )
    whole = parts.select("doc_id", "key", F.lit(1).alias("rows"), "n_tokens", "known", "base", "model").unionByName(looked_up)
    summed = whole.groupBy("doc_id", "key").agg(*(F.sum(c).alias(c) for c in ("rows", "n_tokens", "known", "base", "model")))
    each = summed.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    return each.select(
        "doc_id",
        (F.col("n_tokens") / F.col("rows")).cast("long").alias("n_tokens"),
        (F.col("known") / F.col("rows")).cast("long").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") / F.col("rows")).alias("base_score"),
        (F.col("model") / F.col("rows")).alias("score"),
    )
