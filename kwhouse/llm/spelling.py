"""Words that are spelled almost like a more frequent one.

Of two words that differ by one character, either the first or the second half of one stands unchanged at
the same end of the other. So words are dealt to tasks by their halves. Each task builds an FM-index of its
words, which are in sorted order with a delimiter between them: the words that end in a given text are an
interval of suffix ranks. Each word looks up its second half, then extends it to the left over the first half,
allowing one error. For an unchanged first half the task's words and questions are reversed, so that the index
is read from the other end.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import materialized, read_table

LETTERS = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH, LEAST_COUNT, TIMES_MORE = 5, 3, 2
TYPO_RATE = 97  # one run of letters in so many loses a letter
SHARD = 100_000  # words of one index
QUESTIONS = 20_000  # asked at once


class FmIndex:
    """The suffixes of sorted, distinct words in order of rank; delimiters count as the smallest character."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        text = np.searchsorted(alphabet, _characters("\0".join(words) + "\0"))
        self.size, self.words = len(text), len(words)
        ends = text == 0
        # delimiters rank as the words after them, the first word following the last delimiter
        rank = np.where(ends, np.cumsum(ends) % self.words, text + self.words)
        width, ranks = 1, self.words + len(alphabet)
        while ranks != self.size or width == 1:
            pair = rank * (max(ranks, self.size) + 1) + np.roll(rank, -width)
            order = np.argsort(pair, kind="stable")
            new = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) > 0)
            rank = np.empty(self.size, np.int64)
            rank[order] = new
            ranks, width = int(new[-1]) + 1, width * 2
        self.before = text[order - 1]  # the character to the left of each suffix
        self.steps = np.sort(self.before * self.size + np.arange(self.size))

    def extend(self, character: np.ndarray, bound: np.ndarray) -> np.ndarray:
        """A bound of suffix ranks after the suffixes have been extended to the left by a character."""
        return np.searchsorted(self.steps, character * self.size + bound)


def _characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def one_error(words: list[str], asked: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (number in ``asked``, number in ``words``) that differ by one character left of a common ending.

    ``words`` are sorted and distinct; the last ``exact`` characters of each question have to stand unchanged.
    """
    flat = _characters("".join(asked))
    alphabet = np.unique(np.concatenate([[0], flat, _characters("".join(words))]))
    index = FmIndex(words, alphabet)
    flat = np.concatenate([np.searchsorted(alphabet, flat), [0]])
    lengths = np.array([len(w) for w in asked])
    starts = np.cumsum(lengths) - lengths
    found: list[np.ndarray] = []

    def advance(state: np.ndarray, character: np.ndarray) -> np.ndarray:
        """States (question, next position, low, high) extended by a character; impossible ones go."""
        low, high = index.extend(character, state[2]), index.extend(character, state[3])
        kept = low < high
        return np.stack([state[0][kept], state[1][kept] - 1, low[kept], high[kept]])

    def finish(state: np.ndarray) -> None:
        """Match what is left without an error, up to the delimiter at the word's start."""
        while state.shape[1]:
            done = state[1] < 0
            whole = advance(state[:, done], np.zeros(done.sum(), np.int64))
            found.append(whole[[0, 2]])
            state = state[:, ~done]
            state = advance(state, flat[starts[state[0]] + state[1]])

    for first in range(0, len(asked), QUESTIONS):
        ask = np.arange(first, min(first + QUESTIONS, len(asked)))
        state = np.stack([ask, lengths[ask] - 1, np.zeros_like(ask), np.full_like(ask, index.words)])
        while state.shape[1]:
            opened = state[1] < lengths[state[0]] - exact[state[0]]  # from here on there may be an error
            free = state[:, opened]
            position = free[1]
            own = np.where(position >= 0, flat[starts[free[0]] + position], -1)
            left = np.where(position >= 1, flat[starts[free[0]] + position - 1], -1)
            # left out; of equal characters in a row, the first
            finish((free - [[0], [1], [0], [0]])[:, (position >= 0) & (own != left)])
            other, character = _continuations(index, free, len(alphabet))
            other, character = other[character > 0], character[character > 0]
            differs = character != own[other]
            longer = advance(free[:, other[differs]], character[differs])
            finish(longer[:, longer[1] >= -1])  # replaced
            finish(longer + [[0], [1], [0], [0]])  # put in; of equal characters in a row, the first
            state = state[:, state[1] >= 0]
            state = advance(state, flat[starts[state[0]] + state[1]])
    pairs = np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1)
    return pairs[0], pairs[1]


def _continuations(index: FmIndex, state: np.ndarray, letters: int) -> tuple[np.ndarray, np.ndarray]:
    """The different characters that stand left of each state's suffixes, as (number of the state, character)."""
    widths = state[3] - state[2]
    wide = np.flatnonzero(widths > letters)
    narrow = np.flatnonzero(widths <= letters)
    some = widths[narrow]
    rows = np.repeat(state[2][narrow] - np.cumsum(some) + some, some) + np.arange(some.sum())
    seen = np.unique(np.repeat(narrow, some) * letters + index.before[rows])
    every = np.repeat(wide, letters)
    return np.concatenate([seen // letters, every]), np.concatenate([seen % letters, np.tile(np.arange(letters), len(wide))])


def _answer(table: pa.Table) -> pa.Table:
    """For each word asked about in a group: how many words of the group are near, and the most frequent of them."""
    from_start = table["from_start"][0].as_py()
    turn = slice(None, None, -1 if from_start else 1)
    rows = table.select(["word", "n", "exact", "blocks", "block", "own"]).to_pylist()
    known = {r["word"][turn]: r for r in rows if r["exact"] is None}
    asked = [r for r in rows if r["exact"] is not None]
    words = sorted(known)
    questions = [r["word"][turn] for r in asked]
    ask, near = one_error(words, questions, np.array([r["exact"] for r in asked], np.int64)) if words and asked else ([], [])
    best: dict[int, tuple[int, str]] = {}
    counts = [0] * len(asked)
    for i, j in zip(np.asarray(ask).tolist(), np.asarray(near).tolist()):
        row, question, word = asked[i], questions[i], words[j]
        if known[word]["own"] % row["blocks"] != row["block"]:
            continue  # answered in another block
        if from_start and len(word) != len(question) and word.startswith(question[: len(question) - row["exact"]]):
            continue  # the second half stands unchanged as well, and finds the pair
        counts[i] += 1
        choice = (-known[word]["n"], word[turn])
        if i not in best or choice < best[i]:
            best[i] = choice
    return pa.table({
        "word": pa.array([r["word"] for r in asked], pa.string()),
        "n": pa.array([r["n"] for r in asked], pa.int64()),
        "n_near": pa.array(counts, pa.int64()),
        "near_n": pa.array([-best[i][0] if i in best else None for i in range(len(asked))], pa.int64()),
        "near": pa.array([best[i][1] if i in best else None for i in range(len(asked))], pa.string()),
    })


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, n_near, near_n, near`` for distinct ``words(word, n)``: its near words and the most frequent one.

    Two words are near if they differ by exactly one inserted, deleted or replaced character. Ties go to the
    smallest word in code-point order. Words need two characters at least. A half that very many words
    share is dealt out over several tasks.
    """
    length = F.length("word")

    def halves(of: list[Column], from_start: bool) -> Column:
        cut = [F.floor(n / 2) if from_start else n - F.floor(n / 2) for n in of]
        take = F.left if from_start else F.right
        return F.array_distinct(F.array(*[take("word", c.cast("int")) for c in cut]))

    known, asked = [], []
    for from_start in (True, False):
        side = words.select("word", "n", F.lit(from_start).alias("from_start"))
        known.append(side.withColumn("half", F.explode(halves([length - 1, length, length + 1], from_start))))
        asked.append(side.withColumn("half", F.explode(halves([length], from_start))))
    known, asked = known[0].unionByName(known[1]), asked[0].unionByName(asked[1])

    shards = words.count() * 2 // SHARD + 1
    half = ["from_start", "half"]
    # at most one row for SHARD words
    frequent = materialized(known.groupBy(*half).count().where(F.col("count") > SHARD)).select(
        *half, F.ceil(F.col("count") / SHARD).alias("split")
    )
    blocks = F.coalesce("split", F.lit(1)).cast("long")
    own = F.xxhash64("word").bitwiseAND(F.lit((1 << 62) - 1))
    known = known.join(F.broadcast(frequent), half, "left").select(
        *half, "word", "n", F.lit(None).cast("long").alias("exact"), blocks.alias("blocks"), (own % blocks).alias("block"), own.alias("own")
    )
    asked = asked.join(F.broadcast(frequent), half, "left").select(
        *half, "word", "n", F.length("half").cast("long").alias("exact"), blocks.alias("blocks"),
        F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("block"), own.alias("own"),
    )
    shard = F.pmod(F.xxhash64("half", "block"), F.lit(shards))
    rows = known.unionByName(asked).withColumn("shard", shard).drop("half")
    answers = rows.groupBy("from_start", "shard").applyInArrow(_answer, "word string, n long, n_near long, near_n long, near string")
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near")))
    return answers.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n", "n_near", (-F.col("best.less")).alias("near_n"), "best.near"
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """Adds ``root``: the word at the end of the chain of forms that starts at each word.

    Each round doubles the length of the chains that are followed. A form is at least twice as frequent as
    its word, so chains are short.
    """
    roots = materialized(forms.select("word", F.coalesce("form", "word").alias("root")))
    while True:
        moves = roots.where(F.col("word") != F.col("root"))
        further = moves.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if moves.join(further, "root", "left_semi").isEmpty():
            break
        roots = materialized(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return forms.join(roots, "word")


def spelling_variants(words: DataFrame, times_more: int = TIMES_MORE) -> DataFrame:
    """For each of ``words(word, n)`` its usual ``form``: the most frequent near word, if that is frequent enough."""
    near = near_words(words)
    usual = F.col("near_n") >= times_more * F.col("n")
    forms = near.select(
        "word", F.when(usual, F.col("near")).alias("form"), "n", "n_near", F.when(usual, F.col("near_n")).alias("form_n")
    )
    return with_roots(materialized(forms))


def count_words(runs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word, n`` of the words in column ``word`` that are long and frequent enough."""
    counts = runs.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` for each run of letters in the whole texts, A-Z lower-cased; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(f"({LETTERS})"))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def with_typos(runs: DataFrame) -> DataFrame:
    """Takes one letter out of about one in ``TYPO_RATE`` runs, the same one whenever the document is read.

    So that a corpus without misspellings can show what is found. A null ``doc_id`` counts as empty.
    """
    name = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), "word")
    drawn = F.crc32(name.cast("binary"))
    at = (drawn % F.length("word")).cast("int")
    shorter = F.concat(F.left("word", at), F.substr("word", at + 2))
    return runs.withColumn("word", F.when(drawn % TYPO_RATE == 0, shorter).otherwise(F.col("word")))


def corpus_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among all words of the documents, after letters have been taken out of some."""
    docs = read_table(spark, folder, "documents", "doc_id text")
    words = materialized(count_words(with_typos(letter_runs(docs))))
    return spelling_variants(words).select("word", "form", "root", "n", "n_near", "form_n")
