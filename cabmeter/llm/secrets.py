"""Find credentials in text; values in a credential context are judged by how many guesses they would take."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmeter.llm.rows import MADE, column, stored

KINDS = ("assign", "access", "hex", "guess")
SPANS = "array<struct<kind: string, start: long, end: long, guesses: double>>"
SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("guesses", pa.float64())])
OPEN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())])

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile("AKIA[A-Z0-9]{16,}")
HEX = re.compile("[0-9a-f]{24,}")
NAMES = r"""(?:passphrase|passcode|password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|private[ _-]?key|""" \
        r"""credentials?|bearer|authorization)\b["']?"""
GAP = r"""(?:\s*(?::=|=>|[:=])\s*|\s+is\s+|\s+)["'`]?"""
VALUE = r"""([^\s"'`<>,;]{6,})"""
#: A word that announces a credential, at most a few characters between, and the value.
CONTEXT = re.compile(NAMES + GAP + VALUE, re.IGNORECASE | re.ASCII)
#: The same with the name of a scheme before the value, as in "Authorization: Basic ...".
SCHEME = re.compile(r"""authorization["']?""" + GAP + r"[a-z][a-z0-9_-]*\s+" + VALUE, re.IGNORECASE | re.ASCII)
NAME_SIZE = 16  # no announcing word is longer, with the sign after it
CONTEXT_STEMS = ("pass", "pwd", "secret", "token", "key", "credential", "bearer", "authorization")
ASSIGN_STEMS = ("passw", "secret", "token", "api")

#: Words that people build passwords from, commonest first.
PASSWORD_WORDS = """password love admin welcome monkey dragon master login princess sunshine shadow football baseball
superman batman michael jordan summer winter spring autumn secret freedom whatever trust hello test guest root user
default changeme example sample dummy required optional string value token key your none null true false reset
access private public server computer internet flower cookie cheese pepper ginger tiger eagle falcon hunter ranger
soccer hockey killer star moon angel baby charlie thomas robert daniel george london paris berlin
bearer basic digest negotiate authorization credential credentials passphrase passcode passwd""".split()
COMMON = {word: math.log10(rank + 1) for rank, word in enumerate(PASSWORD_WORDS, 1)}
LONGEST_WORD = 32
WORD = re.compile(r"[^\W\d_]{3,}")
ROW = "__row"
MEMO_WORDS = 400_000
WALKS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv")
LEET = str.maketrans("013457@$", "oleastas")
DATE = re.compile(r"(?:19|20)\d\d([-/._]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01])"
                  r"|(?:0[1-9]|[12]\d|3[01])([-/._]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d|(?:19|20)\d\d")
PERIOD = 8  # the longest unit of a repeat
JOIN = 1.0  # log10 guesses for finding out that one more part follows


def guess_cost(value: str, words: Mapping[str, float] = COMMON, enough: float = math.inf) -> float:
    """Log10 of the guesses that the cheapest way of building ``value`` takes.

    Dynamic programming over the whole value: from each position on, a word, date,
    repeat or keyboard walk follows, or one more character tried by brute force.
    ``words`` has the log10 guesses of known words.  Stops with a lower bound once
    every way takes ``enough`` guesses.
    """
    letters = (10 if value.isdigit() else 16 if re.fullmatch("[0-9a-f]+", value) else 36 if value.isalnum()
               and value.lower() == value else 62 if value.isalnum() else 90)
    each, size = math.log10(letters), len(value)
    low = value.lower()
    plain = low.translate(LEET)
    if len(low) != size:  # a few letters change their length in lower case
        low = plain = value
    least, alike, units = {0: 0.0}, [0] * (PERIOD + 1), {}
    for i in range(size):
        if i % 16 == 0 and i and min(least.values()) >= enough:
            return min(least.values())
        here = least.pop(i)

        def reach(end: int, cost: float) -> None:
            cost += here + (JOIN if i else 0)
            if cost < least.get(end, math.inf):
                least[end] = cost

        least[i + 1] = min(least.get(i + 1, math.inf), here + each)
        for j in range(i + 3, min(size, i + LONGEST_WORD) + 1):
            known = min(words.get(low[i:j], math.inf), words.get(plain[i:j], math.inf) + 0.5)
            if known < math.inf:
                reach(j, known + 0.5 * (value[i:j] != low[i:j]))
        for row in WALKS:
            for line in (row, row[::-1]):
                at = line.find(low[i])
                if at >= 0:
                    n = 1
                    while i + n < size and at + n < len(line) and low[i + n] == line[at + n]:
                        n += 1
                    if n > 2:
                        reach(i + n, math.log10(len(WALKS) * 2 * len(line) * n))
        date = DATE.match(value, i)
        if date:
            reach(date.end(), 2.1 if date.end() - i == 4 else 4.6)
        for period in range(1, min(PERIOD, size - i - 1) + 1):
            same = alike[period] - 1  # characters from here on that equal the one a period later
            if same < 0:
                same = 0
                while i + same + period < size and value[i + same] == value[i + same + period]:
                    same += 1
            alike[period] = same
            times = same // period + 1
            if times > 1 and times * period > 2:
                unit = value[i:i + period]
                if unit not in units:
                    units[unit] = guess_cost(unit, words)
                reach(i + times * period, units[unit] + math.log10(times))
    return least.get(size, 0.0)


def announced(text: str) -> Iterator[tuple[int, int]]:
    """Spans of the values in a credential context.

    A value can end in the word that announces the next one ("the secret password
    is ..."), so the search goes on inside it.
    """
    at = judged = 0
    while match := CONTEXT.search(text, at):
        start, end = match.span(1)
        if end > judged:
            yield start, end
            judged = end
        at = max(start, end - NAME_SIZE)
    for match in SCHEME.finditer(text):
        yield match.span(1)


def scan(text: str, least_guesses: float) -> tuple[list[tuple], list[tuple[int, int, str]]]:
    """Secrets of a text (kind, start, end, log10 guesses), and the values (start, end, value) that are open.

    Open is a value in a credential context that would take ``least_guesses`` if
    it holds no ordinary words.
    """
    low, found, values = text.lower(), [], {}
    if any(stem in low for stem in ASSIGN_STEMS):
        found += [("assign", *m.span(), guess_cost(m[2], enough=20.0)) for m in ASSIGN.finditer(text) if len(m[2]) > 5]
    if "AKIA" in text:
        found += [("access", *m.span(), None) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), None) for m in HEX.finditer(text)]
    if any(stem in low for stem in CONTEXT_STEMS):
        for start, end in announced(text):
            if not any(a < end and start < b for _, a, b, _ in found):
                if guess_cost(text[start:end], enough=least_guesses) >= least_guesses:
                    values[start, end] = text[start:end]
    found.sort(key=lambda span: (span[1], KINDS.index(span[0])))
    return found, [(*span, value) for span, value in values.items()]


def scan_column(text: Column, least_guesses: float) -> Column:
    @F.arrow_udf(f"struct<secrets: {SPANS}, values: array<struct<start: long, end: long, value: string>>>")
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found, values = zip(*[scan(t.as_py() or "", least_guesses) for t in batch]) if len(batch) else ((), ())
            yield pa.StructArray.from_arrays(
                [pa.array([[dict(zip(("kind", "start", "end", "guesses"), s)) for s in spans] for spans in found], pa.list_(SPAN)),
                 pa.array([[dict(zip(("start", "end", "value"), v)) for v in spans] for spans in values], pa.list_(OPEN))],
                ["secrets", "values"])

    # Filters on the result must not run the scan again.
    return scanned.asNondeterministic()(text)


def words_inside(value: str) -> set[str]:
    """All runs of 3 to 32 letters within a value, also as read with digits and signs for letters."""
    found = set()
    for text in {value.lower(), value.lower().translate(LEET)}:
        for run in WORD.findall(text):
            found.update(run[i:j] for i in range(len(run) - 2) for j in range(i + 3, min(len(run), i + LONGEST_WORD) + 1))
    return found


def word_documents(docs: DataFrame, text: str) -> DataFrame:
    """In how many documents each word stands (word, n), other than as a value in a credential context."""
    schema = pa.schema([("word", pa.string()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], schema=schema)

        for batch in batches:
            for value in batch["text"]:
                whole = value.as_py() or ""
                low = whole.lower()
                words = {word for word in WORD.findall(low) if len(word) <= LONGEST_WORD}
                if any(stem in low for stem in CONTEXT_STEMS):
                    values = " ".join(whole[start:end] for start, end in announced(whole)).lower()
                    words = {word for word in words if word not in values}
                seen.update(words)
                if len(seen) > MEMO_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    return docs.select(column(text).alias("text")).mapInArrow(count, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n"))


def judged_values(values: DataFrame, docs: DataFrame, text: str, least_guesses: float, ordinary: float) -> DataFrame:
    """The open values (value) that take ``least_guesses``, with their log10 guesses.

    A word is ordinary if the documents that use it elsewhere are at least
    ``ordinary`` times those that have it in an open value.  It takes as many
    guesses as there are documents for each that uses it.
    """

    @F.arrow_udf("array<string>")
    def inside(batch: pa.Array) -> pa.Array:
        return pa.array([sorted(words_inside(value.as_py())) for value in batch], pa.list_(pa.string()))

    @F.arrow_udf("double")
    def judged(batch: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([guess_cost(value.as_py(), COMMON | {w["word"]: w["guesses"] for w in words.as_py() or ()
                                                             if w["guesses"] < COMMON.get(w["word"], math.inf)}, 20.0)
                         for value, words in zip(batch, known)], pa.float64())

    distinct = stored(values.groupBy("value").agg(F.count("*").alias("times")), "values")
    parts = distinct.select("value", "times", F.explode(inside("value")).alias("word"))
    wanted = parts.groupBy("word").agg(F.sum("times").alias("times"))
    total = docs.count()
    words = stored(word_documents(docs, text).join(wanted, "word").where(F.col("n") >= ordinary * F.col("times")).select(
        "word", F.log10(F.lit(total + 1) / F.col("n")).alias("guesses")), "words")
    known = parts.join(words, "word").groupBy("value").agg(F.collect_list(F.struct("word", "guesses")).alias("known"))
    return distinct.join(known, "value", "left").select("value", judged("value", "known").alias("guesses")).where(
        F.col("guesses") >= least_guesses)


def find_secrets(docs: DataFrame, text: str = "text", least_guesses: float = 8.0, ordinary: float = 0.25) -> DataFrame:
    """Add ``secrets`` to ``docs``: kind, start, end (code points) and log10 guesses of each credential.

    Kinds: ``assign`` (a password, secret, token or API key with its value),
    ``access`` (an access key id), ``hex`` (24 or more hex digits) and ``guess``:
    another value in a credential context that takes at least
    10**``least_guesses`` guesses.  Ordinary words after "password" take few:
    ``docs`` use them elsewhere too (see ``judged_values``), while a leaked
    password stays one in however many documents it stands.  Guesses over 10**20
    are not told apart.  NULL and empty texts have no secrets.  Repeated rows stay; a
    column called ``secrets`` gives way.

    Each different value is judged once.  Only documents with such values are
    stored and joined with the judgement, which happens when this is called.
    """
    names = [c for c in docs.columns if c != "secrets"]
    rows = docs.select(*[column(c) for c in names], scan_column(column(text), least_guesses).alias(MADE))
    found, open_values = F.col(MADE)["secrets"], F.col(MADE)["values"]
    unclear = stored(rows.where(F.size(open_values) > 0).withColumn(ROW, F.monotonically_increasing_id()), "contexts")
    values = unclear.select(ROW, F.explode(open_values).alias("v")).select(ROW, "v.start", "v.end", "v.value")
    leaks = stored(judged_values(values, docs, text, least_guesses, ordinary), "leaks")
    spans = values.join(leaks, "value").groupBy(ROW).agg(
        F.collect_list(F.struct(F.lit("guess").alias("kind"), "start", "end", "guesses")).alias(MADE + "_more"))
    every = F.concat(found, F.coalesce(F.col(MADE + "_more"), F.array().cast(SPANS)))
    by_start = F.array_sort(every, lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
    return rows.where(F.size(open_values) == 0).select(*[column(c) for c in names], found.alias("secrets")).unionByName(
        unclear.join(spans, ROW, "left").select(*[column(c) for c in names], by_start.alias("secrets")))


def mask_secrets(docs: DataFrame, text: str = "text", secrets: str = "secrets", mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every span found; overlapping spans become one mask."""
    spans, whole = column(secrets), column(text)
    state = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        between = F.when(span["start"] >= done["at"], F.concat(
            done["text"], whole.substr((done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")), F.lit(mask)))
        return F.struct(F.coalesce(between, done["text"]).alias("text"), F.greatest(done["at"], span["end"]).alias("at"))

    masked = F.aggregate(spans, state, step,
                         lambda done: F.concat(done["text"], whole.substr((done["at"] + 1).cast("int"), F.length(whole))))
    return docs.withColumn(text, F.when(F.size(spans) > 0, masked).otherwise(whole))
