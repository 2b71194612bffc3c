"""Secrets in texts: fixed patterns, and character Markov models for the rest.

Three patterns find assigned credentials, cloud access keys and long hexadecimal runs.
Every other long run of letters and digits is judged by two models of character pairs, one
of random strings and one of ordinary identifiers: it is reported when its log-likelihood
ratio passes a threshold. Where ordinary words outweigh a random string in one run, as in a
long address, the parts between separators are judged, and neighbours that pass together
are reported. Both models are trained from labelled samples and come down to
one small table of scores per character pair.

Scanning is built-in Spark expressions over one row at a time: nothing is shuffled and no
Python runs. Positions come from splitting a text at its matches and adding up lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"

FIRST, CODES = 43, 80  # '+' to 'z': the characters of a candidate
SAMPLE_DOCUMENTS = 250
MOST = 4.0  # one pair never decides alone
THRESHOLD = 12.0  # natural logarithm of the likelihood ratio
SPANS = "array<struct<start:int,rank:int,end:int,text:string>>"


def _pairs(text: Column) -> Column:
    """Each pair of neighbouring characters."""
    places = F.when(F.char_length(text) > 1, F.sequence(F.lit(1), F.char_length(text) - 1))
    return F.transform(places, lambda at: F.substring(text, at, F.lit(2)))


def labelled_samples(docs: DataFrame, text_column: str = "text", rows: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """(text, secret): strings known to be random and identifiers known to be ordinary.

    Digests of ``rows`` texts, written in base 64 and in capitals, are random strings; the
    words of the same texts, joined the way code and addresses join them, are identifiers.
    """
    texts = docs.select(F.col(text_column).alias("t")).where(F.length("t") > 0)
    texts = texts.orderBy(F.xxhash64("t"), "t").limit(rows)  # the same ones however the rows are stored
    digests = [F.unhex(F.sha2(F.concat(F.lit(str(k)), "t").cast("binary"), 512)) for k in range(8)]
    apart = r"[^A-Za-z0-9]+"
    samples = [(write(digest), True) for digest in digests for write in (F.base64, F.hex)]
    samples += [(F.regexp_replace("t", apart, joint), False) for joint in ("_", "-", "/")]
    samples.append((F.regexp_replace(F.initcap("t"), apart, ""), False))
    rows_of = F.array(*(F.struct(text.alias("text"), F.lit(secret).alias("secret")) for text, secret in samples))
    return texts.select(F.explode(rows_of).alias("s")).select("s.text", "s.secret")


def train(samples: DataFrame) -> list[float]:
    """The log-likelihood ratio of each character pair, from (text, secret) samples.

    Positive scores speak for a random string. Counts are smoothed by a half, so a pair
    that no sample holds, or an empty table of samples, gives a score near zero."""
    short = F.regexp_extract_all(F.col("text"), F.lit("(?s).{1,40}"), F.lit(0))
    pairs = samples.select("secret", F.explode(short).alias("text")).select("secret", F.explode(_pairs(F.col("text"))).alias("pair"))
    found = pairs.where(F.col("pair").rlike("^[+-z]{2}$")).groupBy("secret", "pair").count().collect()  # one row a pair and label
    counts = {True: [0.5] * CODES**2, False: [0.5] * CODES**2}
    for secret, pair, count in found:
        counts[bool(secret)][(ord(pair[0]) - FIRST) * CODES + ord(pair[1]) - FIRST] += count
    chance = {}
    for secret, table in counts.items():
        totals = [sum(table[c * CODES : (c + 1) * CODES]) for c in range(CODES)]
        chance[secret] = [count / totals[k // CODES] for k, count in enumerate(table)]
    joint = lambda k: not (chr(FIRST + k // CODES) + chr(FIRST + k % CODES)).isalnum()  # such pairs tell nothing
    return [
        0.0 if joint(k) else max(-MOST, min(MOST, math.log(a / b)))
        for k, (a, b) in enumerate(zip(chance[True], chance[False]))
    ]


def likelihood_ratio(text: Column, scores: list[float]) -> Column:
    """Sum of the pair scores of a string of candidate characters."""
    table = F.split(F.lit(",".join(f"{score:.2f}" for score in scores)), ",").cast("array<double>")
    place = lambda pair: (F.ascii(pair) - FIRST) * CODES + F.ascii(F.substring(pair, 2, 1)) - FIRST
    return F.aggregate(_pairs(text), F.lit(0.0), lambda total, pair: total + F.coalesce(F.get(table, place(pair)), F.lit(0.0)))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """The matches of a pattern in order, as (start, rank of the kind, end, text)."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"))
    begin = F.struct(F.lit(0).alias("end"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        start = state["end"] + F.char_length(part["gap"])
        end = start + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), part["match"].alias("text"))
        return F.struct(end.alias("end"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.filter(F.aggregate(parts, begin, add, lambda state: state["spans"]), lambda s: s["text"].isNotNull())
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(SPANS))


def _random_stretches(run: Column, scores: list[float], threshold: float) -> Column:
    """The stretches of whole parts of a run whose summed score passes the threshold.

    A stretch ends with its highest sum; it is closed once the sum has fallen from there by
    the threshold, and dropped once the sum is not positive."""
    parts = F.transform(
        _matches(run["text"], "[A-Za-z0-9]+", "random"),
        lambda p: F.struct(p["start"].alias("start"), p["end"].alias("end"), likelihood_ratio(p["text"], scores).alias("score")),
    )
    state = lambda start, end, total, best, spans: F.struct(
        start.alias("start"), end.alias("end"), total.alias("total"), best.alias("best"), spans.alias("spans")
    )
    zero, nowhere = F.lit(0.0), F.lit(-1)

    def closed(s: Column) -> Column:
        start, text = run["start"] + s["start"], F.substring(run["text"], s["start"] + 1, s["end"] - s["start"])
        span = F.struct(start.alias("start"), run["rank"].alias("rank"), (run["start"] + s["end"]).alias("end"), text.alias("text"))
        return F.when(s["best"] > threshold, F.concat(s["spans"], F.array(span))).otherwise(s["spans"])

    def add(s: Column, part: Column) -> Column:
        total = s["total"] + part["score"]
        start, higher = F.when(s["start"] < 0, part["start"]).otherwise(s["start"]), total > s["best"]
        end = F.when(higher, part["end"]).otherwise(s["end"])
        over = (total <= 0) | (total < s["best"] - threshold)
        return F.when(over, state(nowhere, nowhere, zero, zero, closed(s))).otherwise(
            state(start, end, total, F.greatest(total, s["best"]), s["spans"])
        )

    return F.aggregate(parts, state(nowhere, nowhere, zero, zero, F.array().cast(SPANS)), add, closed)


def _blanked(text: Column, spans: Column) -> Column:
    """The text with spaces in place of the spans, so that all other positions stay."""
    blank = lambda t, s: F.overlay(t, F.repeat(F.lit(" "), s["end"] - s["start"]), s["start"] + 1)
    return F.when(F.size(spans) > 0, F.aggregate(spans, text, blank)).otherwise(text)


def _with_spans(docs: DataFrame, scores: list[float], text_column: str, threshold: float) -> DataFrame:
    """Each document as the column ``row``, with its ``base_spans`` and ``spans``."""
    text = F.coalesce(F.col("row")[text_column], F.lit(""))
    long_value = lambda s: F.char_length(F.regexp_extract(s["text"], ASSIGNED, 2)) >= 6
    fixed = (
        F.filter(_matches(text, ASSIGNED, "assign"), long_value),
        _matches(text, ACCESS_KEY, "access"),
        _matches(text, HEXADECIMAL, "hex"),
    )
    found = docs.select(F.struct("*").alias("row")).withColumn("base_spans", F.array_sort(F.concat(*fixed)))
    found = found.withColumn("rest", _blanked(text, F.col("base_spans")))
    found = found.withColumn("spans", _matches(F.col("rest"), CANDIDATE, "random")).drop("rest")
    whole = lambda run: likelihood_ratio(run["text"], scores) > threshold
    judged = lambda run: F.when(whole(run), F.array(run)).otherwise(_random_stretches(run, scores, threshold))
    return found.withColumn("spans", F.array_sort(F.concat("base_spans", F.flatten(F.transform("spans", judged)))))


def find_secrets(
    docs: DataFrame, scores: list[float], id_column: str = "doc_id", text_column: str = "text", threshold: float = THRESHOLD
) -> DataFrame:
    """The documents' ids and texts with ``base_spans`` (fixed patterns) and ``spans`` (the
    same and the random strings outside them), both arrays sorted by start, then kind.

    A span has start and end (code points, end exclusive), the rank of its kind in
    ``KINDS`` and its text. A null text has no spans. Rows that repeat an id are scanned
    one by one; an empty table gives no rows.
    """
    return _with_spans(docs.select(id_column, text_column), scores, text_column, threshold).select("row.*", "base_spans", "spans")


def redact_secrets(
    docs: DataFrame, scores: list[float], text_column: str = "text", size_column: str | None = None, threshold: float = THRESHOLD
) -> DataFrame:
    """The documents, with all their columns, and a mark in place of each secret. The new
    length of the text is put into ``size_column`` if one is named. Null texts stay null,
    repeated rows stay repeated, and an empty table gives an empty one."""
    found = _with_spans(docs, scores, text_column, threshold)
    done = found.select("row", redacted(F.col("row")[text_column], F.col("spans")).alias("text"))
    new = {text_column: F.col("text")}
    if size_column:
        new[size_column] = F.char_length("text").cast("long")
    return done.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with each span, or run of overlapping spans, replaced by a mark."""
    begin = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, state["end"] + 1, span["start"] - state["end"])
        grown = F.when(span["start"] >= state["end"], F.concat(state["text"], between, F.lit(mark))).otherwise(state["text"])
        return F.struct(F.greatest(state["end"], span["end"]).alias("end"), grown.alias("text"))

    rest = lambda state: F.concat(state["text"], F.substring(text, state["end"] + 1, F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, begin, cut, rest)).otherwise(text)
