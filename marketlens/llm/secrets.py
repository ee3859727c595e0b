"""Credentials left in texts: known patterns, and strings that look random.

Three patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  Other long tokens are judged by two character Markov
models, one of random strings and one of ordinary identifiers: a token whose
log-likelihood ratio favours the random model is reported too.  Everything runs
as Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import free_name
from marketlens.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern, and the group and number of characters that a match needs.
PATTERNS = (("assign", ASSIGN, 2, 12), ("access", "AKIA[A-Z0-9]{14,}", 0, 18), ("hex", "[0-9a-f]{16,}", 0, 16))
#: Characters of the models; tokens of this many or more are judged by them.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
JUDGED_FROM = 20
#: Mean log-likelihood ratio per character from which a token counts as random.
RATIO = 0.5
MASK = "[secret]"
MATCHES = "array<struct<start:int,order:int,stop:int,kind:string,text:string>>"
#: Matches that are counted through one by one.
BLOCK = 64
#: Parts of the ordinary identifiers that the default samples are made of.
PARTS = ("user name account customer order item price total count index value data file path line table column row "
         "request response server client session message event time date start finish update create delete insert select "
         "get set find load save read write open close connection handler manager service factory builder controller "
         "configuration management information international understanding development the and that with from this which "
         "there their other about people thing station nation ration letter better water mother father another together "
         "der die und ein nicht sich auch werden eine einer entschuldigung verbindung les des une est pour dans entre "
         "mouvement los las que una para entonces cuando trabajo").split()


def samples(spark: SparkSession) -> DataFrame:
    """Labelled strings ``(text, random)`` made by rule: digests in three spellings
    against common words joined the ways identifiers and paths join them."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    letters = F.translate(F.upper(digest), "0123456789", "GHJKMNPQRS")
    random = F.array(digest, F.base64(F.unhex(digest)), F.translate(F.base64(F.unhex(digest)), "+/=", "-_"), letters)
    words = F.array(*[F.lit(p) for p in PARTS])
    parts = [F.element_at(words, (F.pmod(F.xxhash64("id", F.lit(i)), F.lit(len(PARTS))) + 1).cast("int")) for i in range(4)]
    ordinary = F.array(F.concat_ws("_", *parts), F.concat(*parts), F.concat(*[F.initcap(p) for p in parts]),
                       F.concat_ws("/", *parts), F.concat_ws("-", *parts), F.upper(F.concat_ws("_", *parts[:3])))
    ids = spark.range(0, 2000, 1, 4)
    return ids.select(F.explode(random).alias("text"), F.lit(True).alias("random")).unionByName(
        ids.select(F.explode(ordinary).alias("text"), F.lit(False).alias("random")))


def log_ratios(labelled: DataFrame) -> list[float]:
    """For every pair of successive characters, the logarithm of how much likelier it is
    in random strings; at position ``first * n + second`` with n = alphabet + 1 and 0 for
    characters outside it.  Counts start at one half, so unseen pairs have a ratio too."""
    n = len(ALPHABET) + 1
    at = F.explode(F.sequence(F.lit(1), F.length("text") - 1))
    place = [F.instr(F.lit(ALPHABET), F.substring("text", F.col("at") + i, F.lit(1))) for i in (0, 1)]
    pairs = (labelled.where(F.length("text") > 1).select("text", "random", at.alias("at"))
             .groupBy("random", place[0].alias("a"), place[1].alias("b")).count().collect())  # at most 2 n^2 rows
    counts = {kind: [[0.5] * n for _ in range(n)] for kind in (True, False)}
    for random, a, b, count in pairs:
        counts[random][a][b] += count
    return [math.log(counts[True][a][b] / sum(counts[True][a]) * sum(counts[False][a]) / counts[False][a][b])
            for a in range(n) for b in range(n)]


def _running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Totals of the values up to and with each one, by ``add``; values are not negative.

    Blocks keep the arrays short that grow value by value, so the time stays in proportion
    even for texts with hundreds of thousands of matches.
    """
    def totals(numbers: Column, first: Column) -> Column:
        grown = F.aggregate(numbers, F.array(first), lambda sofar, v: F.concat(sofar, F.array(add(F.element_at(sofar, -1), v))))
        return F.slice(grown, 2, F.size(numbers))

    def over(blocks: Column) -> Column:
        whole = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), add))
        before = F.concat(F.array(F.lit(0)), totals(whole, F.lit(0)))
        return F.flatten(F.zip_with(blocks, F.slice(before, 1, F.size(blocks)), totals))

    def cut(numbers: Column) -> Column:
        starts = F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int"))
        return F.transform(starts, lambda b: F.slice(numbers, b * BLOCK + 1, BLOCK))
    return F.when(F.size(values) > 0, _once(_once(values, cut), over)).otherwise(F.array().cast("array<int>"))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out a single time."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _found(text: Column, kind: str, order: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the matches whose ``group`` has ``least`` characters; positions count code points."""
    regex = F.lit(pattern)
    whole = F.regexp_extract_all(text, regex, F.lit(0))
    value = F.regexp_extract_all(text, regex, F.lit(group)) if group else whole
    # the text between matches says where each one lies
    steps = F.filter(F.zip_with(F.arrays_zip(whole.alias("whole"), value.alias("value")), F.split(text, pattern, -1), lambda m, gap: F.struct(
        (F.length(gap) + F.length(m["whole"])).alias("step"), F.length(m["whole"]).alias("n"), F.length(m["value"]).alias("value"), m["whole"].alias("text"))),
        lambda s: s["n"].isNotNull())

    def spans(steps: Column) -> Column:
        placed = F.zip_with(steps, _running(F.transform(steps, lambda s: s["step"]), lambda a, b: a + b), lambda s, stop: F.struct(
            (stop - s["n"]).alias("start"), F.lit(order).alias("order"), stop.alias("stop"), F.lit(kind).alias("kind"), s["text"].alias("text"), s["value"].alias("value")))
        return F.transform(F.filter(placed, lambda s: s["value"] >= least), lambda s: s.dropFields("value"))
    return F.when(text.rlike(pattern), _once(steps, spans)).otherwise(F.array().cast(MATCHES))


def _places(matches: Column) -> Column:
    """Spans without the matched text."""
    return F.transform(matches, lambda s: s.dropFields("text"))


def _looks_random(token: Column, ratios: list[float]) -> Column:
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")  # folded to a constant
    place = F.transform(F.split(token, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    total = F.aggregate(place, F.struct(F.lit(-1).alias("last"), F.lit(0.0).alias("sum")), lambda acc, p: F.struct(
        p.alias("last"), F.when(acc["last"] >= 0, acc["sum"] + F.get(table, acc["last"] * (len(ALPHABET) + 1) + p))
        .otherwise(acc["sum"]).alias("sum")), lambda acc: acc["sum"])
    return total >= RATIO * (F.length(token) - 1)


def with_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> tuple[DataFrame, str, str]:
    """``docs`` with two columns of spans ``(start, order, stop, kind)``, and their names.

    The first holds what the patterns find, leftmost and not overlapping within a
    kind, by start and then kind; the second adds tokens of 20 or more characters that
    ``labelled`` (``text``, ``random``; made by rule if not given) teaches to tell from
    identifiers, unless a span of the first covers them.  Where one covers a part, the rest
    decides, and the whole token is added beside it.  A null text is empty.
    """
    ratios = log_ratios(labelled if labelled is not None else samples(docs.sparkSession))
    base, added = free_name(docs, "base_spans"), free_name(docs, "spans")
    text = F.coalesce("text", F.lit(""))
    found = docs.withColumn(base, F.array_sort(F.concat(*[_places(_found(text, k, i, p, g, n)) for i, (k, p, g, n) in enumerate(PATTERNS)])))
    tokens = _found(text, "random", len(PATTERNS), f"[{ALPHABET.replace('-', '')}-]{{{JUDGED_FROM},}}", 0, JUDGED_FROM)
    # the start of an assigned name, as in db_password=..., is no part of a key
    known = "|".join([rf"[\w-]{{0,{JUDGED_FROM - 1}}}(?:{ASSIGN[:-2]}{{{PATTERNS[0][3]},}}))", *(f"(?:{p})" for _, p, *_ in PATTERNS[1:])])

    def new(spans: Column) -> Column:
        """Tokens that no known span covers and that look random; ``spans`` has both kinds in order."""
        ends = _running(F.transform(spans, lambda s: F.when(s["order"] < len(PATTERNS), s["stop"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        apart = F.filter(F.zip_with(spans, ends, lambda s, end: F.struct(s.alias("span"), end.alias("end"))),
                         lambda s: (s["span"]["order"] == len(PATTERNS)) & (s["end"] < s["span"]["stop"]))

        def random(s: Column) -> Column:
            rest = F.regexp_replace(s["text"], known, "")
            return (F.length(rest) > 1) & _looks_random(rest, ratios)
        return F.filter(F.transform(apart, lambda s: s["span"]), random)

    def with_known(tokens: Column) -> Column:
        known_spans = F.transform(base, lambda s: s.withField("text", F.lit(None).cast("string")))
        return F.when(F.size(tokens) > 0, _once(F.array_sort(F.concat(known_spans, tokens)), new)).otherwise(F.array().cast(MATCHES))
    return found.withColumn(added, F.array_sort(F.concat(F.col(base), _places(_once(tokens, with_known))))), base, added


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]`` and ``n_chars`` to match.

    Texts without secrets, null ones included, stay as they are.
    """
    found, _, spans = with_secrets(docs)
    text, spans = F.col("text"), F.col(spans)
    ends = F.concat(F.array(F.lit(0)), _running(F.transform(spans, lambda s: s["stop"]), lambda a, b: F.greatest(a, b)))

    def without(characters: Column) -> Column:
        def kept(start: Column, stop: Column) -> Column:
            return F.array_join(F.slice(characters, start + 1, stop - start), "")
        return F.array_join(F.zip_with(spans, ends, lambda s, end: F.when(s.isNull(), kept(end, F.size(characters)))
                                       .when(s["start"] >= end, F.concat(kept(end, s["start"]), F.lit(MASK))).otherwise("")), "")
    parts = _once(F.split(text, ""), without)
    result = found.withColumn("text", F.when(F.size(spans) > 0, parts).otherwise(text))
    if "n_chars" in docs.columns:
        result = result.withColumn("n_chars", F.when(F.size(spans) > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return result.select(docs.columns)


def _listed(spans: str) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def run_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents: counts per pattern, a digest of the patterns' spans, and all spans."""
    found, base, spans = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k, *_ in PATTERNS]
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"), _listed(spans).alias("spans"))
