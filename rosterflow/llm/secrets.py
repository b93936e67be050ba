"""Secrets in texts: three fixed forms, and other strings that look random.

The fixed forms are an assignment to a name such as ``password`` or ``token``, an access key id and
a run of hexadecimal digits. Further candidates are long runs of key characters. Two Markov models
judge them, one of random strings and one of ordinary identifiers, each a table of how likely one
character follows another. A candidate counts as a secret if the first model explains it far better.
Both models are learned from labelled samples: some that are always there, so that texts without any
fixed form are judged too, and those of the texts. Only built-in functions are used."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kind, form, the group that must be long enough, and its least length.
FORMS = (
    ("assign", r"(?i:(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", 1, 12),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 18),
    ("hex", r"([0-9a-f]{16,})", 1, 16),
)
RANDOM = "random"
#: Candidates of the models: long runs of key characters with a digit and a letter.
CANDIDATE = r"([A-Za-z0-9+/_=-]{20,})"

#: Characters that the models tell apart; all others are one more.
ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
_SYMBOLS = len(ALPHABET) + 1
#: Natural logarithm of how much likelier a secret must be as a random string.
LEAST_RATIO = 2.0

#: Words of the ordinary identifiers that are always among the samples.
WORDS = """about account action address archive article author average backup before between button cache category
    change client color comment company config content count country create customer data date default delete detail
    device display document download edition element email error event example export feature field file filter first
    folder format function gallery general group handler header health history house image import index info input
    internal item json language last layout level library like link list local main manager market member menu message
    method model module month name network news number object office order output package page parent people person
    photo picture place player policy post price private process product profile project public query question read
    record region report request research response result review sample school search section server service session
    setting simple size source start state status story street string style summary support system table task team
    template test text theme thing thumbnail time title total travel type update upload user value version video view
    water week widget window with work world year annonce avec bonjour dans femme histoire journal maison nouvelle
    pour produits recherche toujours ville voyage aktuell beitrag bild deutsch erste frage geschichte haus jahr kinder
    nachrichten schule stadt straße über werden zeit ayuda ciudad como desde empresa gobierno mundo noticias nuestro
    para persona servicio sobre tiempo trabajo vida"""
#: How many of each label these are.
STANDING = 2000

_SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def _found(text: Column, kind: str, form: str, group: int, least: int, rank: int) -> Column:
    """Matches of a form, leftmost first and without overlap; those too short are dropped.

    A text is taken apart into what lies before each match and the match itself, whose lengths
    give the positions."""
    pattern = rf"(?s)(.*?)(?:({form})|\z)"
    parts = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), 1).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), 2).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), 2 + group).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.char_length(part["match"])
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(F.char_length(part["value"]) >= least, F.concat(
            state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.when(F.rlike(text, F.lit(form)), F.aggregate(parts, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(_SPANS))


def known_spans(text: Column) -> Column:
    """Spans of the fixed forms (start, rank, end, kind, value), by start, then kind as listed."""
    text = F.coalesce(text, F.lit(""))
    return F.array_sort(F.concat(*(_found(text, *form, rank) for rank, form in enumerate(FORMS))))


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of one character after another, random against ordinary."""

    ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame) -> RandomnessModel:
        """Learn from ``samples`` with columns value and is_random; missing pairs count once.

        What comes to the driver is one count for each pair of characters and label."""
        at = F.explode(F.sequence(F.lit(1), F.char_length("value") - 1))
        pairs = (samples.filter("char_length(value) > 1 AND is_random IS NOT NULL").select("is_random", "value", at.alias("i"))
                 .select("is_random", _code(F.col("value"), F.col("i")).alias("a"),
                         _code(F.col("value"), F.col("i") + 1).alias("b"))
                 .groupBy("is_random", "a", "b").count().collect())
        counts = {(r["is_random"], r["a"], r["b"]): r["count"] for r in pairs}
        logs = {}
        for label in (True, False):
            for a in range(_SYMBOLS):
                row = [counts.get((label, a, b), 0) + 1 for b in range(_SYMBOLS)]
                logs.update({(label, a, b): math.log(n / sum(row)) for b, n in enumerate(row)})
        return cls(tuple(logs[True, a, b] - logs[False, a, b] for a in range(_SYMBOLS) for b in range(_SYMBOLS)))

    def ratio(self, value: Column) -> Column:
        """How much likelier the value is as a random string, as a natural logarithm."""
        table = F.lit(list(self.ratios))
        places = F.sequence(F.lit(1), F.greatest(F.char_length(value) - 1, F.lit(1)))
        return F.aggregate(places, F.lit(0.0), lambda total, i: total + F.coalesce(
            F.get(table, _code(value, i) * _SYMBOLS + _code(value, i + 1)), F.lit(0.0)))


def _code(value: Column, i: Column) -> Column:
    return F.call_function("locate", F.call_function("substring", value, i, F.lit(1)), F.lit(ALPHABET))


def standing_values(spark: SparkSession) -> DataFrame:
    """Samples for the models that no text is needed for: digests, and words put together as in names and paths."""
    words = F.split(F.lit(WORDS), r"\s+")
    number = F.when(F.col("id") % 2 == 0, F.col("id") % 130 + 1900).otherwise(F.col("id") % 100).cast("string")
    parts = F.array(*(F.get(words, F.pmod(F.xxhash64("id", F.lit(i)), F.size(words)).cast("int")) for i in range(4)), number)
    names = F.array(*(F.concat_ws(mark, parts) for mark in "_-/"), F.upper(F.concat_ws("_", parts)),
                    F.concat_ws("", F.transform(parts, F.initcap)))
    digest = F.base64(F.unhex(F.sha2(F.col("id").cast("string"), 256)))
    ids = spark.range(STANDING)
    return (ids.select(F.substring(digest, 1, 40).alias("value"), F.lit(True).alias("is_random"))
            .unionByName(ids.select(F.get(names, (F.col("id") % 5).cast("int")).alias("value"), F.lit(False).alias("is_random"))))


def labelled_values(docs: DataFrame) -> DataFrame:
    """Samples for the models: values of the fixed forms, the other long words of their texts, and
    those that are always there."""
    found = docs.select("text", known_spans(F.col("text")).alias("spans")).filter(F.size("spans") > 0)
    secret = F.transform("spans", lambda s: s["value"])
    words = F.array_except(F.regexp_extract_all("text", F.lit(r"([A-Za-z0-9+/_=-]{6,})"), 1), secret)
    return (found.select(F.explode(secret).alias("value"), F.lit(True).alias("is_random"))
            .unionByName(found.select(F.explode(words).alias("value"), F.lit(False).alias("is_random")))
            .unionByName(standing_values(docs.sparkSession)))


def secret_spans(text: Column, model: RandomnessModel) -> Column:
    """All secrets of a text: structs of start, rank, end (in code points, exclusive), kind and value.

    Spans of the fixed forms always stay; those of the models are added where they touch none of
    them. A null text has none."""
    text = F.coalesce(text, F.lit(""))
    known = known_spans(text)
    more = F.filter(_found(text, RANDOM, CANDIDATE, 1, 20, len(FORMS)),
                    lambda s: s["value"].rlike("[0-9]") & s["value"].rlike("[A-Za-z]")
                    & (model.ratio(s["value"]) >= LEAST_RATIO))
    return F.get(F.transform(F.array(F.struct(known.alias("known"), more.alias("more"))), lambda both: F.array_sort(
        F.concat(both["known"], F.filter(both["more"], lambda s: ~F.exists(
            both["known"], lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))))), F.lit(0))


def masked(text: Column, model: RandomnessModel, mask: str = "[SECRET]") -> Column:
    """The text with every secret replaced; of overlapping ones the first and longest counts."""
    def step(state: Column, span: Column) -> Column:
        length = F.greatest(span["start"] - state["at"], F.lit(0))
        before = F.concat(state["done"], F.call_function("substring", text, state["at"] + 1, length))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(span["start"] < state["at"], state["done"]).otherwise(
                            F.concat(before, F.lit(mask))).alias("done"))

    def rest(state: Column) -> Column:
        return F.concat(state["done"], F.call_function("substring", text, state["at"] + 1, F.char_length(text)))

    def replaced(spans: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
        return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(spans, start, step, rest))

    return F.get(F.transform(F.array(secret_spans(text, model)), replaced), F.lit(0))
