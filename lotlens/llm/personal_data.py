"""Find personal data by weak supervision.

Fixed patterns give the base spans, which always stay. Wider patterns propose further
spans: e-mail addresses written with (at), and phone numbers without a country code.
Three labelers vote on every span: how it is written, a gazetteer of hosts, issuers and
calling codes, and the words just before it. None knows which pattern found the span. No
span is labelled by hand; expectation-maximisation estimates from the votes alone how
reliable each labeler is and how likely each span is real. A logistic classifier trained
on those likelihoods decides on the further spans.

Texts are searched with built-in Spark functions. The model is fitted on counts of equal
votes, of which there are at most a few hundred whatever the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotlens.llm.common import materialise, read

KINDS = ("email", "ip", "card", "phone")
# A private-use character stands for a separator inside a match, so that each pattern is a
# plain run of characters, which is matched in linear time and without recursion.
JOIN, OTHER = "\ue000", "\ue001"
EMAIL = rf"(?:\G|(?<![A-Za-z0-9._%+{JOIN}-]))[A-Za-z0-9._%+{JOIN}-]++@[A-Za-z0-9-]++{JOIN}[A-Za-z0-9{JOIN}-]*+"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = rf"[0-9][0-9{JOIN}]++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
# A host name has at most 127 labels.
DOT = r" ?[(\[]dot[)\]] ?"
WIDE_EMAIL = (rf"(?<![A-Za-z0-9._%+{JOIN}-])[A-Za-z0-9._%+{JOIN}-]{{1,64}}+ ?[(\[]at[)\]] ?"
              rf"[A-Za-z0-9{JOIN}-]++(?:{DOT}[A-Za-z0-9{JOIN}-]++){{0,126}}")
WIDE_PHONE = r"(?<![0-9+().-])\(?0[0-9]{2,4}\)?[ /-][0-9]{3,4}[ -]?[0-9]{3,5}(?![0-9-])"
VALID_IP = r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}$"
# How people write each kind: a name and a host that ends in letters, numbers without leading
# zeros, groups of four (or the 4-6-5 of some cards), groups of two digits or more.
FORMS = (rf"^[A-Za-z][^@(\[]*[@(\[].*[A-Za-z]{{2}}$", r"^(0|[1-9][0-9]*)(\.(0|[1-9][0-9]*)){3}$",
         rf"^([0-9]{{4}}{JOIN}?){{3}}[0-9]{{1,4}}$|^[0-9]{{4}}{JOIN}?[0-9]{{6}}{JOIN}?[0-9]{{5}}$", r"^[+(]{0,2}[0-9]{1,5}([ ().-]+[0-9]{2,})*([ /-]+[0-9]{2,})*$")
# Endings of common mail hosts, address blocks in public use, first digits of card issuers,
# and calling codes of countries or the 0 that stands for one's own.
LISTED = (r"(?i)(\.|\x{E000}|dot[)\]] ?)(com|org|net|edu|gov|info|io|de|fr|es|uk|it|nl|eu|ch|at|example)$", r"^(?!(0|10|127|255)\.)",
          r"^(4|5[1-5]|2[2-7]|3[47]|6)", r"^(\+(1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})|\(?0[1-9])")
# Words that announce each kind, and words that announce some other number.
CUES = (r"(?i)(mail|contact|write|kontakt|correo|courriel)", r"(?i)(\bip\b|host|address|server|login)", r"(?i)(card|visa|pay|karte|tarjeta|carte)",
        r"(?i)(phone|tel|call|mobile|fax|ruf|tél|llam)")
DENIALS = r"(?i)(version|order|isbn|invoice|part|article)"
BEFORE = 30
BLOCK = 256
VOTES = ("form", "list", "context")


def _let(value: Column, use) -> Column:
    """``use`` of ``value``, which is worked out once however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _running_sums(values: Column) -> Column:
    """Sum of the values up to and including each one.

    Appending to an array copies it, so sums are built in blocks: the time then grows with
    the number of values and not with its square.
    """
    sums = lambda part: F.slice(F.aggregate(part, F.array(F.lit(0)), lambda a, v: F.concat(a, F.array(F.element_at(a, -1) + v))), 2, F.size(part))
    blocks = _let(values, lambda all: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(all), F.lit(1)), F.lit(BLOCK)), lambda at: sums(F.slice(all, at, BLOCK))))
    total = lambda block: F.coalesce(F.get(block, F.size(block) - 1), F.lit(0))
    return _let(blocks, lambda all: F.flatten(F.zip_with(
        all, sums(F.transform(all, total)), lambda block, upto: _let(upto - total(block), lambda before: F.transform(block, lambda v: v + before)))))


def _spans(kind: int, searched: Column, pattern: str, valid, base: bool) -> Column:
    """Array of matches with place, votes and length class."""
    pieces, matches = F.split(searched, pattern, -1), F.regexp_extract_all(searched, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(pieces.alias("piece"), matches.alias("match"))
    length = lambda p: F.char_length(p["piece"]) + F.coalesce(F.char_length(p["match"]), F.lit(0))
    placed = _let(parts, lambda all: F.zip_with(all, _running_sums(F.transform(all, length)), lambda p, end: F.struct(
        p["match"].alias("match"), end.alias("end"), F.right(p["piece"], F.lit(BEFORE)).alias("ahead"))))
    placed = F.filter(placed, lambda s: s["match"].isNotNull() & valid(s["match"]))

    def span(s):
        context = F.when(s["ahead"].rlike(CUES[kind]), 1).when(s["ahead"].rlike(DENIALS), 0).otherwise(-1)
        return F.struct(
            F.lit(kind).alias("kind"), (s["end"] - F.char_length(s["match"])).alias("start"), s["end"].alias("end"), F.lit(base).alias("base"),
            s["match"].rlike(FORMS[kind]).cast("int").alias("form"), s["match"].rlike(LISTED[kind]).cast("int").alias("list"), context.alias("context"),
            F.least(F.floor(F.char_length(s["match"]) / 8), F.lit(4)).cast("int").alias("size"))

    return F.transform(placed, span)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    digits = F.reverse(F.split(_digits(match), ""))
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int"))))
    return F.length(_digits(match)).between(13, 19) & (F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10 == 0)


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``spans``: base spans and further ones, each with its votes."""
    text = F.translate(F.coalesce(text_col, F.lit("")), JOIN, OTHER)
    df = docs.select(F.col(id_col), text.alias("_text"))
    text = F.col("_text")
    dotted = F.regexp_replace(text, r"(?<=[A-Za-z0-9-])\.(?=[A-Za-z0-9-])", JOIN)
    joined = F.regexp_replace(text, r"(?<=[0-9])[ -](?=[0-9])", JOIN)
    always = lambda m: F.lit(True)
    found = {
        "email": (text.contains("@"), _spans(0, dotted, EMAIL, always, True)),
        "ip": (text.rlike(r"[0-9]\.[0-9]"), _spans(1, text, IP, lambda m: m.rlike(VALID_IP), True)),
        "card": (text.rlike(r"[0-9][ -]?[0-9]"), _spans(2, joined, CARD, _luhn, True)),
        "phone": (text.rlike(r"\+[0-9]"), _spans(3, text, PHONE, lambda m: F.length(_digits(m)).between(9, 15), True)),
        "mail": (text.rlike(r"[(\[]at[)\]]"), _spans(0, dotted, WIDE_EMAIL, lambda m: m.rlike(rf"{JOIN}[A-Za-z0-9]|dot[)\]]"), False)),
        "call": (text.rlike(r"0[0-9]{2,4}\)?[ /-][0-9]{3}"), _spans(3, text, WIDE_PHONE, always, False)),
    }
    df = df.select(id_col, *[F.when(c, s).alias(f"_{k}") for k, (c, s) in found.items()])
    empty = F.array().cast(df.schema["_email"].dataType)
    return df.select(id_col, F.concat(*[F.coalesce(f"_{k}", empty) for k in found]).alias("spans"))


def reliabilities(counts: dict[tuple, int], rounds: int = 30) -> dict[tuple, float]:
    """Likelihood that a span is real for each (kind, votes), by expectation-maximisation.

    ``counts`` has the number of spans by kind and votes (1 yes, 0 no, -1 none). Each
    labeler has one chance of a yes for real spans and one for others.
    """
    yes, no, prior = [0.8] * len(VOTES), [0.3] * len(VOTES), 0.7
    real: dict[tuple, float] = {}
    for _ in range(rounds):
        for key in counts:
            a, b = math.log(prior), math.log(1 - prior)
            for vote, p, q in zip(key[1:], yes, no):
                if vote >= 0:
                    a, b = a + math.log(p if vote else 1 - p), b + math.log(q if vote else 1 - q)
            real[key] = 1 / (1 + math.exp(b - a))
        share = lambda pairs: min(0.99, max(0.01, (sum(w for w, v in pairs if v) + 0.5) / (sum(w for w, _ in pairs) + 1)))
        for k in range(len(VOTES)):
            voted = [(key, n) for key, n in counts.items() if key[1 + k] >= 0]
            yes[k] = share([(n * real[key], key[1 + k]) for key, n in voted])
            no[k] = min(yes[k], share([(n * (1 - real[key]), key[1 + k]) for key, n in voted]))
        prior = share([(n * w, hit) for key, n in counts.items() for w, hit in ((real[key], 1), (1 - real[key], 0))])
    return real


def _marks(kind: int, votes: tuple, size: int) -> list[str]:
    return ["all", f"kind={kind}", f"size={size}", *(f"{name}={v}" for name, v in zip(VOTES, votes))]


def train_classifier(counts: dict[tuple, int], steps: int = 300) -> dict[str, float]:
    """Logistic weights of a span's marks; ``counts`` by kind, votes and length class."""
    votes: dict[tuple, int] = {}
    for key, n in counts.items():
        votes[key[:-1]] = votes.get(key[:-1], 0) + n
    real, total = reliabilities(votes), sum(counts.values())
    weights: dict[str, float] = {}
    for _ in range(steps):
        slopes: dict[str, float] = {}
        for key, n in counts.items():
            marks = _marks(key[0], key[1:-1], key[-1])
            p = 1 / (1 + math.exp(-sum(weights.get(m, 0.0) for m in marks)))
            for m in marks:
                slopes[m] = slopes.get(m, 0.0) + n / total * (real[key[:-1]] - p)
        for m, slope in slopes.items():
            weights[m] = weights.get(m, 0.0) + slope - 0.001 * weights.get(m, 0.0)
    return weights


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``base`` and ``spans``: arrays of kind, start and end by kind and start.

    Places count code points from 0, the end excluded. NULL and empty texts have none;
    repeated rows each get a row. The further spans never overlap base ones.
    """
    found = materialise(find_candidates(docs.select(id_col, text_col), id_col, text_col), "spans")
    names = ["kind", *VOTES, "size"]
    counts = {tuple(r)[:-1]: r["n"] for r in found.select(F.explode("spans").alias("s")).groupBy(*[F.col(f"s.{n}").alias(n) for n in names]).agg(F.count("*").alias("n")).collect()}
    weights = train_classifier(counts)
    chosen = [key for key in counts if sum(weights[m] for m in _marks(key[0], key[1:-1], key[-1])) > 0]
    likely = F.array(*[F.lit(",".join(map(str, key))) for key in sorted(chosen)]).cast("array<string>")
    base = F.filter("spans", lambda s: s["base"])
    more = F.filter("spans", lambda s: ~s["base"] & F.array_contains(likely, F.concat_ws(",", *[s[n].cast("string") for n in names])))
    # Places that both kinds of span cover are few, if any, so each span is held against those.
    places = lambda spans: F.flatten(F.transform(spans, lambda s: F.sequence(s["start"], s["end"] - 1)))
    both = F.when(F.size(more) > 0, F.array_intersect(places(more), places(base))).otherwise(F.array().cast("array<int>"))
    more = _let(both, lambda taken: F.filter(more, lambda s: ~F.exists(taken, lambda at: (at >= s["start"]) & (at < s["end"]))))
    place = lambda spans: F.sort_array(F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))))
    return found.select(id_col, place(base).alias("base"), place(F.concat(base, more)).alias("spans"))


def find_document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of base spans, all spans."""
    found = find_personal_data(read(spark, tables, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{name}") for k, name in enumerate(KINDS)], F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))
