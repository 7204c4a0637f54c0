"""Personal data in texts, by labelers whose reliability is learned from their agreement.

Patterns give candidate spans. A format check, a gazetteer and the words before a span each
vote on it. Expectation-maximisation over the counts of vote combinations estimates how far
to trust each labeler, and its probabilities train a classifier of span features that
decides on spans the format check leaves open. Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from engagekit.llm.storage import stored

KINDS = ("email", "ip", "card", "phone")
#: Least probability of a span that the format check does not confirm.
LEAST_PROBABILITY = 0.9
CONTEXT_CHARS = 40

#: Possessive repeats and the look-behinds keep matching linear in long runs of letters or
#: digits; they leave the matches of the plain patterns unchanged.
_EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A number in local form: only ever a candidate.
_LOCAL_PHONE = (r"(?<![0-9+(.-])(?<!\+[0-9]{1,3}[ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
                r"(?![0-9.-])")
#: (kind, pattern, a test that every text with a match passes)
_PATTERNS = (("email", _EMAIL, "@"), ("ip", _IP, "."), ("card", _CARD, ""),
             ("phone", _PHONE, "+"), ("local phone", _LOCAL_PHONE, ""))

#: Endings of mail domains, first digits of card numbers, and country calling codes in use.
_MAIL_ENDINGS = r"\.(com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|jp|br|in)$"
_CARD_ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
_CALLING_CODES = r"^\+(1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
#: Words before a span that speak for or against personal data.
_FOR = (r"(?i)\b(mail|contact|write|call|tel|phone|mobile|card|visa|pay|account|ip|host|from|"
        r"correo|tarjeta|anruf|karte|carte|appel)\b[^\n]{0,15}$")
_AGAINST = r"(?i)\b(version|release|isbn|order|invoice|part|serial|section|id|no)\b[^\n]{0,6}$"


def _matches(text: Column, kind: str, pattern: str, needs: str) -> Column:
    """Each match with the length and end of the text between it and the one before."""
    gaps = F.transform(F.split(text, pattern, -1), lambda p: F.struct(
        F.length(p).alias("gap"), F.right(p, F.lit(CONTEXT_CHARS)).alias("before")))
    found = F.filter(F.zip_with(gaps, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                                lambda g, value: F.struct(
                                    F.lit(kind).alias("pattern"), g["gap"].alias("gap"),
                                    g["before"].alias("before"), value.alias("value"))),
                     lambda m: m["value"].isNotNull())
    return F.when(text.contains(needs) if needs else text.rlike("[0-9]"), found).otherwise(
        F.array().cast("array<struct<pattern:string,gap:int,before:string,value:string>>"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 1, (2 * d.cast("int")) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, d: a + d) % 10 == 0


def _well_formed(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    small = F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", "").rlike(
        "^([0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    return (F.when(kind == "email", True).when(kind == "ip", small)
            .when(kind == "card", F.when(F.length(digits).between(12, 19), _luhn(digits))
                  .otherwise(False))
            .when(kind == "phone", F.length(digits).between(9, 15)).otherwise(False))


def _votes(kind: Column, value: Column, before: Column, valid: Column) -> list[Column]:
    """1 for personal data, -1 against, 0 for no opinion: format, gazetteer, context."""
    listed = (F.when(kind == "email", F.lower(value).rlike(_MAIL_ENDINGS))
              .when(kind == "card", value.rlike(_CARD_ISSUERS))
              .when(kind == "phone", value.rlike(_CALLING_CODES))
              .when(kind == "ip", ~value.rlike(r"^(0|127|255)\.")))
    return [F.when(valid, 1).otherwise(-1),
            F.when(listed, 1).when(~listed, -1).otherwise(0),
            F.when(before.rlike(_FOR), 1).when(before.rlike(_AGAINST), -1).otherwise(0)]


def candidates(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """All matches with their place and votes; a text without any keeps one row of nulls."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"))
    found = rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.concat(
        *[_matches(F.col("text"), *p) for p in _PATTERNS]).alias("found")).select(
        "row", "doc_id", F.posexplode_outer("found").alias("at", "m")).select(
        "row", "doc_id", "at", "m.*")
    placed = stored(found, "matches").withColumn("end", F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("row", "pattern").orderBy("at")))
    kind = F.when(F.col("pattern") == "local phone", "phone").otherwise(F.col("pattern"))
    valid = _well_formed(F.col("pattern"), F.col("value"))
    digits = F.length(F.regexp_replace("value", "[^0-9]", ""))
    spans = placed.select(
        "row", "doc_id", "pattern", kind.alias("kind"), "value", "before", "end",
        (F.col("end") - F.length("value")).alias("start"), valid.alias("valid")
    ).withColumn("possible", (F.col("pattern") != "card") | digits.between(12, 19))
    votes = _votes(F.col("kind"), F.col("value"), F.col("before"), F.col("valid"))
    return spans.withColumns({f"vote_{i}": v for i, v in enumerate(votes)})


def label_reliability(counts: list[tuple], rounds: int = 25) -> dict[tuple, float]:
    """Probability of personal data for each (kind, votes...), from their counts.

    Expectation-maximisation for labelers that err independently: the share of personal data
    and each labeler's chance of every vote given the truth are fitted in turn.
    """
    result = {}
    for kind, group in groupby(sorted(counts), key=lambda c: c[0]):
        rows = [(votes, n) for _, *votes, n in group]
        belief = [1 / (1 + math.exp(-1.5 * sum(votes))) for votes, _ in rows]
        for _ in range(rounds):
            odds = [0.0] * len(rows)
            for truth, sign in ((1, 1), (0, -1)):
                weight = [n * (b if truth else 1 - b) for (_, n), b in zip(rows, belief)]
                total = sum(weight)
                for i, (votes, _) in enumerate(rows):
                    odds[i] += sign * math.log(total + 1)
                    for labeler, vote in enumerate(votes):
                        same = sum(w for (v, _), w in zip(rows, weight) if v[labeler] == vote)
                        # Labelers start out as better than chance.
                        prior = 2.0 if vote == (1 if truth else -1) else 1.0
                        odds[i] += sign * math.log((same + prior) / (total + 4))
            belief = [1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for o in odds]
        result |= {(kind, *votes): b for (votes, _), b in zip(rows, belief)}
    return result


def _features() -> Column:
    """What the classifier sees of a span: a bounded number of different values."""
    def named(name, value):
        return F.concat_ws("|", "pattern", F.lit(name), value.cast("string"))
    return F.array(
        named("valid", F.col("valid")), named("listed", F.col("vote_1")),
        named("context", F.col("vote_2")), named("length", F.least(F.length("value"), F.lit(32))),
        named("marks", F.least(F.length(F.regexp_replace("value", "[A-Za-z0-9]", "")), F.lit(6))),
        named("ahead", F.pmod(F.xxhash64(F.lower(F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1))),
                              F.lit(32))))


def _lookup(values: dict[str, float], key: Column) -> Column:
    pairs = [F.lit(x) for pair in sorted(values.items()) for x in pair]
    return F.coalesce(F.create_map(*pairs)[key], F.lit(0.0)) if pairs else F.lit(0.0)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The spans of personal data in every text.

    Returns doc_id, n_email, n_ip, n_card and n_phone (spans that the format check confirms),
    base_sha256 (SHA-256 of those as kind:start:end, by start, then kind, comma-joined),
    spans (these and the classifier's, joined likewise) and n_added. Positions are code
    points, ends exclusive. Null and empty texts have no spans; repeated rows repeat.
    """
    spans = stored(candidates(docs, id_col, text_col), "spans")
    votes = ["vote_0", "vote_1", "vote_2"]
    open_spans = spans.filter("value IS NOT NULL AND possible")
    counts = open_spans.groupBy("kind", *votes).count().collect()       # at most 108 rows
    belief = label_reliability([tuple(r) for r in counts])
    chance = _lookup({"|".join(map(str, k)): p for k, p in belief.items()},
                     F.concat_ws("|", "kind", *[F.col(v).cast("string") for v in votes]))
    learned = (open_spans.select(chance.alias("p"), F.explode(_features()).alias("feature"))
               .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no"))
               .collect())                                              # a few values per feature
    sums = {}
    for row in learned:
        name = row.feature.rsplit("|", 1)[0]
        yes, no = sums.get(name, (0.0, 0.0))
        sums[name] = (yes + row.yes, no + row.no)
    weights, prior = {}, {}
    for row in learned:
        name = row.feature.rsplit("|", 1)[0]
        yes, no = sums[name]
        weights[row.feature] = math.log((row.yes + 1) / (yes + 2)) - math.log((row.no + 1) / (no + 2))
        prior[row.feature.split("|")[0]] = math.log((yes + 1) / (no + 1))
    score = F.aggregate(F.transform(_features(), lambda f: _lookup(weights, f)), F.lit(0.0),
                        lambda a, w: a + w) + _lookup(prior, F.col("pattern"))
    added = (F.col("possible") & ~F.col("valid")
             & (score >= math.log(LEAST_PROBABILITY / (1 - LEAST_PROBABILITY))))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end",
                    F.concat_ws(":", "kind", "start", "end").alias("text"))

    def joined(wanted):
        return F.array_join(F.transform(F.sort_array(F.collect_list(F.when(wanted, span))),
                                        lambda s: s["text"]), ",")
    return (spans.withColumn("added", F.coalesce(added, F.lit(False)))
            .groupBy("row").agg(
                F.first("doc_id").alias("doc_id"),
                *[F.count_if((F.col("kind") == k) & F.col("valid")).alias(f"n_{k}") for k in KINDS],
                F.sha2(joined(F.col("valid")), 256).alias("base_sha256"),
                joined(F.col("valid") | F.col("added")).alias("spans"),
                F.count_if("added").alias("n_added")).drop("row"))
