"""Find personal data in texts, with DataFrame functions only.

Emails, IP addresses, card and phone numbers are defined by patterns and checks.
Secrets such as passwords and access tokens have no firm pattern.  For those,
three labelers vote on every long string of letters and digits: its shape, a
list of telling names before it, and the signs around it.  No one knows the
truth, so expectation-maximisation estimates from the votes on all texts how
often each labeler is right.  A logistic classifier is fitted to the resulting
likelihoods and decides on each string.

Spans count code points from 0; the end is exclusive.
"""

from __future__ import annotations

from itertools import product
from math import prod

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.llm.tables import read_table

_LOCAL = "A-Za-z0-9._%+-"
# Possessive repeats and look-behinds keep these linear on long runs; they match what the plain patterns match.
PATTERNS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
HINTS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
CHECKS = {
    "email": "true",
    "ip": "forall(split(s.value, '[.]'), part -> length(ltrim('0', part)) <= 3 AND int(right(part, 3)) <= 255)",
    "card": f"""length({_DIGITS}) <= 19 AND aggregate(sequence(1, length({_DIGITS})), 0, (sum, i) -> sum + CASE
        WHEN i % 2 = 1 THEN int(substr({_DIGITS}, -i, 1))
        ELSE int(substr({_DIGITS}, -i, 1)) * 2 - CASE WHEN int(substr({_DIGITS}, -i, 1)) > 4 THEN 9 ELSE 0 END END) % 10 = 0""",
    "phone": f"length({_DIGITS}) BETWEEN 8 AND 15",
}

#: A string that may be a secret, with a name and signs before it if there are any.
_BEFORE = r"""[A-Za-z_]{2,20}\x20?[=:]\x20?["']?"""
SECRET = rf"(?<![A-Za-z0-9_+/.@-])(?:{_BEFORE})?+(?=[A-Za-z_+/-]*+[0-9])(?=[0-9_+/-]*+[A-Za-z])[A-Za-z0-9_+/-]{{10,}}+(?![.@])"
VOTES = {
    "shape": "s.value RLIKE '^([0-9a-f]{16,}|[0-9A-F]{16,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{16,})$'",
    "name": "lower(s.before) RLIKE '(passw|pwd|token|secret|key|credential|auth|kennwort|contrase|clave)'",
    "signs": "s.before <> ''",
}
_SPAN = "struct<kind:string,start:int,end:int,value:string>"


def spans(text: Column, kind: str, pattern: str, hint: str = "") -> Column:
    """All leftmost matches that don't overlap: kind, start, end and value of each, in order."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(found.alias("value"), F.slice(between, F.lit(1), F.size(found)).alias("gap"))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    none = F.array().cast(f"array<{_SPAN}>")
    all_spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done["spans"])
    return F.when(F.contains(text, F.lit(hint)) & text.rlike(pattern), all_spans).otherwise(none)


def _candidates(docs: DataFrame) -> DataFrame:
    """Add ``maybe``: possible secrets, with what stands before each and its votes."""
    found = docs.withColumn("maybe", spans(F.col("text"), "secret", SECRET))
    before = _BEFORE.replace("\\", "\\\\").replace("'", "\\'")
    split = F.expr(f"""transform(maybe, s -> named_struct('before', regexp_extract(s.value, '^({before})', 1),
        'start', s.start, 'end', s.end, 'value', s.value))""")
    own = F.expr("""transform(maybe, s -> named_struct('kind', 'secret', 'start', s.start + length(s.before), 'end', s.end,
        'value', substr(s.value, length(s.before) + 1), 'before', s.before))""")
    votes = ", ".join(f"'{name}', int({vote})" for name, vote in VOTES.items())
    return found.withColumn("maybe", split).withColumn("maybe", own).withColumn("maybe", F.expr(
        f"""transform(maybe, s -> named_struct('span', named_struct('kind', s.kind, 'start', s.start, 'end', s.end, 'value', s.value),
        {votes}, 'size', least(length(s.value) div 8, 6)))"""))


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The likelihood that a string is a secret, for each combination of votes, by expectation-maximisation."""
    n = len(VOTES)
    share, right, wrong = 0.5, [0.8] * n, [0.2] * n  # secrets; yes votes on secrets; yes votes on others
    total = sum(counts.values())
    likely = {}
    for _ in range(rounds):
        for votes in product((0, 1), repeat=n):
            yes = share * prod(r if v else 1 - r for v, r in zip(votes, right))
            no = (1 - share) * prod(w if v else 1 - w for v, w in zip(votes, wrong))
            likely[votes] = yes / (yes + no)
        weight = sum(c * likely[v] for v, c in counts.items())
        keep = lambda x: min(0.99, max(0.01, x))
        share = keep((weight + 1) / (total + 2))
        right = [keep((sum(c * likely[v] * v[i] for v, c in counts.items()) + 0.8) / (weight + 1)) for i in range(n)]
        wrong = [keep((sum(c * (1 - likely[v]) * v[i] for v, c in counts.items()) + 0.2) / (total - weight + 1)) for i in range(n)]
    return likely


def fit_secrets(docs: DataFrame) -> str:
    """SQL for whether a candidate ``c`` is a secret, learned from the votes on all texts."""
    names = [*VOTES, "size"]
    # One row for each combination of votes and size: at most 56.
    seen = (_candidates(docs).select(F.explode("maybe").alias("c")).groupBy(*(F.col(f"c.{n}").alias(n) for n in names)).count().collect())
    if not seen:
        return "false"
    counts: dict[tuple[int, ...], int] = {}
    for row in seen:
        counts[tuple(row[:-2])] = counts.get(tuple(row[:-2]), 0) + row[-1]
    likely = estimate_reliability(counts)
    rows = [(*map(float, row[:-1]), label, row[-1] * (p if label else 1 - p)) for row in seen
            for p in [likely[tuple(row[:-2])]] for label in (0.0, 1.0)]
    data = docs.sparkSession.createDataFrame(rows, [*names, "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=1e-3).fit(VectorAssembler(inputCols=names, outputCol="features").transform(data))
    return " + ".join([f"({float(model.intercept)!r}D)", *(f"({float(w)!r}D) * c.{n}" for n, w in zip(names, model.coefficients))]) + " > 0"


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``spans`` to ``docs``: an array of (kind, start, end, value), by kind
    in the order email, ip, card, phone, secret, then by start.

    A null text counts as empty and has none.  Other columns pass through,
    except that ``spans`` is replaced; every row is looked at by itself.
    """
    text = F.coalesce("text", F.lit(""))
    is_secret = fit_secrets(docs.select(text.alias("text")))
    kept = [F.col(c) for c in docs.columns if c != "spans"]
    own = docs.select(F.struct(*kept).alias("row"), text.alias("text"))
    found = own.select("row", "text", *(spans(F.col("text"), k, p, HINTS[k]).alias(k) for k, p in PATTERNS.items()))
    checked = found.select("row", "text", F.concat(*(F.expr(f"filter({k}, s -> {CHECKS[k]})") for k in PATTERNS)).alias("base"))
    secrets = F.expr(f"""filter(transform(filter(maybe, c -> {is_secret}), c -> c.span),
        s -> NOT exists(base, b -> b.start < s.end AND s.start < b.end))""")
    return _candidates(checked).select("row.*", F.concat("base", secrets).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, as in [EMAIL].
    Overlapping spans become one; texts without any, nulls included, stay as they are."""
    found = find_personal_data(docs)
    masked = F.expr("""aggregate(array_sort(transform(spans, s -> struct(s.start, s.end, s.kind))), struct(0 AS at, '' AS done),
        (d, s) -> IF(s.start < d.at, struct(greatest(d.at, s.end) AS at, d.done AS done),
                     struct(s.end AS at, concat(d.done, substr(text, d.at + 1, s.start - d.at), '[', upper(s.kind), ']') AS done)),
        d -> concat(d.done, substr(text, d.at + 1)))""")
    return found.withColumn("text", F.when(F.size("spans") > 0, masked).otherwise(F.col("text"))).select(docs.columns)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts, all spans, and a digest of those with a firm pattern."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    listed = lambda array: F.array_join(F.transform(array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(number, PATTERNS),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != "secret")), 256).alias("base_sha256"), listed("spans").alias("spans"))
