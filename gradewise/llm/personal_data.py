"""Find and mask personal data in whole texts, with DataFrame functions only.

Strict patterns with checks find e-mail addresses, IPv4 addresses, card numbers
(Luhn) and phone numbers; these spans are always reported. Beside them, loose patterns
propose overlapping candidates: anything with an @, number groups, long tokens. Candidates that the
text itself names, as in ``phone: ...`` or ``token = "..."``, are reported too, whatever their
format. Gradient-boosted trees judge the others by their format, and those above a calibrated threshold
are reported as well. The trees learn from the corpus itself: named candidates against those without
a name, leaving out what the strict patterns settle. The fitted trees become one SQL expression, so texts are
scored in the scan without a join.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "secret")

# Each strict pattern starts only where a run of its characters starts, or where the last match ended. That finds
# the same leftmost matches as trying every place, in time linear in the text.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

LOOSE_EMAIL = r"(?<![^\s<>()\[\],;:\x22])[^\s@<>()\[\],;:\x22]{1,64}+@[^\s@<>()\[\],;:\x22]{3,255}+"
LOOSE_NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20().\-/]{0,2}[0-9]){6,39}+(?![0-9A-Za-z])"
LONG_TOKEN = r"(?<![A-Za-z0-9_\-])[A-Za-z0-9_\-]{20,}+(?![A-Za-z0-9_\-])"

# Words that name what follows them, for each kind, and what may stand between.
_NAMED = {
    "email": "e-?mail|mail(?:to)?|courriel|correo|contact",
    "ip": "ip(?:v4)?",
    "card": "(?:credit|debit|master|kredit)?(?:card|karte)|visa|amex|carte|tarjeta",
    "phone": "(?:tele|cell)?phone|tel(?:efon|efono|éfono)?|tél(?:éphone)?|call|fax|mobile?|móvil|handy|cell|whatsapp",
    "secret": "token|key|secret|password|passwd|pwd",
}
_BETWEEN = r"(?:[^\p{L}0-9]{1,3}(?:number|no|nr|num|address|is|at|me|us|on))*[^\p{L}0-9]{0,4}$"
_DATE = r"^(?:[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4})$"

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_MARK = "\x01"
_CONTEXT = 24
# Long arrays are worked on in blocks of this even size: appending to or searching a whole one would take
# time in proportion to the square of its length.
_BLOCK = 32

# Rows of text that the trees learn from, and the share of personal data among those a threshold lets through.
TRAINING_ROWS = 5000
PRECISION = 0.95
TREES = 10
DEPTH = 3


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to a value that is computed once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _blocks(values: Column) -> Column:
    """An array cut into arrays of _BLOCK elements; an empty one has no blocks."""
    cut = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / _BLOCK).cast("int")), lambda i: F.slice(v, i * _BLOCK + 1, F.lit(_BLOCK)))
    return _with(values, lambda v: F.when(F.size(v) > 0, cut(v)).otherwise(F.slice(F.array(v), 1, 0)))


def _matches(text: Column, pattern: str) -> Column:
    """All matches in order: array of ``start``, ``end``, ``value``, ``before``; positions count characters from 0.

    Matches are set between marks and the text is cut at the marks, so pieces and matches alternate.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, "\x02"), F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}"))
    none = F.array().cast("array<struct<start:int,end:int,value:string,before:string>>")
    def step(state: Column, piece: Column) -> Column:
        end = state["at"] + F.length(piece)
        span = F.struct(state["at"].alias("start"), end.alias("end"), piece.alias("value"), F.right(state["before"], F.lit(_CONTEXT)).alias("before"))
        return F.struct(
            end.alias("at"), (~state["match"]).alias("match"), piece.alias("before"),
            F.when(state["match"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    def located(blocks: Column) -> Column:
        # Where each block starts in the text, so that blocks are worked on one by one.
        add = lambda starts, block: F.array_append(starts, F.element_at(starts, -1) + F.aggregate(block, F.lit(0), lambda n, piece: n + F.length(piece)))

        def spans(starts: Column) -> Column:
            first = lambda i: F.struct(F.element_at(starts, i + 1).alias("at"), F.lit(False).alias("match"), F.lit("").alias("before"), none.alias("spans"))
            return F.flatten(F.transform(blocks, lambda block, i: F.aggregate(block, first(i), step, lambda state: state["spans"])))

        return _with(F.aggregate(blocks, F.array(F.lit(0)), add), spans)

    return _with(_blocks(F.split(marked, _MARK)), located)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether a number of at most 20 digits passes the Luhn check."""
    digits = F.lpad(_digits(value), 20, "0")
    doubled = F.translate(digits, "0123456789", "0246813579")
    total = sum((F.substring(digits if i % 2 == 0 else doubled, i, 1).cast("int") for i in range(1, 21)), F.lit(0))
    return total % 10 == 0


def _is_ip(value: Column) -> Column:
    return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")


def _is_card(value: Column) -> Column:
    return F.length(_digits(value)).between(13, 19) & _luhn(value)


_STRICT = (
    ("email", EMAIL, lambda v: F.lit(True), "@"),
    ("ip", IP, _is_ip, "."),
    ("card", CARD, _is_card, None),
    ("phone", PHONE, lambda v: F.length(_digits(v)).between(9, 15), "+"),
)


def _kind_spans(kind: Column | str, spans: Column) -> Column:
    kind = F.lit(KINDS.index(kind)) if isinstance(kind, str) else kind
    return F.transform(spans, lambda s: F.struct(kind.alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def strict_spans(text: Column) -> Column:
    """Checked spans of the four strict kinds: array of ``kind`` (its place in KINDS), ``start``, ``end``, in that order."""
    found = []
    for kind, pattern, valid, needed in _STRICT:
        kept = _kind_spans(kind, F.filter(_matches(text, pattern), lambda s: valid(s["value"])))
        found.append(F.when(text.contains(needed), kept).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int>>")) if needed else kept)
    return F.concat(*found)


def _features(span: Column) -> dict[str, Column]:
    """Format and context of a candidate as numbers."""
    value, before = span["value"], span["before"]
    count = lambda drop: F.length(F.regexp_replace(value, drop, "")).cast("double")
    return {
        "length": F.length(value).cast("double"),
        "digits": count("[^0-9]"),
        "letters": count("[^A-Za-z]"),
        "beyond_hex": count("[^g-zG-Z]"),
        "dots": count("[^.]"),
        "gaps": count("[^ ()/-]"),
        "at": count("[^@]"),
        "assigned": before.rlike("[=:]\\s*[\"']?$").cast("double"),
    }


FEATURES = ("length", "digits", "letters", "beyond_hex", "dots", "gaps", "at", "assigned")


def _candidates(text: Column) -> Column:
    """Loose candidates with their features; ``named`` marks those that a word before them names."""

    def described(span: Column, kind: Column, named: Column) -> Column:
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end"), named.alias("named"),
            *(v.alias(k) for k, v in _features(span).items()),
        )

    def follows(span: Column, kind: str) -> Column:
        return span["before"].rlike(rf"(?i)(?<!\p{{L}})(?:{_NAMED[kind]}){_BETWEEN}")

    def number(span: Column) -> Column:
        value, digits = span["value"], F.length(_digits(span["value"]))
        dotted = value.rlike(r"^[0-9]+(\.[0-9]+){3}$")
        phone = follows(span, "phone") & (digits <= 15) & ~value.rlike(_DATE)
        shape = F.when(phone, "phone").when(dotted, "ip").when(digits >= 13, "card").otherwise("phone")
        kind = F.array_position(F.array(*map(F.lit, KINDS)), shape).cast("int") - 1
        return described(span, kind, phone | (dotted & follows(span, "ip")) | (~dotted & (digits >= 13) & follows(span, "card")))

    secret = rf"(?i)(?:{_NAMED['secret']})\W{{1,5}}$"
    return F.concat(
        F.transform(_matches(text, LOOSE_EMAIL), lambda s: described(s, F.lit(0), follows(s, "email"))),
        F.transform(_matches(text, LOOSE_NUMBER), number),
        F.transform(_matches(text, LONG_TOKEN), lambda s: described(s, F.lit(4), s["before"].rlike(secret))),
    )


def _is_open(candidate: Column, near: Column) -> Column:
    """Whether no strict span of the blocks ``near`` overlaps a candidate; a secret may hold strict spans."""
    overlaps = lambda s, c: (s["start"] < c["end"]) & (c["start"] < s["end"])
    holds = lambda c, s: (c["kind"] == KINDS.index("secret")) & (c["start"] <= s["start"]) & (s["end"] <= c["end"])
    return ~F.exists(near, lambda block: overlaps(block, candidate) & F.exists(block["spans"], lambda s: overlaps(s, candidate) & ~holds(candidate, s)))


def _scanned(docs: DataFrame) -> DataFrame:
    """Every row with its strict spans and its loose candidates; a null text counts as empty."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    end_of = lambda column, name, end: end(F.transform(column, lambda s: s[name])).alias(name)
    near = F.transform(_blocks(F.col("_strict")), lambda b: F.struct(end_of(b, "start", F.array_min), end_of(b, "end", F.array_max), b.alias("spans")))
    return docs.withColumn("_strict", strict_spans(text)).withColumn("_near", near).withColumn("_loose", _candidates(text))


def _margin(model, span: Column) -> Column:
    """The boosted trees as one expression over a candidate's fields."""

    def branch(node) -> Column:
        if node.subtreeDepth() == 0:
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(span[FEATURES[split.featureIndex()]] <= float(split.threshold()), branch(node.leftChild())).otherwise(branch(node.rightChild()))

    trees = zip(model.trees, model.treeWeights)
    return sum((branch(t._call_java("rootNode")) * float(w) for t, w in trees), F.lit(0.0))


def fit_candidate_model(docs: DataFrame):
    """Trees and their threshold from TRAINING_ROWS rows of ``docs``, chosen by a hash of their doc_id.

    Half of the rows grow the trees, the other half set the threshold. Texts don't name all personal data, so a candidate without a
    name may still be some. The threshold with the largest share of named candidates tells how often texts name it; the lowest
    threshold from 0.5 on that reaches PRECISION of this share is taken. None if the rows have no named or no other
    candidates, or if no threshold lets a named one through.
    """
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    rows = _scanned(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id", "left_semi"))
    table = (
        # A plain explode would make Spark look for texts without candidates before the join, which scans every text.
        rows.withColumn("c", F.explode_outer("_loose"))
        .where("c is not null")
        .where(_is_open(F.col("c"), F.col("_near")))
        .select("doc_id", "c.*", F.col("c.named").cast("double").alias("label"))
        .repartition(2, "doc_id")
        .sortWithinPartitions("doc_id", "start", "kind")
        .cache()
    )
    try:
        half = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(2)) == 0
        ready = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
        if ready.where(half).select("label").distinct().count() < 2:
            return None
        model = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=1, minInstancesPerNode=3).fit(ready.where(half).select("features", "label"))
        scored = model.transform(ready.where(~half)).select("label", vector_to_array("probability")[1].alias("p"))
        cuts = [c / 20 for c in range(10, 20)]
        shares = scored.agg(*(F.avg(F.when(F.col("p") >= c, F.col("label"))).alias(f"c{i}") for i, c in enumerate(cuts))).first()
    finally:
        table.unpersist()
    often = max((share for share in shares if share), default=None)
    precise = [c for c, share in zip(cuts, shares) if often and share and share >= PRECISION * often]
    return (model, precise[0]) if precise else None


def find_personal_data(docs: DataFrame, fitted) -> DataFrame:
    """``docs`` with two more columns, ``base_spans`` and ``spans``, replacing any of these names.

    Both are arrays of ``kind`` (place in KINDS), ``start`` and ``end``, ordered by kind, then start; positions count
    characters and ends are exclusive. ``spans`` adds to the strict ones the candidates that the text names and those that the trees
    let through, unless a strict span overlaps them; a secret may hold strict spans. Rows with null or empty texts have empty arrays.
    """
    rows = _scanned(docs)
    passed = lambda c: c["named"]
    if fitted:
        model, least = fitted
        # The boosted margin m stands for the probability 1 / (1 + exp(-2 m)).
        passed = lambda c: c["named"] | (1 / (1 + F.exp(-2 * _margin(model, c))) >= least)
    span = lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))
    added = _with(F.col("_near"), lambda near: F.transform(F.filter(F.filter("_loose", passed), lambda c: _is_open(c, near)), span))
    found = F.array_sort(F.concat("_strict", added))
    return rows.withColumn("base_spans", F.col("_strict")).withColumn("spans", found).drop("_strict", "_near", "_loose")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def block_step(state: Column, block: Column) -> Column:
        # Only this part of the text is searched for the block's places.
        base = state["at"]
        part = F.substring(text, base + 1, F.array_max(F.transform(block, lambda s: s["end"])) - base)

        def fill(part: Column) -> Column:
            def step(inner: Column, span: Column) -> Column:
                gap = F.substring(part, inner["at"] - base + 1, span["start"] - inner["at"])
                fresh = F.concat(inner["out"], gap, F.element_at(names, span["kind"] + 1))
                return F.struct(F.greatest(inner["at"], span["end"]).alias("at"), F.when(span["start"] >= inner["at"], fresh).otherwise(inner["out"]).alias("out"))

            return F.aggregate(block, F.struct(base.alias("at"), F.lit("").alias("out")), step)

        return _with(_with(part, fill), lambda inner: F.struct(inner["at"].alias("at"), F.array_append(state["out"], inner["out"]).alias("out")))

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    rebuilt = F.aggregate(_blocks(ordered), zero, block_step, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the personal data in every row of ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, fit_candidate_model(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
