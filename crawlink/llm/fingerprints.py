"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by how often it occurs. For every sample slot a word draws
two Gamma(2, 1) numbers and a uniform one from its hash, the same in every text; they turn the
word's weight into a race time that depends on the weight only in steps, and the fastest word with
its step is the slot's sample. Two texts agree on a slot with a probability equal to their
generalised Jaccard similarity: the sum of the smaller weights over the sum of the larger ones. The share
of equal slots is therefore an estimate of it, here with a standard error of at most 0.045.

Everything runs as Spark expressions. The Gamma numbers come from a table of quantiles, so a draw
is a hash and two lookups, and a slot's race is a minimum over packed integers.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from crawlink.operators.ordering import with_position
from crawlink.sources.tables import read_table

SLOTS = 128
# Slots computed per pass over a word, which keeps each generated method small enough to compile.
SLOTS_PER_ROW = 4
QUANTILES = 1024
HEX_PER_SLOT = 4


def _gamma_quantiles(n: int) -> list[float]:
    """Midpoint quantiles of the Gamma(2, 1) distribution, by bisection of 1 - (1 + x) exp(-x)."""
    out, low = [], 0.0
    for i in range(n):
        a, b = low, 40.0
        for _ in range(50):
            x = (a + b) / 2
            a, b = (x, b) if 1 - (1 + x) * math.exp(-x) < (i + 0.5) / n else (a, x)
        low = a
        out.append(b)
    return out


def fingerprints(words: DataFrame, key: list[str], bags: dict[str, str]) -> DataFrame:
    """The ``key`` columns and one binary fingerprint per bag of words, one row per key.

    ``words`` holds words as ``word`` and, for each bag, a 0/1 column saying whether the row counts
    in it; ``bags`` maps those columns to the names of the fingerprints. A bag without words gives
    null. Rows already partitioned by some of ``key`` are not shuffled again.
    """
    gamma = _gamma_quantiles(QUANTILES)
    rates, logs = F.lit(gamma), F.lit([math.log(g) for g in gamma])
    lanes = range(SLOTS_PER_ROW)
    weights = [F.expr(f"ln(nullif(sum({b}), 0))").alias(f"lw_{b}") for b in bags]
    counted = words.groupBy(*key, F.xxhash64("word").alias("h")).agg(*weights)
    parts = F.explode(F.array(*map(F.lit, range(SLOTS // SLOTS_PER_ROW)))).alias("part")
    rows = counted.select(*key, "h", *(f"lw_{b}" for b in bags), parts)
    logweights = [f"lw_{b}" for b in bags]
    hashed = rows.select(*key, "part", *logweights, *(F.expr(f"xxhash64(h, part, {i})").alias(f"x{i}") for i in lanes))
    drawn = hashed.select(*key, "part", *logweights, *(c for i in lanes for c in (
        F.col(f"x{i}"), rates[F.expr(f"x{i} & {QUANTILES - 1}")].alias(f"r{i}"),
        logs[F.expr(f"shiftright(x{i}, 10) & {QUANTILES - 1}")].alias(f"c{i}"),
        F.expr(f"(shiftright(x{i}, 20) & 65535) / 65536D").alias(f"u{i}"))))
    stepped = drawn.select(*key, "part", *(f"{v}{i}" for i in lanes for v in "xrcu"), *(
        F.expr(f"floor(lw_{b} / r{i} + u{i})").alias(f"t{i}_{b}") for i in lanes for b in bags))
    # Log race times lie well within -64 to 64; 38 bits of them order the slot, 24 name the sample.
    best = stepped.groupBy(*key, "part").agg(*(F.min(F.expr(
        f"shiftleft(floor((c{i} - r{i} * (t{i}_{b} - u{i} + 1) + 64) * 2147483648D), 24)"
        f" | ((shiftright(x{i}, 36) ^ t{i}_{b}) & 16777215)")).alias(f"s{i}_{b}") for i in lanes for b in bags))
    hexed = [F.concat(*(F.expr(f"lpad(hex(s{i}_{b} & 65535), {HEX_PER_SLOT}, '0')") for i in lanes)).alias(b) for b in bags]
    in_order = F.array_sort(F.collect_list(F.struct("part", *hexed)))
    return best.groupBy(*key).agg(in_order.alias("parts")).select(
        *key, *(F.when(F.col("parts")[0][b].isNotNull(), F.unhex(F.array_join(F.col("parts")[b], ""))).alias(name)
               for b, name in bags.items()))


def likeness(a: str, b: str) -> Column:
    """Share of equal slots of two fingerprints; two texts without words are alike."""
    h = HEX_PER_SLOT
    equal = f"size(filter(sequence(0, {SLOTS - 1}), i -> substr({a}, i * {h} + 1, {h}) = substr({b}, i * {h} + 1, {h})))"
    return F.expr(f"CASE WHEN {a} = {b} THEN 1D WHEN {a} = '' OR {b} = '' THEN 0D ELSE {equal} / {SLOTS}D END")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (``doc_id, text``) and an edited version of it, to show how
    fingerprints follow a change. One row per input row.

    The edited text has its last quarter of code points (rounded down) replaced by as many from
    the start of the next document in id order, or by all of it if it is shorter; the last
    document is followed by the first. Rows that share an id follow each other in an order set by
    their texts, and rows without an id come last. Words lie between ASCII white space. A null text
    counts as empty; a text without words has an empty fingerprint, which is like another empty one
    and like nothing else. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``, the last two being the likeness to the edited text's and to the next
    document's fingerprint. Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    # Rows are known by their content. Those that agree in id and text are one row with several copies,
    # of which each but the last is followed by its like.
    content = F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), text)
    docs = docs.select(F.unhex(F.md5(content)).alias("row"), "doc_id", text.alias("text"))
    known = docs.groupBy("row", "doc_id", F.length("text").alias("n_chars")).agg(F.count(F.lit(1)).alias("copies"))
    order = with_position(known, [F.col("doc_id").asc_nulls_last(), F.col("row")])
    following = F.expr(f"position % {max(1, order.count())} + 1")
    after = order.select(F.col("position").alias("at"), F.col("row").alias("next_row"))
    last = order.withColumn("at", following).join(after, "at").select("row", "doc_id", "n_chars", "copies", "next_row")
    others = last.where("copies > 1").withColumn("next_row", F.col("row")).withColumn("copies", F.col("copies") - 1)
    steps = last.withColumn("copies", F.lit(1).cast("long")).withColumn("again", F.lit(False)).union(
        others.withColumn("again", F.lit(True))).checkpoint()

    first = Window.partitionBy("row").orderBy("row")
    texts = docs.select("row", "text").withColumn("n", F.row_number().over(first)).where("n = 1").drop("n")
    wanted = steps.select(F.col("next_row").alias("row"), F.col("row").alias("owner"), "again", F.expr("n_chars div 4").alias("k"))
    heads = texts.join(wanted, "row").select(F.col("owner").alias("row"), "again", F.expr("substring(text, 1, int(k))").alias("head"))
    key = ["row", "again"]
    pieces = texts.join(heads, "row").select(
        *key, "text", "head", F.expr("length(text) - length(text) div 4").alias("cut")).select(
        *key, "head", F.expr("substring(text, 1, int(cut))").alias("body"), F.expr("substring(text, int(cut) + 1)").alias("tail"))
    # The word at the cut belongs to what follows it; all before it is common to both texts.
    split = pieces.withColumn("rest", F.substring_index("body", " ", -1)).select(
        *key, F.expr("""inline(array(
            named_struct('part', left(body, length(body) - length(rest)), 'own', 1, 'edited', 1),
            named_struct('part', concat(rest, tail), 'own', 1, 'edited', 0),
            named_struct('part', concat(rest, head), 'own', 0, 'edited', 1)))"""))
    words = split.select(*key, "own", "edited", F.explode(F.split("part", r"[\x20\x09-\x0D]+")).alias("word"))
    prints = fingerprints(words.where("word <> ''"), key, {"own": "fingerprint", "edited": "edited_fingerprint"})
    digests = pieces.select(*key, F.sha2(F.concat("body", "head"), 256).alias("edited_sha256"))
    mine = (
        steps.join(digests, key).join(prints, key, "left")
        .checkpoint()
    )
    theirs = mine.where("NOT again").select(F.col("row").alias("next_row"), F.col("fingerprint").alias("next_fingerprint"))
    both = mine.join(theirs, "next_row").withColumn("copy", F.explode(F.expr("sequence(1L, copies)")))
    return both.withColumns({name: F.coalesce(F.hex(name), F.lit("")) for name in (
        "fingerprint", "edited_fingerprint", "next_fingerprint")}).select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every text of the ``documents`` table and of its edited version."""
    return edited_fingerprints(read_table(spark, folder, "documents"))
