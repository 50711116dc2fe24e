"""Document fingerprints by consistent weighted sampling.

Every sample draws one weighted word from a text: a word's chance grows with
its count, and the same draws are made in every text. Two texts agree in a
sample with a probability equal to their generalised Jaccard similarity, the
sum of the smaller word counts over the sum of the larger ones. Everything is a
Spark SQL expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import whole_text

SAMPLES = 32
#: Samples drawn in one pass over the words; SAMPLES is a multiple of it.
AT_ONCE = 8
#: Bits kept of the word and weight that a sample draws.
TAG_BITS = 24


def uniform(bits: Column, part: int) -> Column:
    """A number between 0 and 1 from the part-th 21 bits of a hash."""
    return (F.shiftrightunsigned(bits, 21 * part).bitwiseAND((1 << 21) - 1) + 0.5) / (1 << 21)


def sample(word: Column, log_weight: Column, k: Column) -> Column:
    """A long whose minimum over a text's words is the k-th sample: the draw's rank above the drawn word's tag.

    With r and c from a Gamma(2, 1) distribution and b between 0 and 1, all
    fixed by the word and k, the weight is rounded down to a grid of step r and
    offset b, and the word with the smallest c over the rounded weight times
    exp(r) is drawn.
    """
    first, second = F.xxhash64(word + 2 * k), F.xxhash64(word + 2 * k + 1)
    r = -F.log(uniform(first, 0) * uniform(first, 1))
    c = -F.log(uniform(second, 0) * uniform(second, 1))
    b = uniform(second, 2)
    step = F.floor(log_weight / r + b)
    rank = F.log(c) - r * (step - b + 1)
    # The word's high bits are cut first, as a sum beyond 64 bits is an error.
    tag = (word.bitwiseAND((1 << 32) - 1) + step * 0x9E3779B1).bitwiseAND((1 << TAG_BITS) - 1)
    return F.shiftleft((rank * 1e6).cast("long"), TAG_BITS) + tag


def signatures(texts: DataFrame, keys: list[str], samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``drawn`` (array of int) for every row with a word in ``text``.

    Words are what stands between white space. Rows must be partitioned by the
    first key already; then no further shuffle is needed.
    """
    words = texts.select(*keys, F.explode(F.split("text", r"\s+")).alias("word")).where("word <> ''")
    counts = words.groupBy(*keys, F.xxhash64("word").alias("word")).agg(F.log(F.count(F.lit(1))).alias("weight"))
    # A few samples at a time keep the generated code small enough to be compiled.
    turns = counts.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(samples // AT_ONCE - 1))))
    drawn = turns.groupBy(*keys, "turn").agg(*(
        F.min(sample(F.col("word"), F.col("weight"), F.col("turn") * AT_ONCE + k)).alias(f"s{k}") for k in range(AT_ONCE)))
    tags = F.array(*(F.col(f"s{k}").bitwiseAND((1 << TAG_BITS) - 1).cast("int") for k in range(AT_ONCE)))
    parts = drawn.select(*keys, F.struct("turn", tags.alias("tags")).alias("part"))
    return parts.groupBy(*keys).agg(F.flatten(F.array_sort(F.collect_list("part"))["tags"]).alias("drawn"))


def likeness(a: str, b: str) -> Column:
    """Share of samples that agree; texts without words are like each other alone."""
    same = f"aggregate(zip_with({a}, {b}, (x, y) -> int(x = y)), 0, (n, x) -> n + x) / size({a})"
    return F.expr(f"CASE WHEN {a} IS NULL AND {b} IS NULL THEN 1D WHEN {a} IS NULL OR {b} IS NULL THEN 0D ELSE {same} END")


def as_text(drawn: str) -> Column:
    """A fingerprint as hexadecimal text, empty for a text without words."""
    return F.coalesce(F.expr(f"array_join(transform({drawn}, x -> lpad(lower(hex(x)), {TAG_BITS // 4}, '0')), '')"), F.lit(""))


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Fingerprints of every whole text and of an edited one, and how alike they are.

    The edited text has its last quarter replaced by the start of the next
    document's text; documents are ordered by doc_id, and the first follows the
    last. Columns: doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next. A null text counts as empty. Rows
    without a doc_id are left out, as they have no place in the order. doc_id
    must not repeat; rows that share one come out with each other's fingerprints
    as well. An empty table gives an empty result.

    Documents are cut into blocks of consecutive ids, and the first of each block
    is also sent to the block before, so texts are shuffled once.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = texts.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)], 20 * blocks)).first()[0] or []
    bounds = F.array(*map(F.lit, sorted(set(cuts)))) if cuts else F.array().cast("array<long>")
    block = F.size(F.filter(bounds, lambda x: x <= F.col("doc_id")))
    texts = texts.withColumn("block", block)
    firsts = sorted(map(tuple, texts.groupBy("block").agg(F.min("doc_id")).collect()))
    last = len(firsts) - 1
    # By the first document of a block: the block before, which needs it as its next document.
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guest = F.create_map(*(F.lit(x) for pair in before.items() for x in pair)) if before else F.create_map().cast("map<long,int>")
    home = F.struct(F.col("block"), F.lit(0).alias("guest"))
    away = F.struct(guest[F.col("doc_id")].alias("block"), F.lit(1).alias("guest"))
    placed = (texts.select("doc_id", "text", F.explode(F.when(F.array_contains(F.map_keys(guest), F.col("doc_id")), F.array(home, away))
                                                       .otherwise(F.array(home))).alias("at"))
              .select("at.block", "at.guest", "doc_id", "text")
              # Never null, but stated, so that both uses of the texts below have one plan and share one shuffle.
              .where("block IS NOT NULL"))
    in_order = Window.partitionBy("block").orderBy("guest", "doc_id")
    keys = ["block", "guest", "doc_id"]
    edited = F.expr("concat(left(text, length(text) - length(text) div 4), left(following, int(length(text) div 4)))")
    pairs = placed.withColumn("following", F.lead("text").over(in_order)).select(
        *keys, F.length("text").cast("long").alias("n_chars"), F.struct(F.lit(0).alias("edit"), "text").alias("own"),
        F.struct(F.lit(1).alias("edit"), F.when(F.col("guest") == 0, edited).alias("text")).alias("edited"))
    both = signatures(pairs.select(*keys, F.explode(F.array("own", "edited")).alias("v")).select(*keys, "v.edit", "v.text"), [*keys, "edit"], samples)
    drawn = both.groupBy(*keys).agg(F.max(F.when(F.col("edit") == 0, F.col("drawn"))).alias("own"), F.max(F.when(F.col("edit") == 1, F.col("drawn"))).alias("changed"))
    rows = pairs.select(*keys, "n_chars", F.sha2("edited.text", 256).alias("edited_sha256")).join(drawn, keys, "left")
    return rows.withColumn("next", F.lead("own").over(in_order)).where("guest = 0").select(
        "doc_id", "n_chars", "edited_sha256", as_text("own").alias("fingerprint"), as_text("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "next").alias("near_next"))
